-- Per case of any step: volume, workflows, sub-steps, time span and workgroup.
SELECT s.case_id, count(*) AS steps, count(DISTINCT s.workflow_id) AS workflows,
       count(*) FILTER (WHERE s.event_code IN ('$CT', '$EP', 'AEDP')) AS sub_steps,
       min(s.created_at) AS first_created_at, max(s.created_at) AS last_created_at,
       min(c.workgroup) AS workgroup, bool_or(c.case_id IS NOT NULL) AS known
FROM steps s LEFT JOIN cases c ON c.case_id = s.case_id
GROUP BY s.case_id
