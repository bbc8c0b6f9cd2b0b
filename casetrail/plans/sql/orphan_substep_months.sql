-- Workflow month groups with sub-steps but no principal step.
WITH scoped AS (
  SELECT s.*, CAST(date_trunc('month', s.created_at) AS DATE) AS month
  FROM steps s JOIN cases c ON c.case_id = s.case_id
  WHERE c.workgroup IN (117, 142, 175, 207, 231, 262, 296, 334)
    AND s.created_at >= TIMESTAMP '2025-01-01 00:00:00'
    AND s.created_at < TIMESTAMP '2025-12-21 00:00:00'
)
SELECT month, case_id, workflow_id,
       count(*) FILTER (WHERE event_code IN ('$CT', '$EP', 'AEDP')) AS sub_count,
       min(created_at) FILTER (WHERE event_code IN ('$CT', '$EP', 'AEDP')) AS first_sub_at,
       max(created_at) FILTER (WHERE event_code IN ('$CT', '$EP', 'AEDP')) AS last_sub_at
FROM scoped WHERE workflow_id IS NOT NULL
GROUP BY month, case_id, workflow_id
HAVING count(*) FILTER (WHERE event_code IN ('$CT', '$EP', 'AEDP')) > 0
   AND count(*) FILTER (WHERE event_code NOT IN ('$CT', '$EP', 'AEDP')) = 0
