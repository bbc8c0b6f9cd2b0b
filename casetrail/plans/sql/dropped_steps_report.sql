-- Scoped steps that feed no extract row, and why.
WITH scoped AS (
  SELECT s.*, CAST(date_trunc('month', s.created_at) AS DATE) AS month
  FROM steps s JOIN cases c ON c.case_id = s.case_id
  WHERE c.workgroup IN (117, 142, 175, 207, 231, 262, 296, 334)
    AND s.created_at >= TIMESTAMP '2025-01-01 00:00:00'
    AND s.created_at < TIMESTAMP '2025-12-21 00:00:00'
),
groups AS (
  SELECT month, case_id, workflow_id,
         min(step_id) FILTER (WHERE event_code NOT IN ('$CT', '$EP', 'AEDP')) AS p_id
  FROM scoped WHERE workflow_id IS NOT NULL GROUP BY month, case_id, workflow_id
),
why AS (
  SELECT s.step_id, s.case_id, s.workflow_id, s.month,
    CASE WHEN s.event_code IS NULL THEN 'null_code'
         WHEN s.event_code IN ('$CT', '$EP', 'AEDP') AND s.workflow_id IS NULL THEN 'standalone_sub'
         WHEN s.event_code IN ('$CT', '$EP', 'AEDP') AND g.p_id IS NULL THEN 'no_principal_in_month'
         WHEN s.event_code NOT IN ('$CT', '$EP', 'AEDP') AND s.workflow_id IS NOT NULL AND s.step_id <> g.p_id
           THEN 'not_first_principal' END AS reason
  FROM scoped s LEFT JOIN groups g
    ON g.month = s.month AND g.case_id = s.case_id AND g.workflow_id = s.workflow_id
)
SELECT * FROM why WHERE reason IS NOT NULL
