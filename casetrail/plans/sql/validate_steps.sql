-- Failing steps per data-quality check; every check listed.
WITH f AS (
  SELECT s.*,
    c.case_id IS NULL AS unknown_case,
    s.status_id IS NOT NULL AND st.status_id IS NULL AS unknown_status,
    s.reason_id IS NOT NULL AND r.reason_id IS NULL AS unknown_reason
  FROM steps s
  LEFT JOIN cases c ON c.case_id = s.case_id
  LEFT JOIN statuses st ON st.status_id = s.status_id
  LEFT JOIN reasons r ON r.reason_id = s.reason_id
)
SELECT 'created_at_null' AS "check", count(*) FILTER (WHERE created_at IS NULL) AS bad_rows FROM f
UNION ALL SELECT 'event_code_null', count(*) FILTER (WHERE event_code IS NULL) FROM f
UNION ALL SELECT 'unknown_case', count(*) FILTER (WHERE unknown_case) FROM f
UNION ALL SELECT 'unknown_status', count(*) FILTER (WHERE unknown_status) FROM f
UNION ALL SELECT 'unknown_reason', count(*) FILTER (WHERE unknown_reason) FROM f
UNION ALL SELECT 'before_1900', count(*) FILTER (WHERE due_at < TIMESTAMP '1900-01-01' OR clock_start_at < TIMESTAMP '1900-01-01'
                                                 OR completed_at < TIMESTAMP '1900-01-01') FROM f
UNION ALL SELECT 'sub_without_workflow', count(*) FILTER (WHERE event_code IN ('$CT', '$EP', 'AEDP') AND workflow_id IS NULL) FROM f
UNION ALL SELECT 'near_sub_code', count(*) FILTER (WHERE event_code NOT IN ('$CT', '$EP', 'AEDP')
                                                  AND lower(trim(event_code, ' ' || chr(9))) IN ('$ct', '$ep', 'aedp')) FROM f
