-- Class and route of every step; codes match exactly.
SELECT step_id,
       CASE WHEN event_code IS NULL THEN 'none'
            WHEN event_code IN ('$CT', '$EP', 'AEDP') THEN 'sub'
            ELSE 'principal' END AS step_class,
       CASE WHEN workflow_id IS NOT NULL THEN 'workflow' ELSE 'standalone' END AS route,
       COALESCE((event_code IS NOT NULL AND event_code NOT IN ('$CT', '$EP', 'AEDP'))
         OR (event_code IN ('$CT', '$EP', 'AEDP') AND workflow_id IS NOT NULL), FALSE) AS used
FROM steps
