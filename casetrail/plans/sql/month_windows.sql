-- Month windows of [2025-01-01, 2025-12-21) with the scoped steps in each.
WITH w AS (
  SELECT CAST(d AS DATE) AS window_start,
         LEAST(CAST(d + INTERVAL 1 MONTH AS DATE), DATE '2025-12-21') AS window_end
  FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS t(d)
),
scoped AS (
  SELECT CAST(date_trunc('month', s.created_at) AS DATE) AS month
  FROM steps s JOIN cases c ON c.case_id = s.case_id
  WHERE c.workgroup IN (117, 142, 175, 207, 231, 262, 296, 334)
    AND s.created_at >= TIMESTAMP '2025-01-01 00:00:00' AND s.created_at < TIMESTAMP '2025-12-21 00:00:00'
)
SELECT w.window_start, w.window_end, (SELECT count(*) FROM scoped WHERE month = w.window_start) AS steps
FROM w
