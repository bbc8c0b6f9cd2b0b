-- Per downloaded file: rows, distinct keys, repeats, months and keys new to it.
WITH k AS (
  SELECT file_id, downloaded_at, regexp_replace(step_id, '\.0$', '') AS k1, regexp_replace(workflow_id, '\.0$', '') AS k2,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(created_at AS TIMESTAMP) END) AS DATE) AS month
  FROM extract_files
),
per_file AS (
  SELECT file_id, max(downloaded_at) AS downloaded_at, count(*) AS rows,
         count(DISTINCT (COALESCE(k1, '<null>'), COALESCE(k2, '<null>'), k1 IS NULL, k2 IS NULL)) AS keys,
         min(month) AS first_month, max(month) AS last_month
  FROM k GROUP BY file_id
),
first_seen AS (
  SELECT f, count(*) AS new_keys FROM (SELECT min(file_id) AS f FROM k GROUP BY k1, k2) GROUP BY f
)
SELECT p.file_id, p.downloaded_at, p.rows, p.keys, p.rows - p.keys AS repeats, p.first_month, p.last_month,
       COALESCE(n.new_keys, 0) AS new_keys
FROM per_file p LEFT JOIN first_seen n ON n.f = p.file_id
