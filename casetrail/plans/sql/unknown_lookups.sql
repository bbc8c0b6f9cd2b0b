-- Ids that steps use but the case, status or reason tables lack.
SELECT 'case' AS kind, case_id AS id, count(*) AS steps, min(created_at) AS first_created_at,
       max(created_at) AS last_created_at
FROM steps WHERE case_id NOT IN (SELECT case_id FROM cases) GROUP BY case_id
UNION ALL
SELECT 'status', status_id, count(*), min(created_at), max(created_at)
FROM steps WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM statuses) GROUP BY status_id
UNION ALL
SELECT 'reason', reason_id, count(*), min(created_at), max(created_at)
FROM steps WHERE reason_id IS NOT NULL AND reason_id NOT IN (SELECT reason_id FROM reasons) GROUP BY reason_id
