-- Steps landed for [2025-01-01, 2025-12-21), values unchanged.
SELECT * FROM steps
WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' AND created_at < TIMESTAMP '2025-12-21 00:00:00'
