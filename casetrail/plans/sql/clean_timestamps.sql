-- Step timestamps as export text: NULL before 1900, otherwise to the second.
SELECT step_id,
  strftime(CASE WHEN created_at >= TIMESTAMP '1900-01-01' THEN created_at END, '%Y-%m-%d %H:%M:%S') AS created_at,
  strftime(CASE WHEN due_at >= TIMESTAMP '1900-01-01' THEN due_at END, '%Y-%m-%d %H:%M:%S') AS due_at,
  strftime(CASE WHEN clock_start_at >= TIMESTAMP '1900-01-01' THEN clock_start_at END, '%Y-%m-%d %H:%M:%S') AS clock_start_at,
  strftime(CASE WHEN completed_at >= TIMESTAMP '1900-01-01' THEN completed_at END, '%Y-%m-%d %H:%M:%S') AS completed_at
FROM steps
