-- The typed history as read back from CSV: empty text becomes NULL.
WITH migrated AS (
  WITH typed AS (
  SELECT line_no,
    CASE WHEN regexp_full_match(workgroup, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(workgroup, '\.0$', '') AS INTEGER) END AS workgroup,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
    CASE WHEN regexp_full_match(due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(due_at AS TIMESTAMP) END AS due_at,
    CASE WHEN regexp_full_match(clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(clock_start_at AS TIMESTAMP) END AS clock_start_at,
    event_code,
    CASE WHEN regexp_full_match(item_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(item_id, '\.0$', '') AS BIGINT) END AS item_id,
    CASE WHEN regexp_full_match(workflow_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(workflow_id, '\.0$', '') AS BIGINT) END AS workflow_id,
    CASE WHEN regexp_full_match(step_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(step_id, '\.0$', '') AS BIGINT) END AS step_id,
    CASE WHEN regexp_full_match(case_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(case_id, '\.0$', '') AS BIGINT) END AS case_id,
    CASE WHEN regexp_full_match(status_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(status_id, '\.0$', '') AS BIGINT) END AS status_id,
    CASE WHEN regexp_full_match(reason_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(reason_id, '\.0$', '') AS BIGINT) END AS reason_id,
    CASE WHEN regexp_full_match(sub_count, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(sub_count, '\.0$', '') AS BIGINT) END AS sub_count,
    CASE WHEN regexp_full_match(sub_min_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(sub_min_created_at AS TIMESTAMP) END AS sub_min_created_at,
    CASE WHEN regexp_full_match(sub_min_clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(sub_min_clock_start_at AS TIMESTAMP) END AS sub_min_clock_start_at,
    CASE WHEN regexp_full_match(sub_min_due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(sub_min_due_at AS TIMESTAMP) END AS sub_min_due_at,
    CASE WHEN regexp_full_match(sub_max_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(sub_max_created_at AS TIMESTAMP) END AS sub_max_created_at,
    CASE WHEN regexp_full_match(sub_max_clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(sub_max_clock_start_at AS TIMESTAMP) END AS sub_max_clock_start_at,
    CASE WHEN regexp_full_match(sub_max_due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(sub_max_due_at AS TIMESTAMP) END AS sub_max_due_at,
    CASE WHEN regexp_full_match(assignee_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(assignee_id, '\.0$', '') AS BIGINT) END AS assignee_id,
    CASE WHEN regexp_full_match(requester_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(requester_id, '\.0$', '') AS BIGINT) END AS requester_id,
    CASE WHEN regexp_full_match(requested_id, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(requested_id, '\.0$', '') AS BIGINT) END AS requested_id,
    CASE WHEN regexp_full_match(completed_by, '-?[0-9]+(\.0)?') THEN TRY_CAST(regexp_replace(completed_by, '\.0$', '') AS BIGINT) END AS completed_by,
    CASE WHEN regexp_full_match(completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(completed_at AS TIMESTAMP) END AS completed_at,
    note,
    status,
    justification,
    review_mark
  FROM history
  )
  SELECT workgroup, created_at, due_at, clock_start_at, event_code, item_id, workflow_id, step_id, case_id, status_id, reason_id, sub_count, sub_min_created_at, sub_min_clock_start_at, sub_min_due_at, sub_max_created_at, sub_max_clock_start_at, sub_max_due_at, assignee_id, requester_id, requested_id, completed_by, completed_at, note, status, justification, review_mark
  FROM (SELECT *, row_number() OVER (PARTITION BY step_id, workflow_id ORDER BY line_no) AS rn FROM typed)
  WHERE rn = 1
)
SELECT workgroup,
  created_at,
  due_at,
  clock_start_at,
  NULLIF(event_code, '') AS event_code,
  item_id,
  workflow_id,
  step_id,
  case_id,
  status_id,
  reason_id,
  sub_count,
  sub_min_created_at,
  sub_min_clock_start_at,
  sub_min_due_at,
  sub_max_created_at,
  sub_max_clock_start_at,
  sub_max_due_at,
  assignee_id,
  requester_id,
  requested_id,
  completed_by,
  completed_at,
  NULLIF(note, '') AS note,
  NULLIF(status, '') AS status,
  NULLIF(justification, '') AS justification,
  NULLIF(review_mark, '') AS review_mark
FROM migrated
