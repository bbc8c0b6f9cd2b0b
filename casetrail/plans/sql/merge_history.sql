-- The latest download stacked over the legacy text history; first row per key.
WITH stacked AS (
  SELECT workgroup, created_at, due_at, clock_start_at, event_code, item_id, workflow_id, step_id, case_id, status_id, reason_id, sub_count, sub_min_created_at, sub_min_clock_start_at, sub_min_due_at, sub_max_created_at, sub_max_clock_start_at, sub_max_due_at, assignee_id, requester_id, requested_id, completed_by, completed_at, note, status, justification, CAST(NULL AS VARCHAR) AS review_mark, 0 AS src, line_no
  FROM extract_files WHERE file_id = (SELECT max(file_id) FROM extract_files)
  UNION ALL
  SELECT workgroup, created_at, due_at, clock_start_at, event_code, item_id, workflow_id, step_id, case_id, status_id, reason_id, sub_count, sub_min_created_at, sub_min_clock_start_at, sub_min_due_at, sub_max_created_at, sub_max_clock_start_at, sub_max_due_at, assignee_id, requester_id, requested_id, completed_by, completed_at, note, status, justification, review_mark, 1 AS src, line_no FROM history
)
SELECT workgroup, created_at, due_at, clock_start_at, event_code, item_id, workflow_id, step_id, case_id, status_id, reason_id, sub_count, sub_min_created_at, sub_min_clock_start_at, sub_min_due_at, sub_max_created_at, sub_max_clock_start_at, sub_max_due_at, assignee_id, requester_id, requested_id, completed_by, completed_at, note, status, justification, review_mark
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY regexp_replace(step_id, '\.0$', ''), regexp_replace(workflow_id, '\.0$', '')
    ORDER BY src, line_no) AS rn
  FROM stacked
) WHERE rn = 1
