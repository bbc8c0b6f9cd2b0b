-- The earliest line of each key, keys compared as text without one trailing .0.
SELECT line_no, workgroup, created_at, due_at, clock_start_at, event_code, item_id, workflow_id, step_id, case_id, status_id, reason_id, sub_count, sub_min_created_at, sub_min_clock_start_at, sub_min_due_at, sub_max_created_at, sub_max_clock_start_at, sub_max_due_at, assignee_id, requester_id, requested_id, completed_by, completed_at, note, status, justification, review_mark
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY regexp_replace(step_id, '\.0$', ''), regexp_replace(workflow_id, '\.0$', '')
    ORDER BY line_no) AS rn
  FROM history
) WHERE rn = 1
