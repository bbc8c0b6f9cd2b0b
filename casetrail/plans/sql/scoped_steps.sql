-- Steps in [2025-01-01, 2025-12-21) whose case has an exported workgroup.
SELECT s.step_id, s.case_id, s.workflow_id, s.event_code, s.created_at, s.due_at, s.clock_start_at,
       s.status_id, s.reason_id, s.assignee_id, s.requester_id, s.requested_id, s.completed_by,
       s.completed_at, s.note, c.workgroup, CAST(date_trunc('month', s.created_at) AS DATE) AS month
FROM steps s
JOIN cases c ON c.case_id = s.case_id
WHERE c.workgroup IN (117, 142, 175, 207, 231, 262, 296, 334)
  AND s.created_at >= TIMESTAMP '2025-01-01 00:00:00'
  AND s.created_at < TIMESTAMP '2025-12-21 00:00:00'
