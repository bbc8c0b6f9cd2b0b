-- Person ids as a JSON array, status and reason as a JSON object without NULL
-- fields, and the event code's UTF-8 bytes as upper-case hex.
SELECT step_id,
  '[' || COALESCE(CAST(assignee_id AS VARCHAR), 'null') || ',' || COALESCE(CAST(requester_id AS VARCHAR), 'null') || ',' || COALESCE(CAST(requested_id AS VARCHAR), 'null') || ',' || COALESCE(CAST(completed_by AS VARCHAR), 'null') || ']'
    AS persons_text,
  '{' || concat_ws(',',
      CASE WHEN status_id IS NOT NULL THEN '"status_id":' || CAST(status_id AS VARCHAR) END,
      CASE WHEN reason_id IS NOT NULL THEN '"reason_id":' || CAST(reason_id AS VARCHAR) END) || '}' AS refs_text,
  CASE WHEN event_code IS NOT NULL THEN upper(hex(event_code)) END AS code_hex
FROM steps
