-- Problems in the legacy text history and the downloaded files, one row per column and problem found.
SELECT * FROM (
SELECT 'history' AS source, 'workgroup' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE workgroup IS NOT NULL AND NOT (regexp_full_match(workgroup, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workgroup, '\.0$', '') AS INTEGER) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'workgroup', 'float_id', count(*) FILTER (WHERE (regexp_full_match(workgroup, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workgroup, '\.0$', '') AS INTEGER) IS NOT NULL) AND workgroup LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'item_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE item_id IS NOT NULL AND NOT (regexp_full_match(item_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(item_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'item_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(item_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(item_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND item_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'workflow_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE workflow_id IS NOT NULL AND NOT (regexp_full_match(workflow_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workflow_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'workflow_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(workflow_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workflow_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND workflow_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'step_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE step_id IS NOT NULL AND NOT (regexp_full_match(step_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(step_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'step_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(step_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(step_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND step_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'case_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE case_id IS NOT NULL AND NOT (regexp_full_match(case_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(case_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'case_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(case_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(case_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND case_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'status_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE status_id IS NOT NULL AND NOT (regexp_full_match(status_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(status_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'status_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(status_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(status_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND status_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'reason_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE reason_id IS NOT NULL AND NOT (regexp_full_match(reason_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(reason_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'reason_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(reason_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(reason_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND reason_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'sub_count' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE sub_count IS NOT NULL AND NOT (regexp_full_match(sub_count, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(sub_count, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'sub_count', 'float_id', count(*) FILTER (WHERE (regexp_full_match(sub_count, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(sub_count, '\.0$', '') AS BIGINT) IS NOT NULL) AND sub_count LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'assignee_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE assignee_id IS NOT NULL AND NOT (regexp_full_match(assignee_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(assignee_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'assignee_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(assignee_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(assignee_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND assignee_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'requester_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE requester_id IS NOT NULL AND NOT (regexp_full_match(requester_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requester_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'requester_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(requester_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requester_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND requester_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'requested_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE requested_id IS NOT NULL AND NOT (regexp_full_match(requested_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requested_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'requested_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(requested_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requested_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND requested_id LIKE '%.0') FROM history
UNION ALL
SELECT 'history' AS source, 'completed_by' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE completed_by IS NOT NULL AND NOT (regexp_full_match(completed_by, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(completed_by, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM history
UNION ALL
SELECT 'history', 'completed_by', 'float_id', count(*) FILTER (WHERE (regexp_full_match(completed_by, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(completed_by, '\.0$', '') AS BIGINT) IS NOT NULL) AND completed_by LIKE '%.0') FROM history
UNION ALL
SELECT 'history', 'created_at', 'bad_timestamp', count(*) FILTER (WHERE created_at IS NOT NULL AND NOT (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'due_at', 'bad_timestamp', count(*) FILTER (WHERE due_at IS NOT NULL AND NOT (regexp_full_match(due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(due_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'clock_start_at', 'bad_timestamp', count(*) FILTER (WHERE clock_start_at IS NOT NULL AND NOT (regexp_full_match(clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(clock_start_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'sub_min_created_at', 'bad_timestamp', count(*) FILTER (WHERE sub_min_created_at IS NOT NULL AND NOT (regexp_full_match(sub_min_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_min_created_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'sub_min_clock_start_at', 'bad_timestamp', count(*) FILTER (WHERE sub_min_clock_start_at IS NOT NULL AND NOT (regexp_full_match(sub_min_clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_min_clock_start_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'sub_min_due_at', 'bad_timestamp', count(*) FILTER (WHERE sub_min_due_at IS NOT NULL AND NOT (regexp_full_match(sub_min_due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_min_due_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'sub_max_created_at', 'bad_timestamp', count(*) FILTER (WHERE sub_max_created_at IS NOT NULL AND NOT (regexp_full_match(sub_max_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_max_created_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'sub_max_clock_start_at', 'bad_timestamp', count(*) FILTER (WHERE sub_max_clock_start_at IS NOT NULL AND NOT (regexp_full_match(sub_max_clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_max_clock_start_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'sub_max_due_at', 'bad_timestamp', count(*) FILTER (WHERE sub_max_due_at IS NOT NULL AND NOT (regexp_full_match(sub_max_due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_max_due_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'completed_at', 'bad_timestamp', count(*) FILTER (WHERE completed_at IS NOT NULL AND NOT (regexp_full_match(completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(completed_at AS TIMESTAMP) IS NOT NULL)) FROM history
UNION ALL
SELECT 'history', 'event_code', 'null_token', count(*) FILTER (WHERE event_code IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM history
UNION ALL
SELECT 'history', 'note', 'null_token', count(*) FILTER (WHERE note IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM history
UNION ALL
SELECT 'history', 'status', 'null_token', count(*) FILTER (WHERE status IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM history
UNION ALL
SELECT 'history', 'justification', 'null_token', count(*) FILTER (WHERE justification IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM history
UNION ALL
SELECT 'history', 'review_mark', 'null_token', count(*) FILTER (WHERE review_mark IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM history
UNION ALL
SELECT 'history', 'step_id', 'repeated_key', CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM history
  GROUP BY regexp_replace(step_id, '\.0$', ''), regexp_replace(workflow_id, '\.0$', ''))
UNION ALL
SELECT 'extract_files' AS source, 'workgroup' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE workgroup IS NOT NULL AND NOT (regexp_full_match(workgroup, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workgroup, '\.0$', '') AS INTEGER) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'workgroup', 'float_id', count(*) FILTER (WHERE (regexp_full_match(workgroup, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workgroup, '\.0$', '') AS INTEGER) IS NOT NULL) AND workgroup LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'item_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE item_id IS NOT NULL AND NOT (regexp_full_match(item_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(item_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'item_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(item_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(item_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND item_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'workflow_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE workflow_id IS NOT NULL AND NOT (regexp_full_match(workflow_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workflow_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'workflow_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(workflow_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(workflow_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND workflow_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'step_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE step_id IS NOT NULL AND NOT (regexp_full_match(step_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(step_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'step_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(step_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(step_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND step_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'case_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE case_id IS NOT NULL AND NOT (regexp_full_match(case_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(case_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'case_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(case_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(case_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND case_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'status_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE status_id IS NOT NULL AND NOT (regexp_full_match(status_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(status_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'status_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(status_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(status_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND status_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'reason_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE reason_id IS NOT NULL AND NOT (regexp_full_match(reason_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(reason_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'reason_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(reason_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(reason_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND reason_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'sub_count' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE sub_count IS NOT NULL AND NOT (regexp_full_match(sub_count, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(sub_count, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'sub_count', 'float_id', count(*) FILTER (WHERE (regexp_full_match(sub_count, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(sub_count, '\.0$', '') AS BIGINT) IS NOT NULL) AND sub_count LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'assignee_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE assignee_id IS NOT NULL AND NOT (regexp_full_match(assignee_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(assignee_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'assignee_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(assignee_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(assignee_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND assignee_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'requester_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE requester_id IS NOT NULL AND NOT (regexp_full_match(requester_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requester_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'requester_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(requester_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requester_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND requester_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'requested_id' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE requested_id IS NOT NULL AND NOT (regexp_full_match(requested_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requested_id, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'requested_id', 'float_id', count(*) FILTER (WHERE (regexp_full_match(requested_id, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(requested_id, '\.0$', '') AS BIGINT) IS NOT NULL) AND requested_id LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files' AS source, 'completed_by' AS "column", 'bad_integer' AS problem, count(*) FILTER (WHERE completed_by IS NOT NULL AND NOT (regexp_full_match(completed_by, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(completed_by, '\.0$', '') AS BIGINT) IS NOT NULL)) AS rows FROM extract_files
UNION ALL
SELECT 'extract_files', 'completed_by', 'float_id', count(*) FILTER (WHERE (regexp_full_match(completed_by, '-?[0-9]+(\.0)?') AND TRY_CAST(regexp_replace(completed_by, '\.0$', '') AS BIGINT) IS NOT NULL) AND completed_by LIKE '%.0') FROM extract_files
UNION ALL
SELECT 'extract_files', 'created_at', 'bad_timestamp', count(*) FILTER (WHERE created_at IS NOT NULL AND NOT (regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'due_at', 'bad_timestamp', count(*) FILTER (WHERE due_at IS NOT NULL AND NOT (regexp_full_match(due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(due_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'clock_start_at', 'bad_timestamp', count(*) FILTER (WHERE clock_start_at IS NOT NULL AND NOT (regexp_full_match(clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(clock_start_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'sub_min_created_at', 'bad_timestamp', count(*) FILTER (WHERE sub_min_created_at IS NOT NULL AND NOT (regexp_full_match(sub_min_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_min_created_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'sub_min_clock_start_at', 'bad_timestamp', count(*) FILTER (WHERE sub_min_clock_start_at IS NOT NULL AND NOT (regexp_full_match(sub_min_clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_min_clock_start_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'sub_min_due_at', 'bad_timestamp', count(*) FILTER (WHERE sub_min_due_at IS NOT NULL AND NOT (regexp_full_match(sub_min_due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_min_due_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'sub_max_created_at', 'bad_timestamp', count(*) FILTER (WHERE sub_max_created_at IS NOT NULL AND NOT (regexp_full_match(sub_max_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_max_created_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'sub_max_clock_start_at', 'bad_timestamp', count(*) FILTER (WHERE sub_max_clock_start_at IS NOT NULL AND NOT (regexp_full_match(sub_max_clock_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_max_clock_start_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'sub_max_due_at', 'bad_timestamp', count(*) FILTER (WHERE sub_max_due_at IS NOT NULL AND NOT (regexp_full_match(sub_max_due_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(sub_max_due_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'completed_at', 'bad_timestamp', count(*) FILTER (WHERE completed_at IS NOT NULL AND NOT (regexp_full_match(completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(completed_at AS TIMESTAMP) IS NOT NULL)) FROM extract_files
UNION ALL
SELECT 'extract_files', 'event_code', 'null_token', count(*) FILTER (WHERE event_code IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM extract_files
UNION ALL
SELECT 'extract_files', 'note', 'null_token', count(*) FILTER (WHERE note IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM extract_files
UNION ALL
SELECT 'extract_files', 'status', 'null_token', count(*) FILTER (WHERE status IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM extract_files
UNION ALL
SELECT 'extract_files', 'justification', 'null_token', count(*) FILTER (WHERE justification IN ('#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')) FROM extract_files
UNION ALL
SELECT 'extract_files', 'step_id', 'repeated_key', CAST(COALESCE(sum(n - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS n FROM extract_files
  GROUP BY file_id, regexp_replace(step_id, '\.0$', ''), regexp_replace(workflow_id, '\.0$', ''))
) WHERE rows > 0
