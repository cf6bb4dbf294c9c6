SELECT $now AS log_timestamp, task_name, run_state, error_code, error_message
FROM task_runs
WHERE run_state = 'FAILED' AND scheduled_time BETWEEN $now - INTERVAL 2 HOUR AND $now
