SELECT task_name, task_schema, run_state, scheduled_time, completed_time,
    date_diff('second', scheduled_time, completed_time) AS duration_sec, return_value, query_id
FROM task_runs
WHERE task_name = 'REFRESH_WALLET_METRICS' AND scheduled_time <= $now
ORDER BY scheduled_time DESC, task_schema, query_id, run_state, completed_time, return_value
LIMIT 10
