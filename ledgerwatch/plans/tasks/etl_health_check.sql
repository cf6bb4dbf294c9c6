SELECT 'task_run' AS check_name,
    (row_number() OVER (ORDER BY scheduled_time DESC, task_schema, query_id, run_state,
        completed_time, return_value))::INT AS line_no,
    scheduled_time AS line_time, run_state AS status, query_id, duration_sec AS figure
FROM $task_run_durations
UNION ALL
SELECT 'query', (row_number() OVER (ORDER BY start_time DESC, query_id))::INT, start_time,
    execution_status, query_id, NULL
FROM $recent_task_queries
UNION ALL
SELECT 'row_count', 1, NULL, NULL, NULL, count(*) FROM wallet_transactions
