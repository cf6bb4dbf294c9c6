SELECT DISTINCT task_schema, task_name, scheduled_time, query_id, error_code, error_message
FROM task_runs WHERE run_state = 'FAILED'
