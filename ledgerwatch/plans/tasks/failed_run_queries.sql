SELECT task_schema, task_name, scheduled_time, r.query_id, q.query_id IS NOT NULL AS query_found,
    warehouse_name, query_text, coalesce(r.error_code, q.error_code) AS error_code,
    coalesce(r.error_message, q.error_message) AS error_message
FROM (SELECT DISTINCT * FROM task_runs WHERE run_state = 'FAILED') r
LEFT JOIN query_log q ON q.query_id = r.query_id
