SELECT task_schema, task_name, scheduled_time FROM task_runs
UNION SELECT task_schema, task_name, scheduled_time FROM older_task_runs
