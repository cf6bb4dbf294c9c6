WITH settings AS (
    SELECT *, bool_or(task_state = 'started') OVER (PARTITION BY task_schema, task_name) AS started
    FROM task_schedules WHERE valid_from <= $now
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY task_schema, task_name)
), tasks AS (
    SELECT task_schema, task_name, max(scheduled_time) FILTER (scheduled_time <= $now) AS last_run
    FROM (FROM $all_task_runs UNION ALL SELECT task_schema, task_name, NULL FROM task_schedules)
    GROUP BY ALL
)
SELECT task_schema, task_name, task_state, interval_minutes, valid_from,
       coalesce(started, false) AS ever_started, last_run,
       CASE WHEN task_state = 'started' AND interval_minutes > 0
            THEN time_bucket(to_minutes(interval_minutes), $now, valid_from) + to_minutes(interval_minutes)
       END AS next_due
FROM tasks LEFT JOIN settings USING (task_schema, task_name)
