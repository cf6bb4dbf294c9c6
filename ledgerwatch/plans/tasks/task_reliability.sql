WITH runs AS (
    SELECT DISTINCT *,
        if(run_state = 'SUCCEEDED', date_diff('second', scheduled_time, completed_time), NULL) AS took
    FROM task_runs
), tasks AS (
    SELECT task_schema, task_name, count(*) AS runs,
        count(*) FILTER (run_state = 'SUCCEEDED') AS succeeded,
        count(*) FILTER (run_state = 'FAILED') AS failed,
        failed / nullif(succeeded + failed, 0) AS failure_rate,
        max(scheduled_time) FILTER (run_state = 'SUCCEEDED') AS last_success,
        count(took) AS n, list(took ORDER BY took) AS sorted
    FROM runs GROUP BY task_schema, task_name
)
SELECT * EXCLUDE (n, sorted), sorted[(50 * n + 99) // 100] AS p50_sec,
    sorted[(95 * n + 99) // 100] AS p95_sec
FROM tasks
