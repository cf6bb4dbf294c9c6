WITH slots AS (
    SELECT task_schema, task_name, scheduled_time, bool_or(run_state = 'SUCCEEDED') AS good
    FROM task_runs WHERE run_state IN ('SUCCEEDED', 'FAILED') GROUP BY ALL
), streaks AS (
    SELECT *, count(*) FILTER (good) OVER w AS streak, lead(scheduled_time) OVER w AS next_slot
    FROM slots WINDOW w AS (PARTITION BY task_schema, task_name ORDER BY scheduled_time)
)
SELECT task_schema, task_name, min(scheduled_time) AS first_failure,
    max(scheduled_time) AS last_failure, count(*) AS failed_slots,
    arg_max_null(next_slot, scheduled_time) AS recovered_at
FROM streaks WHERE NOT good GROUP BY task_schema, task_name, streak
