WITH settings AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY task_schema, task_name ORDER BY valid_from) AS valid_to
    FROM task_schedules QUALIFY task_state = 'started' AND interval_minutes > 0
), slots AS (
    SELECT *, least(due_time + to_minutes(interval_minutes), valid_to) AS slot_end
    FROM (SELECT *, unnest(range(valid_from, least(valid_to, $now), to_minutes(interval_minutes))) AS due_time
          FROM settings)
)
SELECT s.task_schema, s.task_name, due_time, interval_minutes, r.scheduled_time AS previous_run
FROM slots s ASOF LEFT JOIN $all_task_runs r
     ON r.task_schema = s.task_schema AND r.task_name = s.task_name AND r.scheduled_time < s.slot_end
WHERE slot_end <= $now AND coalesce(r.scheduled_time < due_time, true)
