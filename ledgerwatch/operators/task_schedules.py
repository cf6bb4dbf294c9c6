"""Compute due times and detect missed runs for scheduled tasks.

A schedule is effective from its ``valid_from`` until the task's next schedule. While its state is
started, the task is due at ``valid_from`` and at every interval after that.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from ledgerwatch.functions.times import at, interval
from ledgerwatch.operators.task_history import TASK_KEY
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.skew import KeySkew

STARTED = "started"

# Sort order for a task's events with the same timestamp.
CHANGE, RUN, PRESENT = 0, 1, 2


def build_task_inventory(
    schedules: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """List every task that has a schedule or a run, with its current schedule and next due time."""
    now, schedule = at(as_of), col("setting")
    is_effective = col("valid_from") <= now
    has_run = col("scheduled_time") <= now
    return (
        schedules.unionByName(
            runs.select(*TASK_KEY, "scheduled_time"), allowMissingColumns=True
        )
        .groupBy(*TASK_KEY)
        .agg(
            F.max(when(is_effective, _schedule_struct())).alias("setting"),
            (count_if(is_effective & (col("task_state") == STARTED)) > 0).alias(
                "ever_started"
            ),
            F.max(when(has_run, col("scheduled_time"))).alias("last_run"),
        )
        .select(
            *TASK_KEY,
            "setting.task_state",
            "setting.interval_minutes",
            "setting.valid_from",
            "ever_started",
            "last_run",
            _due_time(schedule, _slot_index(schedule, now) + 1).alias("next_due"),
        )
    )


def find_missed_runs(
    schedules: DataFrame, runs: DataFrame, as_of: datetime
) -> DataFrame:
    """Find the due times that had no run before the next due time or schedule change.

    Only missed slots are generated: each task event looks up the previous run and the effective
    schedule, then emits the slots that have fully elapsed since.
    """

    def with_previous_state(df: DataFrame, groups: Groups) -> DataFrame:
        run_time = when(col("event") == RUN, col("time"))
        return groups.running(
            df,
            ["time", "event"],
            setting=RunningAggregate(F.max, col("setting"), with_current_row=False),
            previous_run=RunningAggregate(F.max, run_time, with_current_row=False),
        )

    def to_events(
        df: DataFrame, event_type: int, time: Column, *extra_columns: Column
    ) -> DataFrame:
        return df.select(
            *TASK_KEY,
            lit(event_type).alias("event"),
            time.alias("time"),
            *extra_columns,
        )

    events = (
        to_events(
            schedules, CHANGE, col("valid_from"), _schedule_struct().alias("setting")
        )
        .unionByName(
            to_events(runs, RUN, col("scheduled_time")), allowMissingColumns=True
        )
        .unionByName(to_events(schedules, PRESENT, at(as_of)), allowMissingColumns=True)
        .filter(col("time") <= at(as_of))
        .distinct()
    )
    schedule = col("setting")
    time = col("time")
    previous_run = col("previous_run")
    has_run = previous_run >= schedule["valid_from"]
    first_slot = when(has_run, _slot_index(schedule, previous_run) + 1).otherwise(0)
    current_slot = _slot_index(schedule, time)
    is_truncated = (col("event") == CHANGE) & (_due_time(schedule, current_slot) < time)
    last_slot = when(is_truncated, current_slot).otherwise(current_slot - 1)
    return (
        KeySkew.measure(runs, *TASK_KEY)
        .per_group(events, with_previous_state)
        .filter(first_slot <= last_slot)
        .withColumn("slot", explode(sequence(first_slot, last_slot)))
        .withColumn("due_time", _due_time(schedule, col("slot")))
        .select(*TASK_KEY, "due_time", "setting.interval_minutes", "previous_run")
    )


def _schedule_struct() -> Column:
    return struct("valid_from", "task_state", "interval_minutes")


def _schedule_interval(schedule: Column) -> Column:
    """Return the interval between due times, or null if the schedule is inactive."""
    minutes = schedule["interval_minutes"].cast("bigint")
    is_active = (schedule["task_state"] == STARTED) & (minutes > 0)
    return when(is_active, interval(seconds=minutes * 60))


def _slot_index(schedule: Column, time: Column) -> Column:
    """Return the index of the slot containing ``time``, which must not precede ``valid_from``."""
    return call_function(
        "div", time - schedule["valid_from"], _schedule_interval(schedule)
    )


def _due_time(schedule: Column, slot: Column) -> Column:
    return schedule["valid_from"] + _schedule_interval(schedule) * slot
