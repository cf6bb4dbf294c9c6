"""Health reports for scheduled tasks, based on their run history and statement log."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from ledgerwatch.functions import times
from ledgerwatch.functions.text import ilike_contains
from ledgerwatch.operators.load_checks import row_count
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.ranks import compute_distribution, percentile
from ledgerwatch.scaling.skew import KeySkew

REFRESH_TASK = "REFRESH_WALLET_METRICS"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
LOOKBACK_HOURS = 2
DEFAULT_ROW_LIMIT = 10
TASK_KEY = ("task_schema", "task_name")


def _duration() -> Column:
    return times.epoch_seconds("completed_time") - times.epoch_seconds("scheduled_time")


def _newest_run_first() -> list[Column]:
    tiebreakers = (
        "task_schema",
        "query_id",
        "run_state",
        "completed_time",
        "return_value",
    )
    return [desc("scheduled_time"), *map(asc_nulls_last, tiebreakers)]


def _newest_statement_first() -> list[Column]:
    return [desc("start_time"), asc("query_id")]


def get_failed_runs(runs: DataFrame) -> DataFrame:
    """Return the failed runs."""
    return runs.filter(col("run_state") == FAILED)


def get_recent_failures(
    runs: DataFrame, as_of: datetime, hours: int = LOOKBACK_HOURS
) -> DataFrame:
    """Return the failed runs in the lookback window as rows for the failure log."""
    recent = get_failed_runs(runs).filter(
        times.in_lookback_window("scheduled_time", as_of, hours=hours)
    )
    logged_at = times.at(as_of).alias("log_timestamp")
    return recent.select(
        logged_at, "task_name", "run_state", "error_code", "error_message"
    )


def get_latest_runs(
    runs: DataFrame,
    as_of: datetime,
    task: str = REFRESH_TASK,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return the latest runs of a task, with their durations in seconds."""
    run_filter = (col("task_name") == task) & (col("scheduled_time") <= times.at(as_of))
    latest_runs = runs.filter(run_filter).orderBy(_newest_run_first()).limit(limit)
    return latest_runs.select(
        "task_name",
        "task_schema",
        "run_state",
        "scheduled_time",
        "completed_time",
        _duration().alias("duration_sec"),
        "return_value",
        "query_id",
    )


def get_latest_statements(
    statements: DataFrame,
    as_of: datetime,
    task: str = REFRESH_TASK,
    hours: int = LOOKBACK_HOURS,
    limit: int = DEFAULT_ROW_LIMIT,
) -> DataFrame:
    """Return the latest statements that mention a task and started less than ``hours`` ago."""
    start, now = col("start_time"), times.at(as_of)
    recent = statements.filter(
        (start > now - times.interval(hours=hours)) & (start <= now)
    )
    return (
        recent.filter(ilike_contains("query_text", task))
        .orderBy(_newest_statement_first())
        .limit(limit)
    )


def health_check(
    runs: DataFrame, statements: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Report the refresh task's latest runs and statements, and the transaction row count."""
    run_report = get_latest_runs(runs, as_of).select(
        lit("task_run").alias("check_name"),
        row_number().over(Window.orderBy(_newest_run_first())).alias("line_no"),
        col("scheduled_time").alias("line_time"),
        col("run_state").alias("status"),
        "query_id",
        col("duration_sec").alias("figure"),
    )
    statement_report = get_latest_statements(statements, as_of).select(
        lit("query").alias("check_name"),
        row_number().over(Window.orderBy(_newest_statement_first())).alias("line_no"),
        col("start_time").alias("line_time"),
        col("execution_status").alias("status"),
        "query_id",
    )
    count_report = (
        row_count(transactions)
        .toDF("figure")
        .withColumns({"check_name": lit("row_count"), "line_no": lit(1)})
    )
    return run_report.unionByName(
        statement_report, allowMissingColumns=True
    ).unionByName(count_report, allowMissingColumns=True)


def compute_reliability_metrics(runs: DataFrame) -> DataFrame:
    """Compute per-task failure rate, last success and exact duration percentiles of distinct runs."""
    distinct_runs = runs.distinct()
    succeeded = col("run_state") == SUCCEEDED
    successes = count_if(succeeded)
    failures = count_if(col("run_state") == FAILED)
    outcomes = distinct_runs.groupBy(*TASK_KEY).agg(
        count("*").alias("runs"),
        successes.alias("succeeded"),
        failures.alias("failed"),
        try_divide(failures, successes + failures).alias("failure_rate"),
        F.max(when(succeeded, col("scheduled_time"))).alias("last_success"),
    )
    durations = (
        compute_distribution(distinct_runs.filter(succeeded), TASK_KEY, _duration())
        .groupBy(*TASK_KEY)
        .agg(percentile(50).alias("p50_sec"), percentile(95).alias("p95_sec"))
    )
    return outcomes.join(durations, list(TASK_KEY), "left")


def find_outages(runs: DataFrame) -> DataFrame:
    """Find consecutive scheduled times at which a task only failed, with the recovery time."""

    def with_recovery_time(df: DataFrame, groups: Groups) -> DataFrame:
        next_success = RunningAggregate(F.min, when(col("good"), col("scheduled_time")))
        return groups.running(df, [desc("scheduled_time")], recovered_at=next_success)

    completed_runs = runs.filter(col("run_state").isin(SUCCEEDED, FAILED))
    slots = completed_runs.groupBy(*TASK_KEY, "scheduled_time").agg(
        bool_or(col("run_state") == SUCCEEDED).alias("good")
    )
    # Gaps and islands: failures are consecutive if and only if they share the same next success.
    return (
        KeySkew.measure(completed_runs, *TASK_KEY)
        .per_group(slots, with_recovery_time)
        .filter(~col("good"))
        .groupBy(*TASK_KEY, "recovered_at")
        .agg(
            F.min("scheduled_time").alias("first_failure"),
            F.max("scheduled_time").alias("last_failure"),
            count("*").alias("failed_slots"),
        )
        .select(
            *TASK_KEY, "first_failure", "last_failure", "failed_slots", "recovered_at"
        )
    )


def join_failures_to_statements(runs: DataFrame, statements: DataFrame) -> DataFrame:
    """Left join failed runs to statements, using the statement's error if the run has none."""
    failed_runs = get_failed_runs(runs)
    details = struct("warehouse_name", "query_text", "error_code", "error_message")
    joined = KeySkew.measure(failed_runs, "query_id").join(
        failed_runs.distinct(),
        statements.select("query_id", details.alias("statement")),
        spread_by=failed_runs.columns,
        how="left",
    )
    return joined.select(
        *TASK_KEY,
        "scheduled_time",
        "query_id",
        col("statement").isNotNull().alias("query_found"),
        "statement.warehouse_name",
        "statement.query_text",
        coalesce("error_code", "statement.error_code").alias("error_code"),
        coalesce("error_message", "statement.error_message").alias("error_message"),
    )
