"""Health monitoring queries for scheduled tasks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.jobs import monitoring
from ledgerwatch.operators import task_history, task_schedules
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table
from ledgerwatch.storage.warehouse import Warehouse


def _read_schedules_and_runs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    older_runs = read_table(spark, data_dir, "older_task_runs")
    runs = (
        read_table(spark, data_dir, "task_runs")
        .select(older_runs.columns)
        .union(older_runs)
    )
    return read_table(spark, data_dir, "task_schedules"), runs


def log_task_failures(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Append failures from the last two hours to the failure log and return the log."""
    warehouse = Warehouse.temporary(spark)
    monitoring.log_failures(warehouse, read_table(spark, data_dir, "task_runs"), as_of)
    return warehouse.failure_log.read()


def etl_health_check(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the refresh task's latest runs and statements, and the loaded transaction count."""
    return task_history.health_check(
        read_table(spark, data_dir, "task_runs"),
        read_table(spark, data_dir, "query_log"),
        read_table(spark, data_dir, "wallet_transactions"),
        as_of,
    )


def task_run_durations(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten latest runs of the metrics refresh task, with their durations."""
    return task_history.get_latest_runs(read_table(spark, data_dir, "task_runs"), as_of)


def recent_task_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten latest statements in the last two hours mentioning the metrics refresh task."""
    return task_history.get_latest_statements(
        read_table(spark, data_dir, "query_log"), as_of
    )


def task_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's failure rate, last success time and run duration."""
    return task_history.compute_reliability_metrics(
        read_table(spark, data_dir, "task_runs")
    )


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of consecutive failures per task, with their recovery timestamps."""
    return task_history.find_outages(read_table(spark, data_dir, "task_runs"))


def failed_run_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each failed run to its statement in the query log."""
    return task_history.join_failures_to_statements(
        read_table(spark, data_dir, "task_runs"),
        read_table(spark, data_dir, "query_log"),
    )


def task_inventory(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """List every task with its current schedule, last run and next scheduled time."""
    return task_schedules.build_task_inventory(
        *_read_schedules_and_runs(spark, data_dir), as_of
    )


def missed_task_runs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return scheduled times with no recorded run. Failed runs do not count as missed."""
    return task_schedules.find_missed_runs(
        *_read_schedules_and_runs(spark, data_dir), as_of
    )
