"""Streaming queries, each run until its input table is fully processed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import (
    read_pulls,
    read_table,
    stream_pulls,
    stream_table,
)
from ledgerwatch.storage.warehouse import Warehouse
from ledgerwatch.streaming import feeds, findings, rolling, totals
from ledgerwatch.streaming.rehearsal import simulate_service_cycles


def stream_deduplicate_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pulled records, emitting each transaction exactly once per wallet."""
    record_stream = stream_table(spark, data_dir, "structured_records")
    return feeds.start_transaction_feed(
        Warehouse.temporary(spark), record_stream
    ).finish()


def stream_task_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each failed task run exactly once."""
    task_run_stream = stream_table(spark, data_dir, "task_runs")
    return feeds.start_failure_feed(
        Warehouse.temporary(spark), task_run_stream
    ).finish()


def stream_wallet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all-time wallet metrics as transactions arrive."""
    tx_stream = stream_table(spark, data_dir, "wallet_transactions")
    return totals.start_wallet_metrics(Warehouse.temporary(spark), tx_stream).finish()


def stream_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily transaction counts as transactions arrive."""
    tx_stream = stream_table(spark, data_dir, "wallet_transactions")
    return totals.start_daily_trend(Warehouse.temporary(spark), tx_stream).finish()


def stream_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one digest entry per wallet and hour as alerts arrive."""
    alert_stream = stream_table(spark, data_dir, "alert_log")
    return totals.start_alert_digest(Warehouse.temporary(spark), alert_stream).finish()


def stream_wallet_rules(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Re-evaluate the rules as transactions arrive and return the current breaches."""
    thresholds = read_table(spark, data_dir, "alert_thresholds")
    warehouse = Warehouse.temporary(spark).attach(alert_thresholds=thresholds)
    tx_stream = stream_table(spark, data_dir, "wallet_transactions")
    return rolling.start_rule_checks(warehouse, tx_stream, clock=lambda: as_of).finish()


def stream_burst_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect wallets with an activity burst, re-evaluating as transactions arrive."""
    tx_stream = stream_table(spark, data_dir, "wallet_transactions")
    return rolling.start_burst_checks(
        Warehouse.temporary(spark), tx_stream, lambda: as_of
    ).finish()


def stream_new_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track first transfers to new recipients, correcting for late-arriving data."""
    tx_stream = stream_table(spark, data_dir, "wallet_transactions")
    return findings.start_counterparty_checks(
        Warehouse.temporary(spark), tx_stream
    ).finish()


def stream_large_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Flag large transactions on arrival, using thresholds fixed a week before ``as_of``."""
    history = read_table(spark, data_dir, "wallet_transactions")
    warehouse = Warehouse.temporary(spark).attach(transactions=history)
    tx_stream = stream_table(spark, data_dir, "wallet_transactions")
    cutoff = as_of - timedelta(days=7)
    return findings.start_large_transaction_checks(
        warehouse, tx_stream, cutoff
    ).finish()
