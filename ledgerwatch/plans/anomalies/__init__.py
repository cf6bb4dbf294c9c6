"""Anomaly detection queries: large transactions, activity bursts and new counterparties."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch import schemas
from ledgerwatch.jobs import monitoring
from ledgerwatch.operators import (
    anomalies,
    bursts,
    counterparties,
    large_amounts,
    rules,
)
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table
from ledgerwatch.storage.exports import read_export
from ledgerwatch.storage.warehouse import Warehouse


def detect_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Export all anomalies from the last 30 days as JSON and return the exported rows."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    warehouse = Warehouse.temporary(spark).attach(transactions=transactions)
    return read_export(
        spark, monitoring.report_anomalies(warehouse, as_of), schemas.ANOMALIES
    )


def large_transactions(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return transactions from the last 30 days that are unusually large for their wallet."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return large_amounts.large_transactions(transactions, as_of)


def large_transactions_unmasked(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return large transactions, including those masked by a larger outlier."""
    return large_amounts.detect_outliers_iteratively(
        read_table(spark, data_dir, "wallet_transactions"), as_of
    )


def large_transactions_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the last week's large transactions, using the month before each day as a baseline."""
    return large_amounts.backtest(
        read_table(spark, data_dir, "wallet_transactions"), as_of
    )


def burst_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return wallets whose latest active day has over twice the activity of recent active days."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return bursts.current_bursts(rules.to_activity(transactions), as_of)


def burst_activity_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return wallets whose activity in the last 24 hours exceeds twice their 7-day daily mean."""
    return bursts.detect_bursts_last_24h(
        read_table(spark, data_dir, "wallet_transactions"), as_of
    )


def burst_days_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical day on which a wallet had an activity burst."""
    return bursts.detect_historical_bursts(
        read_table(spark, data_dir, "wallet_transactions")
    )


def new_counterparties(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each wallet's first transfer to each additional recipient within the last 30 days."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return counterparties.new_counterparties(transactions, as_of)


def new_counterparties_all_history(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return transfers from the last 30 days to recipients the wallet had never sent to before."""
    transactions = read_table(spark, data_dir, "wallet_transactions")
    return counterparties.new_counterparties(transactions, as_of, all_history=True)


def wallet_triage(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank watched wallets for review by their rule breaches and anomalies."""
    return anomalies.triage_wallets(
        read_table(spark, data_dir, "wallet_transactions"),
        rules.load_rules(read_table(spark, data_dir, "alert_thresholds")),
        read_table(spark, data_dir, "watched_wallets"),
        as_of,
    )
