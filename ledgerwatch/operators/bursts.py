"""Detect spikes in transaction frequency. Window functions run on one row per wallet and day."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, row_number

from ledgerwatch.functions.times import to_utc_date, in_lookback_window
from ledgerwatch.operators.rules import to_activity

LOOKBACK_DAYS = 30

# A burst is a daily count above twice the seven-day rolling mean, which includes that day.
BASELINE_DAYS = 7
BURST_FACTOR = 2


def _find_burst_days(activity: DataFrame) -> DataFrame:
    """Return each wallet's burst days. Inactive days are skipped rather than counted as zero."""
    wallet_window = Window.partitionBy("wallet").orderBy("burst_date")
    rolling_tx_count = F.sum("tx_count").over(
        wallet_window.rowsBetween(1 - BASELINE_DAYS, 0)
    )
    has_full_baseline = row_number().over(wallet_window) >= BASELINE_DAYS
    exceeds_threshold = (
        col("tx_count") * BASELINE_DAYS > rolling_tx_count * BURST_FACTOR
    )
    return (
        activity.groupBy("wallet", to_utc_date("timestamp_utc").alias("burst_date"))
        .agg(F.sum("tx_count").alias("tx_count"))
        .withColumns(
            {
                "mean_count": rolling_tx_count / BASELINE_DAYS,
                "is_latest": lead("burst_date").over(wallet_window).isNull(),
                "bursts": has_full_baseline & exceeds_threshold,
            }
        )
        .filter("bursts")
        .drop("bursts")
    )


def current_bursts(
    activity: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return wallets with a burst on their latest active day in the lookback window."""
    recent = activity.filter(in_lookback_window("timestamp_utc", as_of, days))
    return _find_burst_days(recent).filter("is_latest").drop("is_latest")


def detect_historical_bursts(transactions: DataFrame) -> DataFrame:
    """Return each wallet's burst days across the full transaction history."""
    return _find_burst_days(to_activity(transactions)).drop("is_latest")


def detect_bursts_last_24h(transactions: DataFrame, as_of: datetime) -> DataFrame:
    """Detect bursts in the last 24 hours against a seven-day mean that includes inactive days."""
    return (
        transactions.filter(in_lookback_window("timestamp_utc", as_of, BASELINE_DAYS))
        .groupBy(col("observed_wallet").alias("wallet"))
        .agg(
            count_if(in_lookback_window("timestamp_utc", as_of, hours=24)).alias(
                "count_24h"
            ),
            count("*").alias("count_7d"),
        )
        .filter(col("count_24h") * BASELINE_DAYS > col("count_7d") * BURST_FACTOR)
        .withColumn("daily_mean_7d", col("count_7d") / BASELINE_DAYS)
    )
