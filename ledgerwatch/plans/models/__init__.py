"""Machine learning queries over wallets and transactions."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.times import as_utc
from ledgerwatch.models import forecast, kinds, outliers, risk, segments
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table


def wallet_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster wallets into six behavioral segments."""
    return segments.segment_wallets(read_table(spark, data_dir, "wallet_transactions"))


def wallet_kind_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each watched wallet's kind with a model trained on the other wallets' labels."""
    return kinds.classify_wallets(
        read_table(spark, data_dir, "wallet_transactions"),
        read_table(spark, data_dir, "watched_wallets"),
    )


def risky_transaction_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Score transaction risk since midnight 14 days ago with a model trained on earlier labels."""
    cutoff = datetime.combine(as_utc(as_of).date() - timedelta(days=14), time())
    return risk.score_transactions(
        read_table(spark, data_dir, "wallet_transactions"),
        read_table(spark, data_dir, "risk_labels"),
        cutoff,
    )


def wallet_activity_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return forecast and actual activity per wallet for the last 7 complete days."""
    start_date = as_utc(as_of).date() - timedelta(days=forecast.DAYS_PER_WEEK)
    return forecast.forecast_week(
        read_table(spark, data_dir, "wallet_transactions"), start_date
    )


def wallet_day_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier score per wallet and day from count, volume, timing and counterparties."""
    return outliers.score_wallet_days(
        read_table(spark, data_dir, "wallet_transactions")
    )
