"""Queries for the full dashboard and its individual panels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.jobs import monitoring
from ledgerwatch.operators import dashboard
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table
from ledgerwatch.storage.warehouse import Warehouse


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write a snapshot of all panels and return them flattened into numbered rows."""
    warehouse = Warehouse.temporary(spark).attach(
        transactions=read_table(spark, data_dir, "wallet_transactions"),
        alert_log=read_table(spark, data_dir, "alert_log"),
    )
    return dashboard.flatten_panels(monitoring.refresh_dashboard(warehouse, as_of))


def wallet_activity_7d(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return transaction count and volume per wallet for the last 7 days, most active first."""
    return dashboard.wallet_activity(
        read_table(spark, data_dir, "wallet_transactions"), as_of
    )


def top_wallets_by_volume(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the top five wallets by volume over the last 30 days."""
    return dashboard.get_top_wallets(
        read_table(spark, data_dir, "wallet_transactions"), as_of
    )


def daily_transaction_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return daily transaction counts for the last 30 days."""
    return dashboard.daily_trend(
        read_table(spark, data_dir, "wallet_transactions"), as_of
    )


def recent_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ten latest alert log rows from the last hour."""
    return dashboard.get_latest_alerts(
        read_table(spark, data_dir, "alert_log"), as_of
    ).drop("alert_id")


def dashboard_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return 7-day active wallet and transaction counts and the top five wallets' 30-day volume."""
    return dashboard.compute_summary_metrics(
        wallet_activity_7d(spark, data_dir, as_of),
        top_wallets_by_volume(spark, data_dir, as_of),
    )
