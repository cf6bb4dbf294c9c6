"""Queries for listing, exporting and auditing logged alerts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.jobs import monitoring
from ledgerwatch.operators import alerts
from ledgerwatch.operators.rules import load_rules
from ledgerwatch.plans import DEFAULT_AS_OF
from ledgerwatch.sources.dataset import read_table
from ledgerwatch.storage.warehouse import Warehouse


def active_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all alerts logged in the last hour, newest first."""
    return alerts.get_active_alerts(read_table(spark, data_dir, "alert_log"), as_of)


def export_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Export the last hour's alerts as JSON and return the exported rows."""
    alert_log = read_table(spark, data_dir, "alert_log")
    path = monitoring.export_alerts(
        Warehouse.temporary(spark).attach(alert_log=alert_log), as_of
    )
    return monitoring.read_alert_export(spark, path)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize alerts into one row per continuous breach instead of one per rule run."""
    return alerts.sessionize_alerts(read_table(spark, data_dir, "alert_log"))


def alert_evidence(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the three largest transactions contributing to each active alert."""
    return alerts.get_alert_evidence(
        read_table(spark, data_dir, "alert_log"),
        read_table(spark, data_dir, "alert_thresholds"),
        read_table(spark, data_dir, "wallet_transactions"),
        as_of,
    )


def alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which logged alerts are still valid after late-arriving and corrected records."""
    return alerts.audit_alerts(
        read_table(spark, data_dir, "alert_log"),
        load_rules(read_table(spark, data_dir, "alert_thresholds")),
        read_table(spark, data_dir, "wallet_transactions"),
    )
