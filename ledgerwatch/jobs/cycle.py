"""One whole monitoring cycle, from landed pulls to exported alerts."""

import logging
import time
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ledgerwatch import schemas
from ledgerwatch.functions.times import format_file_timestamp
from ledgerwatch.jobs.load import load_pulls
from ledgerwatch.jobs.metrics import refresh_metrics
from ledgerwatch.jobs.monitoring import check_rules, export_alerts, report_anomalies
from ledgerwatch.operators.watchlist import watched_pulls
from ledgerwatch.scaling.actions import run_together
from ledgerwatch.storage.exports import read_export
from ledgerwatch.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class CycleResult(NamedTuple):
    """What a cycle found. A path is ``None`` if there was nothing to write."""

    new_alerts: DataFrame
    anomalies_path: str | None
    alerts_path: str | None


def run_cycle(
    warehouse: Warehouse, pulls: DataFrame, watchlist: DataFrame, as_of: datetime
) -> CycleResult:
    """Load the watched wallets' new pulls, refresh metrics, check rules, and export findings."""
    started = time.monotonic()
    load_pulls(warehouse, watched_pulls(pulls, watchlist), format_file_timestamp(as_of))
    _, result = run_together(
        warehouse.spark,
        lambda: refresh_metrics(warehouse),
        lambda: run_checks(warehouse, as_of),
    )
    logger.info("The cycle of %s took %.1f seconds", as_of, time.monotonic() - started)
    return result


def run_checks(warehouse: Warehouse, as_of: datetime) -> CycleResult:
    """Check the rules and export the alerts, and meanwhile report the anomalies.

    A step that fails doesn't hold up the others: alerts still go out if the anomaly report breaks.
    The failures are raised together at the end, and a second run for the same time completes it.
    """
    failures = []

    def attempt(step):
        try:
            return step(warehouse, as_of)
        except Exception as error:
            logger.exception("Step %s failed", step.__name__)
            failures.append(error)

    (new_alerts, alerts_path), anomalies_path = run_together(
        warehouse.spark,
        lambda: (attempt(check_rules), attempt(export_alerts)),
        lambda: attempt(report_anomalies),
    )
    if failures:
        raise ExceptionGroup(f"The cycle of {as_of} is incomplete", failures)
    return CycleResult(new_alerts, anomalies_path, alerts_path)


def summarize_cycle(warehouse: Warehouse, result: CycleResult) -> DataFrame:
    """Each wallet's stored metrics, with how many rows of each kind the cycle produced for it."""
    outputs = {
        "new_alerts": result.new_alerts,
        "anomalies": read_export(
            warehouse.spark, result.anomalies_path, schemas.ANOMALIES
        ),
        "exported_alerts": read_export(
            warehouse.spark, result.alerts_path, schemas.ALERT_EXPORT
        ),
    }
    summary = warehouse.wallet_metrics.read()
    for name, rows in outputs.items():
        by_wallet = rows.groupBy(col("wallet").alias("observed_wallet"))
        summary = summary.join(
            by_wallet.agg(count("*").alias(name)), "observed_wallet", "left"
        )
    return summary.fillna(0, list(outputs))
