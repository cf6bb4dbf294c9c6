"""Scheduled jobs for rule checks, anomaly reports, alert exports, failure logs and dashboards."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from ledgerwatch import schemas
from ledgerwatch.functions.times import at, format_file_timestamp
from ledgerwatch.operators import alerts, anomalies, dashboard, rules, task_history
from ledgerwatch.scaling.actions import run_together
from ledgerwatch.storage.exports import export_json, read_export
from ledgerwatch.storage.scratch import cached, scratch_scope
from ledgerwatch.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@scratch_scope()
def check_rules(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Append the rule breaches at ``as_of`` to the alert log and return the logged rows.

    Intended to run every 15 minutes. An ongoing breach is logged by every run, but reruns with
    the same ``as_of`` are idempotent.
    """
    alert_log = warehouse.alert_log
    run_id = format_file_timestamp(as_of)
    version = alert_log.version()
    if not alert_log.has_run(run_id):
        active_rules = rules.load_rules(warehouse.alert_thresholds.read())
        if not active_rules.size:
            logger.warning("No rules are in force; has the warehouse been set up?")
        recent_df = warehouse.transactions.read_recent(
            as_of, active_rules.longest_period
        )
        breaches = rules.find_breaches(
            rules.to_activity(recent_df), active_rules, as_of
        )
        # Runs store their max id in commit metadata, so only another job's write forces a log scan.
        metadata = alert_log.notes()
        max_id = (
            metadata["highest_id"] if metadata else alerts.highest_id(alert_log.read())
        )
        alerts_df = alerts.build_log_rows(breaches, max_id + 1, as_of)
        staged_change, max_id = run_together(
            warehouse.spark,
            lambda: alert_log.stage(alerts_df),
            lambda: alerts.highest_id(alerts_df, max_id),
        )
        alert_log.commit(staged_change, based_on=version, run=run_id, highest_id=max_id)
    return alert_log.read_run(run_id)


def export_alerts(warehouse: Warehouse, as_of: datetime) -> str | None:
    """Write the last hour's alerts as JSON and return the path, or ``None`` if there are none."""
    alerts_df = alerts.format_for_export(
        warehouse.alert_log.read_recent(as_of, 1), as_of
    )
    return export_json(
        alerts_df,
        warehouse.output_folder("alerts"),
        f"alerts_{format_file_timestamp(as_of)}",
    )


def read_alert_export(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the output of ``export_alerts``, newest first, with lowercase column names."""
    df = read_export(spark, path, schemas.ALERT_EXPORT)
    return df.toDF(*map(str.lower, df.columns)).orderBy(desc("timestamp"))


@scratch_scope()
def report_anomalies(warehouse: Warehouse, as_of: datetime) -> str | None:
    """Write the last month's anomalies as JSON. Return the path, or ``None`` if there are none."""
    recent_df = warehouse.transactions.read_recent(as_of, anomalies.LOOKBACK_DAYS)
    with cached(anomalies.select_check_inputs(recent_df, as_of)) as input_df:
        folder = warehouse.output_folder("anomalies")
        row_count = input_df.count()
        with anomalies.anomalies_from_one_shuffle(
            input_df, row_count, as_of
        ) as anomalies_df:
            return export_json(
                anomalies_df,
                folder,
                f"anomalies_{format_file_timestamp(as_of)}",
                row_count,
            )


def log_failures(warehouse: Warehouse, task_runs: DataFrame, as_of: datetime) -> None:
    """Append task failures from the last two hours to the failure log. Intended to run hourly."""
    warehouse.failure_log.append(
        task_history.get_recent_failures(task_runs, as_of), format_file_timestamp(as_of)
    )


def refresh_dashboard(warehouse: Warehouse, as_of: datetime) -> dict[str, DataFrame]:
    """Overwrite the ``dashboard_<panel>`` tables and return them keyed by panel name.

    Each row includes ``as_of`` so readers can verify that all panels reflect the same time.
    """
    panels = dashboard.build_panels(
        warehouse.transactions.read_recent(as_of, dashboard.VOLUME_DAYS),
        warehouse.alert_log.read_recent(as_of, 1),
        as_of,
    )

    def write_panel(name: str, panel: DataFrame) -> DataFrame:
        df = panel.withColumn("as_of", at(as_of))
        table = warehouse.table(f"dashboard_{name}", df.schema)
        table.replace(df)
        return table.read()

    writes = (partial(write_panel, name, panel) for name, panel in panels.items())
    saved_panels = dict(zip(panels, run_together(warehouse.spark, *writes)))
    kpi_df = dashboard.compute_summary_metrics(
        saved_panels["activity"], saved_panels["top_volume"]
    )
    return saved_panels | {"kpi": write_panel("kpi", kpi_df)}
