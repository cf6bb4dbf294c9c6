"""Build the monitoring dashboard panels."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    col,
    count,
    desc,
    desc_nulls_first,
    lit,
    row_number,
    zeroifnull,
)

from ledgerwatch.functions.amounts import zero_if_null
from ledgerwatch.functions.times import to_utc_date, in_lookback_window
from ledgerwatch.operators.alerts import get_active_alerts
from ledgerwatch.scaling.ranks import with_global_row_number

ACTIVITY_DAYS = 7
VOLUME_DAYS = 30
TOP_WALLETS = 5
MAX_DISPLAY_ALERTS = 10


def _order_by_tx_count_desc() -> list[Column]:
    return [desc("total_tx"), asc("wallet")]


def _order_by_volume_desc() -> list[Column]:
    return [desc_nulls_first("volume"), asc("observed_wallet")]


def wallet_activity(
    transactions: DataFrame, as_of: datetime, days: int = ACTIVITY_DAYS
) -> DataFrame:
    """Return transaction count and volume per wallet, sorted by count descending."""
    return (
        transactions.filter(in_lookback_window("timestamp_utc", as_of, days))
        .groupBy(col("observed_wallet").alias("wallet"))
        .agg(count("*").alias("total_tx"), F.sum("amount").alias("total_amount"))
        .orderBy(_order_by_tx_count_desc())
    )


def get_top_wallets(
    transactions: DataFrame,
    as_of: datetime,
    days: int = VOLUME_DAYS,
    top_n: int = TOP_WALLETS,
) -> DataFrame:
    """Return the wallets with the highest volume. Null volumes sort first."""
    return (
        transactions.filter(in_lookback_window("timestamp_utc", as_of, days))
        .groupBy("observed_wallet")
        .agg(F.sum("amount").alias("volume"))
        .orderBy(_order_by_volume_desc())
        .limit(top_n)
    )


def count_daily_transactions(transactions: DataFrame) -> DataFrame:
    """Count transactions per UTC date. Also supports streaming DataFrames."""
    by_date = transactions.groupBy(to_utc_date("timestamp_utc").alias("tx_date"))
    return by_date.agg(count("*").alias("tx_count"))


def daily_trend(
    transactions: DataFrame, as_of: datetime, days: int = VOLUME_DAYS
) -> DataFrame:
    """Return daily transaction counts in the lookback window, oldest first."""
    return count_daily_transactions(
        transactions.filter(in_lookback_window("timestamp_utc", as_of, days))
    ).orderBy("tx_date")


def get_latest_alerts(
    alert_log: DataFrame, as_of: datetime, top_n: int = MAX_DISPLAY_ALERTS
) -> DataFrame:
    """Return the most recent active alerts."""
    return get_active_alerts(alert_log, as_of).limit(top_n).drop("rule_period")


def compute_summary_metrics(activity: DataFrame, top_volume: DataFrame) -> DataFrame:
    """Aggregate the activity and top-volume panels into a single row of KPIs."""
    combined = activity.select("total_tx").unionByName(
        top_volume.select("volume"), allowMissingColumns=True
    )
    return combined.agg(
        count("total_tx").alias("active_wallets_7d"),
        zeroifnull(F.sum("total_tx")).alias("transactions_7d"),
        zero_if_null(F.sum("volume")).alias("volume_top5_30d"),
    )


def build_panels(
    transactions: DataFrame, alert_log: DataFrame, as_of: datetime
) -> dict[str, DataFrame]:
    """Build the panels for ``as_of``, keyed by name. KPIs are derived from them separately."""
    return {
        "activity": wallet_activity(transactions, as_of),
        "top_volume": get_top_wallets(transactions, as_of),
        "trend": daily_trend(transactions, as_of),
        "alerts": get_latest_alerts(alert_log, as_of),
    }


def flatten_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union the stored panels into numbered rows with a common schema for uniform rendering."""

    def number_small_panel(panel: str, *order_by: Column | str) -> DataFrame:
        """Number rows in one partition. Safe for all panels but activity, which is unbounded."""
        snapshot_window = Window.partitionBy("as_of").orderBy(*order_by)
        return panels[panel].withColumn("line_no", row_number().over(snapshot_window))

    def to_common_schema(
        panel: str,
        df: DataFrame,
        caption_col: str,
        count_col: str | None,
        metric_col: str | None,
    ):
        return df.select(
            lit(panel).alias("panel"),
            col("line_no").cast("bigint"),
            col(caption_col).cast("string").alias("caption"),
            (col(count_col) if count_col else lit(None))
            .cast("bigint")
            .alias("tx_count"),
            (col(metric_col) if metric_col else lit(None))
            .cast("double")
            .alias("figure"),
        )

    kpi_names = ["active_wallets_7d", "transactions_7d", "volume_top5_30d"]
    kpis = (
        panels["kpi"]
        .unpivot([], kpi_names, "name", "value")
        .withColumn("line_no", array_position(lit(kpi_names), col("name")))
    )
    activity = with_global_row_number(
        panels["activity"], _order_by_tx_count_desc(), "line_no"
    )
    top_volume = number_small_panel("top_volume", *_order_by_volume_desc())
    alerts = number_small_panel("alerts", desc("alert_time"), desc("alert_id"))
    return reduce(
        DataFrame.unionByName,
        [
            to_common_schema(
                "activity", activity, "wallet", "total_tx", "total_amount"
            ),
            to_common_schema(
                "top_volume", top_volume, "observed_wallet", None, "volume"
            ),
            to_common_schema(
                "trend",
                number_small_panel("trend", "tx_date"),
                "tx_date",
                "tx_count",
                None,
            ),
            to_common_schema("alerts", alerts, "wallet", None, "metric_value"),
            to_common_schema("kpi", kpis, "name", None, "value"),
        ],
    )
