"""Transformations on the alert log, to which every rule run appends all current breaches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from ledgerwatch.functions import times
from ledgerwatch.functions.amounts import negate_exact, zero_if_null
from ledgerwatch.operators.rules import (
    MAX_PERIOD_DAYS,
    VOLUME_RULE,
    Rules,
    to_activity,
    is_breach,
    select_rule_metric,
)
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.ranks import with_global_row_number
from ledgerwatch.scaling.skew import KeySkew, join_lookup
from ledgerwatch.storage.scratch import materialize_with_count

ALERT = "ALERT"

# How long a logged alert counts as active.
ACTIVE_HOURS = 1


def filter_breaches(alert_log: DataFrame) -> DataFrame:
    """Return the log rows that report a breach."""
    return alert_log.filter(col("status") == ALERT)


def _filter_active(alert_log: DataFrame, as_of: datetime | Column) -> DataFrame:
    return alert_log.filter(
        times.in_lookback_window("alert_time", as_of, hours=ACTIVE_HOURS)
    )


def build_log_rows(breaches: DataFrame, first_id: int, as_of: datetime) -> DataFrame:
    """Convert breaches to log rows, with sequential ids starting at ``first_id``."""
    numbered = with_global_row_number(
        breaches, ["rule_name", "wallet"], "alert_id", first_id
    )
    return numbered.withColumns({"status": lit(ALERT), "alert_time": times.at(as_of)})


def highest_id(alert_log: DataFrame, default: int = 0) -> int:
    (max_id,) = alert_log.agg(F.max("alert_id")).first()
    return default if max_id is None else max_id


def get_active_alerts(alert_log: DataFrame, as_of: datetime | Column) -> DataFrame:
    """Return the last hour's log rows, regardless of status, newest first."""
    return _filter_active(alert_log, as_of).orderBy(
        desc("alert_time"), desc("alert_id")
    )


def format_for_export(alert_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last hour's breaches in the schema that downstream systems expect, newest first."""
    return get_active_alerts(filter_breaches(alert_log), as_of).select(
        col("wallet").alias("WALLET"),
        col("rule_name").alias("RULE"),
        col("metric_value").alias("VALUE"),
        col("threshold").alias("THRESHOLD"),
        col("alert_time").alias("TIMESTAMP"),
    )


def get_wallets_with_volume_alert(alert_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the wallets that have an active alert from a volume rule."""
    alerts = filter_breaches(_filter_active(alert_log, as_of)).filter(
        col("rule_name").startswith(VOLUME_RULE)
    )
    return alerts.select("wallet").distinct()


def build_hourly_digest(alert_log: DataFrame) -> DataFrame:
    """Aggregate alerts into one row per wallet and clock hour. Also supports streaming input."""
    hourly_groups = filter_breaches(alert_log).groupBy(
        "wallet", times.floor_time("alert_time", 3600).alias("hour_start")
    )
    return hourly_groups.agg(
        count("*").alias("alert_count"),
        array_join(sort_array(collect_set("rule_name")), "|").alias("rule_names"),
        F.min("alert_time").alias("first_alert"),
        F.max("alert_time").alias("last_alert"),
    )


def sessionize_alerts(alert_log: DataFrame) -> DataFrame:
    """Return one row per session: a run of alerts for a wallet and rule at most an hour apart.

    Alerts in the same clock hour always share a session, so they are pre-aggregated. The window
    then processes one row per hour, regardless of how often the rule ran.
    """
    hourly_alerts = (
        filter_breaches(alert_log)
        .groupBy(
            "wallet", "rule_name", times.floor_time("alert_time", 3600).alias("hour")
        )
        .agg(
            F.min("alert_time").alias("first_alert"),
            F.max("alert_time").alias("last_alert"),
            count("*").alias("alert_count"),
            F.max("metric_value").alias("peak_value"),
        )
    )
    wallet_rule_window = Window.partitionBy("wallet", "rule_name").orderBy("hour")
    active_until = lag("last_alert").over(wallet_rule_window) + times.interval(
        hours=ACTIVE_HOURS
    )
    return (
        hourly_alerts.withColumn("starts_anew", col("first_alert") > active_until)
        .withColumn("episode", count_if("starts_anew").over(wallet_rule_window))
        .groupBy("wallet", "rule_name", "episode")
        .agg(
            F.min("first_alert").alias("first_alert"),
            F.max("last_alert").alias("last_alert"),
            F.sum("alert_count").alias("alert_count"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("episode")
    )


def get_alert_evidence(
    alert_log: DataFrame,
    thresholds: DataFrame,
    transactions: DataFrame,
    as_of: datetime,
    top_n: int = 3,
) -> DataFrame:
    """Return the largest transactions in the period of each wallet's latest active alert per rule."""
    periods = thresholds.filter(col("period_days") >= 0).select(
        "rule_name", least("period_days", lit(MAX_PERIOD_DAYS)).alias("days")
    )
    max_days, rule_count = periods.agg(F.max("days"), count("*")).first()
    latest_alerts = (
        filter_breaches(_filter_active(alert_log, as_of))
        .groupBy("wallet", "rule_name")
        .agg(F.max(struct("alert_time", "alert_id")).alias("latest"))
        .select("wallet", "rule_name", "latest.*")
    )
    alerts, alert_count = materialize_with_count(
        join_lookup(
            latest_alerts, periods, "rule_name", ["wallet"], side_rows=rule_count
        )
    )
    recent_transactions = transactions.withColumnRenamed(
        "observed_wallet", "wallet"
    ).filter(
        col("amount").isNotNull()
        & times.in_lookback_window(
            "timestamp_utc", as_of, max_days or 0, hours=ACTIVE_HOURS
        )
    )
    # Spark pushes the rank limit down to each task before shuffling by alert.
    rank_window = Window.partitionBy("alert_id").orderBy(desc("amount"), "tx_id")
    return (
        join_lookup(
            recent_transactions, alerts, "wallet", ["tx_id"], side_rows=alert_count
        )
        .filter(times.in_lookback_window("timestamp_utc", "alert_time", col("days")))
        .select(
            "alert_id",
            "wallet",
            "rule_name",
            row_number().over(rank_window).alias("amount_rank"),
            "tx_id",
            "timestamp_utc",
            "token",
            "amount",
        )
        .filter(col("amount_rank") <= top_n)
    )


def audit_alerts(
    alert_log: DataFrame, rules: Rules, transactions: DataFrame
) -> DataFrame:
    """Recompute every logged breach from the current transactions table.

    A range join of alerts to the transactions in their periods would explode the row count. Instead,
    each metric is the difference between the wallet's running totals at the period's end and start.
    """

    def with_running_totals(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.running(
            df,
            ["timestamp_utc", "side", "alert_id"],
            tx_count=RunningAggregate(F.sum, col("tx_count")),
            amount=RunningAggregate(F.sum, col("amount")),
        )

    alerts = (
        filter_breaches(alert_log)
        .select("alert_id", "wallet", "rule_name", "alert_time", "metric_value")
        .join(rules.settings, "rule_name", "left")
    )
    # On equal timestamps, the period start sorts before transactions (side 0) and the end after them.
    is_start = col("side") < 0
    boundary_time = col("alert_time") - times.interval(
        when(is_start, col("days")).otherwise(0)
    )
    boundaries = alerts.withColumn("side", explode(lit([-1, 1]))).select(
        "wallet",
        boundary_time.alias("timestamp_utc"),
        "side",
        "alert_id",
        col("metric_value").alias("logged_value"),
        "counts_rows",
        "days",
        "threshold",
    )
    alerted_wallets, wallet_count = materialize_with_count(
        filter_breaches(alert_log).select("wallet").distinct()
    )
    activity = to_activity(transactions)
    activity = join_lookup(
        activity, alerted_wallets, "wallet", ["tx_id"], "left_semi", wallet_count
    )
    timestamp_totals = activity.groupBy(
        "wallet", "timestamp_utc", lit(0).alias("side")
    ).agg(F.sum("tx_count").alias("tx_count"), F.sum("amount").alias("amount"))
    skew = KeySkew.measure(
        activity.select("wallet").union(boundaries.select("wallet")), "wallet"
    )
    timeline = timestamp_totals.unionByName(boundaries, allowMissingColumns=True)
    signed_metric = when(is_start, negate_exact(select_rule_metric())).otherwise(
        select_rule_metric()
    )
    is_known_rule = col("threshold").isNotNull()
    outcome = (
        when(~is_known_rule, "unknown_rule")
        .when(is_breach(), "confirmed")
        .otherwise("withdrawn")
    )
    return (
        skew.per_group(timeline, with_running_totals)
        .filter(col("side") != 0)
        .groupBy("alert_id", "logged_value", "threshold")
        .agg(
            zero_if_null(F.sum(when(col("days") >= 0, signed_metric))).alias(
                "metric_value"
            )
        )
        .select(
            "alert_id",
            "logged_value",
            when(is_known_rule, col("metric_value").cast("double")).alias(
                "current_value"
            ),
            outcome.alias("outcome"),
        )
    )
