"""Threshold rules on a wallet's transaction count and volume within a lookback period.

Rules are kept in a DataFrame. Activity is aggregated per wallet and day, rolled up to the distinct
periods, and only then joined to the rules, so the query plan does not grow with the rule count.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, least, lit, when

from ledgerwatch.functions.amounts import is_above, zero_if_null
from ledgerwatch.functions.times import min_lookback_days, in_lookback_window
from ledgerwatch.operators.watchlist import distinct_wallets
from ledgerwatch.scaling.joins import broadcast_if_small
from ledgerwatch.scaling.ranks import compute_distribution, percentile
from ledgerwatch.schemas import AMOUNT_TYPE

# A rule's name prefix determines its metric.
COUNT_RULE = "Transaction Count Rule"
VOLUME_RULE = "Transaction Volume Rule"

# Longer than the span between any two timestamps, but small enough to avoid overflow.
MAX_PERIOD_DAYS = 4_000_000

# Default rules for a new warehouse: (name, period in days, threshold).
STANDARD_RULES = (
    (f"{COUNT_RULE} - 7d", 7, 100.0),
    (f"{COUNT_RULE} - 30d", 30, 300.0),
    (f"{VOLUME_RULE} - 7d", 7, 500_000.0),
    (f"{VOLUME_RULE} - 30d", 30, 2_000_000.0),
)


class Rules(NamedTuple):
    """A set of rules, each breached when a wallet's period count or volume exceeds its threshold.

    ``rows`` has columns ``rule_name``, ``counts_rows``, ``days``, ``rule_period`` and
    ``threshold``. A ``days`` value of -1 represents any negative (empty) period.
    """

    rows: DataFrame
    size: int
    longest_period: int

    @property
    def settings(self) -> DataFrame:
        """The rules, with a broadcast hint if they are small enough."""
        return broadcast_if_small(self.rows, self.size)

    @property
    def periods(self) -> DataFrame:
        """The minimum count and volume thresholds per ``days`` value, broadcast if small enough."""
        is_count_rule = col("counts_rows")
        threshold = col("threshold")
        min_thresholds = self.rows.groupBy("days").agg(
            F.min(when(is_count_rule, threshold)).alias("lowest_count"),
            F.min(when(~is_count_rule, threshold)).alias("lowest_volume"),
        )
        return broadcast_if_small(min_thresholds, self.size)


def load_rules(thresholds: DataFrame, with_drafts: bool = False) -> Rules:
    """Load count and volume rules with a period and, unless ``with_drafts`` is set, a threshold."""
    name = col("rule_name")
    period = col("period_days")
    valid_rules = (
        thresholds.filter(name.startswith(COUNT_RULE) | name.startswith(VOLUME_RULE))
        .dropna(subset=["period_days"] if with_drafts else ["period_days", "threshold"])
        .select(
            name,
            name.startswith(COUNT_RULE).alias("counts_rows"),
            greatest(least(period, lit(MAX_PERIOD_DAYS)), lit(-1)).alias("days"),
            concat(period.cast("string"), lit(" days")).alias("rule_period"),
            "threshold",
        )
    )
    rule_count, longest_period = valid_rules.agg(F.count("*"), F.max("days")).first()
    return Rules(valid_rules, rule_count, longest_period or 0)


def to_activity(transactions: DataFrame) -> DataFrame:
    """Project transactions to the activity schema, which also supports pre-aggregated rows."""
    return transactions.select(
        col("observed_wallet").alias("wallet"),
        "tx_id",
        "timestamp_utc",
        lit(1).cast("bigint").alias("tx_count"),
        "amount",
    )


def activity_aggregates() -> list[Column]:
    """Return the aggregate expressions for total transaction count and amount."""
    return [F.sum("tx_count").alias("tx_count"), F.sum("amount").alias("amount")]


def select_rule_metric(
    count: Column | str = "tx_count", amount: Column | str = "amount"
) -> Column:
    """Return ``count`` for count rules and ``amount`` for volume rules."""
    count, amount = (
        col(value) if isinstance(value, str) else value for value in (count, amount)
    )
    return when(col("counts_rows"), count.cast(AMOUNT_TYPE)).otherwise(amount)


def compute_rule_metrics(
    activity: DataFrame, rules: Rules, as_of: datetime, wallets: DataFrame | None = None
) -> DataFrame:
    """Compute the exact ``metric_value`` for each rule and each wallet active in its period.

    If ``wallets`` is given, report those wallets under every rule instead. The metric is null
    where there are no values to aggregate.
    """
    daily_totals = (
        activity.filter(
            in_lookback_window("timestamp_utc", as_of, rules.longest_period)
        )
        .groupBy("wallet", min_lookback_days("timestamp_utc", as_of).alias("age"))
        .agg(*activity_aggregates())
    )
    if wallets is not None:
        # A placeholder row that matches every period keeps inactive wallets in the result.
        placeholders = wallets.withColumn("age", lit(-1))
        daily_totals = daily_totals.join(wallets, "wallet", "left_semi").unionByName(
            placeholders, True
        )
    return (
        daily_totals.join(rules.periods, col("age") <= col("days"))
        .groupBy("wallet", "days")
        .agg(*activity_aggregates())
        .join(rules.settings, "days")
        .withColumn("metric_value", select_rule_metric())
    )


def is_breach(metric: str = "metric_value") -> Column:
    """Return whether an exact metric exceeds the row's ``threshold``."""
    return is_above(col(metric), col("threshold"))


def find_breaches(activity: DataFrame, rules: Rules, as_of: datetime) -> DataFrame:
    """Return one row per rule and wallet in breach at ``as_of``, with the exact metric."""
    breaches = compute_rule_metrics(activity, rules, as_of).filter(is_breach())
    return breaches.select(
        "rule_name", "wallet", "rule_period", "metric_value", "threshold"
    )


def compute_rule_status(
    transactions: DataFrame, rules: Rules, watchlist: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each watched wallet's status per rule, including inactive and passing wallets."""
    metrics = compute_rule_metrics(
        to_activity(transactions), rules, as_of, distinct_wallets(watchlist)
    )
    return metrics.withColumn("metric_value", zero_if_null("metric_value")).select(
        "rule_name",
        "wallet",
        col("metric_value").cast("double"),
        "threshold",
        when(is_breach(), "ALERT").otherwise("OK").alias("status"),
    )


def compute_calibration_percentiles(
    transactions: DataFrame, rules: Rules, as_of: datetime
) -> DataFrame:
    """Compute exact percentiles of each rule's metric across wallets, for threshold tuning."""
    metrics = compute_rule_metrics(to_activity(transactions), rules, as_of)
    rule_stats = (
        compute_distribution(metrics, ["rule_name", "threshold"], col("metric_value"))
        .groupBy("rule_name")
        .agg(
            F.sum("rows").alias("wallets"),
            F.sum(when(is_breach("value"), col("rows"))).alias("breaching"),
            *(
                percentile(percent).cast("double").alias(f"p{percent}")
                for percent in (50, 90, 99)
            ),
            F.max("value").cast("double").alias("max_value"),
        )
    )
    return (
        rules.rows.select("rule_name", "threshold")
        .join(rule_stats, "rule_name", "left")
        .fillna({"wallets": 0, "breaching": 0})
    )
