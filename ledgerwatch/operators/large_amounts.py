"""Detect outlier amounts that exceed the wallet's median plus three standard deviations.

Spark's built-in exact median buffers a group's values in memory. This module instead ranks the
amounts and selects the middle ranks, which takes one shuffle for non-skewed wallets and is
distributed across the cluster for skewed ones.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    datediff,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    stddev_samp,
    when,
)

from ledgerwatch.functions import times
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.ranks import compute_distribution, median
from ledgerwatch.scaling.skew import KeySkew, join_lookup
from ledgerwatch.storage.scratch import materialize_with_count

BASELINE_DAYS = 30
STDDEV_MULTIPLIER = 3

# Floating-point sums are order-dependent, so an amount this close to its limit counts as a tie.
TIE_TOLERANCE = 1e-9

# The approximate median has a relative rank error of at most 1/500.
MEDIAN_ACCURACY = 500


def exceeds_limit() -> Column:
    """Check whether ``amount`` exceeds ``amount_limit`` by more than the relative tolerance."""
    limit = col("amount_limit")
    return col("amount").cast("double") - limit > F.abs(limit) * TIE_TOLERANCE


def _select_amounts(transactions: DataFrame, in_period: Column) -> DataFrame:
    return transactions.filter(in_period & col("amount").isNotNull()).select(
        col("observed_wallet").alias("wallet"),
        col("tx_id").alias("transaction_id"),
        "amount",
        col("amount").cast("double").alias("value"),
        times.to_utc_date("timestamp_utc").alias("day"),
    )


def _with_amount_ranks(
    rows: DataFrame, groups: Groups, **baselines: Column
) -> DataFrame:
    """Add a rank by amount for each named baseline. Rows outside a baseline get a null rank."""
    running_counts = {
        name: RunningAggregate(F.sum, in_baseline.cast("bigint"))
        for name, in_baseline in baselines.items()
    }
    ranks = {
        name: when(in_baseline, col(name)) for name, in_baseline in baselines.items()
    }
    ranked = groups.running(rows, ["value", "transaction_id"], **running_counts)
    return groups.reusable(ranked.withColumns(ranks))


def _with_statistics(rows: DataFrame, groups: Groups, *rank_cols: str) -> DataFrame:
    """Add ``<rank>_count``, ``<rank>_stddev`` and ``<rank>_median``, ignoring null-ranked rows."""
    moments, medians = {}, {}
    for rank_col in rank_cols:
        count = col(f"{rank_col}_count")
        is_median_rank = (col(rank_col) * 2).between(count, count + 2)
        moments[f"{rank_col}_count"] = F.count(rank_col)
        moments[f"{rank_col}_stddev"] = stddev_samp(
            when(col(rank_col).isNotNull(), col("value"))
        )
        medians[f"{rank_col}_median"] = avg(when(is_median_rank, col("value")))
    return groups.totals(groups.totals(rows, **moments), **medians)


def _upper_limit(median_col: str, stddev_col: str) -> Column:
    """Return the outlier limit, or null for fewer than two amounts (no standard deviation)."""
    return col(median_col) + col(stddev_col) * STDDEV_MULTIPLIER


def _with_limits(transactions: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Add the wallet's median, standard deviation and limit to each amount in the window."""
    output_cols = ["wallet", "transaction_id", "amount"]

    def compute_stats_by_ranking(rows: DataFrame, groups: Groups) -> DataFrame:
        return _with_statistics(
            _with_amount_ranks(rows, groups, rank=lit(True)), groups, "rank"
        ).select(
            *output_cols,
            col("rank_median").alias("median_amount"),
            col("rank_stddev").alias("stddev_amount"),
        )

    def compute_stats_by_clamping(rows: DataFrame, groups: Groups) -> DataFrame:
        """Clamp amounts to a narrow percentile range around the median before ranking them.

        The sketch error is far smaller than the range, so the median stays exact. Each task
        pre-aggregates the clamped values into two rows, so skewed transactions aren't shuffled.
        """
        bounds = percentile_approx("value", [0.499, 0.501], accuracy=10_000)
        rows = groups.totals(rows, band=bounds, stddev_amount=stddev_samp("value"))
        clamped_value = greatest(least("value", array_max("band")), array_min("band"))
        distribution_by_wallet = compute_distribution(
            rows, ["wallet"], clamped_value
        ).groupBy("wallet")
        medians, wallet_count = materialize_with_count(
            distribution_by_wallet.agg(median().alias("median_amount"))
        )
        with_stats = join_lookup(
            rows, medians, "wallet", ["transaction_id"], side_rows=wallet_count
        )
        return with_stats.select(*output_cols, "median_amount", "stddev_amount")

    rows = _select_amounts(
        transactions, times.in_lookback_window("timestamp_utc", as_of, days)
    )
    with_stats = KeySkew.measure(rows, "wallet").per_group(
        rows, compute_stats_by_ranking, compute_busy=compute_stats_by_clamping
    )
    return with_stats.withColumn(
        "amount_limit", _upper_limit("median_amount", "stddev_amount")
    )


def amount_limits(
    transactions: DataFrame, as_of: datetime, days: int = BASELINE_DAYS
) -> DataFrame:
    """Return the limit for each wallet with at least two amounts in the lookback window."""
    limits = _with_limits(transactions, as_of, days).select("wallet", "amount_limit")
    return limits.dropna().distinct()


def large_transactions(
    transactions: DataFrame, as_of: datetime, days: int = BASELINE_DAYS
) -> DataFrame:
    """Return transactions in the lookback window above their wallet's limit for that window."""
    return _with_limits(transactions, as_of, days).filter(exceeds_limit())


def detect_outliers_iteratively(
    transactions: DataFrame,
    as_of: datetime,
    days: int = BASELINE_DAYS,
    iterations: int = 5,
) -> DataFrame:
    """Repeat outlier detection without flagged rows, since one extreme amount inflates the limit.

    Flagged amounts are always the largest, so the remaining ranks stay valid and all iterations
    reuse one sort.
    """

    def flag_outliers(rows: DataFrame, groups: Groups) -> DataFrame:
        rows = _with_amount_ranks(rows, groups, rank=lit(True)).withColumns(
            {
                "flagged_round": lit(None).cast("int"),
                "amount_limit": lit(None).cast("double"),
            }
        )
        is_unflagged = col("flagged_round").isNull()
        new_limit = _upper_limit("rank_median", "rank_stddev")
        limit = when(is_unflagged, new_limit).otherwise(col("amount_limit"))
        for iteration in range(1, iterations + 1):
            flagged_round = coalesce("flagged_round", when(exceeds_limit(), iteration))
            rows = (
                _with_statistics(rows, groups, "rank")
                .withColumn("amount_limit", limit)
                .withColumn("flagged_round", flagged_round)
                .withColumn("rank", when(is_unflagged, col("rank")))
            )
        return rows.filter(~is_unflagged)

    rows = _select_amounts(
        transactions, times.in_lookback_window("timestamp_utc", as_of, days)
    )
    outliers = KeySkew.measure(rows, "wallet").per_group(rows, flag_outliers)
    return outliers.select(
        "wallet", "transaction_id", "amount", "flagged_round", "amount_limit"
    )


def backtest(
    transactions: DataFrame,
    as_of: datetime,
    evaluation_days: int = 7,
    days: int = BASELINE_DAYS,
) -> DataFrame:
    """Detect outliers on each evaluation date against the prior ``days`` days, using one sort."""
    dates = times.get_trailing_dates(as_of, evaluation_days)
    baselines = {f"before_{date:%Y%m%d}": date for date in dates}

    def get_metric_for_day(daily_metrics: list[Column]) -> Column:
        return get(array(*daily_metrics), datediff("day", lit(dates[0])))

    def with_daily_limits(rows: DataFrame, groups: Groups) -> DataFrame:
        baseline_filters = {
            name: datediff(lit(date), "day").between(1, days)
            for name, date in baselines.items()
        }
        limits = [
            _upper_limit(f"{name}_median", f"{name}_stddev") for name in baselines
        ]
        return _with_statistics(
            _with_amount_ranks(rows, groups, **baseline_filters), groups, *baselines
        ).select(
            "wallet",
            "transaction_id",
            "amount",
            get_metric_for_day([col(f"{name}_count") for name in baselines]).alias(
                "baseline_count"
            ),
            get_metric_for_day(limits).alias("amount_limit"),
        )

    start = times.start_of_day(lit(dates[0] - timedelta(days=days)))
    end = times.start_of_day(lit(dates[-1] + timedelta(days=1)))
    timestamp = col("timestamp_utc")
    rows = _select_amounts(transactions, (timestamp >= start) & (timestamp < end))
    return (
        KeySkew.measure(rows, "wallet")
        .per_group(rows, with_daily_limits)
        .filter(exceeds_limit())
    )


def approximate_limits(
    transactions: DataFrame, as_of: datetime, days: int = BASELINE_DAYS
) -> DataFrame:
    """Compute limits and outlier counts per wallet, using an approximate median to avoid a sort."""
    rows = _select_amounts(
        transactions, times.in_lookback_window("timestamp_utc", as_of, days)
    )
    limits, wallet_count = materialize_with_count(
        rows.groupBy("wallet")
        .agg(
            F.count("*").alias("amount_count"),
            stddev_samp("value").alias("stddev_amount"),
            percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("approx_median"),
        )
        .filter(col("amount_count") >= 2)
        .withColumn("amount_limit", _upper_limit("approx_median", "stddev_amount"))
    )
    limit_lookup = limits.select("wallet", "amount_limit")
    outlier_counts = (
        join_lookup(
            rows, limit_lookup, "wallet", ["transaction_id"], side_rows=wallet_count
        )
        .filter(exceeds_limit())
        .groupBy("wallet")
        .agg(F.count("*").alias("flagged_count"))
    )
    limits_with_counts = limits.join(outlier_counts, "wallet", "left").fillna(
        {"flagged_count": 0}
    )
    return limits_with_counts.withColumnRenamed("wallet", "observed_wallet")
