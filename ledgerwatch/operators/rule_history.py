"""Evaluate threshold rules against historical transactions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    last,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from ledgerwatch.functions import times
from ledgerwatch.functions.amounts import is_above, negate_exact, zero_if_null
from ledgerwatch.operators.rules import (
    Rules,
    activity_aggregates,
    to_activity,
    is_breach,
    select_rule_metric,
)
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.skew import KeySkew
from ledgerwatch.schemas import AMOUNT_TYPE
from ledgerwatch.storage.scratch import materialize, materialize_with_count

# Two blocks per day guarantee that even a one-day window contains a full block.
BLOCKS_PER_DAY = 2
BLOCK_SECONDS = 86400 // BLOCKS_PER_DAY

# Sort order for events with the same timestamp. Window bounds are inclusive, so exits sort last.
OPENS, ENTERS, LEAVES = 0, 1, 2

# Relative margin that widens bounds computed as doubles, to allow for rounding error.
ROUNDING_MARGIN = 1e-9


def _sum_positive_amounts() -> Column:
    """Sum the positive amounts, giving an upper bound on the volume of any subset of the rows."""
    return F.sum(when(col("amount") > 0, col("amount"))).alias("gains")


def _with_periods(totals: DataFrame, rules: Rules) -> DataFrame:
    """Join a wallet's totals to each period with a rule that its overall activity could breach."""
    wallet_window = Window.partitionBy("wallet")
    upper_bounds = {
        "all_rows": F.sum("tx_count").over(wallet_window).cast(AMOUNT_TYPE),
        "all_gains": zero_if_null(F.sum("gains").over(wallet_window)),
    }
    exceeds_count = is_above(col("all_rows"), col("lowest_count"))
    exceeds_volume = is_above(col("all_gains"), col("lowest_volume"))
    can_breach = (col("days") >= 0) & (exceeds_count | exceeds_volume)
    return (
        totals.withColumns(upper_bounds)
        .join(rules.periods, can_breach)
        .select(*totals, "days")
    )


def backtest(
    transactions: DataFrame, rules: Rules, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return the rule breaches at each of the last ``days`` midnights.

    Transactions are pre-aggregated per wallet and day. Each day is then exploded to the midnights
    whose lookback window contains it, skipping periods in which the wallet cannot breach any rule.
    """
    dates = times.get_trailing_dates(as_of, days)
    first_date = lit(dates[0])
    last_date = lit(dates[-1])
    in_range = times.in_lookback_window(
        "timestamp_utc", times.start_of_day(last_date), days + rules.longest_period
    )
    daily_totals = (
        to_activity(transactions.filter(in_range))
        .groupBy(
            "wallet",
            times.to_utc_date("timestamp_utc").alias("day"),
            times.closing_day("timestamp_utc").alias("closing_day"),
        )
        .agg(*activity_aggregates(), _sum_positive_amounts())
    )
    start_day = unix_date(greatest("closing_day", first_date))
    end_day = least(unix_date("day") + col("days"), unix_date(last_date))
    return (
        _with_periods(daily_totals, rules)
        .filter(start_day <= end_day)
        .withColumn("night", explode(sequence(start_day, end_day)))
        .groupBy("wallet", "days", "night")
        .agg(*activity_aggregates())
        .join(rules.settings, "days")
        .withColumn("metric_value", select_rule_metric())
        .filter(is_breach())
        .select(
            times.start_of_day(date_from_unix_date("night")).alias("as_of"),
            "rule_name",
            "wallet",
            col("metric_value").cast("double"),
            "threshold",
        )
    )


def find_threshold_crossings(transactions: DataFrame, rules: Rules) -> DataFrame:
    """Find the timestamps at which a wallet's rolling count or volume rose above a threshold.

    Activity is bucketed into half-day blocks. Most are pruned using block totals, because the
    metric either cannot exceed the threshold or stays above it. Each remaining block is replayed
    independently from its opening value, adding rows that enter the window and subtracting rows
    that leave it.
    """

    def with_running_metrics(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.running(
            df,
            ["moment", "event"],
            metric_before=RunningAggregate(
                F.sum, col("change"), with_current_row=False
            ),
            metric_after=RunningAggregate(F.sum, col("change")),
        )

    block = floor(times.epoch_seconds("timestamp_utc") / BLOCK_SECONDS)
    activity = to_activity(transactions).withColumn("block", block)
    candidate_blocks = materialize(_find_candidate_blocks(activity, rules))
    events, event_count = materialize_with_count(
        _build_window_events(activity, candidate_blocks)
    )
    skew = KeySkew.measure(
        events, "wallet", "rule_name", "block", row_count=event_count
    )
    crosses_threshold = ~is_breach("metric_before") & is_breach("metric_after")
    return (
        skew.per_group(events, with_running_metrics)
        .filter((col("event") == ENTERS) & crosses_threshold)
        .select(
            "rule_name",
            "wallet",
            col("moment").alias("crossed_at"),
            col("metric_before").cast("double"),
            col("metric_after").cast("double"),
        )
    )


def _find_candidate_blocks(activity: DataFrame, rules: Rules) -> DataFrame:
    """Find the blocks in which a wallet's metric may cross a rule's threshold.

    The metric at the start of a block is the difference of the totals ``entered`` and ``left``.
    """

    def exact_metric(totals: str) -> Column:
        return zero_if_null(
            select_rule_metric(f"{totals}.tx_count", f"{totals}.amount")
        )

    def approx_metric(totals: str) -> Column:
        return zero_if_null(
            select_rule_metric(f"{totals}.tx_count", f"{totals}.gains")
        ).cast("double")

    margin = approx_metric("own.through") * ROUNDING_MARGIN
    threshold = col("threshold")
    upper_bound = approx_metric("own.through") - approx_metric("oldest.before") + margin
    # Blocks fully inside the window give a lower bound only if there are no negative values.
    lower_bound = approx_metric("own.before") - approx_metric("oldest.through") - margin
    stays_above = (lower_bound > threshold) & (
        col("counts_rows") | (col("own.through.losses") == 0)
    )
    return (
        _compute_window_boundary_totals(activity, rules)
        .join(rules.settings, "days")
        .filter((upper_bound > threshold) & ~stays_above)
        .select(
            *("wallet", "block", "rule_name", "counts_rows", "days", "threshold"),
            exact_metric("own.before").alias("entered"),
            exact_metric("oldest.before").alias("left"),
        )
    )


def _compute_window_boundary_totals(activity: DataFrame, rules: Rules) -> DataFrame:
    """Compute a wallet's running totals at both window boundaries, per active block and period.

    ``own`` is the current block and ``oldest`` is the window's first. Each has totals that exclude
    the block (``before``) and include it (``through``).
    """

    def running_totals(frame_end: int) -> Column:
        wallet_window = Window.partitionBy("wallet").orderBy("block")
        frame = wallet_window.rowsBetween(Window.unboundedPreceding, frame_end)
        columns = ("tx_count", "amount", "gains", "losses")
        return struct(*(F.sum(name).over(frame).alias(name) for name in columns))

    block_totals = struct(
        "block", running_totals(-1).alias("before"), running_totals(0).alias("through")
    )
    blocks = (
        activity.groupBy("wallet", "block")
        .agg(
            *activity_aggregates(),
            _sum_positive_amounts(),
            count_if(col("amount") < 0).alias("losses"),
        )
        .withColumn("own", block_totals)
    )
    # As-of join via union and forward fill: match each window start to the last block at or before it.
    start_block = col("block") - col("days") * BLOCKS_PER_DAY
    window_starts = _with_periods(blocks, rules).select(
        "wallet", start_block.alias("place"), "days", "own"
    )
    block_lookup = blocks.select(
        "wallet", col("block").alias("place"), col("own").alias("latest")
    )
    fill_window = Window.partitionBy("wallet").orderBy("place", asc_nulls_first("days"))
    is_oldest = col("latest.block") == col("place")
    totals_through = col("latest.through")
    totals_before = when(is_oldest, col("latest.before")).otherwise(totals_through)
    return (
        window_starts.unionByName(block_lookup, allowMissingColumns=True)
        .withColumn("latest", last("latest", ignorenulls=True).over(fill_window))
        .dropna(subset="days")
        .withColumn(
            "oldest",
            struct(totals_before.alias("before"), totals_through.alias("through")),
        )
        .select("wallet", "own.block", "days", "own", "oldest")
    )


def _build_window_events(activity: DataFrame, candidate_blocks: DataFrame) -> DataFrame:
    """Build events for each candidate block's opening value and every metric change within it."""
    is_entry = col("event") == ENTERS
    source_blocks = (
        candidate_blocks.drop("entered", "left")
        .withColumn("event", explode(lit([ENTERS, LEAVES])))
        .withColumn("age", when(is_entry, 0).otherwise(col("days")))
        .withColumn("source_block", col("block") - col("age") * BLOCKS_PER_DAY)
    )
    source_activity = activity.withColumnRenamed("block", "source_block")
    group_keys = ["wallet", "rule_name", "block", "threshold"]
    change_events = (
        KeySkew.measure(source_activity, "wallet", "source_block")
        .join(source_activity, source_blocks, ["tx_id"])
        .select(
            *group_keys,
            (col("timestamp_utc") + times.interval(col("age"))).alias("moment"),
            "event",
            when(is_entry, select_rule_metric())
            .otherwise(negate_exact(select_rule_metric()))
            .alias("change"),
        )
    )
    opening_events = candidate_blocks.select(
        *group_keys,
        times.from_epoch_millis(col("block") * BLOCK_SECONDS * 1000).alias("moment"),
        lit(OPENS).alias("event"),
        explode(array("entered", negate_exact(col("left")))).alias("change"),
    )
    grouped_events = change_events.unionByName(opening_events).groupBy(
        *group_keys, "moment", "event"
    )
    return grouped_events.agg(F.sum("change").alias("change"))
