"""Trace funds through the transfer graph along time-respecting paths."""

from datetime import datetime, timedelta
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, struct

from ledgerwatch.functions.times import at, in_lookback_window
from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.skew import KeySkew, join_lookup
from ledgerwatch.storage.scratch import IterationState, materialize_with_count

# Most searches converge within this many iterations and avoid the cost of building shortcut edges.
STEPS_WITHOUT_SHORTCUTS = 16


def trace_funds(
    transactions: DataFrame, seeds: DataFrame, as_of: datetime, days: int = 7
) -> DataFrame:
    """Return each address reachable from a ``wallet`` in ``seeds`` and its earliest arrival time.

    Seeds hold the funds from the start of the lookback window. A transfer propagates them only if
    its sender was reached by then. Each iteration expands the addresses whose arrival time just
    improved, until convergence. Laundering chains can be thousands of hops long, so long-running
    searches add shortcut edges that double in length with each iteration.
    """
    hops, hop_count = materialize_with_count(
        transactions.filter(in_lookback_window("timestamp_utc", as_of, days))
        .filter((col("amount") > 0) & (col("from_address") != col("to_address")))
        .select("from_address", "timestamp_utc", "to_address", "timestamp_utc")
        .toDF("address", "departs", "target", "arrives")
        .distinct()
    )
    reached, improved = materialize_with_count(
        seeds.select(
            col("wallet").alias("address"),
            at(as_of - timedelta(days=days)).alias("reached_at"),
            lit(True).alias("is_seed"),
            lit(True).alias("improved"),
        ).distinct()
    )
    shortcuts, shortcut_count = hops, hop_count
    state = IterationState()
    for step in count():
        if not improved:
            return reached.drop("improved")
        if (
            shortcut_count
            and 0 <= step - STEPS_WITHOUT_SHORTCUTS < hop_count.bit_length()
        ):
            shortcuts, shortcut_count = materialize_with_count(
                _add_shortcut_edges(shortcuts, shortcut_count)
            )
            hops = hops.unionByName(shortcuts)
        reached, improved = state.advance(
            _advance(reached, improved, hops), count_if("improved")
        )


def _advance(reached: DataFrame, improved: int, hops: DataFrame) -> DataFrame:
    frontier = reached.filter("improved").select("address", "reached_at")
    candidates = (
        join_lookup(
            hops, frontier, "address", ["target", "departs"], side_rows=improved
        )
        .filter(col("departs") >= col("reached_at"))
        .select(col("target").alias("address"), "arrives")
    )
    current_time = F.min("reached_at")
    candidate_time = F.min("arrives")
    return (
        reached.unionByName(candidates, allowMissingColumns=True)
        .groupBy("address")
        .agg(
            least(current_time, candidate_time).alias("reached_at"),
            (count_if("is_seed") > 0).alias("is_seed"),
            (~least(current_time, candidate_time).eqNullSafe(current_time)).alias(
                "improved"
            ),
        )
    )


def _add_shortcut_edges(hops: DataFrame, hop_count: int) -> DataFrame:
    """Prepend to each hop the latest-departing incoming hop that arrives by its departure time.

    Every shortcut represents a real path, so it speeds up the search without changing the result.
    """

    def with_predecessor(df: DataFrame, groups: Groups) -> DataFrame:
        order_by = ["time", "is_departure", "target", "origin"]
        return groups.running(
            df, order_by, feeder=RunningAggregate(F.max, col("origin"))
        )

    arrivals = hops.select(
        col("target").alias("junction"),
        col("arrives").alias("time"),
        lit(False).alias("is_departure"),
        struct("departs", "address").alias("origin"),
    )
    departures = hops.select(
        col("address").alias("junction"),
        col("departs").alias("time"),
        lit(True).alias("is_departure"),
        "target",
        "arrives",
    )
    events = arrivals.unionByName(departures, allowMissingColumns=True)
    return (
        KeySkew.measure(events, "junction", row_count=2 * hop_count)
        .per_group(events, with_predecessor)
        .filter(col("feeder.address") != col("target"))
        .select("feeder.address", "feeder.departs", "target", "arrives")
    )
