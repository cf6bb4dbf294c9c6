"""Approximate aggregations that use bounded-size sketches to avoid shuffling every address."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ledgerwatch.functions.times import to_utc_date

# 2^14 HyperLogLog registers: 0.8% standard error in at most 16 KB, and far less for small sets.
SKETCH_PRECISION = 14

# Number of independent buckets in which the input partitions' frequent-items sketches are merged.
SUMMARY_BUCKETS = 128


def _distinct_sketch(column: str) -> Column:
    # Hash first, because the sketch ignores empty strings.
    hashed = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed, SKETCH_PRECISION)


def estimate_wallet_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Estimate the number of distinct tokens, senders and recipients per wallet."""
    return transactions.groupBy("observed_wallet").agg(
        count("*").alias("total_tx"),
        hll_sketch_estimate(_distinct_sketch("token")).alias("approx_tokens"),
        hll_sketch_estimate(_distinct_sketch("from_address")).alias("approx_senders"),
        hll_sketch_estimate(_distinct_sketch("to_address")).alias("approx_recipients"),
    )


def build_daily_address_sketches(transactions: DataFrame) -> DataFrame:
    """Return the exact transaction count and an HLL sketch of active addresses for each date."""
    parties = transactions.select(
        to_utc_date("timestamp_utc").alias("tx_date"),
        posexplode(array("from_address", "to_address")).alias("side", "address"),
    )
    return parties.groupBy("tx_date").agg(
        count_if(col("side") == 0).alias("tx_count"),
        _distinct_sketch("address").alias("addresses"),
    )


def estimate_active_addresses(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the number of distinct active addresses in the trailing windows for each date."""

    def estimate_for_window(days: int) -> Column:
        merged = hll_union_agg(when(col("age") < days, col("addresses")))
        return hll_sketch_estimate(merged).alias(f"active_{days}d")

    daily_count = F.max(when(col("age") == 0, col("tx_count")))
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("tx_date", "age").alias("tx_date"))
        .agg(daily_count.alias("tx_count"), *map(estimate_for_window, window_days))
        .dropna(subset=["tx_count"])
    )


def find_heavy_hitter_recipients(
    transactions: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Find the addresses that receive at least ``1 / one_in`` of all transactions.

    A heavy hitter reaches that frequency in at least one bucket of the input, so it is among the
    top ``2 * one_in`` items of that bucket's frequent-items sketch. A second scan counts only
    those candidates, so neither pass shuffles the other addresses.
    """
    recipients = transactions.select("to_address").dropna()
    top_k = call_function(
        "approx_top_k", col("to_address"), lit(2 * one_in), lit(8 * one_in)
    )
    candidates = (
        recipients.withColumn("share", spark_partition_id() % SUMMARY_BUCKETS)
        .groupBy("share")
        .agg(top_k.alias("frequent"), count("*").alias("share_rows"))
        .select(inline("frequent"), "share_rows")
        .filter(col("count") * 2 * one_in >= col("share_rows"))
        .select(col("item").alias("to_address"))
    )
    total_rows = recipients.agg(count("*")).scalar()
    return (
        recipients.join(broadcast(candidates), "to_address", "left_semi")
        .groupBy("to_address")
        .agg(count("*").alias("approx_count"))
        .withColumn("total_rows", total_rows)
        .filter(col("approx_count") * one_in >= col("total_rows"))
    )
