"""Helpers for broadcast joins, null-safe joins, semi joins and Bloom filtering."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Half a million rows of keys and a few numeric columns take well under 100 MB on an executor.
MAX_BROADCAST_ROWS = 500_000

# Two million 64-bit hashes fit in the same memory budget.
MAX_BROADCAST_HASHES = 2_000_000

# At three bits per key, this many keys per 64-bit word gives a false positive rate of about 1%.
BLOOM_KEYS_PER_WORD = 4


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``row_count`` is within the limit, else let it shuffle."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"_side_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return rows.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join_on_keys(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Semi join a large table to ``keys_df``, using all columns of ``keys_df`` as the join key.

    If there are too many keys to broadcast, their hashes may still fit. The hashes prefilter the
    table map-side, so only about as many rows as there are keys are shuffled for the exact join.
    """
    keys = keys_df.columns
    if MAX_BROADCAST_ROWS < key_count <= MAX_BROADCAST_HASHES:
        hashes = broadcast(keys_df.select(xxhash64(*keys).alias("_hash")))
        rows = rows.join(hashes, xxhash64(*keys) == col("_hash"), "left_semi")
    return join_null_safe(
        rows, broadcast_if_small(keys_df, key_count), keys, "left_semi"
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches for ``keys_df`` and definite non-matches.

    The keys are broadcast as a Bloom filter of bounded size, so ``rows`` is not shuffled. Beyond
    the filter's capacity, extra keys only add false positives to the first result, which needs an
    exact join anyway.
    """
    key_hash = xxhash64(*keys_df.columns)
    one = lit(1).cast("bigint")
    num_words = min(key_count // BLOOM_KEYS_PER_WORD + 1, MAX_BROADCAST_HASHES)
    word_index = pmod(shiftright(key_hash, 18), lit(num_words))
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bits = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, pos) for pos in positions)
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bits).alias("_mask")
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_mask").bitwiseAND(bits).eqNullSafe(bits)
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)
