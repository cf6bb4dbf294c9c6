"""Find wallets with similar counterparty sets, which may indicate a common owner.

A self-join on counterparty would be quadratic in an exchange's customer count. With counterparties
sorted by ascending frequency, two sufficiently similar wallets must share one in the prefix of
both lists (prefix filtering; Xiao et al., 2008). Such a counterparty is a *signature*. A signature
that generates too many candidate pairs is extended with the next counterparty that a pair would
have to share (Wang et al., 2012). Wallets with a common signature are then compared exactly, so
there are no false negatives.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from ledgerwatch.scaling.groups import Groups, RunningAggregate
from ledgerwatch.scaling.skew import KeySkew, join_lookup
from ledgerwatch.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Extend a signature when its ratio of candidate pairs to extension rows exceeds this value.
CROWDING = 16

# A wallet's counterparties are compared in chunks of this size, one task per chunk.
CHUNK_SIZE = 10_000


def find_similar_wallets(
    transactions: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_counterparties: int = 5,
) -> DataFrame:
    """Find wallet pairs whose counterparties have a Jaccard similarity of at least ``threshold``."""
    members = _rank_counterparties(transactions, min_counterparties)
    min_overlap = math.ceil(2 * _min_overlap_ratio(threshold) * min_counterparties)
    candidates = _candidates(
        _build_signatures(members, threshold, min_overlap), threshold
    )
    intersection_size = col("shared_count")
    union_size = col("both_sizes") - intersection_size
    return (
        _count_shared(candidates, members)
        .filter(_meets_ratio(intersection_size, union_size, threshold))
        .select(
            least("smaller", "larger").alias("wallet_a"),
            greatest("smaller", "larger").alias("wallet_b"),
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the minimum overlap of a similar pair, as a fraction of the sum of its set sizes."""
    return threshold / (1 + threshold)


def _meets_ratio(part: Column, total: Column, share: Fraction) -> Column:
    return part * share.denominator >= total * share.numerator


def _in_probe_prefix(threshold: Fraction) -> Column:
    return _meets_ratio(col("reach"), col("size"), threshold)


def _in_index_prefix(threshold: Fraction) -> Column:
    return _meets_ratio(col("reach"), col("size"), 2 * _min_overlap_ratio(threshold))


def _rank_counterparties(transactions: DataFrame, min_size: int) -> DataFrame:
    """Rank the counterparties each wallet shares with others by ``popularity`` (wallet count).

    ``size`` is the wallet's total counterparty count; ``rest`` is the rank, most frequent first.
    """

    def with_frequency(df: DataFrame, groups: Groups) -> DataFrame:
        return groups.totals(df, popularity=count("*"))

    def with_rank(df: DataFrame, groups: Groups) -> DataFrame:
        with_size = groups.totals(df, size=count("*"))
        shared_edges = with_size.filter(
            (col("size") >= min_size) & (col("popularity") > 1)
        )
        order_by = [desc("popularity"), "counterparty"]
        return groups.running(
            shared_edges, order_by, rest=RunningAggregate(F.sum, lit(1))
        )

    parties = explode(array("from_address", "to_address"))
    edges, edge_count = materialize_with_count(
        transactions.select(
            col("observed_wallet").alias("wallet"), parties.alias("counterparty")
        )
        .filter(col("counterparty") != col("wallet"))
        .distinct()
    )
    counterparty_skew = KeySkew.measure(edges, "counterparty", row_count=edge_count)
    wallet_skew = KeySkew.measure(edges, "wallet", row_count=edge_count)
    edges_with_frequency = materialize(
        counterparty_skew.per_group(edges, with_frequency)
    )
    return materialize(wallet_skew.per_group(edges_with_frequency, with_rank))


def _build_signatures(
    members: DataFrame, threshold: Fraction, max_length: int
) -> DataFrame:
    """Build wallet signatures. ``reach`` is the maximum overlap of a pair first matching on one."""
    estimated_pairs = count("*").cast("double") * count_if(_in_index_prefix(threshold))
    extension_rows = F.sum(col("reach") - col("size") * float(threshold) + 1)
    finalized = []
    current = (
        members.select("wallet", "size", xxhash64("counterparty"), "rest")
        .toDF("wallet", "size", "signature", "reach")
        .filter(_in_probe_prefix(threshold))
    )
    for length in range(1, max_length):
        costs = current.groupBy("signature").agg(
            estimated_pairs.alias("pairs"), extension_rows.alias("rows")
        )
        hot_signatures, hot_count, pair_count = materialize_with_metrics(
            costs.filter(col("pairs") > col("rows") * CROWDING),
            count("*"),
            F.sum("pairs"),
        )
        if not hot_count:
            break
        hot_rows, other_rows = (
            join_lookup(
                current, hot_signatures, "signature", ["wallet"], how, hot_count
            )
            for how in ("left_semi", "left_anti")
        )
        extended = materialize(
            _extend_signatures(hot_rows, members, length).filter(
                _in_probe_prefix(threshold)
            )
        )
        # Stop if the pair count does not drop: near-duplicates are true matches at any length.
        remaining_pairs = (
            extended.groupBy("signature")
            .agg(estimated_pairs.alias("pairs"))
            .agg(F.sum("pairs"))
        )
        if (remaining_pairs.first()[0] or 0) >= pair_count:
            break
        finalized.append(other_rows)
        current = extended
    return reduce(DataFrame.unionByName, finalized, current)


def _extend_signatures(
    signatures: DataFrame, members: DataFrame, length: int
) -> DataFrame:
    """Extend each signature of ``length`` counterparties with every more frequent counterparty."""
    next_counterparties = members.filter(col("popularity") > CROWDING).select(
        "wallet", "counterparty", (col("rest") + length).alias("next_reach")
    )
    # A signature has up to ``reach`` extensions, so use that as its weight when measuring skew.
    return (
        KeySkew.measure(signatures, "wallet", counts="reach")
        .join(signatures, next_counterparties, ["signature"])
        .filter(col("next_reach") <= col("reach"))
        .select("wallet", "size", xxhash64("signature", "counterparty"), "next_reach")
        .toDF("wallet", "size", "signature", "reach")
    )


def _candidates(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the wallet pairs that share a signature and can still reach the minimum overlap."""

    def build_join_side(name: str, df: DataFrame) -> DataFrame:
        wallet = struct("size", "wallet").alias(name)
        return df.select("signature", wallet, col("reach").alias(f"{name}_reach"))

    larger = build_join_side("larger", signatures)
    smaller = build_join_side("smaller", signatures.filter(_in_index_prefix(threshold)))
    combined_size = col("smaller.size") + col("larger.size")
    max_overlap = least("smaller_reach", "larger_reach")
    return (
        KeySkew.measure(larger, "signature")
        .join(larger, smaller, ["larger"])
        .filter(col("smaller") < col("larger"))
        .filter(_meets_ratio(max_overlap, combined_size, _min_overlap_ratio(threshold)))
        .select("smaller.wallet", "larger.wallet", "smaller.size", combined_size)
        .toDF("smaller", "larger", "size", "both_sizes")
        .distinct()
    )


def _count_shared(candidates: DataFrame, members: DataFrame) -> DataFrame:
    """Count each pair's shared counterparties by semi-joining the smaller set to the larger."""
    chunks = explode(sequence(lit(0), floor(col("size") / CHUNK_SIZE)))
    pairs, pair_count = materialize_with_count(candidates.withColumn("chunk", chunks))
    chunk = floor(col("rest") / CHUNK_SIZE).alias("chunk")
    smaller_members = members.select(
        col("wallet").alias("smaller"), chunk, "counterparty"
    )
    larger_members = members.select(col("wallet").alias("larger"), "counterparty")
    return (
        KeySkew.measure(pairs, "smaller", "chunk", row_count=pair_count)
        .join(pairs, smaller_members, ["larger"])
        .join(larger_members, ["larger", "counterparty"], "left_semi")
        .groupBy("smaller", "larger", "both_sizes")
        .agg(count("*").alias("shared_count"))
    )
