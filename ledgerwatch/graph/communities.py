"""Community detection: find groups of addresses that transact mostly with each other.

Exchanges connect nearly all addresses, so label propagation would converge to one giant community.
This module optimizes modularity instead (the Louvain method, Blondel et al., 2008): edge weight
to a community counts only to the extent that it exceeds the weight expected from its size.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from ledgerwatch.graph.network import (
    add_reverse_edges,
    build_network,
    relabel_endpoints,
)
from ledgerwatch.scaling.skew import KeySkew, join_lookup, repeated_lookup
from ledgerwatch.storage.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)

# Simultaneous moves can cancel each other's gains, so allow this many stalled sweeps per level.
MAX_STALLED_SWEEPS = 4


def address_communities(transactions: DataFrame, least_gain: float = 1e-3) -> DataFrame:
    """Return the community id (smallest address) and size for each address with a counterparty.

    Nodes move between communities while modularity improves by at least ``least_gain``. Each
    community is then contracted into one node of the next level, until a whole level gains less
    than that. The result depends only on the transfers, not on their partitioning.
    """
    if least_gain <= 0:
        raise ValueError("least_gain must be positive")
    nodes, node_count, directed_edges = build_network(transactions)
    if not node_count:
        return _label_communities(nodes, node_count)
    # Log scaling dampens repeated transfers. Integer weights keep sums and ties deterministic.
    weight = F.round((log("weight") + 1) * 10).cast("bigint")
    state, assignments = IterationState(), nodes
    edges, total_weight = state.advance(
        add_reverse_edges(directed_edges.withColumn("weight", weight)), F.sum("weight")
    )
    for level in count():
        membership, member_count, gain = _move_nodes(
            edges, total_weight, level, least_gain
        )
        assignments = join_lookup(
            assignments, membership, "node", ["address"], side_rows=member_count
        )
        assignments = assignments.select("address", col("community").alias("node"))
        if gain < least_gain:
            return _label_communities(materialize(assignments), node_count)
        grouped_edges = relabel_endpoints(edges, membership, member_count).groupBy(
            "source", "target"
        )
        (edges,) = state.advance(grouped_edges.agg(F.sum("weight").alias("weight")))


def _label_communities(assignments: DataFrame, node_count: int) -> DataFrame:
    """Replace each address's final ``node`` with its community id (smallest address) and size."""
    communities = assignments.groupBy("node").agg(
        F.min("address").alias("community_id"), F.count("*").alias("community_size")
    )
    return join_lookup(
        assignments, communities, "node", ["address"], side_rows=node_count
    ).drop("node")


def _move_nodes(
    edges: DataFrame, total_weight: int, level: int, least_gain: float
) -> tuple[DataFrame, int, float]:
    """Starting from singletons, move each node to the neighbouring community with the highest gain.

    Returns the best ``node`` to ``community`` assignment found, its row count and modularity gain.
    """
    edges_by_source = edges.groupBy("source")
    degrees, node_count, max_degree = materialize_with_metrics(
        edges_by_source.agg(
            F.sum("weight").alias("strength"), F.count("*").alias("ties")
        ),
        F.count("*"),
        F.max("ties"),
    )
    skew = KeySkew.measure(degrees, "source", row_count=max_degree, counts="ties")
    strengths = degrees.drop("ties")
    membership = strengths.select(
        "strength",
        *(col("source").alias(name) for name in ("node", "community", "best"))
    )
    # A zero-weight self-loop makes each node's current community one of its candidates.
    adjacency = (
        join_lookup(edges, strengths, "source", ["target"], side_rows=node_count)
        .filter(col("source") != col("target"))
        .unionByName(strengths.withColumns({"target": col("source"), "weight": lit(0)}))
        .withColumnRenamed("target", "node")
    )
    state = IterationState()
    best_gains = [0.0]
    community_count = node_count
    with repeated_lookup(adjacency, "node", ["source"], node_count) as join_adjacency:
        for sweep in count():
            totals = membership.groupBy("community").agg(
                F.sum("strength").alias("community_strength")
            )
            membership_with_totals = join_lookup(
                membership.drop("strength"),
                totals,
                "community",
                ["node"],
                side_rows=community_count,
            )
            moves, stay_gain_sum, move_gain_sum, community_count = state.advance(
                _compute_move_gains(
                    join_adjacency(membership_with_totals), skew, total_weight
                ),
                _deterministic_sum("held"),
                _deterministic_sum("offer.gain"),
                # This estimate only decides whether the next sweep's totals are broadcast.
                approx_count_distinct(_next_community(level, sweep)),
            )
            # The gain from staying, summed over all nodes, gives this level's modularity gain.
            gain, potential_gain = (
                float(stay_gain_sum) / total_weight,
                2 * float(move_gain_sum - stay_gain_sum) / total_weight,
            )
            if gain > best_gains[-1]:
                moves = moves.withColumn("best", col("community"))
            best_gains.append(max(best_gains[-1], gain))
            stalled = (
                sweep >= MAX_STALLED_SWEEPS
                and best_gains[-1] - best_gains[-1 - MAX_STALLED_SWEEPS] < least_gain
            )
            if potential_gain < least_gain or stalled:
                return (
                    moves.select("node", col("best").alias("community")),
                    node_count,
                    best_gains[-1],
                )
            membership = moves.select(
                "strength",
                "node",
                _next_community(level, sweep).alias("community"),
                "best",
            )


def _compute_move_gains(
    edges: DataFrame, skew: KeySkew, total_weight: int
) -> DataFrame:
    """Compute each node's gain in its current community (``held``) and best candidate (``offer``).

    Edges of non-skewed nodes are shuffled once, with node attributes carried only on the self-loop.
    Skewed nodes (hubs) have too many edges for one task, so theirs are pre-aggregated by community.
    """
    is_self_loop = col("source") == col("node")
    edges = edges.withColumn("best", when(is_self_loop, col("best")))
    non_skewed = edges.filter(~skew.is_busy).withColumn(
        "strength", when(is_self_loop, col("strength"))
    )
    strength = F.max("strength").over(Window.partitionBy("source"))
    candidates = _sum_weights_by_community(non_skewed.repartition("source")).withColumn(
        "strength", strength
    )
    moves = _select_best_moves(candidates, total_weight)
    if not skew.salts:
        return moves
    return moves.unionByName(
        _select_best_moves(
            _sum_weights_by_community(edges.filter(skew.is_busy)), total_weight
        )
    )


def _sum_weights_by_community(edges: DataFrame) -> DataFrame:
    """Sum each node's edge weights by community. ``best`` is non-null only on the self-loop."""
    return edges.groupBy("source", "community", "community_strength").agg(
        F.sum("weight").alias("weight"),
        F.max("strength").alias("strength"),
        F.max("best").isNotNull().alias("stays"),
        F.max("best").alias("best"),
    )


def _select_best_moves(candidates: DataFrame, total_weight: int) -> DataFrame:
    is_current = col("stays")
    other_strength = col("community_strength") - when(
        is_current, col("strength")
    ).otherwise(0)
    gain = col("weight") - col("strength") * (other_strength / total_weight)
    return candidates.groupBy(col("source").alias("node"), "strength").agg(
        F.max(when(is_current, col("community"))).alias("community"),
        F.max(when(is_current, gain)).alias("held"),
        F.max(struct(gain.alias("gain"), is_current, "community")).alias("offer"),
        F.max("best").alias("best"),
    )


def _next_community(level: int, sweep: int) -> Column:
    """Return each node's next community, allowing moves in only one direction per sweep.

    Sweeps alternate between moving up and down a hash-based ordering of communities. This stops
    neighbours from swapping communities and lets each node move in one of each pair of sweeps.
    """
    current = col("community")
    candidate = col("offer.community")
    seed = lit(level), lit(sweep // 2)
    is_upward_move = xxhash64(candidate, *seed) > xxhash64(current, *seed)
    return when(is_upward_move == (sweep % 2 == 0), candidate).otherwise(current)


def _deterministic_sum(column: str) -> Column:
    """Sum a column as decimals so that the result doesn't depend on row order."""
    return F.sum(col(column).cast("decimal(28,4)"))
