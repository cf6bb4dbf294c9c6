"""PageRank centrality of addresses in the transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerwatch.graph.network import build_network
from ledgerwatch.scaling.skew import join_lookup, repeated_lookup
from ledgerwatch.storage.scratch import IterationState


def compute_pagerank(
    transactions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each address. Scores are positive and sum to 1."""
    nodes, node_count, edges = build_network(transactions)
    if not node_count:
        return nodes.select("address", lit(0.0).alias("score"))
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    transitions = join_lookup(
        edges, out_weights, "source", ["target"], side_rows=node_count
    ).select(
        col("source").alias("node"),
        "target",
        (col("weight") / col("sent")).alias("share"),
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    transitions = transitions.union(nodes.select("node", "node", lit(0.0)))

    scores = nodes.select("node", lit(1 / node_count).alias("score"))
    state = IterationState()
    with repeated_lookup(
        transitions, "node", ["target"], node_count
    ) as join_transitions:
        for _ in range(iterations):
            contributions, total_contribution = state.advance(
                join_transitions(scores)
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("score") * col("share")).alias("received")),
                F.sum("received"),
            )
            # Rank not propagated along an edge belongs to dangling nodes; redistribute it evenly.
            base_score = (1 - damping * total_contribution) / node_count
            scores = contributions.select(
                "node", (col("received") * damping + base_score).alias("score")
            )
    return nodes.join(scores, "node").select("address", "score")
