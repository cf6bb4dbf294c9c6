"""Connected components, used to cluster addresses linked by any path of transfers."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, xxhash64

from ledgerwatch.graph.contraction import find_local_roots
from ledgerwatch.graph.network import relabel_endpoints
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
)

# Approximate number of edges a task processes at once; about 100 MB when the nodes are addresses.
EDGES_PER_CHUNK = 250_000


def cluster_addresses(transactions: DataFrame) -> DataFrame:
    """Return each address with its cluster id (the cluster's smallest address) and cluster size."""
    edges = transactions.select(
        col("from_address").alias("source"), col("to_address").alias("target")
    )
    components, _ = connected_components(materialize(_to_undirected(edges.dropna())))
    clusters, cluster_count = materialize_with_count(
        components.groupBy("leader").agg(
            F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
        )
    )
    labelled = join_lookup(
        components, clusters, "leader", ["node"], "inner", cluster_count, "cluster_size"
    )
    return labelled.select(col("node").alias("address"), "cluster_id", "cluster_size")


def connected_components(
    edges: DataFrame, portion_edges: int = EDGES_PER_CHUNK
) -> tuple[DataFrame, int]:
    """Return each ``node`` with its component root (``leader``), and the node count.

    Expects materialized edges. Each iteration assigns every node to the lowest-ranked node
    reachable within a chunk of edges, then contracts each group into one node. The first iteration
    ranks by node id, which immediately collapses a star centred on a low id. Later iterations rank
    by hash, so the graph shrinks by at least a constant fraction, and faster as it spans fewer
    chunks. Which node becomes a component's root depends on the physical layout of the edges.
    """
    root_mappings, state = [], IterationState()
    while True:
        local_roots = find_local_roots(
            edges, partial(_node_priority, len(root_mappings)), portion_edges
        )
        roots, node_count = materialize_with_count(local_roots)
        root_mappings.append((roots, node_count))
        contracted = relabel_endpoints(edges, roots, node_count).filter(
            col("source") != col("target")
        )
        edges, edge_count = state.advance(_to_undirected(contracted), count("*"))
        if not edge_count:
            return _resolve_component_roots(root_mappings)
        edges = edges.coalesce(math.ceil(edge_count / portion_edges))


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target"), greatest("source", "target")
    return edges.select(*endpoints).toDF("source", "target").distinct()


def _node_priority(step: int, node: str) -> Column:
    return xxhash64(lit(step), node) if step else col(node)


def _resolve_component_roots(
    root_mappings: list[tuple[DataFrame, int]],
) -> tuple[DataFrame, int]:
    """Resolve each node's final root by joining the mappings in reverse order, smallest first."""
    resolved, resolved_count = root_mappings[-1]
    for roots, node_count in reversed(root_mappings[:-1]):
        final_roots = resolved.toDF("leader", "final")
        joined = join_lookup(
            roots, final_roots, "leader", ["node"], "left", resolved_count
        )
        resolved = joined.select("node", coalesce("final", "leader").alias("leader"))
        resolved_count = node_count
    return materialize(resolved) if len(root_mappings) > 1 else resolved, resolved_count
