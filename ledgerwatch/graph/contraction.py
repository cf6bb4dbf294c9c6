"""Partition-local graph contraction before any edges are shuffled (Lattanzi et al., 2011)."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import min_by


def find_local_roots(
    edges: DataFrame, rank_fn: Callable[[str], Column], chunk_size: int
) -> DataFrame:
    """Map each ``node`` to a ``leader`` in its component that ranks no higher than any neighbour.

    Each task finds connected components within each chunk of its edges and emits one row per node.
    Only one chunk is in memory at a time, and a node is shuffled once per chunk at any degree.
    """
    ranked_edges = edges.select(
        "source", "target", rank_fn("source"), rank_fn("target")
    ).toDF("source", "target", "source_rank", "target_rank")
    output_template = ranked_edges.select("source", "target", "source_rank").toDF(
        "node", "leader", "rank"
    )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_find_chunk_roots, _iter_edge_chunks(batches, chunk_size))

    candidate_roots = ranked_edges.mapInArrow(
        contract_partition, output_template.schema.toNullable()
    )
    return candidate_roots.groupBy("node").agg(min_by("leader", "rank").alias("leader"))


def _iter_edge_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _find_chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(edges["source"].chunks + edges["target"].chunks)
    ranks = pa.concat_arrays(edges["source_rank"].chunks + edges["target_rank"].chunks)
    codes = endpoints.dictionary_encode().indices.to_numpy()
    first_idx = np.unique(codes, return_index=True)[1]
    rank_order = pc.sort_indices(ranks.take(first_idx)).to_numpy()
    sources, targets = np.argsort(rank_order)[codes].reshape(2, -1)
    node_idx = first_idx[rank_order]
    root_idx = node_idx[_compute_min_component_labels(len(node_idx), sources, targets)]
    return pa.record_batch(
        {
            "node": endpoints.take(node_idx),
            "leader": endpoints.take(root_idx),
            "rank": ranks.take(root_idx),
        }
    )


def _compute_min_component_labels(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the smallest id in its connected component."""
    roots = np.arange(node_count)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[sources] != roots[targets]
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
    return roots
