"""Exact top-k inner product search, using one ball tree per vector shard.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and each task
searches one shard for one block; nothing is broadcast or collected. Shards are searched in waves of
increasing size. After each wave, a query's current k-th score is passed to all shards of the next
as a lower bound. They use it to prune from the root down and return only top-k candidates.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from ledgerwatch.llm.ball_tree import NO_SCORE, BallTree
from ledgerwatch.storage.scratch import (
    IterationState,
    materialize_with_count,
    materialize_result,
)
from ledgerwatch.storage.table import create_empty_df

# Each wave multiplies the shards covered by this factor, and returns about this many times k
# candidates per query.
WAVE_GROWTH = 16

# The inner product of any two vectors with norms below this limit fits in 64 bits.
MAX_NORM = 2.0**31


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any is null, non-finite or too large."""
    in_range = forall(vector, lambda x: F.abs(x.cast("double") * scale) < MAX_NORM)
    return when(in_range, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs must have integer ids and integer vectors; see ``quantize``. Ranks start at 1, ties
    go to the smaller id, and all candidates are returned if there are fewer than ``k``. A row is
    dropped if its id, its vector or a component is null, or if its norm is at least ``MAX_NORM``.
    Shorter vectors are zero-padded, so an empty one scores 0. Queries are deduplicated, whereas
    duplicate vectors are ranked separately. Other columns are ignored, and empty input gives no rows.
    """
    if min(k, shard_rows, block_rows, leaf_rows) < 1:
        raise ValueError("k and all sizes must be at least 1")

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, leaf_rows, exclude_own_id)

    def search() -> DataFrame:
        # Materialize the row ids so that they are stable across retries and even duplicate rows
        # are evenly distributed.
        row_id = monotonically_increasing_id()
        points, point_count = materialize_with_count(
            _filter_valid_vectors(vectors, id_col, vector_col).withColumn(
                "point", row_id
            )
        )
        valid_queries, query_count = materialize_with_count(
            _filter_valid_vectors(queries, id_col, vector_col)
            .distinct()
            .withColumn("query", row_id)
        )
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        shard_count = max(math.ceil(point_count / shard_rows), parallelism)
        block_count = max(math.ceil(query_count / block_rows), 1)
        points = points.select(
            "id", "vector", _hash_bucket("point", shard_count).alias("shard")
        )
        valid_queries = valid_queries.withColumn(
            "block", _hash_bucket("query", block_count)
        )

        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        )
        hit_schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
        top_k = create_empty_df(vectors.sparkSession, f"{hit_schema}, rank int")
        state = IterationState()
        for first, last in _iter_shard_waves(shard_count):
            min_scores = top_k.filter(col("rank") == k).select(
                "query", col("score").alias("floor")
            )
            wave_queries = valid_queries.join(min_scores, "query", "left").withColumn(
                "shard", _explode_range(first, last)
            )
            wave_points = points.filter(col("shard").between(first, last))
            hits = (
                wave_queries.groupBy("shard", "block")
                .cogroup(
                    wave_points.withColumn(
                        "block", _explode_range(0, block_count - 1)
                    ).groupBy("shard", "block")
                )
                .applyInArrow(search_shard, hit_schema)
            )
            ranked = top_k.drop("rank").unionByName(hits).withColumn("rank", rank)
            (top_k,) = state.advance(ranked.filter(col("rank") <= k))
        return top_k.select("query_id", "rank", "vec_id", "score")

    return materialize_result(search)


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(col(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    if not dict(vectors.dtypes)["vector"].endswith("int>"):
        raise TypeError(f"{vector_col} must hold arrays of integers; quantize it first")
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(col("id").isNotNull() & (squared_norm < MAX_NORM**2))


def _hash_bucket(key_col: str, bucket_count: int) -> Column:
    return pmod(xxhash64(key_col), lit(bucket_count)).cast("int")


def _explode_range(first: int, last: int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _iter_shard_waves(shard_count: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last shard index (inclusive) of each wave."""
    start = 0
    while start < shard_count:
        stop = min(max(start * WAVE_GROWTH, 1), shard_count)
        yield start, stop - 1
        start = stop


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, leaf_rows: int, exclude_own_id: bool
) -> pa.Table:
    query_indices = ids = scores = np.zeros(0, np.int64)
    if len(query_block) and len(shard):
        vector_columns = query_block["vector"], shard["vector"]
        dim = max(
            pc.max(pc.list_value_length(vectors)).as_py() for vectors in vector_columns
        )
        queries, points = (
            _to_padded_matrix(vectors, dim) for vectors in vector_columns
        )
        min_scores = query_block["floor"].fill_null(NO_SCORE).to_numpy()
        excluded_ids = query_block["id"].to_numpy() if exclude_own_id else None
        tree = BallTree(shard["id"].to_numpy(), points, leaf_rows)
        query_indices, ids, scores = tree.search(queries, k, min_scores, excluded_ids)
    query, query_id = query_block.select(["query", "id"]).take(query_indices).columns
    return pa.table(
        {"query": query, "query_id": query_id, "vec_id": ids, "score": scores}
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    value_mask = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
