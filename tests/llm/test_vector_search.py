import math

import numpy as np
import pytest

from ledgerwatch.llm.ball_tree import NO_SCORE, BallTree
from ledgerwatch.llm.vector_search import quantize, top_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>")


def brute_force_top_k(queries, rows, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(map(int.__mul__, query, vec)), vec_id)
            for vec_id, vec in rows
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def test_ball_tree_prunes_clustered_points_and_min_scores_prune_more():
    rng = np.random.default_rng(1)
    points = rng.integers(-1000, 1000, (40, 4)).repeat(100, 0) + rng.integers(
        -20, 20, (4000, 4)
    )
    queries = points[::100]
    top_scores = np.sort(queries @ points.T)[:, :-6:-1]

    def search(min_scores):
        tree = BallTree(np.arange(4000), points, leaf_rows=16)
        return tree.search(queries, 5, min_scores)[2].tolist(), tree.scored_pairs

    scores, pair_count = search(np.full(40, NO_SCORE))
    assert scores == top_scores.ravel().tolist() and pair_count < 0.2 * 40 * 4000
    scores, bounded_pair_count = search(2 * top_scores[:, 0])
    assert scores == [] and bounded_pair_count < pair_count / 2


@pytest.mark.parametrize(
    "spread", [2, 300, 2**29], ids=["ties", "usual", "beyond doubles"]
)
def test_search_is_exact_across_shards_and_blocks(spark, spread):
    rows = list(
        enumerate(np.random.default_rng(2).integers(-spread, spread, (500, 5)).tolist())
    )
    sizes = {"shard_rows": 25, "block_rows": 8, "leaf_rows": 4}
    result_df = top_inner_products(
        make_vectors_df(spark, rows[::25]), make_vectors_df(spark, rows), 5, **sizes
    )
    assert_same_rows(result_df, brute_force_top_k(rows[::25], rows, 5))


def test_search_handles_edge_case_rows(spark):
    valid_rows = [(1, [2, 3]), (2, [5]), (3, []), (4, [-1, -1, 7]), (5, [1] * 20_000)]
    rows = [
        *valid_rows,
        valid_rows[1],
        (None, [9, 9]),
        (6, None),
        (7, [None, 1]),
        (8, [2**31, 0]),
    ]
    vectors_df = with_clashing_columns(
        make_vectors_df(spark, rows), "score", "rank", "id", "vector"
    )
    expected = brute_force_top_k(valid_rows, [*valid_rows, valid_rows[1]], 10)
    assert_same_rows(top_inner_products(vectors_df, vectors_df, 10), expected)


def test_search_supports_self_matches_and_empty_corpus(spark):
    vectors_df = make_vectors_df(spark, [(1, [3])])
    assert top_inner_products(
        vectors_df, vectors_df, 2, exclude_own_id=False
    ).collect() == [(1, 1, 1, 9)]
    assert top_inner_products(vectors_df, make_vectors_df(spark, []), 2).collect() == []


def test_quantize_rounds_down_and_search_rejects_floats(spark):
    rows = [
        (1, [0.999, -0.001]),
        (2, [math.nan]),
        (3, [-math.inf]),
        (4, [None]),
        (5, [1e30]),
    ]
    floats_df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [row[0] for row in floats_df.select(quantize("embedding")).collect()] == [
        [255, -1],
        *[None] * 4,
    ]
    with pytest.raises(TypeError):
        top_inner_products(floats_df, floats_df, 1)
