"""Shuffle volume tests for the community detection steps."""

import pytest
from pyspark.sql.functions import col, lit, nullif, sha2

from ledgerwatch.graph import communities
from ledgerwatch.graph.network import add_reverse_edges, build_network
from ledgerwatch.scaling import joins
from tests.support import shuffled


def test_ids_are_shuffled_only_for_duplicate_transfers(spark):
    transfers_df = spark.range(21_000).select(
        sha2((col("id") % 20_000).cast("string"), 256).alias("tx_id"),
        (col("id") % 4).cast("string").alias("from_address"),
        lit("B").alias("to_address"),
    )
    with shuffled(spark) as shuffle_metrics:
        edges_df = build_network(transfers_df).edges
    assert shuffle_metrics["bytes"] < 21_000 * 32
    assert [edge.weight for edge in edges_df.collect()] == [5_000] * 4


def test_local_moving_pass_shuffles_each_edge_once(spark):
    pairs_df = spark.range(10_000, numPartitions=1).selectExpr(
        "id div 100 source", "id % 100 target"
    )
    edges_df = add_reverse_edges(
        pairs_df.filter("source < target").withColumn("weight", lit(1))
    )
    with shuffled(spark) as shuffle_metrics:
        communities._move_nodes(edges_df, 9_900, level=0, least_gain=1.0)
    assert 9_900 <= shuffle_metrics["rows"] < 11_000


@pytest.mark.parametrize(
    ("most_words", "most_let_through"), [(1, 10_000), (1_000, 1_300)]
)
def test_bloom_filter_split_preserves_rows_at_any_saturation(
    spark, monkeypatch, most_words, most_let_through
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", most_words)
    df = spark.range(10_000).select("id", nullif("id", lit(0)).alias("key"))
    splits = joins.split_by_bloom_filter(
        df, df.filter("id < 1000").select("key"), 1_000
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(10_000))
    assert (
        set(range(1_000)) <= set(candidate_ids)
        and len(candidate_ids) <= most_let_through
    )
