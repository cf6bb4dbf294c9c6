import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, repeat, xxhash64

from ledgerwatch.llm.mixing import (
    mix_sources,
    mix_texts,
    build_read_plan,
    assign_cyclic_weights,
    replicate_documents,
)
from tests.llm.support import assert_clashing_columns_survive, with_clashing_columns
from tests.support import assert_same_rows

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
RNG = random.Random(1)
SOURCES = ["hot"] * 6 + ["mid", "mid", None]
ROWS = [(n, RNG.choice(SOURCES), RNG.randrange(60)) for n in range(300)]
ROWS += [(300, "tiny", 40), (301, "tiny", 30)]
WEIGHTS = {"hot": 1.0, "mid": 2.0, None: 1.0, "tiny": 5.0}
BLOCK, SHARDS = 10, 7


def make_weights_df(spark, weights):
    return spark.createDataFrame(list(weights), "source string, weight double")


def run_mix_sources(spark, rows, weights, **options):
    docs = (
        spark.createDataFrame(rows, DOC_SIZES_SCHEMA)
        if isinstance(rows, list)
        else rows
    )
    return mix_sources(docs, make_weights_df(spark, weights), **options)


def make_docs_df(spark, rows):
    text = repeat(lit("word "), col("size").cast("int"))
    return spark.createDataFrame(rows, DOC_SIZES_SCHEMA).withColumn("text", text)


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(
        spark, ROWS, WEIGHTS.items(), block_tokens=BLOCK, shards=SHARDS
    )


def test_redistributes_capped_source_shortfall_by_weight(mix):
    remaining = sum(size for *_, size in ROWS) - 210
    expected = [
        ("tiny", 210.0),
        ("hot", remaining / 4),
        ("mid", remaining / 2),
        (None, remaining / 4),
    ]
    assert_same_rows(mix.documents.select("source", "target").distinct(), expected)


def test_quotas_match_sequential_block_allocation(mix):
    targets = dict(mix.documents.select("source", "target").distinct().collect())
    num_blocks = round(sum(targets.values()) / BLOCK)
    allocated = Counter()
    quotas = Counter()
    for block_index in range(num_blocks):
        next_source = max(
            ["hot", "mid", "tiny", None],
            key=lambda s: targets[s] / (2 * allocated[s] + 1),
        )
        allocated[next_source] += 1
        quotas[block_index * SHARDS // num_blocks, next_source] += 1
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas.collect()
    } == quotas
    tokens_by_source = dict(mix.documents.groupBy("source").sum("taken").collect())
    assert tokens_by_source == {
        source: count * BLOCK for source, count in allocated.items()
    }


def test_samples_evenly_with_at_most_one_partial_document_per_source(mix):
    rows = [row for row in mix.documents.collect() if row.size]
    for source in WEIGHTS:
        epochs = [row.taken / row.size for row in rows if row.source == source]
        assert max(epochs) <= 3 and max(epochs) - min(epochs) <= 1
        assert sum(not doc_epochs.is_integer() for doc_epochs in epochs) <= 1
    copies = Counter(row.doc_id for row in replicate_documents(mix).collect())
    assert all(abs(copies[row.doc_id] - row.taken / row.size) <= 0.5 for row in rows)


def test_read_plan_fills_each_quota_with_sampled_tokens(mix):
    tokens_by_quota = Counter()
    tokens_by_doc = Counter()
    for segment in build_read_plan(mix).collect():
        tokens_by_quota[segment.shard, segment.source] += segment.end - segment.start
        tokens_by_doc[segment.doc_id] += segment.end - segment.start
    assert tokens_by_quota == {
        (row.shard, row.source): row.blocks * BLOCK for row in mix.quotas.collect()
    }
    assert tokens_by_doc == {
        row.doc_id: row.taken for row in mix.documents.collect() if row.taken
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark, mix, as_if_huge):
    def sample_documents(seed):
        result = run_mix_sources(
            spark, ROWS[::-1], WEIGHTS.items(), block_tokens=BLOCK, seed=seed
        )
        return set(result.documents.collect())

    assert sample_documents(0) == set(mix.documents.collect()) != sample_documents(1)


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (None, "a", 4),
        (None, "a", 4),
        (1, "a", None),
        (2, "a", -5),
        (3, "unlisted", 8),
    ]
    rows += [(4, "wordless", 0), (5, "long", 10**12)]
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("wordless", 9.0),
        ("long", 1.0),
        ("absent", 7.0),
    ]
    result = run_mix_sources(spark, rows, weights, budget=18).documents.select(
        "doc_id", "target", "taken"
    )
    expected = [
        (None, 12.0, 8),
        (None, 12.0, 4),
        (1, 12.0, 0),
        (2, 12.0, 0),
        (3, 0.0, 0),
    ]
    assert_same_rows(result, [*expected, (4, 0.0, 0), (5, 6.0, 6)])


def test_tiny_source_stays_near_target_under_extreme_skew(spark):
    rows = [(1, "huge", 10**6), (2, "tiny", 1)]
    result = run_mix_sources(spark, rows, [("huge", 1.0), ("tiny", 1.0)]).documents
    assert_same_rows(
        result.select("source", "taken"), [("huge", 10**6 - 2), ("tiny", 3)]
    )


def test_preserves_other_columns(spark):
    docs = with_clashing_columns(
        spark.createDataFrame(ROWS, DOC_SIZES_SCHEMA), "taken", "offset"
    )
    assert_clashing_columns_survive(
        replicate_documents(run_mix_sources(spark, docs, WEIGHTS.items()))
    )


def test_mix_texts_matches_replicated_mix_sources_output(spark, either_size):
    docs = make_docs_df(spark, ROWS)
    options = {"seed": 3, "block_tokens": BLOCK}
    keyed_docs = docs.withColumn("key", xxhash64("doc_id", "text"))
    expected = replicate_documents(
        run_mix_sources(
            spark, keyed_docs, WEIGHTS.items(), shuffle_by=["key"], **options
        )
    )
    result = mix_texts(docs, make_weights_df(spark, WEIGHTS.items()), **options)
    assert_same_rows(result, expected.select(docs.columns).collect())


def test_mixes_edge_case_texts_without_shuffle(spark):
    rows = [
        (None, None, 2),
        (None, None, 2),
        (1, None, 0),
        (2, None, None),
        (3, "wordless", 0),
    ]
    rows += [(4, "long", 100_000), (5, "unlisted", 8)]
    weights = make_weights_df(spark, [(None, 1.0), ("long", 1.0), ("wordless", 1.0)])
    result = mix_texts(
        with_clashing_columns(make_docs_df(spark, rows), "size", "taken"), weights
    )
    assert (
        "Exchange hashpartitioning"
        not in result._jdf.queryExecution().executedPlan().toString()
    )
    assert Counter(row.doc_id for row in result.collect()) == {None: 6, 4: 1}
    assert_clashing_columns_survive(result)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = spark.createDataFrame(
        [(s,) for s in ["b", None, "B", "é", "b"]], "source string"
    )
    expected = [("B", 5.0), ("b", 2.0), ("é", 1.0), (None, 5.0)]
    assert_same_rows(assign_cyclic_weights(docs, (5, 2, 1)), expected)
