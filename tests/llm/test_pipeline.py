from collections import Counter

import pytest
from pyspark.sql.functions import array, explode

import corpus_pipeline
from ledgerwatch.llm.tables import read_corpus_table
from ledgerwatch.storage.scratch import materialize
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

OUTPUT_NAMES = (
    "log_weight kept n_hit clean_text usable size taken target offset".split()
)


def run_all_stages(spark, docs, corpus_dir):
    """Run the stages in order and return the input followed by each stage's output."""
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    return stage_dfs


@pytest.fixture(scope="module")
def steps(spark, odd_corpus):
    stage_dfs = run_all_stages(
        spark, read_corpus_table(spark, odd_corpus, "documents"), odd_corpus
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_quality_filter_drops_only_low_quality_documents(steps):
    dropped = set(steps[0]) - set(steps[1])
    assert dropped and all("!!" in row.text for row in dropped)


def test_deduplication_keeps_first_document_per_group(steps):
    assert {row.doc_id for row in set(steps[1]) - set(steps[2])} == {6, 10, 11}


def test_decontamination_removes_leaked_spans_and_heavily_contaminated_documents(steps):
    assert {row.doc_id for row in set(steps[2]) - set(steps[3])} == {3, 5, 12, 13}
    (cleaned,) = set(steps[3]) - set(steps[2])
    assert cleaned.text == f"{generate_text(90, 1)} too" and cleaned.n_chars == len(
        cleaned.text
    )


def test_mixing_samples_whole_documents_by_source_weight(steps):
    def count_words_by_source(rows):
        return Counter(row.source for row in rows for _ in (row.text or "").split())

    weights = {"B": 5, "a": 2, "é": 1, "～": 5, "\U0001f600": 2, None: 1}
    words_per_weight = count_words_by_source(steps[3]).total() / sum(weights.values())
    assert set(steps[4]) < set(steps[3]) and max(Counter(steps[4]).values()) <= 3
    assert count_words_by_source(steps[4]) == pytest.approx(
        {s: words_per_weight * w for s, w in weights.items()}, abs=150
    )


def test_pipeline_assigns_mixed_rows_to_shards(spark, odd_corpus, steps):
    assert_same_rows([row[:-1] for row in steps[5]], steps[4])
    assert len({row.shard for row in steps[5]}) > 20
    assert_same_rows(corpus_pipeline.run(spark, odd_corpus), steps[5])


def test_stages_handle_null_duplicate_and_long_rows_and_clashing_columns(
    spark, odd_corpus
):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    edge_cases = [
        (None,) * 5,
        (None, "no id", *[None] * 3),
        (500, generate_text(100_000, 1), "en", "a", 0),
    ]
    docs = docs.union(docs).union(spark.createDataFrame(edge_cases, docs.schema))
    docs = materialize(with_clashing_columns(docs, *OUTPUT_NAMES))
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, odd_corpus))
        assert result.columns == docs.columns + ["shard"] * (name == "sharding")
        assert result.select(explode(array(*OUTPUT_NAMES))).distinct().collect() == [
            ("mine",)
        ]
        assert_clashing_columns_survive(result)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
