import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from ledgerwatch.llm.importance import (
    fit_importance_model,
    fit_to_quality_labels,
    gumbel_top_k,
    hashed_ngrams,
)
from ledgerwatch.llm.tables import read_corpus_table
from tests.llm.support import (
    assert_clashing_columns_survive,
    generate_text,
    make_texts_df,
    with_clashing_columns,
)
from tests.support import data_dir

LOG_WEIGHTS_SCHEMA = "doc_id bigint, log_weight double"


def features(text: str | None, bucket_bits: int = 8) -> Counter:
    return Counter(
        hashed_ngrams([(text or "").encode()], bucket_bits)[0].ravel().tolist()
    )


def test_features_are_independent_of_other_texts_in_batch():
    batch = [b"", b"one two", b"two two, Two", b" \n", "é 5!!".encode(), b""]
    batch_features, offsets = hashed_ngrams(batch, 14)
    assert np.diff(offsets).tolist() == [0, 2, 4, 0, 3, 0]
    assert (
        batch_features == np.hstack([hashed_ngrams([text], 14)[0] for text in batch])
    ).all()


def test_log_weight_equals_target_to_raw_log_likelihood_ratio(spark):
    rows = [(n, generate_text(20 + n, n)) for n in range(12)]
    rows += [
        (12, None),
        (13, ""),
        (None, "no id"),
        (None, "no id"),
        (14, generate_text(90_000, "long")),
    ]
    raw_counts = sum((features(text) for _, text in rows), Counter())
    target_counts = sum((features(text) for _, text in rows[:5]), Counter())

    def log_ratio(bucket):
        p_raw = raw_counts[bucket] / raw_counts.total()
        return math.log(
            (target_counts[bucket] + 256 * p_raw)
            / (target_counts.total() + 256)
            / p_raw
        )

    model = fit_importance_model(
        make_texts_df(spark, rows), col("doc_id") < 5, bucket_bits=8
    )
    for text, weight in (
        make_texts_df(spark, rows).select("text", model.log_weight()).collect()
    ):
        expected = sum(
            count * log_ratio(bucket) for bucket, count in features(text).items()
        )
        assert weight == pytest.approx(expected, rel=1e-4, abs=1e-3)


def test_keeps_high_quality_and_drops_low_quality_held_out_documents(spark):
    docs, labels = (
        read_corpus_table(spark, data_dir("sf0.1"), n) for n in ("documents", "labels")
    )
    is_held_out = F.hash("doc_id") > 0
    model, keep_fraction = fit_to_quality_labels(
        docs, labels.filter(~is_held_out), max_target_docs=1000
    )
    weights_df = docs.select("doc_id", model.log_weight().alias("log_weight"))
    eval_df = gumbel_top_k(weights_df, share=keep_fraction).join(
        labels.filter(is_held_out), "doc_id"
    )
    keep_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.15


def test_handles_null_conflicting_and_missing_labels(spark):
    def fit(*labels):
        labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int")
        return fit_to_quality_labels(
            make_texts_df(spark, [(1, "some text"), (2, "more")]), labels_df
        )

    model, keep_fraction = fit((None, 1), (1, None))
    assert keep_fraction == 1 and not model.log_ratios.any()
    assert fit((1, 1), (1, 0))[1] == 0
    # Labels for low-quality documents removed upstream must not lower the keep fraction.
    assert fit((1, 1), *((missing_id, 0) for missing_id in range(3, 50)))[1] == 1


def test_keeps_exactly_top_k_sample_keys(spark):
    weights = [1e12, -1e9, *(math.sin(n) for n in range(500))]
    df = spark.createDataFrame(enumerate(weights), LOG_WEIGHTS_SCHEMA)
    for k in (0, 1, 2, 251, 502, 600):
        ranked = sorted(
            gumbel_top_k(df, k=k).collect(), key=lambda row: -row.sample_key
        )
        assert [row.kept for row in ranked] == [rank < k for rank in range(502)]


def test_samples_rows_in_proportion_to_weight(spark):
    is_high_weight = col("id") % 2 == 0
    df = spark.range(200_000).withColumn(
        "log_weight", when(is_high_weight, math.log(3)).otherwise(0)
    )
    sample = gumbel_top_k(df, share=0.01, id_col="id").filter("kept")
    assert sample.filter(is_high_weight).count() == pytest.approx(1500, abs=80)


def test_keeps_ties_and_excludes_null_or_non_finite_weights(spark):
    rows = [
        (None, 90.0),
        (None, 90.0),
        (1, None),
        (2, math.nan),
        (3, math.inf),
        (4, 0.0),
    ]
    sample = gumbel_top_k(
        with_clashing_columns(spark.createDataFrame(rows, LOG_WEIGHTS_SCHEMA), "kept"),
        k=1,
    )
    assert [row.kept for row in sample.collect()] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert_clashing_columns_survive(sample)
