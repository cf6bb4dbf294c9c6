"""Select text similar to a target corpus using importance resampling (Xie et al., 2023).

Two bag-of-n-grams models are fitted over hashed features, one on the target and one on the full
raw corpus. A document's importance weight is its likelihood ratio under the two models. Adding
Gumbel noise to the log weights and taking the top k samples k documents without replacement in
proportion to their weights.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    when,
    width_bucket,
    xxhash64,
)

from ledgerwatch.llm.columns import to_utf8_bytes
from ledgerwatch.llm.hashing import random_table
from ledgerwatch.storage.scratch import materialize, materialize_with_metrics

# Hash texts in chunks of roughly this size so the working arrays fit in the CPU cache.
SLICE_BYTES = 2**18

# Log ratios are quantised to multiples of this so that sums don't depend on how rows are batched.
LOG_UNIT = 2.0**-20

HISTOGRAM_BINS = 4096

_SPACE, _MARK, _LOWER, _UPPER, _DIGIT = range(5)
_BYTE_CLASSES = np.full(256, _LOWER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _UPPER
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CODES = random_table(256, seed=1).astype(np.uint32) | np.uint32(1)
_BYTE_CODES[_BYTE_CLASSES == _SPACE] = _BYTE_CODES[ord(" ")]
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Stores ``log(p_target / p_raw)`` for each feature bucket, in multiples of ``LOG_UNIT``."""

    log_ratios: np.ndarray

    def log_weight(self, text_col: str = "text") -> Column:
        """Return the log importance weight of each full text, or 0 if it is null or blank."""
        log_ratios = self.log_ratios
        bucket_bits = len(log_ratios).bit_length() - 1

        @arrow_udf("double")
        def compute_log_weights(texts: pa.Array) -> pa.Array:
            weights = []
            for chunk in _slices(texts):
                features, offsets = hashed_ngrams(chunk, bucket_bits)
                prefix_sums = np.concatenate(
                    [[0], log_ratios[features].sum(axis=0).cumsum()]
                )
                weights.append(np.diff(prefix_sums[offsets]) * LOG_UNIT)
            return pa.array(np.concatenate(weights))

        # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for a filter on the weight.
        return compute_log_weights.asNondeterministic()(to_utf8_bytes(text_col))


def fit_importance_model(
    docs: DataFrame, is_target: Column, *, bucket_bits: int = 14, text_col: str = "text"
) -> ImportanceModel:
    """Fit the raw model on all texts and the target model on those where ``is_target`` is true.

    Target counts are smoothed towards the raw model, so all log weights are 0 if there is no target
    text. Each task emits at most one row per bucket, regardless of its input size.
    """
    num_buckets = 2**bucket_bits

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            for target_flag in (False, True):
                for chunk in _slices(
                    batch["text"].filter(pc.equal(batch["is_target"], target_flag))
                ):
                    counts = np.bincount(
                        hashed_ngrams(chunk, bucket_bits)[0].ravel(), None, num_buckets
                    )
                    raw += counts
                    target += counts * target_flag
        bucket_ids = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": bucket_ids, "raw": raw[bucket_ids], "target": target[bucket_ids]}
        )

    bucket_counts = (
        docs.select(
            to_utf8_bytes(text_col).alias("text"),
            is_target.eqNullSafe(True).alias("is_target"),
        )
        .mapInArrow(count_features, "bucket bigint, raw bigint, target bigint")
        .groupBy("bucket")
        .sum("raw", "target")
        .toArrow()
    )
    bucket_ids, raw, target = (column.to_numpy() for column in bucket_counts.columns)
    raw_probs = raw / max(raw.sum(), 1)
    target_probs = (target + num_buckets * raw_probs) / (target.sum() + num_buckets)
    log_ratios = np.zeros(num_buckets, np.int64)
    log_ratios[bucket_ids] = np.round(np.log(target_probs / raw_probs) / LOG_UNIT)
    return ImportanceModel(log_ratios)


def fit_to_quality_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_target_docs: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[ImportanceModel, float]:
    """Return a model targeting documents with ``quality`` 1, and the fraction of documents to keep.

    The target is a hash sample of at most ``max_target_docs`` positive documents, which bounds the
    broadcast of their ids; the raw model covers the whole corpus. The fraction is the positive rate
    among labelled documents plus two standard errors, so that sampling error in the labels doesn't
    discard good text. Null labels and labels with no matching document are ignored, and conflicting
    labels resolve to the lowest quality. With no labels, the fraction is 1.
    """
    doc_ids = docs.select(col(id_col).alias("doc")).distinct()
    doc_labels, num_labelled, num_positive = materialize_with_metrics(
        labels.select(col(id_col).alias("doc"), "quality")
        .dropna()
        .groupBy("doc")
        .agg((F.min("quality") == 1).alias("good"))
        .join(doc_ids, "doc", "left_semi"),
        F.count("*"),
        count_if("good"),
    )
    share = num_positive / num_labelled if num_labelled else 1.0
    share += 2 * math.sqrt(share * (1 - share) / max(num_labelled, 1))
    # Downsample first so the exact limit doesn't collect max_target_docs ids from every partition.
    is_sampled = _hash_to_uniform(xxhash64("doc")) * num_positive < 2 * max_target_docs
    target = (
        doc_labels.filter(col("good") & is_sampled)
        .orderBy(xxhash64("doc"))
        .limit(max_target_docs)
    )
    flagged_docs = docs.select(
        col(id_col).alias("doc"), col(text_col).alias("text")
    ).join(broadcast(target), "doc", "left")
    return fit_importance_model(flagged_docs, col("good")), min(share, 1.0)


def gumbel_top_k(
    df: DataFrame,
    *,
    k: int | None = None,
    share: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    weight_col: str = "log_weight",
) -> DataFrame:
    """Sample ``k`` rows, or the fraction ``share`` of rows (rounded up), by log weight.

    Returns all rows with ``sample_key`` and ``kept`` columns, overwriting any existing ones. The
    noise is a hash of the seed, id and weight, so it is deterministic across reruns and task
    retries, and null ids are supported. Rows tied with the k-th, such as duplicates, are all kept.
    Rows without a finite weight are never kept. Empty input produces empty output.

    ``df`` is scanned twice and never shuffled; materialize it first if that is cheaper than a
    second scan.
    """
    if (k is None) == (share is None):
        raise ValueError("Give either k or share")
    weight = when(F.abs(weight_col) < math.inf, col(weight_col))
    noise = -log(-log(_hash_to_uniform(xxhash64(lit(seed), id_col, weight_col))))
    keyed = df.withColumn("sample_key", weight + noise)
    keys = materialize(keyed.select(col("sample_key").alias("key")))
    cutoff = _kth_largest(
        keys.dropna(), math.ceil(share * keys.count()) if k is None else k
    )
    return keyed.withColumn("kept", (col("sample_key") >= cutoff).eqNullSafe(True))


def hashed_ngrams(
    texts: list[bytes], bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature bucket ids with shape ``(3, num_tokens)``, and each text's token offsets.

    A token is a run of alphanumeric characters or of punctuation. Its features are the unigram, the
    bigram ending at it, and that bigram's shape: case, length, and whether the token repeats the
    previous one. Shape features generalise to words and languages missing from the target.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    classes = _BYTE_CLASSES[data]
    coarse_classes = np.minimum(classes, _LOWER)
    boundaries = np.flatnonzero(coarse_classes[1:] != coarse_classes[:-1]) + 1
    is_token = coarse_classes[boundaries] != _SPACE
    starts = boundaries[is_token]
    ends = boundaries[1:][is_token[:-1]]
    offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    codes = _BYTE_CODES[data]
    tokens = np.add.reduceat(
        codes[1:] * (codes[:-1] + 2), boundaries - 1, dtype=np.uint32
    )[is_token]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.concatenate([np.zeros(1, values.dtype), values])
        shifted[offsets] = 0
        return shifted[:-1]

    shape_features = classes[starts], classes[ends - 1], np.minimum(ends - starts, 15)
    shapes = (tokens == lag(tokens)).astype(np.uint32)
    for feature in shape_features:
        shapes = shapes << 4 | feature.astype(np.uint32)
    ngrams = [
        tokens,
        (lag(tokens) + 1) * _HASH_MULTIPLIER + tokens,
        lag(shapes) << 16 | shapes,
    ]
    hashes = np.stack(ngrams) * _HASH_MULTIPLIER
    return (hashes ^ hashes >> 15) * _HASH_MULTIPLIER >> 32 - bucket_bits, offsets


def _slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Group texts into chunks of roughly ``SLICE_BYTES`` without splitting any single text."""
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // SLICE_BYTES
    offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    return (texts[start:end].to_pylist() for start, end in zip(offsets, offsets[1:]))


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52


def _kth_largest(keys: DataFrame, k: int) -> float:
    """Find the k-th largest ``key`` by histogram refinement, which avoids data skew from ties."""
    key = col("key")
    count, low, high = keys.agg(F.count("*"), F.min(key), F.max(key)).first()
    if min(k, count) < 1:
        return math.inf
    while k < count and low < high:
        bin_number = width_bucket(key, lit(low), lit(high), HISTOGRAM_BINS)
        bins = keys.filter(key.between(low, high)).groupBy(bin_number)
        histogram = bins.agg(F.count("*"), F.min(key), F.max(key)).collect()
        for _, count, low, high in sorted(histogram, reverse=True):
            if k <= count:
                break
            k -= count
    return low
