"""Detect and remove benchmark contamination in training text using a suffix automaton.

Documents and benchmark items share the same normalisation: ASCII letters are lowercased, and a word
is a sequence of ASCII letters, digits and non-ASCII characters. The benchmark automaton is shipped
to every task, so documents are scanned map-side.
"""

import math
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    flatten,
    length,
    lit,
    md5,
    min_by,
    pmod,
    regexp_count,
    size,
    struct,
    xxhash64,
)

from ledgerwatch.llm.columns import (
    make_batched_udf,
    get_temp_column_names,
    to_utf8_bytes,
    with_struct_fields,
)
from ledgerwatch.llm.spans import SPANS_TYPE, Span, as_pairs, between
from ledgerwatch.llm.suffix_automaton import BenchmarkItem, Matches, SuffixAutomaton
from ledgerwatch.scaling.joins import broadcast_if_small
from ledgerwatch.storage.scratch import (
    materialize,
    materialize_result,
    materialize_with_metrics,
)

_WORD_CHARACTERS = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_CHARACTERS else ord(" ") for byte in range(256)
).lower()
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_MATCHES_SCHEMA = f"spans {SPANS_TYPE}, items array<string>, longest bigint"
_SCAN_RESULT_SCHEMA = (
    f"struct<matches: array<struct<{_MATCHES_SCHEMA}>>, cleaned: binary>"
)
_OUTPUT_COLUMN_TYPES = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "items": "array<string>",
    "longest_match": "bigint",
    "hit_spans": SPANS_TYPE,
    "usable": "boolean",
    "clean_text": "string",
}


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for classifying matches as leaks and documents as unusable.

    A match is a leak if it is ``min_words`` long or covers ``item_coverage`` of an item's words.
    A document is unusable if leaks cover more than ``document_coverage`` of its words.
    """

    min_words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.item_coverage <= 1:
            raise ValueError(
                "Need min_words of at least 1, and item_coverage above 0 and up to 1"
            )

    def window(self, item_words: int) -> int:
        return min(self.min_words, math.ceil(self.item_coverage * item_words))


def tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    *,
    words_per_automaton: int = 200_000,
    text_col: str = "text",
) -> DataFrame:
    """Detect and remove text leaked from a benchmark with ``item_id`` and ``text`` columns.

    Returns every row with these columns added, overwriting any with the same names:

    - ``n_words``, ``n_hit``: the total and leaked word counts
    - ``hit_spans``: the leaked spans, as zero-based word offsets
    - ``items``: the ids of the leaked items, as sorted strings
    - ``longest_match``: the length in words of the longest match, even if it is not a leak
    - ``clean_text``: the text with leaks removed
    - ``usable``: false if leak coverage exceeds the document threshold

    Null or empty texts and items have no words, and long ones are not truncated. Duplicate item ids
    are reported once, and null item ids are reported as ``""``. A leak matching several items
    reports all of them. Documents are evaluated independently, so their ids may be null or
    duplicated. An empty benchmark yields no matches, and empty input produces empty output.

    Each automaton holds about ``words_per_automaton`` words, at 500 bytes per word. A larger
    benchmark is partitioned, with one pass over the documents per partition; only this case needs a
    shuffle. Modified texts are rescanned against all partitions, so the result is unaffected.
    """
    partitions = _partition_benchmark(benchmark, words_per_automaton)
    digest_col, result_col = get_temp_column_names(docs, "digest", "stored")
    if len(partitions) > 1:
        texts = docs.select(to_utf8_bytes(text_col).alias("text"))
        results_df = materialize_result(
            lambda: _decontaminate_by_digest(texts, partitions, thresholds)
        )
        docs = docs.join(
            results_df.toDF(digest_col, result_col),
            md5(to_utf8_bytes(text_col)) == col(digest_col),
            "left",
        )
        automaton = None
    else:
        docs = docs.withColumn(result_col, lit(None).cast(_SCAN_RESULT_SCHEMA))
        automaton = _build_automaton(partitions[0], thresholds)

    def evaluate_document(
        text: bytes, matches: list[dict] | None, cleaned: bytes | None
    ) -> tuple:
        words = tokenize(text)
        if automaton is None:
            spans, items, longest = _merge_matches(
                [*map(_parse_matches, matches or ())]
            )
        else:
            spans, items, longest = _merge_matches([automaton.scan(words)])
            cleaned = _remove_leaked_spans(text, spans, automaton)
        n_hit = sum(end - start for start, end in spans)
        usable = n_hit <= thresholds.document_coverage * len(words)
        clean_text = cleaned.decode(errors="replace") if spans else None
        return len(words), n_hit, sorted(items), longest, spans, usable, clean_text

    output_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _OUTPUT_COLUMN_TYPES.items()
    )
    (original_col,) = get_temp_column_names(docs, "original")
    output_struct = make_batched_udf(evaluate_document, output_schema)(
        to_utf8_bytes(text_col), f"{result_col}.matches", f"{result_col}.cleaned"
    )
    return (
        with_struct_fields(
            docs.withColumn(original_col, col(text_col)),
            output_struct,
            *_OUTPUT_COLUMN_TYPES,
        )
        .withColumn("clean_text", coalesce("clean_text", original_col))
        .drop(digest_col, result_col, original_col)
    )


def _partition_benchmark(
    benchmark: DataFrame, words_per_partition: int
) -> list[DataFrame]:
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items, total_words = materialize_with_metrics(
        benchmark.select(item_id.alias("name"), col("text").cast("string")).distinct(),
        F.sum(regexp_count("text", lit(_WORD_PATTERN))),
    )
    n_partitions = max(1, math.ceil((total_words or 0) / words_per_partition))
    partition_id = pmod(xxhash64("name", "text"), lit(n_partitions))
    return [items.filter(partition_id == index) for index in range(n_partitions)]


def _build_automaton(
    partition: DataFrame, thresholds: ContaminationThresholds
) -> SuffixAutomaton:
    rows = partition.select("name", to_utf8_bytes("text")).collect()
    tokenized_items = [(name, tokenize(bytes(text))) for name, text in rows]
    return SuffixAutomaton(
        [
            BenchmarkItem(name, words, thresholds.window(len(words)))
            for name, words in tokenized_items
            if words
        ]
    )


def _decontaminate_by_digest(
    texts: DataFrame, partitions: list[DataFrame], thresholds: ContaminationThresholds
) -> DataFrame:
    """Return each distinct text's ``matches`` and, if it has leaks, its ``cleaned`` bytes.

    Removing a span joins the surrounding words, which can form a new leak from any benchmark
    partition. Modified texts are therefore rescanned until no leaks remain.
    """

    def remove_matched_spans(text: bytes, spans: list[dict]) -> bytes:
        return _remove_word_spans(text, _merge_spans(as_pairs(spans)))

    initial_matches = latest_matches = materialize(
        _find_matches_by_digest(texts, partitions, thresholds)
    )
    texts = texts.select(md5("text").alias("origin"), "text")
    text_versions = texts.limit(0)
    while True:
        spans = latest_matches.select("digest", flatten("matches.spans").alias("spans"))
        leaks, span_count = materialize_with_metrics(
            spans.filter(size("spans") > 0), F.sum(size("spans"))
        )
        if not span_count:
            break
        contaminated_df = texts.join(
            broadcast_if_small(leaks, span_count), md5("text") == col("digest")
        )
        remaining_text = make_batched_udf(remove_matched_spans, "binary")(
            "text", "spans"
        ).alias("text")
        texts = materialize(contaminated_df.select("origin", remaining_text).distinct())
        text_versions = text_versions.union(texts)
        latest_matches = _find_matches_by_digest(texts, partitions, thresholds)
    # Every removal shortens the text, so the shortest version is the final one.
    final_text = min_by("text", length("text")).alias("cleaned")
    cleaned_df = text_versions.groupBy(col("origin").alias("digest")).agg(final_text)
    return initial_matches.join(cleaned_df, "digest", "left").select(
        "digest", struct("matches", "cleaned").alias("outcome")
    )


def _find_matches_by_digest(
    texts: DataFrame, partitions: list[DataFrame], thresholds: ContaminationThresholds
) -> DataFrame:
    """Return each distinct text's leaks and longest match from each benchmark partition."""

    def find_partition_matches(partition: DataFrame) -> DataFrame:
        automaton = _build_automaton(partition, thresholds)

        def scan(text: bytes) -> tuple:
            spans, items, longest = _merge_matches([automaton.scan(tokenize(text))])
            return spans, sorted(items), longest

        matches_df = texts.select(
            md5("text"), make_batched_udf(scan, _MATCHES_SCHEMA)("text")
        )
        return materialize(
            matches_df.toDF("digest", "matches").filter(col("matches.longest") > 0)
        )

    all_matches = reduce(
        lambda acc, df: acc.union(df), map(find_partition_matches, partitions)
    )
    return all_matches.groupBy("digest").agg(collect_set("matches").alias("matches"))


def _parse_matches(stored: dict) -> Matches:
    return Matches(as_pairs(stored["spans"]), set(stored["items"]), stored["longest"])


def _merge_matches(results: list[Matches]) -> Matches:
    return Matches(
        _merge_spans(span for result in results for span in result.spans),
        set().union(*(result.items for result in results)),
        max((result.longest for result in results), default=0),
    )


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_leaked_spans(
    text: bytes, spans: list[Span], automaton: SuffixAutomaton
) -> bytes:
    """Remove word spans and rescan until clean, since newly adjacent words can form a new leak."""
    while spans:
        text = _remove_word_spans(text, spans)
        spans = _merge_spans(automaton.scan(tokenize(text)).spans)
    return text


def _remove_word_spans(text: bytes, spans: list[Span]) -> bytes:
    word_offsets = [
        word.start()
        for word in re.finditer(rb"[^ ]+", text.translate(_NORMALISATION_TABLE))
    ]
    word_offsets.append(len(text))
    byte_spans = [(word_offsets[start], word_offsets[end]) for start, end in spans]
    return b"".join(text[start:end] for start, end in between(byte_spans, len(text)))
