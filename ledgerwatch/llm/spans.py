"""Remove spans found by a corpus-wide search from their documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from ledgerwatch.llm.columns import (
    DOCUMENT_KEY,
    make_batched_udf,
    to_valid_utf8,
    document_key_columns,
    get_temp_column_names,
)
from ledgerwatch.scaling.joins import broadcast_if_small
from ledgerwatch.storage.scratch import materialize_with_metrics

Span = tuple[int, int]
SPANS_TYPE = "array<struct<start: int, end: int>>"


def between(spans: list[Span], length: int) -> list[Span]:
    """Return the gaps around sorted, disjoint spans in ``[0, length)``. Gaps may be empty."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return list(zip(bounds[::2], bounds[1::2]))


def as_pairs(span_structs: list[dict]) -> list[Span]:
    return [(span["start"], span["end"]) for span in span_structs]


def total_length(spans: Column | str) -> Column:
    zero = lit(0).cast("bigint")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[str, list[Span]], tuple[str, list[Span]]],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Rewrite each text with ``remove_fn`` and record the deleted spans in ``removed``.

    ``spans`` has the document key, ``start`` and ``end``; overlapping or adjacent spans are merged.
    Documents without spans keep their original text, which is never sent to Python.
    """
    doc_col, version_col, spans_col, result_col = get_temp_column_names(
        docs, *DOCUMENT_KEY, "found", "result"
    )
    spans_by_doc, span_count = materialize_with_metrics(
        _merge_spans(spans), F.sum(size("spans"))
    )
    lookup = broadcast_if_small(
        spans_by_doc.toDF(doc_col, version_col, spans_col), span_count or 0
    )
    doc_id, text_hash = document_key_columns(id_col, text_col)
    joined = docs.join(
        lookup, (doc_id == col(doc_col)) & (text_hash == col(version_col)), "left"
    )

    def apply_removal(
        text: str | None, span_structs: list[dict] | None
    ) -> tuple[str | None, list[Span]]:
        return remove_fn(text, as_pairs(span_structs)) if span_structs else (None, [])

    affected_text = when(col(spans_col).isNotNull(), to_valid_utf8(text_col))
    result = make_batched_udf(apply_removal, f"text string, removed {SPANS_TYPE}")(
        affected_text, spans_col
    )
    updated_columns = {
        text_col: coalesce(col(result_col)["text"], text_col),
        "removed": col(result_col)["removed"],
    }
    return (
        joined.withColumn(result_col, result)
        .withColumns(updated_columns)
        .drop(doc_col, version_col, spans_col, result_col)
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        spans.withColumn("opening", merged_start)
        .withColumn("opening", F.max("opening").over(window))
        .groupBy(*DOCUMENT_KEY, col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
