"""Deduplicate runs of consecutive lines using winnowing (Schleimer et al., 2003).

1. Hash each line and each n-gram of lines. The minimum n-gram hash in each window is a fingerprint.
   Windows are sized so that every run of ``min_run`` lines contains one, which guarantees that all
   occurrences of a run share a fingerprint.
2. Semi-join the fingerprint positions to the fingerprints that occur more than once.
3. Extend each match in both directions to every run of ``min_run`` lines that contains it.
   Identical runs are grouped rather than compared pairwise, so a run in a million documents
   produces only a million rows. Overlapping runs are merged into the longest match.
4. Keep the first occurrence of each run and remove the rest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from ledgerwatch.llm.columns import DOCUMENT_KEY, document_key_columns, to_utf8_bytes
from ledgerwatch.llm.hashing import compute_ngram_hashes, hash_each, window_minima_mask
from ledgerwatch.llm.spans import Span, between, remove_spans
from ledgerwatch.scaling.skew import join_lookup
from ledgerwatch.storage.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
)

_POSITIONS_SCHEMA = "doc bigint, version bigint, fingerprint bigint, hashes array<bigint>, lines array<int>"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_run: int = 3,
    gram_lines: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove runs of ``min_run`` or more lines that duplicate an earlier run in the corpus.

    Runs are ordered by document id, then line number. Lines are compared after stripping leading
    and trailing ASCII whitespace. Blank lines are ignored when matching and are removed only when
    they fall inside a duplicate run.

    Returns every row with its deduplicated text and a ``removed`` column of zero-based line spans,
    overwriting any existing column of that name. Null, empty and short texts are unchanged, and
    long texts are processed in full. Null ids sort last, and ties on id are broken by a hash of the
    text. Rows with the same id and text are treated as one document and get the same result. Empty
    input produces empty output.
    """
    if not 1 <= gram_lines <= min_run:
        raise ValueError(
            "A gram has at least one line, and no more than the shortest run"
        )

    def find_duplicate_spans() -> DataFrame:
        positions = docs.select(
            *document_key_columns(id_col, text_col), to_utf8_bytes(text_col)
        ).mapInArrow(
            lambda batches: _fingerprint_batches(batches, min_run, gram_lines),
            _POSITIONS_SCHEMA,
        )
        return _find_duplicate_runs(
            materialize(
                _extend_matches(
                    _find_repeated_fingerprints(materialize(positions)), min_run
                )
            )
        )

    return remove_spans(
        docs, materialize_result(find_duplicate_spans), _remove_lines, id_col, text_col
    )


def iter_fingerprints(
    text: bytes, min_run: int, gram_lines: int
) -> Iterator[tuple[int, list[int], list[int]]]:
    """Yield each fingerprint with the line hashes and line numbers of the runs that contain it."""
    stripped_lines = [line.strip() for line in text.split(b"\n")]
    line_numbers = [number for number, line in enumerate(stripped_lines) if line]
    line_hashes = hash_each([stripped_lines[number] for number in line_numbers])
    ngram_hashes = compute_ngram_hashes(line_hashes, gram_lines)
    window_size = min_run - gram_lines + 1
    min_indices = np.flatnonzero(window_minima_mask(ngram_hashes, window_size))
    signed_hashes = line_hashes.view(np.int64).tolist()
    for index, fingerprint in zip(
        min_indices.tolist(), ngram_hashes.view(np.int64)[min_indices].tolist()
    ):
        context = slice(max(index - window_size + 1, 0), index + min_run)
        yield fingerprint, signed_hashes[context], line_numbers[context]


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], min_run: int, gram_lines: int
) -> Iterator[pa.RecordBatch]:
    fields = dict.fromkeys([*DOCUMENT_KEY, "fingerprint"], pa.int64())
    position_type = pa.struct(
        fields | {"hashes": pa.list_(pa.int64()), "lines": pa.list_(pa.int32())}
    )
    for batch in batches:
        rows = [
            (doc, version, *fingerprint)
            for doc, version, text in zip(*batch.to_pydict().values())
            for fingerprint in iter_fingerprints(text, min_run, gram_lines)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, position_type))


def _find_repeated_fingerprints(positions: DataFrame) -> DataFrame:
    """Return the positions whose fingerprint occurs more than once."""
    fingerprint_counts = positions.groupBy("fingerprint").count()
    duplicates, num_duplicates = materialize_with_count(
        fingerprint_counts.filter(col("count") > 1)
    )
    position_cols = [*DOCUMENT_KEY, "lines"]
    return join_lookup(
        positions,
        duplicates,
        "fingerprint",
        position_cols,
        "left_semi",
        num_duplicates,
        "count",
    )


def _extend_matches(matches: DataFrame, min_run: int) -> DataFrame:
    """Explode each match into every ``run`` of ``min_run`` lines that contains it."""

    def build_run(offset: Column) -> Column:
        return struct(
            xxhash64(F.slice("hashes", offset + 1, min_run)).alias("run"),
            col("lines")[offset].alias("start"),
            (col("lines")[offset + min_run - 1] + 1).alias("end"),
        )

    offsets = sequence(lit(0), size("hashes") - min_run)
    return matches.select(
        *DOCUMENT_KEY, inline(transform(offsets, build_run))
    ).distinct()


def _find_duplicate_runs(runs: DataFrame) -> DataFrame:
    position = struct(*DOCUMENT_KEY, "start")
    duplicates, num_duplicates = materialize_with_count(
        runs.groupBy("run")
        .agg(F.min(position).alias("first"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    joined = join_lookup(
        runs,
        duplicates,
        "run",
        [*DOCUMENT_KEY, "start"],
        "inner",
        num_duplicates,
        "count",
    )
    return joined.filter(position > col("first")).select(*DOCUMENT_KEY, "start", "end")


def _remove_lines(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    lines = text.split("\n")
    remaining_lines = (
        line for start, end in between(spans, len(lines)) for line in lines[start:end]
    )
    return "\n".join(remaining_lines), spans
