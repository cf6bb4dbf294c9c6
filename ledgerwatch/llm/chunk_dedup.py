"""Deduplicate passages using content-defined chunking with a gear hash (Xia et al., 2014).

Chunk boundaries are chosen by a rolling hash of the last 16 characters. They depend only on local
content, so a passage splits into the same chunks even when insertions shift its offset. Chunks are
compared by digest, and only the first occurrence of each is kept.

Chunks must be small to fit inside short passages, but in a large corpus most short phrases recur by
chance. Each chunk is therefore hashed together with enough subsequent chunks to reach ``min_chars``
or ``min_words``, whichever comes first.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, rank, when, xxhash64
from xxhash import xxh3_64_intdigest

from ledgerwatch.llm.columns import DOCUMENT_KEY, to_valid_utf8, document_key_columns
from ledgerwatch.llm.hashing import random_table
from ledgerwatch.llm.spans import Span, between, remove_spans

# Each character shifts the hash by one bit, so this is also the rolling window size in characters.
GEAR_BITS = 16

# Maximum characters trimmed from each end of a removed span to avoid splitting a word.
MAX_WORD_LENGTH = 32

_GEAR_TABLE = random_table(256, seed=2).astype(np.uint16)
# Higher code points are clipped to the last entry, as none of them is whitespace.
_IS_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])
_REST_OF_WORD = re.compile(rf"\S{{0,{MAX_WORD_LENGTH}}}\s")
_CHUNKS_SCHEMA = (
    "doc bigint, version bigint, start int, size int, digest bigint, seen boolean"
)


@dataclass(frozen=True)
class Chunker:
    """Splits text into chunks wherever the top ``mask_bits`` of the rolling hash are 0.

    A boundary is also forced at the minimum hash in each window of ``max_chunk`` characters. Unlike
    fixed offsets, these boundaries are shift-resistant too. A window ends early once it contains
    ``max_chunk_words`` word starts. A duplicate counts only if it contains at least ``min_chars``
    characters or ``min_words`` word starts.
    """

    mask_bits: int = 6
    max_chunk: int = 64
    min_chars: int = 128
    max_chunk_words: int = 10
    min_words: int = 24

    def __post_init__(self) -> None:
        sizes = self.max_chunk, self.min_chars, self.max_chunk_words, self.min_words
        if not 0 < self.mask_bits < GEAR_BITS or min(sizes) < 1:
            raise ValueError(
                f"Need positive sizes, and a mask of under {GEAR_BITS} bits"
            )

    @property
    def certain_chars(self) -> int:
        """Passage length in characters that guarantees a duplicate is detected."""
        return GEAR_BITS + self.min_chars + 2 * self.max_chunk

    @property
    def certain_words(self) -> int:
        """Word count that guarantees a duplicate is detected, regardless of word length."""
        return GEAR_BITS // 2 + self.min_words + 2 * self.max_chunk_words - 1

    def cuts(self, code_points: np.ndarray) -> np.ndarray:
        """Return the chunk boundary offsets, including 0 and the text length."""
        hashes = compute_gear_hashes(code_points)
        is_chunk_end = hashes >> (GEAR_BITS - self.mask_bits) == 0
        ends = _reach(
            code_points, np.arange(len(hashes)), self.max_chunk, self.max_chunk_words
        )
        is_chunk_end[_window_argmin(hashes, ends[ends <= len(hashes)])] = True
        is_chunk_end[-1:] = True
        return np.concatenate([[0], np.flatnonzero(is_chunk_end) + 1])

    def digests(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each chunk's start, end and digest after extending it to the minimum length."""
        data = memoryview(text.encode("utf-32-le"))
        code_points = np.frombuffer(data, "<u4")
        boundaries = self.cuts(code_points)
        min_ends = _reach(code_points, boundaries, self.min_chars, self.min_words)
        in_bounds = min_ends <= len(text)
        starts = boundaries[in_bounds]
        ends = boundaries[np.searchsorted(boundaries, min_ends[in_bounds])]
        if len(ends) and ends[-1] < len(text):
            # Trailing chunks can't reach the minimum length, so hash them with the preceding ones.
            starts = np.append(starts, starts[-1])
            ends = np.append(ends, len(text))
        byte_slices = map(slice, (4 * starts).tolist(), (4 * ends).tolist())
        hashes = (xxh3_64_intdigest(data[byte_slice]) for byte_slice in byte_slices)
        return starts, ends, np.fromiter(hashes, np.uint64, len(starts))


def compute_gear_hashes(code_points: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR[character]`` at every offset in four doubling passes."""
    hashes = _GEAR_TABLE[(code_points ^ code_points >> 8).astype(np.uint8)]
    shift = 1
    while shift < GEAR_BITS:
        hashes[shift:] += hashes[:-shift] << shift
        shift *= 2
    return hashes


def remove_repeated_passages(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove passages that appear earlier in the same document or in one with a smaller id.

    Returns every row with its remaining text and a ``removed`` column of deleted spans, given as
    code point offsets into the original text. An existing column of that name is overwritten.
    About one chunk remains at each end of a duplicate passage.

    Null, empty and short texts are unchanged, and long texts are not truncated. Null ids sort last,
    and ties on id are broken by a hash of the text. Rows with the same id and text are treated as
    one document and get the same result. Empty input produces empty output.
    """
    chunks = docs.select(
        *document_key_columns(id_col, text_col), to_valid_utf8(text_col)
    ).mapInArrow(lambda batches: _chunk_batches(batches, chunker), _CHUNKS_SCHEMA)
    # Only a chunk's first occurrence per batch needs a global comparison, so salt the rest to avoid
    # skew. Even a very common passage then sends at most one row per batch to any single task.
    salted_digest = when(col("seen"), xxhash64(*DOCUMENT_KEY, "start")).otherwise(
        col("digest")
    )
    digest_window = Window.partitionBy("digest", "size").orderBy(*DOCUMENT_KEY, "start")
    duplicate_spans = (
        chunks.withColumn("digest", salted_digest)
        .withColumn("place", rank().over(digest_window))
        .filter(col("seen") | (col("place") > 1))
        .select(*DOCUMENT_KEY, "start", (col("start") + col("size")).alias("end"))
    )
    return remove_spans(
        docs, duplicate_spans, _remove_word_aligned_spans, id_col, text_col
    )


def _reach(
    code_points: np.ndarray, starts: np.ndarray, n_chars: int, n_words: int
) -> np.ndarray:
    """Return the end offset of the window at each start.

    A window ends after ``n_chars`` characters or ``n_words`` word starts, whichever comes first.
    If the text ends before either limit, the offset is greater than the text length.
    """
    is_space = _IS_SPACE.take(code_points, mode="clip")
    is_word_start = ~is_space
    is_word_start[1:] &= is_space[:-1]
    first_char_ends = np.append(np.flatnonzero(is_word_start) + 1, len(code_points) + 1)
    words_before = np.concatenate([[0], np.cumsum(is_word_start)])[starts]
    return np.minimum(
        starts + n_chars, first_char_ends.take(words_before + n_words - 1, mode="clip")
    )


def _window_argmin(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum in each window ``[n, ends[n])``."""
    window_minima = np.empty(len(ends), np.int64)
    widths = ends - np.arange(len(ends))
    minima = values.astype(np.int64) << 32 | np.arange(len(values))
    block_size = 1
    while block_size <= widths.max(initial=0):
        starts = np.flatnonzero((block_size <= widths) & (widths < 2 * block_size))
        window_minima[starts] = np.minimum(
            minima[starts], minima[ends[starts] - block_size]
        )
        minima = np.minimum(minima[:-block_size], minima[block_size:])
        block_size = 2 * block_size
    return window_minima & 0xFFFFFFFF


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    """Yield a batch of chunks for each non-empty batch of documents.

    Duplicates within a batch are flagged as ``seen`` and merged when adjacent or overlapping.
    """
    for batch in filter(len, batches):
        doc_ids, versions, texts = zip(*sorted(set(zip(*batch.to_pydict().values()))))
        starts, ends, digests = zip(*map(chunker.digests, texts))
        doc_indices = np.repeat(np.arange(len(texts)), list(map(len, starts)))
        starts, ends, digests = map(np.concatenate, (starts, ends, digests))
        seen = np.ones(len(digests), bool)
        extends_previous = np.zeros(len(digests), bool)
        seen[np.unique(digests, return_index=True)[1]] = False
        is_contiguous = (doc_indices[1:] == doc_indices[:-1]) & (
            starts[1:] <= ends[:-1]
        )
        extends_previous[1:] = seen[1:] & seen[:-1] & is_contiguous
        is_span_start = ~extends_previous
        is_span_end = ~np.roll(extends_previous, -1)
        yield pa.record_batch(
            {
                "doc": np.array(doc_ids)[doc_indices[is_span_start]],
                "version": np.array(versions)[doc_indices[is_span_start]],
                "start": starts[is_span_start].astype(np.int32),
                "size": (ends[is_span_end] - starts[is_span_start]).astype(np.int32),
                "digest": digests[is_span_start].view(np.int64),
                "seen": seen[is_span_start],
            }
        )


def _remove_word_aligned_spans(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """Shrink the spans to word boundaries where possible, then remove them from the text."""
    removed = []
    for start, end in spans:
        if start > 0 and (word_match := _REST_OF_WORD.match(text, start - 1)):
            start = word_match.end()
        reversed_tail = text[max(end - MAX_WORD_LENGTH - 1, 0) : end][::-1]
        if end < len(text) and (word_match := _REST_OF_WORD.match(reversed_tail)):
            end -= word_match.end() - 1
        if start < end:
            removed.append((start, end))
    return (
        "".join(text[start:end] for start, end in between(removed, len(text))),
        removed,
    )
