"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

The leading bits of a hash select a bucket. Each bucket stores its minimum hash in floating-point
form: the leading zero count and the mantissa bits after the first set bit. This reduces a register
from 64 bits to 16 at the cost of occasional collisions between different minima, which the Jaccard
similarity estimate corrects for.
"""

from collections.abc import Sequence

import numpy as np

from ledgerwatch.llm.hashing import compute_ngram_hashes, hash_each, random_table

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
REGISTER_BYTES = 2

# Number of hash bits compared within a bucket. A double can represent this many exactly.
_RANKED_BITS = 52


def _build_densification_table() -> np.ndarray:
    """Build a table of ``rank << BUCKET_BITS | source``, indexed by source and target bucket.

    Each bucket ranks itself first.
    """
    priorities = random_table(BUCKETS**2, seed=3).reshape(BUCKETS, BUCKETS)
    np.fill_diagonal(priorities, 0)
    ranks = priorities.argsort(axis=0).argsort(axis=0)
    return (ranks << BUCKET_BITS | np.arange(BUCKETS)[:, None]).astype(np.uint16)


_DENSIFICATION_TABLE = _build_densification_table()


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all word shingles after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with fewer than ``shingle_words`` words yields one
    shingle, and a blank text yields none.
    """
    word_hashes = hash_each(text.lower().split())
    shingles = np.sort(
        compute_ngram_hashes(word_hashes, max(min(shingle_words, len(word_hashes)), 1))
    )
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


def sketch(shingles: np.ndarray) -> bytes:
    """Encode a non-empty ``shingle_set`` as registers followed by a bucket occupancy bitmap.

    Densification copies into each empty bucket the register of its top-ranked occupied bucket
    (Shrivastava, 2017). Each register therefore matches between two texts with probability equal to
    their similarity, even for very short texts.
    """
    buckets = (shingles >> 64 - BUCKET_BITS).astype(np.intp)
    is_minimum = np.concatenate([[True], buckets[1:] != buckets[:-1]])
    occupied_buckets = buckets[is_minimum]
    min_hashes = shingles[is_minimum] << BUCKET_BITS >> 64 - _RANKED_BITS | 1
    fraction, bit_length = np.frexp(min_hashes.astype(float))
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(int)
    registers = np.zeros(BUCKETS, "<u2")
    registers[occupied_buckets] = (
        _RANKED_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    source_buckets = _DENSIFICATION_TABLE[occupied_buckets].min(axis=0) % BUCKETS
    return registers[source_buckets].tobytes() + np.packbits(registers != 0).tobytes()


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. This sums, over all leading zero
    counts, the probability that both minima have that count and the same quantised mantissa.
    """
    rate = size / BUCKETS
    other_rates = other_sizes / BUCKETS
    bounds = 0.5 ** np.arange(_RANKED_BITS + 1)
    exponent_probs = np.diff(np.exp(-np.outer(rate + other_rates, bounds)))
    bin_widths = bounds[1:] / 2**MANTISSA_BITS
    return (
        BUCKETS
        * rate
        * other_rates
        / (rate + other_rates)
        * (exponent_probs @ bin_widths)
    )


class Sketches:
    """A batch of sketches and their set sizes, stored as arrays for one-to-many comparison."""

    def __init__(self, sketches: Sequence[bytes], sizes: Sequence[int]):
        data = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        registers, bitmaps = np.hsplit(data, [BUCKETS * REGISTER_BYTES])
        self.registers = registers.copy().view("<u2")
        self.sizes = np.asarray(sizes)
        self._filled = bitmaps.copy().view(np.uint64)

    def jaccard(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between sketch ``index`` and each of ``other_indices``.

        The estimate is the number of matching registers minus expected collisions, divided by the
        number of buckets occupied in either sketch.
        """
        equal_mask = np.packbits(
            self.registers[other_indices] == self.registers[index], axis=1
        ).view(np.uint64)
        bitmap = self._filled[index]
        other_bitmaps = self._filled[other_indices]
        num_matches = np.bitwise_count(equal_mask & bitmap & other_bitmaps).sum(axis=1)
        num_occupied = np.bitwise_count(bitmap | other_bitmaps).sum(axis=1)
        sizes, size_indices = np.unique(self.sizes[other_indices], return_inverse=True)
        return (
            num_matches - expected_collisions(self.sizes[index], sizes)[size_indices]
        ) / num_occupied
