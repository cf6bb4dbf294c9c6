"""Integer hashing on NumPy arrays, deterministic across machines and versions."""

import numpy as np
from xxhash import xxh3_64_intdigest

# The two multipliers of the SplitMix64 finalizer.
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with full avalanche."""
    values = (values ^ values >> 30) * _FIRST
    values = (values ^ values >> 27) * _SECOND
    return values ^ values >> 31


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return one hash for each window of ``ngram_size`` consecutive 64-bit hashes."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:ngram_count]
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes * _FIRST + hashes[offset : offset + ngram_count]
    return mix64(ngram_hashes)


def hash_each(values: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def random_table(size: int, seed: int) -> np.ndarray:
    """Return a deterministic table of pseudorandom 64-bit values."""
    return mix64(np.arange(1, size + 1, dtype=np.uint64) + np.uint64(seed << 32))


def window_minima_mask(values: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of values that are the minimum of any sliding window of size ``width``.

    Ties are included. Values must be unsigned. With fewer than ``width``, the mask is all false.
    """
    if len(values) < width:
        return np.zeros(len(values), bool)
    padding = np.zeros(width - 1, values.dtype)
    minima = np.concatenate(
        [padding, _sliding_reduce(np.minimum, values, width), padding]
    )
    return values == _sliding_reduce(np.maximum, minima, width)


def _sliding_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width += step
    return values
