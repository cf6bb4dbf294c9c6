"""Define the near-duplicate similarity criterion and apply it to the rows of a tile."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ledgerwatch.llm.hyperminhash import BUCKETS, Sketches, shingle_set, sketch

# Prune a pair on its estimate only if that is this many standard errors below the threshold.
STANDARD_ERRORS = 5

# Sentinel band for tiles whose members were not grouped by a single LSH band.
NO_BAND = -1


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Candidate pairs match on a band of ``band_registers`` registers. With the defaults, the false
    negative rate is about one in a million at the threshold and one in 600 million at 0.8.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    band_registers: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if self.shingle_words < 1 or not 1 <= self.band_registers <= BUCKETS:
            raise ValueError(
                f"A shingle needs a word, and a band 1 to {BUCKETS} registers"
            )

    @property
    def bands(self) -> int:
        return BUCKETS // self.band_registers

    @property
    def fraction(self) -> tuple[int, int]:
        """The threshold as a numerator and denominator, for exact integer comparisons."""
        return round(self.threshold * 10**6), 10**6

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard threshold."""
        numerator, denominator = self.fraction
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return overlap * denominator >= numerator * (len(left) + len(right) - overlap)

    def plausible_seats(self, tile: list[dict]) -> Iterator[dict]:
        """Return the tile rows that are in at least one candidate pair, based on their sketches."""
        sketches = Sketches(*zip(*((row["sketch"], row["n_shingles"]) for row in tile)))
        candidate_mask = np.zeros(len(tile), bool)
        for i, candidates in self._candidates(tile, sketches):
            candidate_mask[i] = candidate_mask[candidates] = True
        return (row for row, is_candidate in zip(tile, candidate_mask) if is_candidate)

    def confirmed_links(self, tile: list[dict]) -> Iterator[tuple[int, int]]:
        """Return links between components, verified on full shingle sets. Omit redundant links."""
        shingle_sets = [shingle_set(row["text"], self.shingle_words) for row in tile]
        sketches = Sketches(
            list(map(sketch, shingle_sets)), list(map(len, shingle_sets))
        )
        labels = np.array([row["component"] for row in tile])
        for i, candidates in self._candidates(tile, sketches):
            for j in candidates[labels[candidates] != labels[i]].tolist():
                if labels[j] != labels[i] and self.links(
                    shingle_sets[i], shingle_sets[j]
                ):
                    min_label, max_label = sorted((labels[i], labels[j]))
                    labels[labels == max_label] = min_label
        links = {
            (row["component"], min_label)
            for row, min_label in zip(tile, labels.tolist())
        }
        return (link for link in sorted(links) if link[0] != link[1])

    def _candidates(
        self, tile: list[dict], sketches: Sketches
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each row index with the later, comparable rows that pass the similarity estimate.

        A pair that matches on several bands is a candidate only in the first of them.
        """
        sides, components = np.array(
            [(row["side"], row["component"]) for row in tile]
        ).T
        sizes, band = sketches.sizes, tile[0]["band"]
        banded_registers = sketches.registers[:, : self.bands * self.band_registers]
        band_values = banded_registers.copy().view(
            f"V{banded_registers.itemsize * self.band_registers}"
        )
        numerator, denominator = self.fraction
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / BUCKETS)
        min_estimate = self.threshold - max(STANDARD_ERRORS * std_error, 1 / BUCKETS)
        for i in np.flatnonzero(sides != 2).tolist():
            min_sizes = np.minimum(sizes, sizes[i])
            max_sizes = np.maximum(sizes, sizes[i])
            is_comparable = (sides == 2 * sides[i]) & (components != components[i])
            is_comparable[:i] = False
            candidates = np.flatnonzero(
                is_comparable & (min_sizes * denominator >= max_sizes * numerator)
            )
            if len(candidates):
                candidates = candidates[sketches.jaccard(i, candidates) >= min_estimate]
            if len(candidates) and band > 0:
                candidates = candidates[
                    (band_values[candidates, :band] != band_values[i, :band]).all(
                        axis=1
                    )
                ]
            if len(candidates):
                yield i, candidates
