"""Compute Order MinHash sketches of word shingles and verify candidates by banded alignment.

Standard MinHash treats a text as a set. Order MinHash (Marcais et al., "Locality-sensitive hashing for the
edit distance", 2019) labels each shingle with its occurrence index, selects several minima per hash function
and preserves their order, so sketches match only if the shingles appear in the same order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm.batches import (
    WordBatch,
    pair_hash,
    positions_in_runs,
    run_starts,
    splitmix64,
    window_hashes,
)

_MATRIX_CELLS = 1 << 22
_INITIAL_BAND_WIDTH = 16


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Make a text's shingles unique by hashing each with its zero-based occurrence index."""
    order = np.argsort(shingles, kind="stable")
    occurrence = np.empty(len(shingles), np.int64)
    occurrence[order] = positions_in_runs(run_starts(shingles[order]))
    return pair_hash(shingles, occurrence)


def banded_matches(short: np.ndarray, long: np.ndarray, skips: int) -> int:
    """Return the longest common subsequence length within a band covering up to ``skips`` deletions from ``short``."""
    lcs_lengths = np.zeros(len(long) + 1, np.int32)
    for i, shingle in enumerate(short):
        low = max(i - skips, 0)
        high = min(i + len(long) - len(short) + skips + 1, len(long))
        band_scores = np.maximum(
            lcs_lengths[low + 1 : high + 1],
            lcs_lengths[low:high] + (long[low:high] == shingle),
        )
        np.maximum.accumulate(band_scores, out=lcs_lengths[low + 1 : high + 1])
    return int(lcs_lengths[-1])


def has_common_subsequence(
    left: np.ndarray, right: np.ndarray, min_length: int
) -> bool:
    """Return whether two sequences have a common subsequence of at least ``min_length`` items.

    Items found in only one sequence are dropped and the common prefix and suffix are trimmed first, which
    resolves most near duplicates. The remainder is aligned in a band that widens until it yields enough
    matches or covers every feasible alignment.
    """
    short, long = sorted(
        (left[np.isin(left, right)], right[np.isin(right, left)]), key=len
    )
    for _ in range(2):
        prefix_length = int(np.append(short != long[: len(short)], True).argmax())
        short = short[prefix_length:][::-1]
        long = long[prefix_length:][::-1]
        min_length = min_length - prefix_length
    if min_length <= 0 or min_length > len(short):
        return min_length <= 0
    skips = _INITIAL_BAND_WIDTH
    max_skips = len(short) - min_length
    while banded_matches(short, long, min(skips, max_skips)) < min_length:
        if skips >= max_skips:
            return False
        skips *= 8
    return True


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity and sketch parameters for near-duplicate detection.

    Similarity is an order-aware Jaccard index: the number of aligned shingles divided by the total
    shingles in both texts, counting aligned ones once. With the defaults, the LSH false negative rate
    is 1 in 17,000 for pairs exactly at the threshold and negligible at a similarity of 0.9.

    Attributes:
        shingle_words: Number of lowercased words per shingle. A shorter text forms a single shingle.
        threshold: Minimum similarity for two texts to be near duplicates.
        minima: Number of minimum-hash shingles per sample, kept in text order.
        samples: Number of samples per band. All must match for the band to match.
        bands: Number of LSH bands. A pair becomes a candidate if any band matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    minima: int = 3
    samples: int = 2
    bands: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.minima, self.samples, self.bands) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all counts positive."
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return splitmix64(np.arange(self.bands * self.samples)).astype(
            np.uint32
        ) | np.uint32(1)

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the shingle hashes of each text, in text order."""
        words = WordBatch.of(pc.utf8_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        windows = window_hashes(hashes, width)
        return [
            (
                windows[start : end - width + 1]
                if end - start >= width
                else window_hashes(
                    np.append(hashes[start:end], np.uint64(0)), end - start + 1
                )
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band by hashing its samples' minimum-hash shingles in text order."""
        labelled_hashes = labelled(shingles).astype(np.uint32)
        min_indices = np.empty(
            (len(self._multipliers), min(self.minima, len(labelled_hashes))), np.intp
        )
        chunk_size = max(_MATRIX_CELLS // len(labelled_hashes), 1)
        for start in range(0, len(min_indices), chunk_size):
            permuted_hashes = (
                self._multipliers[start : start + chunk_size, None] * labelled_hashes
            )
            for indices in min_indices[start : start + chunk_size].T:
                indices[:] = permuted_hashes.argmin(axis=1)
                permuted_hashes[np.arange(len(permuted_hashes)), indices] = np.iinfo(
                    np.uint32
                ).max
        signature = shingles[np.sort(min_indices, axis=1)].ravel()
        return (
            pair_hash(signature, np.arange(len(signature)))
            .reshape(self.bands, -1)
            .sum(axis=1)
            .view(np.int64)
        )

    def needed(self, n_shingles: np.ndarray | int) -> np.ndarray:
        """Return the aligned shingle count required to meet the threshold for two texts with ``n_shingles`` in total."""
        return np.ceil(n_shingles * self.threshold / (1 + self.threshold) - 1e-7)

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences meet the similarity threshold."""
        return has_common_subsequence(
            left, right, int(self.needed(len(left) + len(right)))
        )
