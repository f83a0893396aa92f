"""NumPy and Arrow helpers for processing size-limited text batches within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one hash."""
    return splitmix64(left * _GOLDEN_GAMMA + right.astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = pair_hash(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at index 0 and wherever any of the equal-length arrays changes value."""
    starts = np.zeros(len(columns[0]), dtype=bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def positions_in_runs(starts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given a mask of run starts."""
    indices = np.arange(len(starts))
    return indices - np.maximum.accumulate(indices * starts)


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges of the given spans."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def intersection_counts(
    set_ids: np.ndarray, values: np.ndarray, n_sets: int, chunk_size: int = 4096
) -> np.ndarray:
    """Return the intersection size of each pair of different sets, given unique ``(set_id, value)`` pairs."""
    order = np.argsort(values)
    starts = run_starts(values[order])
    is_shared = ~(starts & np.roll(starts, -1))
    set_ids = set_ids[order[is_shared]]
    value_ids = np.cumsum(starts[is_shared]) - 1
    counts = np.zeros((n_sets, n_sets))
    for chunk in np.split(
        np.arange(len(set_ids)), np.flatnonzero(run_starts(value_ids // chunk_size))
    )[1:]:
        col_indices = value_ids[chunk] % chunk_size
        incidence = np.zeros((n_sets, col_indices[-1] + 1), np.float32)
        incidence[set_ids[chunk], col_indices] = 1
        counts += incidence @ incidence.T
    return counts


def arrow_type(ddl: str) -> pa.DataType:
    """Convert a Spark DDL type string to the corresponding Arrow type."""
    return to_arrow_type(DataType.fromDDL(ddl))


def list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(lengths, include_initial=True, dtype=np.int32), values
    )


class WordBatch(NamedTuple):
    """The flattened words of a batch. Word ``i`` is in text ``owner[i]``; text ``t`` starts at ``bounds[t]``."""

    strings: pa.Array
    owner: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        strings = word_lists.flatten()
        non_empty = pc.not_equal(pc.binary_length(strings), 0)
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        return cls(
            strings.filter(non_empty),
            text_indices,
            np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        encoded = self.strings.cast(pa.binary()).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))[
            encoded.indices.to_numpy()
        ]


class BoundedCache(dict):
    """Memoizes a function for short keys, evicting all entries when the cache is full."""

    CAPACITY = 400_000
    LONGEST_KEY = 64

    def __init__(self, function: Callable[[Any], Any]) -> None:
        super().__init__()
        self.function = function

    def __missing__(self, key: Hashable) -> Any:
        value = self.function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.CAPACITY:
                self.clear()
            self[key] = value
        return value
