"""Recompress a batch of texts into symbols that are shared by identical passages.

Rounds alternate between compressing runs of one symbol and compressing pairs of a "left" and a "right"
symbol (Jez, "Recompression", 2016). A symbol's name is a hash of its parts, and its side is a hash of
its name and the round, so names are consistent across tasks and executors without a shared dictionary.

Two copies of a passage are parsed identically except near their boundaries. Each symbol therefore tracks
the range of windows that determine it, meaning those that produce it regardless of surrounding context.
A run's name excludes its length, because runs at a window's boundaries may extend beyond the window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tillwise.llm.batches import (
    WordBatch,
    pair_hash,
    run_starts,
    splitmix64,
    expand_spans,
)

# Symbols of this many bytes rarely repeat by chance; those under half this size are not worth looking up.
MIN_ANCHOR_BYTES = 24


class Symbols(NamedTuple):
    """One level of the parse. Windows ``first`` to ``last`` determine a symbol; ``weight`` is its size in bytes."""

    name: np.ndarray
    weight: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(field[indices] for field in self))


def _compress_runs(symbols: Symbols) -> Symbols:
    is_run_start = run_starts(symbols.name)
    is_run_start[1:] |= symbols.first[1:] > symbols.last[:-1]
    return symbols.take(np.flatnonzero(is_run_start))._replace(
        last=symbols.last[np.roll(is_run_start, -1)]
    )


def _compress_pairs(symbols: Symbols, round_no: int) -> tuple[Symbols, Symbols]:
    """Merge adjacent left/right symbols and return the next parse level and its new pairs.

    The result for a left symbol depends on its right neighbor and vice versa, so a
    window must determine that neighbor too.
    """
    is_left = splitmix64(symbols.name + np.uint64(round_no)).view(np.int64) < 0
    neighbors = np.arange(len(is_left)) + np.where(is_left, 1, -1)
    in_bounds = (neighbors >= 0) & (neighbors < len(neighbors))
    neighbors *= in_bounds
    first = np.maximum(symbols.first, symbols.first[neighbors])
    last = np.minimum(symbols.last, symbols.last[neighbors])
    is_determined = in_bounds & (first <= last)
    is_paired = is_left != is_left[neighbors]

    pair_starts = np.flatnonzero(is_determined & is_paired & is_left)
    level = Symbols(symbols.name.copy(), symbols.weight.copy(), first, last)
    level.name[pair_starts] = pair_hash(
        symbols.name[pair_starts], symbols.name[pair_starts + 1]
    )
    level.weight[pair_starts] += symbols.weight[pair_starts + 1]
    return level.take(
        np.flatnonzero(is_determined & (is_left | ~is_paired))
    ), level.take(pair_starts)


def _iter_pair_symbols(words: WordBatch, width: int) -> Iterator[Symbols]:
    """Yield each round's new pairs. Every round shortens the sequence a window determines, so there are at most ``width`` rounds."""
    positions = np.arange(len(words.owner))
    first = np.maximum(positions - width + 1, words.bounds[words.owner]).astype(
        np.int32
    )
    last = np.minimum(positions, words.bounds[words.owner + 1] - width).astype(np.int32)
    symbols = Symbols(
        words.hashes(), pc.binary_length(words.strings).to_numpy(), first, last
    )
    symbols = symbols.take(np.flatnonzero(first <= last))
    for round_no in count():
        symbols, pairs = _compress_pairs(_compress_runs(symbols), round_no)
        yield pairs
        if not len(symbols.name):
            return


def select_anchors(words: WordBatch, width: int) -> Symbols:
    """Return an anchor symbol for nearly every window of ``width`` words, with the range of windows that use it.

    The anchor depends only on the window's own words. Of the symbols the window determines, it is one
    of at least ``MIN_ANCHOR_BYTES`` from the earliest round, or otherwise the largest. Identical windows
    therefore get the same anchor name at any position, and adjacent windows usually share an anchor.
    """
    pairs_by_round = [
        pairs.take(np.flatnonzero(2 * pairs.weight >= MIN_ANCHOR_BYTES))
        for pairs in _iter_pair_symbols(words, width)
    ]
    pairs = Symbols(*map(np.concatenate, zip(*pairs_by_round)))
    round_priority = np.repeat(
        np.arange(width, 0, -1)[: len(pairs_by_round)],
        [len(symbols.name) for symbols in pairs_by_round],
    )
    scores = np.where(
        pairs.weight >= MIN_ANCHOR_BYTES,
        MIN_ANCHOR_BYTES + round_priority,
        pairs.weight,
    )
    # Pack one integer key that sorts by score, breaks ties by hash and holds the pair's index in its low bits.
    sort_keys = (
        scores << 48
        | (pairs.name >> np.uint64(48)).view(np.int64) << 32
        | np.arange(len(scores))
    )

    n_windows = pairs.last - pairs.first + 1
    best_keys = np.zeros(len(words.owner), np.int64)
    np.maximum.at(
        best_keys, expand_spans(pairs.first, n_windows), np.repeat(sort_keys, n_windows)
    )
    is_run_start = run_starts(best_keys)
    first = np.flatnonzero(is_run_start & (best_keys > 0))
    last = np.flatnonzero(np.roll(is_run_start, -1) & (best_keys > 0))
    return pairs.take(best_keys[first] & 0xFFFFFFFF)._replace(first=first, last=last)
