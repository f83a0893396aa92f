"""Spatially partition points into tiles with roughly equal point counts.

This is range partitioning in three dimensions, with boundaries chosen from a bounded sample. The
sample only affects which task processes a point, never the results. Callers deduplicate points
first, so customers with identical coordinates cannot cause partition skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import matrix
from tillwise.functions.geometry import AXES
from tillwise.operators.neighbours.search import NodePredicate, find_matching_leaves
from tillwise.runtime import get_parallelism

SAMPLES_PER_TILE = 48

_MIN_TILE_POINTS, _USUAL_TILE_POINTS = 512, 65_536
_MAX_TILES = 32_768


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Return one row per distinct point, with its customer count (``weight``) and lowest customer ID (``id``)."""
    return points.groupBy(*AXES).agg(
        F.min("customer_id").alias("id"), F.count("*").alias("weight")
    )


def choose_tile_size(
    df: DataFrame, n_points: int, target_size: int = _USUAL_TILE_POINTS
) -> int:
    """Choose the number of points per tile, aiming to use all cores while capping the tile count."""
    per_core = min(max(n_points / get_parallelism(df), _MIN_TILE_POINTS), target_size)
    return math.ceil(max(per_core, n_points / _MAX_TILES))


def sample_for_tiles(df: DataFrame, tile_size: int, seed: int = 0) -> pa.Table:
    """Collect a sample of about ``SAMPLES_PER_TILE`` rows for every ``tile_size`` input rows."""
    return df.sample(
        fraction=min(1.0, SAMPLES_PER_TILE / tile_size), seed=seed
    ).toArrow()


def _find_best_split(points: np.ndarray, quantile: float) -> tuple[int, float] | None:
    """Return an ``(axis, threshold)`` near ``quantile``, if any, preferring high variance and balanced splits."""
    best_split, best_score = None, 0.0
    for axis, values in enumerate(np.sort(points, axis=0).T):
        candidates = np.flatnonzero(np.diff(values)) + 1
        if len(candidates):
            idx = candidates[np.abs(candidates - quantile * len(values)).argmin()]
            score = values.std() * min(idx, len(values) - idx)
            if score > best_score:
                midpoint = (values[idx - 1] + values[idx]) / 2
                best_split = (
                    axis,
                    midpoint if midpoint > values[idx - 1] else values[idx],
                )
                best_score = score
    return best_split


@dataclass(frozen=True)
class Tiling:
    """A binary space partitioning tree, stored as arrays indexed by node. The leaves are the tiles.

    The children of a node are ``child`` and ``child + 1``; ``child`` is 0 at a leaf.
    """

    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    axis: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, sample: np.ndarray, shift: float = 0.0) -> Tiling:
        """Build a tiling by repeatedly bisecting the sample. ``shift`` offsets the split quantile from the median."""
        low = [np.full(len(AXES), -np.inf)]
        high = [np.full(len(AXES), np.inf)]
        child, axes, leaves = [0], [0], []
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            split = (
                _find_best_split(points, 0.5 + shift)
                if len(points) > 1.4 * SAMPLES_PER_TILE
                else None
            )
            if split is None:
                leaves.append(node)
                continue
            axes[node], threshold = split
            child[node], axis_mask = len(low), np.arange(len(AXES)) == axes[node]
            low += [low[node], np.where(axis_mask, threshold, low[node])]
            high += [np.where(axis_mask, threshold, high[node]), high[node]]
            child += [0, 0]
            axes += [0, 0]
            is_right = points[:, axes[node]] >= threshold
            stack += [
                (child[node] + 1, points[is_right]),
                (child[node], points[~is_right]),
            ]
        return cls(*map(np.array, (low, high, child, axes, leaves)))

    def _tile_numbers(self, nodes: np.ndarray) -> np.ndarray:
        tile_ids = np.zeros(len(self.child), dtype=np.int32)
        tile_ids[self.leaves] = np.arange(len(self.leaves))
        return tile_ids[nodes]

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the tile containing each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.child[nodes[rows]] > 0]):
            left_child = self.child[nodes[rows]]
            axis = self.axis[nodes[rows]]
            nodes[rows] = left_child + (
                points[rows, axis] >= self.high[left_child, axis]
            )
        return self._tile_numbers(nodes)

    def reach(
        self, n_rows: int, predicate: NodePredicate
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all ``(rows, tile_ids)`` for which ``predicate(rows, nodes)`` holds from the root to the tile."""
        rows, nodes = find_matching_leaves(self.child, n_rows, predicate)
        return rows, self._tile_numbers(nodes)

    def fold(self, tile_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate per-tile values bottom-up with ``combine``, returning a value for every node."""
        node_values = np.zeros(
            (len(self.child), *tile_values.shape[1:]), dtype=tile_values.dtype
        )
        node_values[self.leaves] = tile_values
        for node in np.flatnonzero(self.child)[::-1]:
            node_values[node] = combine(
                node_values[self.child[node]], node_values[self.child[node] + 1]
            )
        return node_values

    def with_tile(self, df: DataFrame) -> DataFrame:
        """Add a ``tile`` column with each row's tile ID."""

        def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("tile", pa.array(self.locate(matrix(batch))))

        return df.mapInArrow(assign_tiles, f"{df.schema.toDDL()}, tile int")

    def per_tile(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Repartition by ``tile`` and apply ``func`` to each tile in a separate task."""
        return (
            df.repartitionById(len(self.leaves), "tile")
            .groupBy("tile")
            .applyInArrow(func, schema)
        )
