"""Exact fixed-radius neighbour counts for each customer, computed without enumerating pairs.

A fixed radius covers a fixed fraction of all customers, so the number of pairs grows quadratically.
Instead, a region fully inside the radius contributes its total weight, and a point is sent only to the
tiles that its search sphere partially overlaps. Recency and frequency are integers, so a tile's sorted
points form runs (stacks) that differ only in spend, and each run is counted with two binary searches.

Tiles are as large as a task can hold, since a sphere then overlaps fewer of them. Nearby query points are
batched into one row of arrays per target tile, and each tile streams these batches against its resident points.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import (
    column,
    matrix,
    squared_distances,
    squared_distance_to_box,
)
from tillwise.functions.geometry import AXES, BOUNDARY_TOLERANCE_FACTOR
from tillwise.operators.neighbours.tiling import (
    Tiling,
    deduplicate_points,
    sample_for_tiles,
    choose_tile_size,
)
from tillwise.runtime import arrow_schema, broadcast_if_small, checkpoint

_TILE_POINTS, _PARTY_POINTS = 1 << 21, 1 << 15
# Maximum run length for brute-force comparison, and the number of points compared per chunk.
_LOW_STACK, _LOOSE_AT_ONCE = 4, 64

_COORDINATES = ", ".join(f"{axis} array<double>" for axis in AXES)
# Resident rows hold point weights and the total weight of the regions fully inside each point's radius.
# Query rows hold ``places``, the delta-encoded indices of their points within their home tile.
_PARTY_SCHEMA = f"tile int, home int, {_COORDINATES}, weights array<bigint>, enclosed array<bigint>, places array<int>"
_ANSWER_SCHEMA = f"tile int, {_COORDINATES}, places array<int>, counts array<bigint>"
_COUNT_SCHEMA = "x double, y double, z double, n_neighbours bigint"


class _SortedTilePoints:
    """A range-counting index over a tile's weighted points, which must be sorted by x, y and z."""

    def __init__(self, points: np.ndarray, weights: np.ndarray):
        self.points = points
        self.weights = weights
        self.running = np.append(0, weights.cumsum())
        self.spends = points[:, 2].copy()
        run_starts = np.flatnonzero(
            np.diff(points[:, :2], axis=0, prepend=np.inf).any(axis=1)
        )
        run_lengths = np.diff(run_starts, append=len(points))
        self.tall = np.column_stack([run_starts, run_starts + run_lengths])[
            run_lengths > _LOW_STACK
        ]
        self.loose = np.flatnonzero(np.repeat(run_lengths <= _LOW_STACK, run_lengths))

    def count(self, queries: np.ndarray, radius: float) -> np.ndarray:
        """Return the total weight within ``radius`` of each query point. Queries must be sorted by x."""
        (x, y, z), counts = queries.T.copy(), np.zeros(len(queries), dtype=np.int64)
        squared_radius = radius * radius * BOUNDARY_TOLERANCE_FACTOR
        margin = 1.001 * radius
        low = queries.min(axis=0)
        high = queries.max(axis=0)
        run_xy = self.points[self.tall[:, 0], :2]
        for start, end in self.tall[
            ((run_xy >= low[:2] - margin) & (run_xy <= high[:2] + margin)).all(axis=1)
        ]:
            (run_x, run_y, _), spends = self.points[start], self.spends[start:end]
            first, last = x.searchsorted([run_x - margin, run_x + margin])
            squared_z_radius = (
                squared_radius
                - (x[first:last] - run_x) ** 2
                - (y[first:last] - run_y) ** 2
            )
            nearby = np.flatnonzero(squared_z_radius >= 0)
            query_z = z[first + nearby]
            z_radius = np.sqrt(squared_z_radius[nearby])
            upper = spends.searchsorted(query_z + z_radius, "right")
            lower = spends.searchsorted(query_z - z_radius)
            counts[first + nearby] += (
                self.running[start + upper] - self.running[start + lower]
            )

        candidates = self.loose[
            squared_distance_to_box(self.points[self.loose], low, high)
            <= squared_radius
        ]
        for chunk in (
            candidates[i : i + _LOOSE_AT_ONCE]
            for i in range(0, len(candidates), _LOOSE_AT_ONCE)
        ):
            nearby = slice(
                *x.searchsorted(self.points[chunk[[0, -1]], 0] + [-margin, margin])
            )
            counts[nearby] += self.weights[chunk] @ (
                squared_distances(self.points[chunk], queries[nearby]) <= squared_radius
            )
        return counts


def _extract_values(row: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return row[name][0].values.to_numpy()


def _extract_points(row: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([_extract_values(row, axis) for axis in AXES])


def _count_tile_neighbours(
    batches: Iterator[pa.RecordBatch], radius: float, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Count each query's neighbours in one tile. The resident row must come first; its points are passed through."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        if row["weights"][0].is_valid:
            tile_points = _SortedTilePoints(
                _extract_points(row), _extract_values(row, "weights")
            )
            result = {axis: _extract_values(row, axis) for axis in AXES} | {
                "counts": _extract_values(row, "enclosed")
            }
        else:
            result = {
                "places": _extract_values(row, "places"),
                "counts": tile_points.count(_extract_points(row), radius),
            }
        yield pa.RecordBatch.from_pylist(
            [result | {"tile": row["home"][0].as_py()}], schema
        )


def _sum_partial_counts(answers: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the partial neighbour counts for one tile's points. The resident row must come first."""
    rows = (batch[i : i + 1] for batch in answers for i in range(len(batch)))
    if resident_row := next(rows, None):
        counts = _extract_values(resident_row, "counts").copy()
        for row in rows:
            counts[_extract_values(row, "places").cumsum()] += _extract_values(
                row, "counts"
            )
        yield pa.record_batch(
            [*_extract_points(resident_row).T, counts], [*AXES, "n_neighbours"]
        )


def _compute_node_bounds_and_weights(
    unique_points: DataFrame, tiling: Tiling
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the minimum bounding box and total weight of the points under each node of the tiling."""
    bound_exprs = [
        f"{agg}({axis}) AS {agg}_{axis}" for agg in ("min", "max") for axis in AXES
    ]
    tile_stats = (
        unique_points.groupBy("tile")
        .agg(F.sum("weight").alias("weight"), *map(F.expr, bound_exprs))
        .toArrow()
    )
    shape = (len(tiling.leaves), len(AXES))
    tile_ids = column(tile_stats, "tile")
    low = np.full(shape, np.inf)
    high = np.full(shape, -np.inf)
    weight = np.zeros(shape[0], dtype=np.int64)
    low[tile_ids], high[tile_ids] = (
        matrix(tile_stats, [f"{agg}_{axis}" for axis in AXES]) for agg in ("min", "max")
    )
    weight[tile_ids] = column(tile_stats, "weight")
    return (
        tiling.fold(low, np.minimum),
        tiling.fold(high, np.maximum),
        tiling.fold(weight, np.add),
    )


def count_neighbours(
    points: DataFrame, radius: float, per_tile: int | None = None
) -> DataFrame:
    """Return each customer's ``n_neighbours``: the number of customers at most ``radius`` away, including itself."""
    squared_radius = radius * radius * BOUNDARY_TOLERANCE_FACTOR
    unique_points = checkpoint(deduplicate_points(points).drop("id"))
    tiling = Tiling.of(
        matrix(
            sample_for_tiles(
                unique_points,
                per_tile
                or choose_tile_size(unique_points, unique_points.count(), _TILE_POINTS),
            )
        )
    )
    low, high, node_weights = _compute_node_bounds_and_weights(
        tiling.with_tile(unique_points), tiling
    )
    routed_schema = arrow_schema(_PARTY_SCHEMA)
    result_schema = arrow_schema(_ANSWER_SCHEMA)

    def find_boundary_tiles(
        queries: np.ndarray, enclosed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        def visit_nodes(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            centres = queries[rows]
            box = (low[nodes], high[nodes])
            # Swapping the box's bounds gives the distance to its farthest corner.
            is_enclosed = squared_distance_to_box(centres, *box[::-1]) <= squared_radius
            np.add.at(enclosed, rows[is_enclosed], node_weights[nodes[is_enclosed]])
            return ~is_enclosed & (
                squared_distance_to_box(centres, *box) <= squared_radius
            )

        return tiling.reach(len(queries), visit_nodes)

    def build_routed_rows(tile: pa.Table) -> Iterator[dict]:
        home_tile = tile["tile"][0].as_py()
        tile_points = matrix(tile)
        enclosed = np.zeros(len(tile), dtype=np.int64)
        for start in range(0, len(tile_points), _PARTY_POINTS):
            rows, tiles = find_boundary_tiles(
                tile_points[start : start + _PARTY_POINTS],
                enclosed[start : start + _PARTY_POINTS],
            )
            for target_tile in np.unique(tiles):
                indices = start + np.sort(rows[tiles == target_tile])
                yield dict(
                    zip(AXES, tile_points[indices].T),
                    tile=target_tile,
                    home=home_tile,
                    places=np.diff(indices, prepend=0),
                )
        yield dict(
            zip(AXES, tile_points.T),
            tile=home_tile,
            home=home_tile,
            weights=column(tile, "weight"),
            enclosed=enclosed,
        )

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tile_batches := list(batches):
            tile = pa.Table.from_batches(tile_batches).sort_by(
                [(axis, "ascending") for axis in AXES]
            )
            yield from (
                pa.RecordBatch.from_pylist([row], routed_schema)
                for row in build_routed_rows(tile)
            )

    def repartition_by_tile(df: DataFrame) -> DataFrame:
        return df.repartitionById(len(tiling.leaves), "tile")

    residents_first = F.col("places").isNotNull()
    routed = repartition_by_tile(
        repartition_by_tile(tiling.with_tile(unique_points)).mapInArrow(
            route_to_tiles, _PARTY_SCHEMA
        )
    )
    count_in_tile = partial(_count_tile_neighbours, radius=radius, schema=result_schema)
    partial_counts = repartition_by_tile(
        routed.sortWithinPartitions(residents_first).mapInArrow(
            count_in_tile, _ANSWER_SCHEMA
        )
    )
    counts = checkpoint(
        partial_counts.sortWithinPartitions(residents_first).mapInArrow(
            _sum_partial_counts, _COUNT_SCHEMA
        )
    )
    return points.join(broadcast_if_small(counts), list(AXES)).select(
        "customer_id", "n_neighbours"
    )
