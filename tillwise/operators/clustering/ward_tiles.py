"""A single pass of Ward's method over all clusters, partitioned by tile.

Reciprocal nearest neighbours (by merge cost) are eventually merged regardless of other merges, so
such pairs can be merged in any tile and in any order without changing the tree. A task only has to
guarantee that no cluster missing from its input is a nearer neighbour.

A cluster is *resident* in the tile that contains its centroid. Each tile also receives a read-only *halo*:
the outside clusters with ``size * gap**2 <= threshold``, where the gap is their distance to the tile
and the threshold is chosen to bound the halo size. Merging a resident with any remaining cluster then
costs at least ``min(threshold, size * depth**2)``, where the depth is the resident's distance to the
tile boundary. Reciprocal nearest neighbours below that bound are merged repeatedly until none remain.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.functions.arrays import (
    column,
    resolve_roots,
    matrix,
    squared_distance_to_box,
)
from tillwise.functions.geometry import AXES
from tillwise.operators.neighbours.search import find_lowest_cost_points
from tillwise.operators.neighbours.tiling import (
    SAMPLES_PER_TILE,
    Tiling,
    sample_for_tiles,
)

# A cluster's lowest member id, size, centroid, and the increase in squared error from its last merge.
CLUSTER_COLUMNS = ("id", "weight", *AXES, "rise")
_CLUSTER_SCHEMA = "id bigint, weight bigint, x double, y double, z double, rise double"
# Adds the ``parent`` a cluster was merged into and its current ``root``. Both equal ``id`` for a root cluster.
MERGED_SCHEMA = f"{_CLUSTER_SCHEMA}, parent bigint, root bigint"


class _Tile:
    """The clusters of one tile, sorted by id so that breaking ties by row index favours the lowest id."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("id")
        self.ids = column(table, "id")
        self.means = matrix(table)
        self.weights = column(table, "weight").copy()
        self.rises = column(table, "rise").copy()
        self.resident = column(table, "resident")
        self.rows = np.arange(table.num_rows)
        self.parent, self.partner, self.cost = (
            self.rows.copy(),
            self.rows.copy(),
            np.full(table.num_rows, np.inf),
        )

    def _find_partners(self, query_rows: np.ndarray) -> None:
        """Update the nearest neighbour (``partner``) and merge ``cost`` of the given rows."""
        roots = np.flatnonzero(self.parent == self.rows)
        inv_weights = 1 / self.weights
        if len(roots) > 1:
            # The two best matches include the query itself at zero cost, unless two others also have zero cost.
            rows, costs = find_lowest_cost_points(
                self.means[query_rows],
                self.means[roots],
                2,
                inv_weights[query_rows],
                inv_weights[roots],
            )
            first, second = roots[rows].T
            self.partner[query_rows], self.cost[query_rows] = (
                np.where(first == query_rows, second, first),
                costs[:, 1],
            )

    def _join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge each right cluster into the corresponding left cluster."""
        self.weights[left] += self.weights[right]
        self.means[left] += (self.means[right] - self.means[left]) * (
            self.weights[right] / self.weights[left]
        )[:, None]
        # Keep costs strictly increasing so rounding errors cannot order a merge before its children.
        child_cost = np.maximum(self.rises[left], self.rises[right])
        cost = self.cost[left]
        self.rises[left] = self.rises[right] = np.where(
            cost > child_cost, cost, np.nextafter(child_cost, np.inf)
        )
        self.parent[right] = left

    def merge(
        self, cost_bound: Callable[[np.ndarray, np.ndarray], np.ndarray], spared: int
    ) -> None:
        """Merge reciprocal nearest neighbours with a cost below ``cost_bound(means, weights)`` until none remain.

        Each iteration excludes the ``spared`` highest-cost residents. This guarantees that at least
        ``spared - 1`` later merges cost more, so the top of the tree is left for the last tile.
        """
        stale = self.rows
        while len(stale):
            active = self.resident & (self.parent == self.rows)
            self._find_partners(stale[active[stale]])
            rows = np.flatnonzero(active)
            partner = self.partner[rows]
            limit = cost_bound(self.means[rows], self.weights[rows])
            eligible = np.zeros_like(active)
            eligible[rows] = self.cost[rows] < limit
            if spared:
                sort_keys = (
                    np.maximum(rows, partner),
                    np.minimum(rows, partner),
                    np.minimum(self.cost[rows], limit),
                )
                eligible[rows[np.lexsort(sort_keys)[-spared:]]] = False
            left = rows[
                eligible[rows]
                & eligible[partner]
                & (self.partner[partner] == rows)
                & (rows < partner)
            ]
            self._join(left, self.partner[left])
            # A merged cluster is never nearer than its nearer child, so only recompute rows that pointed to a child.
            changed = np.zeros_like(active)
            changed[left] = changed[self.partner[left]] = True
            stale = rows[changed[partner]]

    def to_table(self, parent: np.ndarray) -> pa.Table:
        """Return each resident's latest state (frozen once absorbed), with ``root`` resolved from ``parent``."""
        columns = (
            self.ids,
            self.weights,
            *self.means.T,
            self.rises,
            self.ids[self.parent],
        )
        roots = self.ids[resolve_roots(parent)]
        return pa.table([*columns, roots], [*CLUSTER_COLUMNS, "parent", "root"]).filter(
            self.resident
        )


def _find_halo_clusters(
    tiling: Tiling, thresholds: np.ndarray, clusters: pa.Table | pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return halo memberships as ``(rows, tiles)``, given the maximum threshold in each node's subtree."""
    means = matrix(clusters)
    weights = column(clusters, "weight")

    def is_within_threshold(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        squared_dists = squared_distance_to_box(
            means[rows], tiling.low[nodes], tiling.high[nodes]
        )
        return weights[rows] * squared_dists <= thresholds[nodes]

    rows, tiles = tiling.reach(len(means), is_within_threshold)
    is_halo = tiles != tiling.locate(means)[rows]
    return rows[is_halo], tiles[is_halo]


def _estimate_halo_thresholds(tiling: Tiling, sample: pa.Table) -> np.ndarray:
    """Estimate per-node thresholds that give each tile about half as many halo clusters as residents."""
    means = matrix(sample)
    weights = column(sample, "weight")
    target_halo_size = SAMPLES_PER_TILE // 2

    def compute_thresholds(rows: np.ndarray, tiles: np.ndarray) -> np.ndarray:
        """Compute the thresholds that select the target number of halo candidates for each tile."""
        boxes = tiling.low[tiling.leaves[tiles]], tiling.high[tiling.leaves[tiles]]
        weighted_dists = weights[rows] * squared_distance_to_box(means[rows], *boxes)
        order = np.lexsort((weighted_dists, tiles))
        cutoff_idx = order[
            np.arange(len(order)) - tiles[order].searchsorted(tiles[order])
            == target_halo_size
        ]
        thresholds = np.full(len(tiling.leaves), np.inf)
        thresholds[tiles[cutoff_idx]] = weighted_dists[cutoff_idx]
        return tiling.fold(thresholds, np.maximum)

    # Get a loose initial threshold from the samples just before and after each tile, in tile order.
    # Then refine it using all samples within that threshold.
    home_tiles = tiling.locate(means)
    offsets = np.arange(SAMPLES_PER_TILE)
    sizes = np.bincount(home_tiles, minlength=len(tiling.leaves))[:, None]
    ends = sizes.cumsum(axis=0)
    candidates = home_tiles.argsort().take(
        np.hstack([ends - sizes - 1 - offsets, ends + offsets]), mode="wrap"
    )
    tiles, positions = np.nonzero(
        home_tiles[candidates] != np.arange(len(candidates))[:, None]
    )
    return compute_thresholds(
        *_find_halo_clusters(
            tiling, compute_thresholds(candidates[tiles, positions], tiles), sample
        )
    )


def merge_in_tiles(
    clusters: DataFrame, per_tile: int, n_groups: int, pass_no: int
) -> DataFrame:
    """Run one pass, returning a ``MERGED_SCHEMA`` row per materialised cluster. At least ``n_groups`` roots remain."""
    sample = sample_for_tiles(clusters, per_tile, seed=pass_no)
    # Shift the splits on each pass so that clusters blocked at a boundary can land in a tile's interior.
    tiling = Tiling.of(matrix(sample), shift=0.15 * math.sin(2 * pass_no))
    thresholds = _estimate_halo_thresholds(tiling, sample)

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halo_rows, halo_tiles = _find_halo_clusters(tiling, thresholds, batch)
            for part, tiles, is_resident in (
                (batch, tiling.locate(matrix(batch)), True),
                (batch.take(halo_rows), halo_tiles, False),
            ):
                with_tile = part.append_column("tile", pa.array(tiles))
                yield with_tile.append_column(
                    "resident", pa.repeat(is_resident, len(tiles))
                )

    def merge_tile(table: pa.Table) -> pa.Table:
        node = tiling.leaves[table["tile"][0].as_py()]

        def compute_cost_bound(means: np.ndarray, weights: np.ndarray) -> np.ndarray:
            depth = np.minimum(means - tiling.low[node], tiling.high[node] - means).min(
                axis=1
            )
            return np.minimum(weights * depth**2, thresholds[node]) * (1 - 1e-9)

        tile = _Tile(table)
        tile.merge(compute_cost_bound, spared=n_groups)
        return tile.to_table(tile.parent)

    routed = clusters.mapInArrow(
        route_to_tiles, f"{_CLUSTER_SCHEMA}, tile int, resident boolean"
    )
    return tiling.per_tile(routed, merge_tile, MERGED_SCHEMA)


def merge_last_tile(clusters: pa.Table, n_groups: int) -> pa.Table:
    """Merge a bounded table of clusters into one. ``root`` is each cluster's group when ``n_groups`` remain."""
    tile = _Tile(clusters.append_column("resident", pa.repeat(True, clusters.num_rows)))
    while np.count_nonzero(tile.parent == tile.rows) > 1:
        tile.merge(lambda means, weights: np.inf, spared=0)
    latest_first = (
        1 + np.lexsort((tile.rows[1:], tile.parent[1:], tile.rises[1:]))[::-1]
    )
    split_rows = latest_first[: n_groups - 1]
    parent = tile.parent.copy()
    parent[split_rows] = split_rows
    return tile.to_table(parent)
