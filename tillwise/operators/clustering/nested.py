"""Approximate the top levels of the Ward tree in two scans, without shuffling the customers.

Ward's method merges the grid summary into a few groups, which are then refined with Lloyd's algorithm.
Greedy merging is sensitive to its input: slightly different groups can produce much worse upper levels.
Several k-means starts therefore supply alternative groupings. Each candidate is evaluated on all points
and merged with Ward linkage, and the hierarchy with the lowest worst-case inertia ratio, relative to
the best candidate at each level, is kept.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa

from tillwise.functions.arrays import column, matrix
from tillwise.functions.geometry import (
    squared_distances_to_centers,
    with_nearest_center,
)
from tillwise.operators.clustering.kmeans import (
    DECIMALS,
    SEED,
    LloydRun,
    collect_starts,
    run_lloyd,
    fit_random_start,
    run_weighted_lloyd,
)
from tillwise.operators.clustering.ward import Merge, WardTree, extract_group_merges
from tillwise.operators.clustering.ward_tiles import CLUSTER_COLUMNS, merge_last_tile
from tillwise.operators.summary import GridSummary

_N_CANDIDATE_STARTS = 15


def _merge(means: np.ndarray, weights: np.ndarray, n_groups: int) -> pa.Table:
    columns = [np.arange(len(means)), weights, *means.T, np.zeros(len(means))]
    return merge_last_tile(
        pa.table(columns, list(CLUSTER_COLUMNS)).filter(weights > 0), n_groups
    )


def _generate_candidates(cells: pa.Table, k: int, seed: int) -> list[dict]:
    """Generate candidate groupings from Ward's method and several k-means starts."""
    means = matrix(cells)
    weights = column(cells, "weight")
    groups = column(_merge(means, weights, k), "root")
    centers = [
        np.average(means, axis=0, weights=weights * (groups == group))
        for group in np.unique(groups)
    ]
    candidates = [
        run_weighted_lloyd(cells, np.array(centers)),
        *(fit_random_start(cells, k, seed, i) for i in range(_N_CANDIDATE_STARTS)),
    ]
    return [candidate._asdict() for candidate in candidates]


def _compute_inertia_by_level(inertia: float, merges: list[Merge]) -> np.ndarray:
    """Return the initial inertia followed by the inertia after each merge."""
    return inertia + np.cumsum([0.0, *(merge.height**2 / 2 for merge in merges)])


def fit(summary: GridSummary, n_groups: int, seed: int = SEED) -> WardTree:
    """Fit nested clusterings from ``n_groups`` clusters down to one."""
    candidates = collect_starts(
        summary, [n_groups], partial(_generate_candidates, seed=seed)
    )
    runs = [
        LloydRun(np.array(candidate.centers), tolerance=np.inf)
        for candidate in candidates
    ]
    if not runs:
        return WardTree(summary.points.selectExpr("*", "0L AS group"), [])
    run_lloyd(summary.points, runs)

    max_nonempty_clusters = max(np.count_nonzero(run.sizes) for run in runs)
    runs = [run for run in runs if np.count_nonzero(run.sizes) == max_nonempty_clusters]
    trees = [
        extract_group_merges(_merge(run.centers, run.sizes, n_groups)) for run in runs
    ]
    inertias = np.array(
        [
            _compute_inertia_by_level(run.inertia, merges)
            for run, merges in zip(runs, trees)
        ]
    ).clip(1e-300)
    best = (inertias / inertias.min(axis=0)).max(axis=1).round(DECIMALS).argmin()
    members = with_nearest_center(
        summary.points, squared_distances_to_centers(runs[best].assigned_to)
    )
    return WardTree(
        members.selectExpr(*summary.points.columns, "bigint(place) AS group"),
        trees[best],
    )
