"""K-means, best of several starts, for any number of cluster counts at once.

The starts are tried in tasks on the grid summary. Each distinct outcome is then iterated to
convergence on all points, all models sharing each scan, and the best of a ``k`` is kept. A sweep of
seventy fits thereby costs a handful of scans where separate fits would cost thousands.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.functions.arrays import column, matrix, squared_distances
from tillwise.functions.columns import stable_sum
from tillwise.functions.geometry import (
    AXES,
    coordinate_columns,
    squared_distance,
    squared_distances_by_key,
    squared_distances_to_centers,
    with_nearest_center,
)
from tillwise.operators.summary import (
    COVARIANCES,
    CellFit,
    ConvergenceError,
    GridSummary,
    sum_point_statistics,
)
from tillwise.runtime import broadcast_if_small, checkpoint

KMEANS_STARTS = 10
# In a group of a few dozen customers, as few as one start in five comes near the best clustering.
GROUP_STARTS = 40
SEED = 42
MAX_ITERATIONS = 300

# Fitted figures are cut to this many decimals, which hides the order in which tasks were summed.
DECIMALS = 10

START_SCHEMA = "centers array<array<double>>, mean_error double, too_coarse boolean"

# A fit ends when its centers' squared moves total less than this, and than this share of the mean squared error.
_TOLERANCE, _RELATIVE_TOLERANCE = 5e-5, 2e-4
_ROUNDING_MOVES = 1e-18
# The grid is refined while its cells hide more than this share of a start's squared error.
_HIDDEN_SHARE = 0.05
_DRAWS_PER_START = 3


@dataclass(frozen=True)
class KMeansModel:
    """Centers, numbered by falling monetary coordinate, and the points' summed squared distance to them."""

    centers: np.ndarray
    inertia: float

    def assign(self, points: DataFrame) -> DataFrame:
        """Add every customer's ``cluster_id`` and ``distance`` to that center."""
        return with_nearest_center(
            points, squared_distances_to_centers(self.centers)
        ).withColumnRenamed("place", "cluster_id")


def _compute_cluster_sums(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Per center, over the points nearest to it: their weight, squared error and three coordinate sums."""
    x, y, z = np.ascontiguousarray(points.T)
    least = np.full(len(points), np.inf)
    nearest = np.zeros(len(points), dtype=np.intp)
    for place, center in enumerate(centers):
        squared = (x - center[0]) ** 2 + (y - center[1]) ** 2 + (z - center[2]) ** 2
        nearest[squared < least] = place
        np.minimum(least, squared, out=least)
    return np.column_stack(
        [
            np.bincount(nearest, weights * term, len(centers))
            for term in (1.0, least, x, y, z)
        ]
    )


def _update_centers(centers: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Each center at the mean of its points; one without points stays."""
    return np.divide(
        sums[:, 2:], sums[:, :1], out=centers.copy(), where=sums[:, :1] > 0
    )


class StartResult(NamedTuple):
    """Where one start came to rest on a summary's cells.

    If tight groups lie far apart, the cells can be ``too_coarse`` to tell where to cut them.
    """

    centers: list[list[float]]
    mean_error: float
    too_coarse: bool


def run_weighted_lloyd(cells: pa.Table, centers: np.ndarray) -> StartResult:
    """Move centers over the weighted cells until they rest."""
    means = matrix(cells)
    weights = column(cells, "weight").astype(float)
    for _ in range(MAX_ITERATIONS):
        sums = _compute_cluster_sums(means, weights, centers)
        previous = centers
        centers = _update_centers(centers, sums)
        if np.array_equal(previous, centers):
            break
    hidden = float(weights @ column(cells, "spread"))
    error = float(sums[:, 1].sum()) + hidden
    centers = centers.round(DECIMALS)
    return StartResult(
        centers[np.lexsort(-centers.T)].tolist(),
        error / weights.sum(),
        hidden > _HIDDEN_SHARE * error,
    )


def fit_random_start(cells: pa.Table, k: int, seed: int, number: int) -> StartResult:
    """The start of that number: at most ``k`` cells picked by greedy k-means++, then settled."""
    means = matrix(cells)
    weights = column(cells, "weight").astype(float)
    random = np.random.default_rng([seed, k, number])
    chosen = []
    squared = np.full(len(means), np.inf)
    odds = weights
    while len(chosen) < k and odds.any():
        trials = random.choice(
            len(means), 2 + int(np.log(k)) if chosen else 1, p=odds / odds.sum()
        )
        outcomes = np.minimum(squared_distances(means[trials], means), squared)
        best = (outcomes @ weights).astype(np.float32).argmin()
        chosen.append(trials[best])
        squared = outcomes[best]
        odds = outcomes[best] * weights
    return run_weighted_lloyd(cells, means[chosen])


def find_best_start(
    cells: pa.Table, k: int, seed: int, numbers: Iterable[int]
) -> StartResult:
    """The start with the least error, compared in single precision so that ties are ties in every run."""
    return min(
        (fit_random_start(cells, k, seed, at) for at in numbers),
        key=lambda start: np.float32(start.mean_error),
    )


def _fit_best_start_row(
    cells: pa.Table, k: int, seed: int, n_starts: int
) -> list[dict]:
    return [find_best_start(cells, k, seed, range(n_starts))._asdict()]


def _expand_to_sigma_points(cells: pa.Table) -> pa.Table:
    """Each cell as six points with its mean and covariance, so that a cluster's border can run through it."""
    covariances = np.zeros((len(cells), len(AXES), len(AXES)))
    covariances[:, *np.triu_indices(len(AXES))] = matrix(cells, COVARIANCES)
    variances, axes = np.linalg.eigh(covariances.round(DECIMALS), UPLO="U")
    arms = (axes * np.sqrt(len(AXES) * variances.clip(0))[:, None]).swapaxes(1, 2)
    points = (matrix(cells)[:, None] + np.hstack([arms, -arms])).reshape(-1, len(AXES))
    weights = np.repeat(column(cells, "weight"), 2 * len(AXES))
    return pa.table(
        [*points.T, weights, np.zeros(len(points))], [*AXES, "weight", "spread"]
    )


def _fit_distinct_start_rows(
    cells: pa.Table, k: int, seed: int, n_starts: int
) -> list[dict]:
    """The different places at which starts come to rest, best first. Starts that repeat another are drawn anew.

    Whole cells can hold a start where the points would not, so each is settled again on spread-out
    cells. That leaves it few scans of the points to go.
    """
    distinct: dict[str, StartResult] = {}
    for number in range(_DRAWS_PER_START * n_starts):
        start = fit_random_start(cells, k, seed, number)
        distinct[repr(start.centers)] = start
        if len(distinct) == n_starts:
            break
    finer = _expand_to_sigma_points(cells)
    best_first = sorted(
        distinct.values(), key=lambda start: np.float32(start.mean_error)
    )
    settled = (
        start._replace(
            centers=run_weighted_lloyd(finer, np.array(start.centers)).centers
        )
        for start in best_first
    )
    return [*{repr(start.centers): start._asdict() for start in settled}.values()]


def collect_starts(
    summary: GridSummary,
    ks: Sequence[int],
    fit_cells: CellFit,
    schema: str = START_SCHEMA,
) -> list[Row]:
    """The few rows of ``summary.fit_each``, on a grid refined until none of them is ``too_coarse``."""
    starts = summary.fit_each(ks, fit_cells, schema).collect()
    if any(start.too_coarse for start in starts):
        return collect_starts(summary.refined(), ks, fit_cells, schema)
    return starts


@dataclass
class LloydRun:
    """One model on its way to convergence. It sees a point ``p`` as ``(p - offset) / scale``.

    ``sizes`` and ``inertia`` describe the last assignment, which was made to ``assigned_to``;
    ``centers`` are the means of that assignment.
    """

    centers: np.ndarray
    tolerance: float
    offset: Sequence[float] | float = 0.0
    scale: Sequence[float] | float = 1.0
    assigned_to: np.ndarray | None = None
    sizes: np.ndarray | None = None
    inertia: float = 0.0
    n_iterations: int = 0

    def statistics(self, block: np.ndarray) -> np.ndarray:
        """What one block of points contributes to the next iteration."""
        return _compute_cluster_sums(
            (block - self.offset) / self.scale, np.ones(len(block)), self.centers
        ).ravel()

    def advance(self, statistics: np.ndarray) -> None:
        """Move the centers, given the ``statistics`` summed over all points."""
        sums = statistics.reshape(len(self.centers), -1)
        self.assigned_to, self.centers = self.centers, _update_centers(
            self.centers, sums
        )
        self.sizes, self.inertia = sums[:, 0].astype(np.int64), float(sums[:, 1].sum())
        self.n_iterations += 1

    @property
    def converged(self) -> bool:
        """Whether the last iteration moved the centers by no more than the tolerance."""
        return ((self.centers - self.assigned_to) ** 2).sum() <= self.tolerance


def run_lloyd(points: DataFrame, runs: Sequence[LloydRun]) -> None:
    """Advance the runs by Lloyd's algorithm on all points, in at most ``MAX_ITERATIONS`` scans that they share."""
    while runs:
        for run, total in zip(
            runs, sum_point_statistics(points, [run.statistics for run in runs])
        ):
            run.advance(total)
        runs = [
            run
            for run in runs
            if not run.converged and run.n_iterations < MAX_ITERATIONS
        ]


def fit(
    summary: GridSummary,
    ks: Sequence[int],
    n_starts: int = KMEANS_STARTS,
    seed: int = SEED,
) -> dict[int, KMeansModel]:
    """Fit one model per ``k``. A model has fewer centers only if there are fewer distinct points.

    Raises ``ConvergenceError`` rather than return a model that was still moving.
    """
    starts = collect_starts(
        summary, ks, partial(_fit_distinct_start_rows, seed=seed, n_starts=n_starts)
    )
    if not starts:
        return dict.fromkeys(ks, KMeansModel(np.zeros((1, len(AXES))), 0.0))
    tolerances = np.clip(
        [_RELATIVE_TOLERANCE * start.mean_error for start in starts],
        _ROUNDING_MOVES,
        _TOLERANCE,
    )
    runs = [
        LloydRun(np.array(start.centers), tolerance)
        for start, tolerance in zip(starts, tolerances)
    ]
    run_lloyd(summary.points, runs)

    models = {}
    for k in ks:
        best = min(
            (run for start, run in zip(starts, runs) if start.k == k),
            key=lambda run: np.float32(run.inertia),
        )
        if not best.converged:
            raise ConvergenceError(
                f"K-means with {k} clusters did not converge in {MAX_ITERATIONS} iterations."
            )
        models[k] = KMeansModel(best.assigned_to.round(DECIMALS), best.inertia)
    return models


def assign_labels(points: DataFrame, models: dict[int, KMeansModel]) -> DataFrame:
    """The points as one labeling per model, named by its ``k``, in a single scan."""
    copies = points.withColumn("k", F.explode(F.lit(list(models))))
    nearest = with_nearest_center(
        copies,
        squared_distances_by_key(
            "k", {k: model.centers for k, model in models.items()}
        ),
    )
    return nearest.selectExpr(
        *points.columns, "string(k) AS labeling", "place AS label"
    )


def _assign_nearest_center_by_group(
    points: DataFrame, models: DataFrame, key: str, k: int, how: str = "inner"
) -> DataFrame:
    """Add the ``place`` of, and the ``distance`` to, the nearest of the ``centers`` of each point's group."""
    centers = [coordinate_columns(f"center_{place}_") for place in range(k)]
    unpacked = (
        f"centers[{place}][{at}] AS {name}"
        for place in range(k)
        for at, name in enumerate(centers[place])
    )
    distances = (
        f"array({', '.join(squared_distance(AXES, center) for center in centers)})"
    )
    return with_nearest_center(
        points.join(broadcast_if_small(models.selectExpr(key, *unpacked)), key, how),
        distances,
    )


def _run_lloyd_by_group(
    points: DataFrame, starts: DataFrame, key: str, k: int
) -> DataFrame:
    """Run Lloyd's algorithm on the points of all groups at once. Each group stops when its own centers rest."""
    tolerance = f"greatest(least({_RELATIVE_TOLERANCE}D * mean_error, {_TOLERANCE}D), {_ROUNDING_MOVES}D) AS tolerance"
    models = starts.selectExpr(key, "centers", tolerance, "true AS moving")
    mean = F.array(
        *(F.round(stable_sum(axis) / F.count("*"), DECIMALS) for axis in AXES)
    )
    step = squared_distance(
        *([f"{side}[{at}]" for at in range(len(AXES))] for side in ("old", "new"))
    )
    moves = f"aggregate(zip_with(centers, moved, (old, new) -> {step}), 0D, (total, step) -> total + step)"
    for _ in range(MAX_ITERATIONS):
        means = (
            _assign_nearest_center_by_group(points, models.filter("moving"), key, k)
            .groupBy(key, "place")
            .agg(mean.alias("mean"))
            .groupBy(key)
            .agg(F.expr("map_from_entries(collect_list(struct(place, mean))) AS means"))
        )
        models = checkpoint(
            models.join(means, key, "left")
            .withColumn(
                "moved",
                F.expr(
                    "transform(centers, (center, place) -> coalesce(means[place], center))"
                ),
            )
            .selectExpr(
                key, "moved AS centers", "tolerance", f"{moves} > tolerance AS moving"
            )
        )
        if models.filter("moving").isEmpty():
            return models
    raise ConvergenceError(
        f"K-means within each {key} did not converge in {MAX_ITERATIONS} iterations."
    )


def cluster_by_group(
    points: DataFrame, key: str, k: int, n_starts: int = GROUP_STARTS, seed: int = SEED
) -> DataFrame:
    """Add ``cluster_id`` from a separate fit for every group; null in groups of under ``k`` distinct points.

    Each group's starts are tried on its own cells, so a group that holds most customers costs a task
    no more than a small one does, and the best is finished on its points. The models never leave the cluster.
    """
    fit_cells = partial(_fit_best_start_row, seed=seed, n_starts=n_starts)
    starts = GridSummary.of(points, [key]).until_fine(
        key, lambda grid: grid.fit_each([k], fit_cells, START_SCHEMA)
    )
    models = _run_lloyd_by_group(
        points.select(key, *AXES), starts.filter(f"size(centers) = {k}"), key, k
    )
    return _assign_nearest_center_by_group(points, models, key, k, "left").selectExpr(
        *points.columns, "place AS cluster_id"
    )
