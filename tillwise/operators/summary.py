"""A bounded-size grid summary of any number of points, for cheap iterative and pairwise computation.

Every point is binned into one cell of a grid that is fine where scaled features are dense and
widens towards the tails, so the grid covers all space with at most ``GRID_BINS ** 3`` cells. A cell
stores its points' count, mean and covariance. The cells are built in a single aggregation that
shuffles only partial aggregates, and their spread measures the quantisation error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arrays import column, matrix
from tillwise.functions.geometry import AXES
from tillwise.runtime import broadcast_if_small, checkpoint, get_parallelism

COVARIANCES = ("xx", "xy", "xz", "yy", "yz", "zz")
GRID_BINS = 80

_ROUNDING_SPREAD = 1e-24
_MAX_REFINEMENTS = 48
# Initial limit on the cells split per group; it doubles after every second refinement.
_FIRST_SPLITS = 2048
_LEVELS_PER_CHECKPOINT = 6
_MAX_PARTIAL_SUMS = 8192

# Takes one group's cells and a cluster count; returns a few rows describing the fitted models.
CellFit = Callable[[pa.Table, int], list[dict]]


class ConvergenceError(RuntimeError):
    """An iterative algorithm reached its iteration limit, or stopped making progress, before converging."""


def _bin_index_sql(axis: str) -> str:
    """Return SQL for the bin index. Bins are 0.1 wide near zero and widen outwards; the outermost span 14 to infinity."""
    return f"greatest(0, least({GRID_BINS - 1}, floor(12.5D * asinh({axis} / 1.25D) + {GRID_BINS // 2})))"


def compute_moments(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``weight``, mean, covariances and ``spread`` (mean squared distance to the mean).

    A group of identical points gets exactly that point as its mean, and zero spread. Scores are ratios
    of distances, so they would otherwise treat floating-point error as a real distance.
    """
    spread_sql = " + ".join(f"covar_pop({axis}, {axis})" for axis in AXES)
    is_constant_sql = f"{spread_sql} < {_ROUNDING_SPREAD}D"
    aggs_sql = (
        "count(*) AS weight",
        *(
            f"if({is_constant_sql}, min({axis}), avg({axis})) AS {axis}"
            for axis in AXES
        ),
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in COVARIANCES),
        f"if({is_constant_sql}, 0D, {spread_sql}) AS spread",
    )
    return points.groupBy(*keys).agg(*map(F.expr, aggs_sql))


@dataclass(frozen=True)
class GridSummary:
    """Binned points: ``members`` is ``points`` plus a ``cell`` id; ``cells`` has the moments per ``keys`` and cell."""

    points: DataFrame
    keys: tuple[str, ...]
    members: DataFrame
    cells: DataFrame
    level: int = 0

    @classmethod
    def of(cls, points: DataFrame, keys: Sequence[str] = ()) -> GridSummary:
        """Summarise the points in one scan."""
        i, j, k = map(_bin_index_sql, AXES)
        members = points.withColumn(
            "cell", F.expr(f"({i} * {GRID_BINS} + {j}) * {GRID_BINS} + {k}")
        )
        return cls(
            points,
            tuple(keys),
            members,
            checkpoint(compute_moments(members, (*keys, "cell"))),
        )

    def refined(self) -> GridSummary:
        """Split each group's cells with the largest squared error into octants around their mean.

        Raises ``ConvergenceError`` at the refinement limit rather than returning an imprecise result.
        """
        if self.level == _MAX_REFINEMENTS:
            raise ConvergenceError(
                f"The grid is still too coarse after {self.level} refinements."
            )
        keys = [*self.keys, "cell"]
        error_window = Window.partitionBy(*self.keys).orderBy(
            F.expr("float(weight * spread)").desc(), "cell"
        )
        cells_to_split = checkpoint(
            self.cells.withColumn("place", F.row_number().over(error_window))
            .filter(f"place <= {_FIRST_SPLITS << self.level // 2} AND spread > 0")
            .select(*keys, F.struct(*AXES, "spread").alias("mean"))
        )
        # The epsilon keeps points that lie exactly on the mean on one side, regardless of rounding error in the mean.
        octant_sql = ", ".join(
            f"{axis} > mean.{axis} + least(1e-10D, sqrt(mean.spread) / 100)"
            for axis in AXES
        )
        members = self.members.join(
            broadcast_if_small(cells_to_split), keys, "left"
        ).selectExpr(*self.points.columns, f"xxhash64(cell, {octant_sql}) AS cell")
        if (self.level + 1) % _LEVELS_PER_CHECKPOINT == 0:
            members = checkpoint(members)
        return replace(
            self,
            members=members,
            cells=checkpoint(compute_moments(members, keys)),
            level=self.level + 1,
        )

    def until_fine(
        self, key: str, evaluate: Callable[[GridSummary], DataFrame]
    ) -> DataFrame:
        """Return the materialised output of ``evaluate`` from the first grid fine enough for each value of ``key``.

        ``evaluate`` requests finer cells by flagging all rows of a value as ``too_coarse``. Only those
        values are refined, so the results for the others are unaffected.
        """
        results = checkpoint(evaluate(self))
        coarse_keys = results.filter("too_coarse").select(key)
        if coarse_keys.isEmpty():
            return results.drop("too_coarse")
        coarse_keys = broadcast_if_small(coarse_keys)
        members, cells = (
            df.join(coarse_keys, key, "left_semi") for df in (self.members, self.cells)
        )
        refined_results = (
            replace(self, members=members, cells=cells)
            .refined()
            .until_fine(key, evaluate)
        )
        return (
            results.filter("NOT too_coarse")
            .drop("too_coarse")
            .unionByName(refined_results)
        )

    def fit_each(self, k_values: Sequence[int], fit: CellFit, schema: str) -> DataFrame:
        """Call ``fit(cells, k)`` for every group and ``k``, in parallel on the executors.

        The result has the keys, ``k``, and the rows returned by ``fit``, which must match ``schema``.
        """
        keys = [*self.keys, "k"]

        def fit_group(cells: pa.Table) -> pa.Table:
            group = {key: cells[key][0] for key in keys}
            return pa.Table.from_pylist(
                [group | row for row in fit(cells.sort_by("cell"), group["k"].as_py())]
            )

        cells_by_k = self.cells.withColumn(
            "k", F.explode(F.lit(list(k_values)).cast("array<bigint>"))
        )
        # Consecutive ids give each k its own partition, whereas hash partitioning would cause collisions.
        partition_id = F.col("k") + F.shiftright(F.hash(F.lit(0), *self.keys), 1)
        key_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in cells_by_k.select(keys).dtypes
        )
        return (
            cells_by_k.withColumn("task", partition_id.cast("int"))
            .repartitionById(
                get_parallelism(cells_by_k) if self.keys else len(k_values), "task"
            )
            .groupBy("task", *keys)
            .applyInArrow(fit_group, f"{key_schema}, {schema}")
        )


def sum_point_statistics(
    points: DataFrame, statistics: Sequence[Callable[[np.ndarray], np.ndarray]]
) -> list[np.ndarray]:
    """Compute several vector-valued statistics per batch of points and sum them over all batches, in one scan.

    This runs one iteration of any number of models at once. Each task returns a single short
    vector, and the number of tasks is bounded.
    """

    def compute_batch_statistics(batch: np.ndarray) -> np.ndarray:
        return np.concatenate([statistic(batch) for statistic in statistics])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"sums": [sum(map(compute_batch_statistics, map(matrix, batches)), zeros)]}
        )

    end_offsets = np.cumsum(
        [len(statistic(np.empty((0, len(AXES))))) for statistic in statistics]
    )
    zeros = np.zeros(end_offsets[-1])
    partial_sums = (
        points.select(*AXES)
        .coalesce(_MAX_PARTIAL_SUMS)
        .mapInArrow(sum_partition, "sums array<double>")
    )
    return np.split(
        sum(column(partial_sums.toArrow(), "sums"), zeros), end_offsets[:-1]
    )
