"""Gaussian mixtures with full covariances, fitted by multi-start expectation-maximization (EM).

Many customers have exactly the same frequency, so a component can collapse onto that plane and make
the likelihood infinite. A variance floor prevents this; MLlib's mixture has none.

As with k-means, the starts run on the grid summary and each is then refined on all points.
A Gaussian's log density and its sufficient statistics are both linear in the ten monomials
``1, x, y, z, xx, ..., zz``, so the same EM step works for individual points and aggregated cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import column, matrix, squared_distances
from tillwise.functions.columns import double_literal, stable_sum
from tillwise.functions.geometry import AXES, mark_coordinates_non_nullable
from tillwise.operators.clustering.kmeans import (
    DECIMALS,
    KMEANS_STARTS,
    SEED,
    find_best_start,
    collect_starts,
    fit_random_start,
)
from tillwise.operators.summary import (
    COVARIANCES,
    ConvergenceError,
    GridSummary,
    sum_point_statistics,
)
from tillwise.runtime import create_local_dataframe

MIXTURE_STARTS = 5
VARIANCE_FLOOR = 1e-6

# A fit converges when an EM step improves the mean log-likelihood by less than this.
_CELL_TOLERANCE, _POINT_TOLERANCE = 1e-4, 5e-4
_MAX_ITERATIONS = 200
_MONOMIALS = ("1", *AXES, *map(" * ".join, COVARIANCES))
_ROWS, _COLUMNS = np.triu_indices(len(AXES))


def _compute_monomials(
    points: np.ndarray, covariances: np.ndarray | float = 0.0
) -> np.ndarray:
    """Return one row per monomial with its value at each point, or its mean over each cell if ``covariances`` is given."""
    second_moments = points[:, _ROWS] * points[:, _COLUMNS] + covariances
    return np.vstack([np.ones(len(points)), points.T, second_moments.T])


@dataclass(frozen=True)
class Mixture:
    """Component weights ``(k,)``, means ``(k, 3)`` and covariances ``(k, 3, 3)``."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def estimate(cls, sums: np.ndarray) -> Mixture:
        """Run the M-step: estimate the maximum-likelihood mixture from responsibility-weighted monomial sums."""
        sums = sums.reshape(-1, len(_MONOMIALS))
        sizes = np.maximum(sums[:, :1], 1e-300)
        means = sums[:, 1:4] / sizes
        raw_covariances = np.zeros((len(sums), len(AXES), len(AXES)))
        raw_covariances[:, _ROWS, _COLUMNS] = (
            sums[:, 4:] / sizes - means[:, _ROWS] * means[:, _COLUMNS]
        )
        # Rounding can leave a degenerate component with a slightly negative variance.
        eigenvalues, eigenvectors = np.linalg.eigh(
            raw_covariances.round(DECIMALS), UPLO="U"
        )
        covariance_factors = eigenvectors * np.sqrt(eigenvalues.clip(0))[:, None, :]
        weights = (sizes[:, 0] / sizes.sum()).round(DECIMALS).clip(1e-15)
        covariances = covariance_factors @ covariance_factors.swapaxes(
            1, 2
        ) + VARIANCE_FLOOR * np.eye(len(AXES))
        return cls(weights / weights.sum(), means.round(DECIMALS), covariances)

    @classmethod
    def from_frame(cls, df: DataFrame) -> Mixture:
        """Restore a mixture from the DataFrame returned by ``describe``."""
        _, weights, means, flat_covariances = zip(
            *sorted(df.select("cluster_id", "weight", "mean", "covariance").collect())
        )
        return cls(
            np.array(weights),
            np.array(means),
            np.reshape(flat_covariances, (-1, len(AXES), len(AXES))),
        )

    @property
    def flat_covariances(self) -> np.ndarray:
        """Each covariance matrix flattened to nine values in row-major order."""
        return self.covariances.reshape(len(self.weights), -1)

    def _log_density_terms(self) -> np.ndarray:
        """Return the monomial coefficients of the log of each component's weighted density."""
        precisions = np.linalg.inv(self.covariances)
        linear = np.einsum("kab,kb->ka", precisions, self.means)
        log_det = np.linalg.slogdet(2 * np.pi * self.covariances)[1]
        constant = (
            np.log(self.weights) - (log_det + (linear * self.means).sum(axis=1)) / 2
        )
        quadratic = precisions[:, _ROWS, _COLUMNS] * np.where(
            _ROWS == _COLUMNS, -0.5, -1.0
        )
        return np.column_stack([constant, linear, quadratic])

    def step(self, monomials: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Run the E-step: return the point count, the log-likelihood and the sufficient statistics for ``estimate``."""
        log_densities = self._log_density_terms() @ monomials
        max_log_density = log_densities.max(axis=0)
        # Clamp the exponent to avoid subnormal floats, which are slow and contribute negligibly.
        densities = np.exp(np.maximum(log_densities - max_log_density, -500.0))
        total_density = densities.sum(axis=0)
        log_likelihood = weights @ (max_log_density + np.log(total_density))
        return np.append(
            [weights.sum(), log_likelihood],
            (densities * (weights / total_density)) @ monomials.T,
        )

    def statistics(self, block: np.ndarray) -> np.ndarray:
        """Run ``step`` on a block of unweighted points."""
        return self.step(_compute_monomials(block), np.ones(len(block)))

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each customer's membership ``probabilities``, ``max_probability`` and most likely ``cluster_id``."""
        log_densities = {
            f"log_{i}": " + ".join(
                f"{double_literal(coefficient)} * ({term})"
                for coefficient, term in zip(coefficients, _MONOMIALS)
            )
            for i, coefficients in enumerate(self._log_density_terms())
        }
        # Subtract the maximum log density so the densities cannot all underflow to zero.
        densities = [f"exp({name} - peak)" for name in log_densities]
        return (
            mark_coordinates_non_nullable(points)
            .selectExpr(
                "*", *(f"{sql} AS {name}" for name, sql in log_densities.items())
            )
            .selectExpr("*", f"array_max(array({', '.join(log_densities)})) AS peak")
            .selectExpr("*", f"1 / ({' + '.join(densities)}) AS max_probability")
            .selectExpr(
                *points.columns,
                f"int(array_position(array({', '.join(log_densities)}), peak)) - 1 AS cluster_id",
                "max_probability",
                f"array({', '.join(f'{density} * max_probability' for density in densities)}) AS probabilities",
            )
        )


@dataclass(frozen=True)
class MixtureFit:
    """A mixture, its total log-likelihood over all points, and its ``successor`` after one more EM step."""

    mixture: Mixture
    n_points: int
    log_likelihood: float
    successor: Mixture

    @property
    def n_parameters(self) -> int:
        """The number of free parameters: ten per component, minus one because the weights sum to 1."""
        return len(self.mixture.weights) * len(_MONOMIALS) - 1

    @property
    def bic(self) -> float:
        """The Bayesian information criterion."""
        return (
            self.n_parameters * math.log(max(self.n_points, 1))
            - 2 * self.log_likelihood
        )

    @property
    def aic(self) -> float:
        """The Akaike information criterion."""
        return 2 * self.n_parameters - 2 * self.log_likelihood


def _fit_cells(cells: pa.Table, k: int, seed: int, n_starts: int) -> list[dict]:
    """Run EM on the grid cells, starting once from the best k-means solution and otherwise from new k-means starts."""
    means = matrix(cells)
    weights = column(cells, "weight").astype(float)
    monomials = _compute_monomials(means, matrix(cells, COVARIANCES))

    def run_em(centers: np.ndarray) -> np.ndarray:
        membership_mask = (
            squared_distances(centers, means).argmin(axis=0) == np.arange(k)[:, None]
        )
        sums = ((membership_mask * weights) @ monomials.T).ravel()
        previous_log_likelihood = -np.inf
        for _ in range(_MAX_ITERATIONS):
            (n_points, log_likelihood), sums = np.split(
                Mixture.estimate(sums).step(monomials, weights), [2]
            )
            if log_likelihood - previous_log_likelihood < _CELL_TOLERANCE * n_points:
                break
            previous_log_likelihood = log_likelihood
        return sums

    starts = [find_best_start(cells, k, seed, range(KMEANS_STARTS))]
    starts += [
        fit_random_start(cells, k, seed, KMEANS_STARTS + i) for i in range(1, n_starts)
    ]
    distinct_starts = {repr(start.centers): start for start in starts}.values()
    return [
        {"sums": run_em(np.array(start.centers)), "too_coarse": start.too_coarse}
        for start in distinct_starts
    ]


def _run_em_step(points: DataFrame, mixtures: Sequence[Mixture]) -> list[MixtureFit]:
    """Evaluate and re-estimate all mixtures in one scan of the points."""
    totals = sum_point_statistics(points, [mixture.statistics for mixture in mixtures])
    return [
        MixtureFit(mixture, int(total[0]), float(total[1]), Mixture.estimate(total[2:]))
        for mixture, total in zip(mixtures, totals)
    ]


def _mean_log_likelihood(candidate: MixtureFit) -> float:
    return round(candidate.log_likelihood / candidate.n_points, 6)


def fit(
    summary: GridSummary,
    ks: Sequence[int],
    n_starts: int = MIXTURE_STARTS,
    seed: int = SEED,
) -> dict[int, MixtureFit]:
    """Fit one mixture per ``k``. Every distinct start is refined on all points before the best is chosen.

    Raises ``ConvergenceError`` if the best mixture for any ``k`` has not converged.
    """
    fit_cells = partial(_fit_cells, seed=seed, n_starts=n_starts)
    starts = collect_starts(
        summary, ks, fit_cells, "sums array<double>, too_coarse boolean"
    )
    if not starts:
        unfitted = Mixture(
            np.ones(1), np.zeros((1, len(AXES))), np.eye(len(AXES))[None]
        )
        return dict.fromkeys(ks, MixtureFit(unfitted, 0, 0.0, unfitted))

    fits = dict(
        enumerate(
            _run_em_step(
                summary.points,
                [Mixture.estimate(np.array(start.sums)) for start in starts],
            )
        )
    )
    active_indices = list(fits)
    for _ in range(_MAX_ITERATIONS):
        updated_fits = zip(
            active_indices,
            _run_em_step(summary.points, [fits[i].successor for i in active_indices]),
        )
        improved_fits = {
            i: new_fit
            for i, new_fit in updated_fits
            if _mean_log_likelihood(new_fit) - _mean_log_likelihood(fits[i])
            >= _POINT_TOLERANCE
        }
        fits, active_indices = fits | improved_fits, list(improved_fits)
        if not active_indices:
            break
    best_index_by_k = {
        k: max(
            (i for i in fits if starts[i].k == k),
            key=lambda i: _mean_log_likelihood(fits[i]),
        )
        for k in ks
    }
    if unconverged_ks := [k for k in ks if best_index_by_k[k] in active_indices]:
        raise ConvergenceError(
            f"Mixtures of {unconverged_ks} components did not converge in {_MAX_ITERATIONS} steps."
        )
    return {k: fits[i] for k, i in best_index_by_k.items()}


def describe(fit: MixtureFit, points: DataFrame) -> DataFrame:
    """Return each component's parameters and customer count, with the overall mean log-likelihood and confidence."""
    mixture = fit.mixture
    cluster_stats = (
        mixture.assign(points)
        .groupBy("cluster_id")
        .agg(F.count("*"), stable_sum("max_probability"))
        .collect()
    )
    sizes = {cluster_id: size for cluster_id, size, _ in cluster_stats}
    overall_metrics = np.array(
        [fit.log_likelihood, math.fsum(total for *_, total in cluster_stats)]
    ) / max(fit.n_points, 1)
    components = enumerate(
        zip(mixture.weights, mixture.means.tolist(), mixture.flat_covariances.tolist())
    )
    rows = [
        (cluster_id, *parameters, sizes.get(cluster_id, 0), *overall_metrics)
        for cluster_id, parameters in components
        if fit.n_points
    ]
    schema = (
        "cluster_id int, weight double, mean array<double>, covariance array<double>, "
        "n_customers bigint, mean_log_likelihood double, mean_max_probability double"
    )
    return create_local_dataframe(points.sparkSession, rows, schema)
