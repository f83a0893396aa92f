"""Diagnostics for choosing cluster counts and the DBSCAN radius."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillwise.operators import silhouette
from tillwise.operators.clustering import kmeans, mixture, ward
from tillwise.operators.labelings import CLUSTER_KEYS
from tillwise.operators.neighbours import nearest
from tillwise.operators.summary import GridSummary
from tillwise.runtime import run_concurrently, create_local_dataframe
from tillwise.settings import Settings
from tillwise.sinks.folder import OutputFolder

DENDROGRAM_GROUPS = 30


def run_kmeans_sweep(summary: GridSummary, settings: Settings) -> DataFrame:
    """Fit k-means for each ``k`` and return its inertia (for the elbow method), silhouette score and centers."""
    models = kmeans.fit(summary, settings.sweep, seed=settings.seed)
    cluster_summary = GridSummary.of(
        kmeans.assign_labels(summary.points, models), CLUSTER_KEYS
    )
    scores = dict(silhouette.by_labeling(cluster_summary).collect())
    rows = [
        (k, model.inertia, scores.get(str(k)), model.centers.tolist())
        for k, model in models.items()
    ]
    schema = "k int, inertia double, silhouette double, centers array<array<double>>"
    return create_local_dataframe(summary.points.sparkSession, rows, schema)


def run_mixture_sweep(summary: GridSummary, settings: Settings) -> DataFrame:
    """Fit a Gaussian mixture for each ``k`` and return its parameters, log-likelihood, BIC and AIC.

    Lower BIC and AIC values are better.
    """
    rows = []
    for k, fit in mixture.fit(summary, settings.sweep, seed=settings.seed).items():
        parameters = (
            fit.mixture.weights,
            fit.mixture.means,
            fit.mixture.flat_covariances,
        )
        rows.append(
            (
                k,
                fit.n_points,
                fit.log_likelihood,
                fit.bic,
                fit.aic,
                *(array.tolist() for array in parameters),
            )
        )
    schema = (
        "k int, n_customers bigint, log_likelihood double, bic double, aic double, "
        "weights array<double>, means array<array<double>>, covariances array<array<double>>"
    )
    return create_local_dataframe(summary.points.sparkSession, rows, schema)


@dataclass(frozen=True)
class Diagnostics:
    """Tables written by ``run``. ``sweep`` holds both the k-means and Gaussian mixture metrics."""

    sweep: DataFrame
    dendrogram: DataFrame
    k_distance_curve: DataFrame


def run(summary: GridSummary, settings: Settings, out: OutputFolder) -> Diagnostics:
    """Write the cluster count ``sweep``, the top merges of a sampled ``dendrogram`` and the ``k_distance_curve``."""

    def write_dendrogram() -> DataFrame:
        tree = ward.fit_sample(summary.points, settings.dendrogram_size, settings.seed)
        top_merges = tree.merge_table().filter(f"n_clusters < {DENDROGRAM_GROUPS}")
        out.write_report("dendrogram", top_merges, "step")
        return top_merges

    def write_k_distance_curve() -> DataFrame:
        curve = nearest.k_distance_curve(
            nearest.compute_k_distances(summary.points, settings.min_points)
        )
        return out.write_table("k_distance_curve", curve)

    kmeans_sweep, mixture_sweep, merges, curve = run_concurrently(
        out.spark,
        lambda: run_kmeans_sweep(summary, settings),
        lambda: run_mixture_sweep(summary, settings),
        write_dendrogram,
        write_k_distance_curve,
    )
    sweep = kmeans_sweep.join(mixture_sweep, "k").select(
        "k", "n_customers", "inertia", "silhouette", "log_likelihood", "bic", "aic"
    )
    out.write_report("sweep", sweep, "k")
    return Diagnostics(sweep, merges, curve)
