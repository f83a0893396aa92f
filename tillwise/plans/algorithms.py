"""Fit the four clustering algorithms on the same points, and rank the results."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import percent
from tillwise.functions.geometry import AXES
from tillwise.operators import labelings, scores, silhouette
from tillwise.operators.clustering import dbscan, kmeans, mixture, nested, ward
from tillwise.operators.summary import GridSummary
from tillwise.runtime import run_concurrently
from tillwise.settings import ALGORITHMS, DBSCAN, KMEANS, MIXTURE, WARD, Settings
from tillwise.sinks.folder import OutputFolder


def cluster(algorithm: str, summary: GridSummary, settings: Settings) -> DataFrame:
    """Cluster the summary's points with one algorithm, adding ``cluster_id`` and any algorithm-specific columns."""
    points, seed = summary.points, settings.seed
    if algorithm == KMEANS:
        return kmeans.fit(summary, [settings.kmeans_k], seed=seed)[
            settings.kmeans_k
        ].assign(points)
    if algorithm == MIXTURE:
        return mixture.fit(summary, [settings.mixture_k], seed=seed)[
            settings.mixture_k
        ].mixture.assign(points)
    if algorithm == WARD and settings.exact_ward:
        return ward.fit(points, settings.ward_k).cut(settings.ward_k)
    if algorithm == WARD:
        return nested.fit(summary, max(settings.ward_k, settings.max_k), seed).cut(
            settings.ward_k
        )
    if algorithm == DBSCAN:
        return dbscan.fit(points, [settings.eps], settings.min_points)
    raise ValueError(f"There is no algorithm called {algorithm!r}.")


def fit_all_algorithms(
    summary: GridSummary,
    settings: Settings,
    output: OutputFolder,
    precomputed: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Fit all four algorithms concurrently and write the ``labels`` table, with one labeling named after each.

    The labels keep the customers' features, so scoring and profiling them needs no join. An
    algorithm whose cluster assignments are in ``precomputed`` is not refitted.
    """
    assignments = dict(precomputed or {})
    missing = [name for name in ALGORITHMS if name not in assignments]
    assignments.update(
        zip(
            missing,
            run_concurrently(
                output.spark,
                *(partial(cluster, name, summary, settings) for name in missing),
            ),
        )
    )
    return output.write_table(
        "labels", labelings.union_labelings(assignments, summary.points.columns)
    )


def write_comparison(
    labelled: DataFrame, output: OutputFolder, name_column: str = "algorithm"
) -> DataFrame:
    """Write the ``algorithm_comparison`` and ``skipped`` reports for the labelings, and return the ranking."""
    comparison = scores.compare_labelings(labelled)
    ranking = comparison.ranking.withColumnRenamed("labeling", name_column)
    skipped = comparison.skipped.withColumnRenamed("labeling", name_column)
    run_concurrently(
        output.spark,
        lambda: output.write_report("algorithm_comparison", ranking, "position"),
        lambda: output.write_report("skipped", skipped, name_column),
    )
    return ranking


def fit_report(assignments: DataFrame) -> DataFrame:
    """Return one row with customer, cluster and noise counts, and the silhouette (null for fewer than two clusters)."""
    summary = GridSummary.of(
        labelings.union_labelings({"fit": assignments}, AXES), labelings.CLUSTER_KEYS
    )
    score_row = silhouette.by_labeling(summary).first()
    counts = summary.cells.selectExpr(
        "coalesce(sum(weight), 0) AS n_customers",
        f"int(count(DISTINCT nullif(label, {labelings.NOISE_LABEL}))) AS n_clusters",
        f"coalesce(sum(if(label = {labelings.NOISE_LABEL}, weight, 0)), 0) AS n_noise",
    )
    return counts.withColumns(
        {
            "noise_pct": percent("n_noise", "n_customers", 1),
            "silhouette": F.lit(score_row and score_row.silhouette).cast("double"),
        }
    )
