"""Select hyperparameters and a clustering algorithm automatically, then run segmentation with them."""

from __future__ import annotations

from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillwise.functions.geometry import AXES
from tillwise.operators import labelings, scaling, silhouette
from tillwise.operators.clustering import dbscan, ward
from tillwise.operators.summary import GridSummary
from tillwise.plans import algorithms, business, diagnostics, features
from tillwise.runtime import checkpoint, run_concurrently
from tillwise.settings import DBSCAN, DEFAULTS, WARD, Settings
from tillwise.sinks.folder import OutputFolder

# The metrics exclude noise, so without a cap an algorithm could rank first by labelling difficult points as noise.
MAX_NOISE_PCT = 20.0
N_RADII = 6

SELECTION_REASONS = {
    "kmeans_k": "highest mean silhouette in diagnostics/sweep",
    "mixture_k": "lowest BIC in diagnostics/sweep",
    "ward_k": "widest gap between the merges of all customers in diagnostics/ward_merges",
    "eps": "highest silhouette, with noise counted as 0, in diagnostics/radii",
    "algorithm": "best sum of ranks in algorithm_comparison",
}
FALLBACK_REASON = "as given, because no candidate could be scored"


def select_best_k(sweep: DataFrame, score_expr: str) -> int | None:
    """Return the ``k`` that maximises the SQL expression ``score_expr``, breaking ties by smallest ``k``."""
    best = (
        sweep.selectExpr("k", f"{score_expr} AS merit")
        .dropna()
        .orderBy(F.desc("merit"), "k")
        .first()
    )
    return best and best.k


def select_k_by_dendrogram_gap(dendrogram: DataFrame, k_values: range) -> int | None:
    """Return the cluster count with the largest gap between consecutive merge heights."""
    heights = dict(dendrogram.select("n_clusters", "height").collect())
    return max(
        (k for k in k_values if k in heights),
        key=lambda k: heights[k - 1] - heights[k],
        default=None,
    )


def generate_candidate_radii(curve: DataFrame) -> list[float]:
    """Return log-spaced radii over the tail of a k-distance curve, where noise is within ``MAX_NOISE_PCT``."""
    tail = curve.filter(
        f"k_distance > 0 AND position >= {(1 - MAX_NOISE_PCT / 100) * curve.count()}"
    )
    low, high = tail.agg(F.min("k_distance"), F.max("k_distance")).first()
    return (
        sorted(
            {
                float(f"{eps:.3g}")
                for eps in np.geomspace(low, high, N_RADII, endpoint=False)
            }
        )
        if low
        else []
    )


def score_radii(assignments: DataFrame) -> DataFrame:
    """Return the cluster count, noise percentage and silhouette score per radius of a ``dbscan.fit`` result.

    The silhouette score is null when there are fewer than two clusters.
    """
    labelled_points = assignments.selectExpr(
        "string(eps) AS labeling", "cluster_id AS label", *AXES
    )
    summary = GridSummary.of(labelled_points, labelings.CLUSTER_KEYS)
    sizes = summary.cells.groupBy(*labelings.CLUSTER_KEYS).agg(
        F.sum("weight").alias("n_customers")
    )
    scores = labelings.compute_coverage(sizes).join(
        silhouette.by_labeling(summary), "labeling", "left"
    )
    return checkpoint(
        scores.selectExpr(
            "double(labeling) AS eps", "n_clusters", "noise_pct", "silhouette"
        )
    )


def select_best_radius(radius_scores: DataFrame) -> float | None:
    """Return the radius with the highest silhouette score (noise counts as 0), breaking ties by smallest radius."""
    candidates = radius_scores.filter(
        F.col("noise_pct") <= MAX_NOISE_PCT
    ).withColumnRenamed("eps", "k")
    return select_best_k(candidates, "silhouette * (1 - noise_pct / 100)")


def select_best_algorithm(comparison: DataFrame) -> str | None:
    """Return the algorithm with the best rank sum across the three metrics, breaking ties by silhouette score."""
    candidates = comparison.filter(F.col("noise_pct") <= MAX_NOISE_PCT).collect()

    def compute_rank_sum(row: Row) -> int:
        return sum(
            (other.silhouette > row.silhouette)
            + (other.davies_bouldin < row.davies_bouldin)
            + (other.calinski_harabasz > row.calinski_harabasz)
            for other in candidates
        )

    best = min(
        candidates, key=lambda row: (compute_rank_sum(row), row.position), default=None
    )
    return best and best.algorithm


def tune_settings(
    summary: GridSummary, settings: Settings, out: OutputFolder
) -> tuple[dict, dict[str, DataFrame]]:
    """Write the diagnostics and use them to select hyperparameters.

    Returns overrides for the settings that could be tuned, and the Ward and DBSCAN cluster
    assignments computed during tuning.
    """
    results, tree = run_concurrently(
        out.spark,
        lambda: diagnostics.run(summary, settings, out),
        lambda: ward.fit(summary.points, settings.max_k + 1),
    )
    radii = [*generate_candidate_radii(results.k_distance_curve), settings.eps]
    dbscan_assignments = dbscan.fit(summary.points, radii, settings.min_points)
    radius_scores = score_radii(dbscan_assignments)
    out.write_report("radii", radius_scores, "eps")
    out.write_report("ward_merges", tree.merge_table(), "step")
    best_params = {
        "kmeans_k": select_best_k(results.sweep, "silhouette"),
        "mixture_k": select_best_k(results.sweep, "-bic"),
        "ward_k": select_k_by_dendrogram_gap(tree.merge_table(), settings.sweep),
        "eps": select_best_radius(radius_scores),
    }
    overrides = {
        name: value for name, value in best_params.items() if value is not None
    }
    tuned = replace(settings, **overrides)
    return overrides, {
        WARD: tree.cut(tuned.ward_k),
        DBSCAN: dbscan_assignments.filter(F.col("eps") == tuned.eps),
    }


def run(
    lines: DataFrame, out: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune hyperparameters, fit all four algorithms and publish the best algorithm's segments.

    Returns each customer's RFM features, cluster and segment with the selected ``algorithm``. The selected
    settings and their reasons are written to ``chosen_settings``, alongside the diagnostics and the comparison.
    """
    summary = GridSummary.of(scaling.as_points(features.build_features(lines, out)))
    overrides, assignments = tune_settings(
        summary, settings, out.subfolder("diagnostics")
    )
    labels = algorithms.fit_all_algorithms(
        summary, replace(settings, **overrides), out, assignments
    )
    if best := select_best_algorithm(algorithms.write_comparison(labels, out)):
        overrides["algorithm"] = best

    tuned = replace(settings, exact_ward=True, **overrides)
    report = asdict(tuned) | {
        f"{name}_reason": (
            SELECTION_REASONS[name] if name in overrides else FALLBACK_REASON
        )
        for name in SELECTION_REASONS
    }
    out.write_report(
        "chosen_settings",
        out.spark.range(1).select(*(F.lit(v).alias(k) for k, v in report.items())),
    )
    segmented = business.publish_segments(
        labels.filter(F.col("labeling") == tuned.algorithm), out
    )
    return segmented.withColumn("algorithm", F.lit(tuned.algorithm))
