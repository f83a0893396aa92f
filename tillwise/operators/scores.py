"""Compute clustering quality scores and rank labelings by them.

``labelled`` is a materialised DataFrame of ``(labeling, label, customer_id, x, y, z)``. Noise is never scored.
Customer rows are only aggregated; every window here runs over the clusters of one labeling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.geometry import AXES, coordinate_columns, squared_distance
from tillwise.operators import labelings, silhouette
from tillwise.operators.labelings import CLUSTER_KEYS, drop_noise
from tillwise.operators.summary import GridSummary, compute_moments
from tillwise.runtime import (
    checkpoint,
    run_concurrently,
    with_join_hint,
    get_parallelism,
)

# Centroids closer than this differ only by floating-point error.
_COINCIDENCE_TOLERANCE = 1e-12
_CLUSTERS_PER_LIST = 256
_MEAN_COLUMNS = coordinate_columns("mean_")
_COLLECT_CLUSTERS_SQL = f"collect_list(struct({', '.join(_MEAN_COLUMNS)}, scatter))"


def _calinski_harabasz(cluster_moments: DataFrame) -> DataFrame:
    """Compute the Calinski-Harabasz index from the per-cluster output of ``compute_moments``."""
    labeling_window = Window.partitionBy("labeling")
    n_customers = F.sum("weight").over(labeling_window)
    overall_means = {
        f"all_{axis}": F.sum(F.expr(f"weight * {axis}")).over(labeling_window)
        / n_customers
        for axis in AXES
    }
    ratio_sql = (
        "(between_ss / (n_clusters - 1)) / (within_ss / (n_customers - n_clusters))"
    )
    return (
        drop_noise(cluster_moments)
        .withColumns(overall_means)
        .groupBy("labeling")
        .agg(
            F.expr("int(count(*)) AS n_clusters"),
            F.sum("weight").alias("n_customers"),
            F.expr(
                f"sum(weight * {squared_distance(AXES, coordinate_columns('all_'))}) AS between_ss"
            ),
            F.expr("sum(weight * spread) AS within_ss"),
        )
        .filter("n_clusters >= 2 AND n_customers > n_clusters")
        .withColumn("calinski_harabasz", F.expr(f"if(within_ss = 0, 1D, {ratio_sql})"))
    )


def calinski_harabasz(labelled: DataFrame) -> DataFrame:
    """Compute each labeling's ratio of between-cluster to within-cluster variance in one scan. Higher is better."""
    return _calinski_harabasz(compute_moments(drop_noise(labelled), CLUSTER_KEYS))


def _with_cluster_lists(scatters: DataFrame, per_list: int) -> DataFrame:
    """Hash-bucket each labeling's clusters into lists, and pair every cluster with each list as ``others``."""
    join_keys = ["labeling", "list_no"]
    n_lists_sql = f"ceil(n_clusters / {per_list})"
    bucketed = scatters.selectExpr(
        "*", f"pmod(xxhash64(label), {n_lists_sql}) AS list_no"
    )
    replicated = scatters.selectExpr(
        "*", f"explode(sequence(0L, {n_lists_sql} - 1)) AS list_no"
    )
    cluster_lists = bucketed.groupBy(join_keys).agg(
        F.expr(f"{_COLLECT_CLUSTERS_SQL} AS others")
    )
    return replicated.repartition(4 * get_parallelism(replicated), *join_keys).join(
        cluster_lists.hint("merge"), join_keys
    )


def _davies_bouldin(
    labelled: DataFrame, cluster_moments: DataFrame, per_list: int
) -> DataFrame:
    """Compute the Davies-Bouldin index, given the materialised per-cluster output of ``compute_moments``."""
    labeling_window = Window.partitionBy("labeling")
    centroids = (
        drop_noise(cluster_moments)
        .select(*CLUSTER_KEYS, *AXES)
        .toDF(*CLUSTER_KEYS, *_MEAN_COLUMNS)
    )
    n_centroids = centroids.count()
    scatters = (
        labelled.join(with_join_hint(centroids, n_centroids), list(CLUSTER_KEYS))
        .groupBy(centroids.columns)
        .agg(F.expr(f"avg(sqrt({squared_distance(AXES, _MEAN_COLUMNS)})) AS scatter"))
        .withColumn("n_clusters", F.count("*").over(labeling_window))
        .filter("n_clusters >= 2")
    )
    if n_centroids <= per_list:
        with_others = scatters.selectExpr(
            "*", f"{_COLLECT_CLUSTERS_SQL} OVER (PARTITION BY labeling) AS others"
        )
    else:
        with_others = _with_cluster_lists(checkpoint(scatters), per_list)
    distance_sql = (
        f"sqrt({squared_distance(_MEAN_COLUMNS, coordinate_columns('other.mean_'))})"
    )
    ratio_sql = f"if({distance_sql} < {_COINCIDENCE_TOLERANCE}D, 0D, (scatter + other.scatter) / {distance_sql})"
    return (
        with_others.groupBy(*CLUSTER_KEYS, "scatter")
        .agg(
            F.expr(
                f"max(array_max(transform(others, other -> {ratio_sql}))) AS worst_ratio"
            )
        )
        .withColumn("davies_bouldin", F.avg("worst_ratio").over(labeling_window))
    )


def davies_bouldin(
    labelled: DataFrame, per_list: int = _CLUSTERS_PER_LIST
) -> DataFrame:
    """Compute each cluster's ``scatter`` and ``worst_ratio``, and its labeling's Davies-Bouldin index. Lower is better.

    One scan computes the centroids and a second the distances to them. Each cluster is then compared
    with the others in bounded-size arrays, which avoids generating a row per cluster pair.
    """
    return _davies_bouldin(
        labelled, checkpoint(compute_moments(labelled, CLUSTER_KEYS)), per_list
    )


@dataclass(frozen=True)
class Comparison:
    """A comparison of labelings. ``scores`` has one row per labeling, with its coverage and three unrounded scores."""

    scores: DataFrame

    @property
    def ranking(self) -> DataFrame:
        """The scorable labelings, ranked by rounded silhouette score in descending order."""
        return self.scores.filter("scorable").selectExpr(
            "labeling",
            "row_number() OVER (ORDER BY bround(silhouette, 4) DESC, labeling) AS position",
            "n_clusters",
            "bround(silhouette, 4) AS silhouette",
            "bround(davies_bouldin, 4) AS davies_bouldin",
            "bround(calinski_harabasz, 1) AS calinski_harabasz",
            "noise_pct",
        )

    @property
    def skipped(self) -> DataFrame:
        """The labelings with fewer than two clusters, or with only singleton clusters."""
        return self.scores.filter("NOT scorable").select(
            "labeling", "n_customers", "n_clusters", "n_noise", "noise_pct"
        )


def compare_labelings(labelled: DataFrame) -> Comparison:
    """Compute the silhouette, Davies-Bouldin and Calinski-Harabasz scores of every labeling."""

    def compute_centroid_scores() -> DataFrame:
        cluster_moments = checkpoint(compute_moments(labelled, CLUSTER_KEYS))
        davies_bouldin_scores = _davies_bouldin(
            labelled, cluster_moments, _CLUSTERS_PER_LIST
        ).select("labeling", "davies_bouldin")
        return checkpoint(
            labelings.compute_coverage(
                cluster_moments.withColumnRenamed("weight", "n_customers")
            )
            .join(davies_bouldin_scores.distinct(), "labeling", "left")
            .join(
                _calinski_harabasz(cluster_moments).select(
                    "labeling", "calinski_harabasz"
                ),
                "labeling",
                "left",
            )
        )

    scores, silhouettes = run_concurrently(
        labelled.sparkSession,
        compute_centroid_scores,
        lambda: silhouette.by_labeling(GridSummary.of(labelled, CLUSTER_KEYS)),
    )
    return Comparison(checkpoint(scores.join(silhouettes, "labeling", "left")))
