"""K-means, Gaussian mixture and Ward clustering of the customers in the invoice history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import labelings, rfm, scaling, segments
from tillwise.operators.clustering import kmeans, mixture, nested, ward
from tillwise.operators.summary import GridSummary
from tillwise.plans import algorithms, diagnostics, models
from tillwise.queries.common import load_customers, points, load_purchases
from tillwise.runtime import checkpoint
from tillwise.settings import ALGORITHMS, DEFAULTS, KMEANS, MIXTURE, Settings
from tillwise.sinks.folder import OutputFolder


def _build_grid_summary(spark: SparkSession, data_dir: str) -> GridSummary:
    return GridSummary.of(points(spark, data_dir))


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign customers to k-means clusters (best of ten initialisations) and report the mean silhouette score."""
    assignments = algorithms.cluster(
        KMEANS, _build_grid_summary(spark, data_dir), settings
    )
    OutputFolder.at(spark, output).write_report(
        "fit_report", algorithms.fit_report(assignments)
    )
    return assignments.select("customer_id", "cluster_id", "distance")


def kmeans_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the k-means inertia, silhouette score and centers for each cluster count in the sweep."""
    return diagnostics.run_kmeans_sweep(_build_grid_summary(spark, data_dir), settings)


def kmeans_segment_profile(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the k-means cluster labels and the profile of the named segments, and return the profile."""
    out = OutputFolder.at(spark, output)
    assignments = algorithms.cluster(
        KMEANS, _build_grid_summary(spark, data_dir), settings
    )
    labels = out.write_table(
        "labels",
        labelings.union_labelings(
            {KMEANS: assignments}, ["customer_id", *rfm.FEATURES]
        ),
    )
    profile = checkpoint(segments.profile_clusters(labels)).selectExpr(
        "segment", "label AS cluster_id", *rfm.FEATURES, "customer_count"
    )
    out.write_report("cluster_profile", profile, F.desc("monetary"), "cluster_id")
    return profile


def kmeans_save_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
    model_id: int = 1,
) -> DataFrame:
    """Fit k-means and save its scaler parameters and named centers for later scoring and refitting."""
    model = models.fit(
        load_customers(spark, data_dir),
        model_id,
        f"kmeans_{settings.kmeans_k}",
        settings,
    )
    return models.save_models([model], OutputFolder.at(spark, output))


def kmeans_per_country(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Segment each country independently, with its own snapshot date, scaling and k-means clusters."""
    scaled_rfm = scaling.scale_by_group(
        rfm.build_rfm_by_group(load_purchases(spark, data_dir), "country"), "country"
    )
    assignments = kmeans.cluster_by_group(
        scaling.as_points(scaled_rfm), "country", settings.kmeans_k, seed=settings.seed
    )
    return assignments.select("country", "customer_id", *rfm.FEATURES, "cluster_id")


def gmm_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each customer's GMM membership probabilities and report the mean confidence and silhouette score."""
    assignments = checkpoint(
        algorithms.cluster(
            MIXTURE, _build_grid_summary(spark, data_dir), settings
        ).drop(*rfm.FEATURES)
    )
    confidence = assignments.agg(F.avg("max_probability")).scalar()
    report = algorithms.fit_report(assignments).withColumn(
        "mean_max_probability", confidence
    )
    OutputFolder.at(spark, output).write_report("fit_report", report)
    return assignments.select(
        "customer_id", "cluster_id", "max_probability", "probabilities"
    )


def gmm_components(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a Gaussian mixture and write its weights, means, covariances and assignment confidence."""
    summary = _build_grid_summary(spark, data_dir)
    k = settings.mixture_k
    components = mixture.describe(
        mixture.fit(summary, [k], seed=settings.seed)[k], summary.points
    )
    return OutputFolder.at(spark, output).write_table("mixture", components)


def gmm_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the GMM log-likelihood, BIC, AIC and parameters for each component count in the sweep."""
    return diagnostics.run_mixture_sweep(
        _build_grid_summary(spark, data_dir), settings
    ).drop("n_customers")


def ward_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster customers with exact Ward linkage and report the mean silhouette score."""
    tree = ward.fit(points(spark, data_dir).drop(*rfm.FEATURES), settings.ward_k)
    assignments = checkpoint(tree.cut(settings.ward_k))
    OutputFolder.at(spark, output).write_report(
        "fit_report", algorithms.fit_report(assignments)
    )
    return assignments.select("customer_id", "cluster_id")


def ward_clusters_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return nested, approximate Ward clusters for each count in the sweep. Scales to any number of customers."""
    return nested.fit(
        _build_grid_summary(spark, data_dir), settings.max_k, settings.seed
    ).cuts(settings.sweep)


def dendrogram_sample(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all Ward merges of a seeded random sample of customers, for plotting a dendrogram."""
    tree = ward.fit_sample(
        points(spark, data_dir), settings.dendrogram_size, settings.seed
    )
    return tree.merge_table().selectExpr(
        "step", "left_id", "right_id", "left_size + right_size AS n_customers", "height"
    )


def dendrogram_top_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 29 merges of the exact Ward tree over all customers."""
    return (
        ward.fit(points(spark, data_dir), diagnostics.DENDROGRAM_GROUPS)
        .merge_table()
        .drop("step")
    )


def all_algorithm_labels(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit all four algorithms, write the labels, and return one row per customer with a column per algorithm."""
    labels = algorithms.fit_all_algorithms(
        _build_grid_summary(spark, data_dir), settings, OutputFolder.at(spark, output)
    )
    return labelings.pivot_labels(labels, ALGORITHMS).toDF(
        "customer_id", "kmeans", "ward", "dbscan", "gmm"
    )
