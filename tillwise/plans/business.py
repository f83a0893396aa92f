"""Write business-facing reports and chart data tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import month_label, stable_sum
from tillwise.operators import labelings, pca, revenue, scaling, segments
from tillwise.operators.distributions import DESCRIBE_COLUMNS, Distributions
from tillwise.operators.rfm import FEATURES
from tillwise.runtime import checkpoint, run_concurrently
from tillwise.sinks.folder import OutputFolder

FEATURE_BINS = 50


def _describe_features(distributions: Distributions) -> DataFrame:
    return (
        distributions.describe()
        .select(*DESCRIBE_COLUMNS)
        .withColumnRenamed("column_name", "feature")
    )


def _bin_features(distributions: Distributions) -> DataFrame:
    return distributions.histograms(FEATURE_BINS).withColumnsRenamed(
        {"column_name": "feature", "n_values": "n_customers"}
    )


def build_feature_summary(customers: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each RFM ``feature``."""
    return _describe_features(Distributions.of(customers.select(*FEATURES)))


def build_feature_histograms(customers: DataFrame) -> DataFrame:
    """Compute histograms of the three RFM columns, as ``(feature, bin_no, bin_start, bin_end, n_customers)``."""
    return _bin_features(Distributions.of(customers.select(*FEATURES)))


def publish_segments(
    labelled: DataFrame,
    output: OutputFolder,
    label_column: str = "cluster_id",
    charts: bool = False,
) -> DataFrame:
    """Name the clusters of one labeling, write ``cluster_profile`` and ``rfm_with_clusters``, and return the latter.

    ``labelled`` is the RFM table with that labeling's labels; it is scanned once per output. With
    ``charts``, the ``snake``, ``profile_heatmap`` and ``cluster_sizes`` tables are written too.
    """
    profile = checkpoint(segments.profile_clusters(labelled))
    customer_segments = segments.with_segments(labelled, profile).select(
        "customer_id", *FEATURES, F.col("label").alias(label_column), "segment"
    )
    reports = {"cluster_profile": (profile, "position")}
    if charts:
        reports["charts/snake"] = (
            segments.build_snake_plot_table(labelled),
            label_column,
            "metric",
        )
        heatmap = segments.build_heatmap_table(profile).withColumn(
            "caption", F.bround("mean_value", 1)
        )
        reports["charts/profile_heatmap"] = (heatmap, label_column, "metric")
        reports["charts/cluster_sizes"] = (labelings.sizes(labelled), label_column)
    run_concurrently(
        output.spark,
        lambda: output.write_csv("rfm_with_clusters", customer_segments),
        *(
            partial(
                output.write_report,
                name,
                df.drop("labeling").withColumnRenamed("label", label_column),
                *sort_columns,
            )
            for name, (df, *sort_columns) in reports.items()
        ),
    )
    return customer_segments


def write_revenue_charts(totals: DataFrame, output: OutputFolder, top_n: int) -> None:
    """Write ``monthly_revenue`` and ``top_countries`` from rows ``(month, country, revenue, n_lines)``."""
    monthly_revenue = totals.groupBy(month_label("month").alias("invoice_month")).agg(
        stable_sum("revenue").alias("revenue"), F.sum("n_lines").alias("n_lines")
    )
    top_countries = revenue.top_countries(
        revenue.aggregate_by_country(
            totals.withColumnRenamed("revenue", "total_price")
        ),
        top_n,
    )
    run_concurrently(
        output.spark,
        lambda: output.write_report(
            "monthly_revenue", monthly_revenue, "invoice_month"
        ),
        lambda: output.write_report("top_countries", top_countries, "position"),
    )


def write_feature_charts(customers: DataFrame, output: OutputFolder) -> None:
    """Write the ``rfm_summary`` and the histograms before and after the log transform."""
    distributions = Distributions.of(customers.select(*FEATURES))
    sort_columns = ("feature", "bin_no")
    run_concurrently(
        output.spark,
        lambda: output.write_report(
            "rfm_summary", _describe_features(distributions), "feature"
        ),
        lambda: output.write_report(
            "rfm_histograms", _bin_features(distributions), *sort_columns
        ),
        lambda: output.write_report(
            "rfm_log_histograms",
            build_feature_histograms(scaling.log_transform(customers)),
            *sort_columns,
        ),
    )


def project_labelings(
    points: DataFrame, labelled: DataFrame, output: OutputFolder
) -> DataFrame:
    """Fit PCA on all points and return the projected labelled points as scatter plot rows.

    Also writes the caption reports: ``pca_axes`` (explained variance) and ``pca_panels`` (cluster and noise counts).
    """
    axes = pca.PrincipalAxes.fit(points)
    run_concurrently(
        output.spark,
        lambda: output.write_report(
            "pca_axes", axes.to_frame(output.spark), "component"
        ),
        lambda: output.write_report(
            "pca_panels",
            labelings.compute_coverage(labelings.sizes(labelled)),
            "labeling",
        ),
    )
    return axes.scatter(labelled)
