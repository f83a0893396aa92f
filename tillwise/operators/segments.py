"""Assign business segment names to clusters and profile them.

``labelled`` is the RFM table joined to a label table. Every window here runs over the clusters of
one labeling, never over customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import stable_sum
from tillwise.operators.labelings import CLUSTER_KEYS, drop_noise
from tillwise.operators.rfm import FEATURES
from tillwise.runtime import broadcast_if_small

# Segment names from the best cluster to the worst. Clusters beyond the list share the last name.
SEGMENT_NAMES = (
    "Champions",
    "Loyal Customers",
    "Occasional Buyers",
    "At-Risk Customers",
    "Can't Lose Them",
    "Hibernating",
    "Lost Customers",
    "Low Value / Lost",
)

_RANK_DIRECTIONS = {"recency": "ASC", "frequency": "DESC", "monetary": "DESC"}


def _compute_cluster_means(labelled: DataFrame, *extra_aggs: Column) -> DataFrame:
    mean_aggs = (
        (stable_sum(name) / F.count("*")).alias(f"mean_{name}") for name in FEATURES
    )
    return labelled.groupBy(*CLUSTER_KEYS).agg(
        *mean_aggs, F.count("*").alias("customer_count"), *extra_aggs
    )


def _assign_segment_names(cluster_means: DataFrame) -> DataFrame:
    """Drop noise, round the means to two decimals, and name each cluster by the sum of its RFM ranks.

    Tied clusters get their average rank; the lowest rank sum is best.
    """
    # Round to nine decimals first so that floating-point error in the sum cannot change how exact halves round.
    rounded_means_sql = (
        f"bround(bround(mean_{name}, 9), 2) AS {name}" for name in FEATURES
    )
    rounded = drop_noise(cluster_means).selectExpr("*", *rounded_means_sql)
    windows_sql = (
        f"(PARTITION BY labeling ORDER BY {name} {direction})"
        for name, direction in _RANK_DIRECTIONS.items()
    )
    rank_sum_sql = " + ".join(
        f"(rank() OVER {window} + count(*) OVER {window}) / 2" for window in windows_sql
    )
    cluster_rank = F.row_number().over(
        Window.partitionBy("labeling").orderBy("rank_sum", "label")
    )
    segment_name = F.element_at(
        F.lit(list(SEGMENT_NAMES)), F.least(cluster_rank, F.lit(len(SEGMENT_NAMES)))
    )
    return rounded.withColumn("rank_sum", F.expr(rank_sum_sql)).withColumn(
        "segment", segment_name
    )


def _unpivot_features(clusters: DataFrame, **figures: str) -> DataFrame:
    """Unpivot to one row per cluster and feature. ``figures`` maps output columns to SQL with ``{0}`` as the feature."""
    wide_df = clusters.selectExpr(
        "*",
        *(
            f"{sql.format(name)} AS {output_column}_{name}"
            for output_column, sql in figures.items()
            for name in FEATURES
        ),
    )
    structs_sql = (
        f"struct('{name.title()}' AS metric, segment, {', '.join(f'{f}_{name} AS {f}' for f in figures)})"
        for name in FEATURES
    )
    return wide_df.selectExpr(*CLUSTER_KEYS, f"inline(array({', '.join(structs_sql)}))")


def profile_clusters(labelled: DataFrame) -> DataFrame:
    """Return each cluster's feature means, size, segment name and ``position`` by descending mean spend."""
    position = F.row_number().over(
        Window.partitionBy("labeling").orderBy(F.desc("monetary"), "label")
    )
    return _assign_segment_names(_compute_cluster_means(labelled)).select(
        *CLUSTER_KEYS,
        position.alias("position"),
        *FEATURES,
        "customer_count",
        "segment",
    )


def with_segments(labelled: DataFrame, cluster_profile: DataFrame) -> DataFrame:
    """Add each customer's ``segment`` from a materialised profile. Noise rows are kept with a null segment."""
    segment_lookup = broadcast_if_small(
        cluster_profile.select(*CLUSTER_KEYS, "segment")
    )
    return labelled.join(segment_lookup, list(CLUSTER_KEYS), "left")


def build_snake_plot_table(labelled: DataFrame) -> DataFrame:
    """Return each segment's feature means, min-max scaled by the range across customers.

    Scaling is linear, so it is applied to the cluster means and the customers are scanned once.
    Noise customers count towards the min and max but are excluded from the output.
    """
    min_max_aggs = (
        F.expr(f"double({agg}({name})) AS {agg}_{name}")
        for name in FEATURES
        for agg in ("min", "max")
    )
    feature_bounds = {
        f"{agg}_{name}": F.expr(f"{agg}({agg}_{name}) OVER (PARTITION BY labeling)")
        for name in FEATURES
        for agg in ("min", "max")
    }
    clusters = _assign_segment_names(
        _compute_cluster_means(labelled, *min_max_aggs).withColumns(feature_bounds)
    )
    return _unpivot_features(
        clusters,
        norm_value="coalesce(try_divide(mean_{0} - min_{0}, max_{0} - min_{0}), 0D)",
    )


def build_heatmap_table(cluster_profile: DataFrame) -> DataFrame:
    """Return a profile's means, both raw and min-max scaled across segments (null if all are equal)."""
    min_sql, max_sql = (
        f"{agg}({{0}}) OVER (PARTITION BY labeling)" for agg in ("min", "max")
    )
    return _unpivot_features(
        cluster_profile,
        mean_value="{0}",
        norm_value=f"try_divide({{0}} - {min_sql}, {max_sql} - {min_sql})",
    )
