"""Saved segment models: score customers, track segment migrations, and refit the models."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import stable_sum
from tillwise.functions.geometry import AXES, squared_distance, with_nearest_center
from tillwise.operators import scaling
from tillwise.operators.clustering import kmeans
from tillwise.operators.rfm import FEATURES
from tillwise.runtime import collect_bounded, create_local_dataframe
from tillwise.sources.tables import SCHEMAS

# Models are broadcast so that scoring avoids a shuffle. This limits the broadcast size.
MAX_CENTERS = 10_000

_SCALING_SCHEMA = ", ".join(
    f"{name} double" for name in (*scaling.CENTER_COLUMNS, *scaling.SCALE_COLUMNS)
)
_MODEL_SCHEMA = f"model_id bigint, cluster_ids array<int>, segments array<string>, centers array<array<double>>, {_SCALING_SCHEMA}"


class SegmentModel(NamedTuple):
    """Fixed scaling parameters for the RFM features, and cluster centers in scaled space ordered by cluster id."""

    model_id: int
    model_name: str
    offsets: list[float]
    scales: list[float]
    cluster_ids: list[int]
    segments: list[str | None]
    centers: list[list[float]]


def load(scalers: DataFrame, centers: DataFrame) -> list[SegmentModel]:
    """Load the models that have both a scaler and centers. A scale of zero is replaced with 1."""
    rows = collect_bounded(
        centers.join(scalers, "model_id"), MAX_CENTERS, "saved centers"
    )
    rows.sort(key=lambda row: (row.model_id, row.cluster_id))
    models = []
    for model_id, group in itertools.groupby(rows, lambda row: row.model_id):
        clusters = list(group)
        models.append(
            SegmentModel(
                model_id,
                clusters[0].model_name,
                offsets=[clusters[0][f"{name}_center"] for name in FEATURES],
                scales=[clusters[0][f"{name}_scale"] or 1.0 for name in FEATURES],
                cluster_ids=[row.cluster_id for row in clusters],
                segments=[row.segment for row in clusters],
                centers=[[row[name] for name in FEATURES] for row in clusters],
            )
        )
    return models


def to_dataframes(
    spark: SparkSession, models: Sequence[SegmentModel]
) -> tuple[DataFrame, DataFrame]:
    """Convert the models to the scaler and center DataFrames that ``load`` reads."""
    scalers = [
        (m.model_id, m.model_name, *itertools.chain(*zip(m.offsets, m.scales)))
        for m in models
    ]
    centers = [
        (model.model_id, cluster_id, segment, *center)
        for model in models
        for cluster_id, segment, center in zip(
            model.cluster_ids, model.segments, model.centers
        )
    ]
    return create_local_dataframe(
        spark, scalers, SCHEMAS["saved_scalers"]
    ), create_local_dataframe(spark, centers, SCHEMAS["saved_centers"])


def _cross_join_models(
    customers: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Return one row per customer and model, with the model's cluster ids, segment names, centers and scaling."""
    model_ids = F.lit([model.model_id for model in models]).cast("array<bigint>")
    rows = [
        (m.model_id, m.cluster_ids, m.segments, m.centers, *m.offsets, *m.scales)
        for m in models
    ]
    models_df = create_local_dataframe(customers.sparkSession, rows, _MODEL_SCHEMA)
    return customers.withColumn("model_id", F.explode(model_ids)).join(
        F.broadcast(models_df), "model_id"
    )


def _assign_nearest_center(
    df: DataFrame, models: Sequence[SegmentModel], suffix: str = ""
) -> DataFrame:
    """Add the nearest center's ``cluster_id``, ``segment`` and ``distance``, using the ``<feature><suffix>`` columns."""
    points = df.withColumns(
        dict(zip(AXES, map(F.expr, scaling.scaled_point_sql(suffix=suffix))))
    )
    center_sql = [f"center[{i}]" for i in range(len(AXES))]
    distances_sql = (
        f"transform(centers, center -> {squared_distance(AXES, center_sql)})"
    )
    return with_nearest_center(points, distances_sql).selectExpr(
        *df.columns,
        "get(cluster_ids, place) AS cluster_id",
        "get(segments, place) AS segment",
        "distance",
    )


def assign(rfm: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """For every model, add each customer's ``cluster_id``, stored ``segment`` name and ``distance``."""
    scored = _assign_nearest_center(_cross_join_models(rfm, models), models)
    return scored.select("model_id", *rfm.columns, "cluster_id", "segment", "distance")


def with_default_names(assignments: DataFrame) -> DataFrame:
    """Fill null segment names with a default based on the cluster id, such as ``Cluster 7``."""
    return assignments.withColumn(
        "segment", F.expr("coalesce(segment, concat('Cluster ', cluster_id))")
    )


def count_migrations(
    rfm_before_and_after: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Count customers per model, ``from_cluster`` (null for new customers) and ``to_cluster``."""
    customer_models = _cross_join_models(rfm_before_and_after, models)
    previous_assignments = _assign_nearest_center(
        customer_models, models, "_before"
    ).selectExpr(
        *customer_models.columns,
        "if(recency_before IS NULL, NULL, cluster_id) AS from_cluster",
    )
    migrations = _assign_nearest_center(previous_assignments, models).selectExpr(
        "model_id", "from_cluster", "cluster_id AS to_cluster"
    )
    return migrations.groupBy(migrations.columns).agg(F.count("*").alias("n_customers"))


def backtest(
    rfm: DataFrame, holdout_purchases: DataFrame, models: Sequence[SegmentModel]
) -> DataFrame:
    """Compute the customer count, repeat buyers and holdout revenue per model and cluster.

    ``revenue_lift`` is the cluster's holdout revenue per customer divided by the overall average.
    """
    spend = holdout_purchases.groupBy("customer_id").agg(
        stable_sum("total_price").alias("spend")
    )
    cluster_stats = (
        assign(rfm.join(spend, "customer_id", "left"), models)
        .groupBy("model_id", "cluster_id")
        .agg(
            F.count("*").alias("n_customers"),
            F.count("spend").alias("n_buyers"),
            F.coalesce(stable_sum("spend"), F.lit(0.0)).alias("revenue"),
        )
    )
    model_window = Window.partitionBy("model_id")
    avg_revenue = F.sum("revenue").over(model_window) / F.sum("n_customers").over(
        model_window
    )
    lift = F.try_divide(F.expr("revenue / n_customers"), avg_revenue)
    return cluster_stats.withColumns(
        {"repeat_rate": F.expr("n_buyers / n_customers"), "revenue_lift": lift}
    )


def refit(
    rfm: DataFrame, models: Sequence[SegmentModel], tolerance: float = 1e-4
) -> tuple[list[SegmentModel], DataFrame]:
    """Warm-start k-means from each model's centers and scaling, so that cluster ids keep their meaning.

    A model converges once its total squared center shift is at most ``tolerance``. Returns the refitted models,
    and one row per center with its final position, its size in the last assignment, and the model's iteration count.
    """
    runs = [
        kmeans.LloydRun(np.array(model.centers), tolerance, model.offsets, model.scales)
        for model in models
    ]
    kmeans.run_lloyd(scaling.log_transform(rfm).select(*FEATURES).toDF(*AXES), runs)
    rows = [
        (model.model_id, cluster_id, *center, size, run.n_iterations)
        for model, run in zip(models, runs)
        for cluster_id, center, size in zip(model.cluster_ids, run.centers, run.sizes)
    ]
    center_schema = ", ".join(f"{name} double" for name in scaling.SCALED)
    schema = f"model_id bigint, cluster_id int, {center_schema}, n_customers bigint, n_rounds int"
    refitted_models = [
        model._replace(centers=run.centers.tolist()) for model, run in zip(models, runs)
    ]
    return refitted_models, create_local_dataframe(rfm.sparkSession, rows, schema)
