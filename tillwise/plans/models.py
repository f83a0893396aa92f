"""Fit and save segment models so that later jobs can score customers without refitting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.operators import labelings, saved_models, scaling, segments
from tillwise.operators.clustering import kmeans
from tillwise.operators.rfm import FEATURES
from tillwise.operators.saved_models import SegmentModel
from tillwise.operators.scaling import RobustScaler
from tillwise.operators.summary import GridSummary
from tillwise.runtime import checkpoint
from tillwise.settings import DEFAULTS, KMEANS, Settings
from tillwise.sinks.folder import OutputFolder


def fit(
    customers: DataFrame, model_id: int, model_name: str, settings: Settings = DEFAULTS
) -> SegmentModel:
    """Scale a materialised RFM table, fit k-means, and derive each center's segment name from its cluster profile."""
    scaler = RobustScaler.fit(customers)
    k = settings.kmeans_k
    points = scaling.as_points(scaler.transform(customers))
    model = kmeans.fit(GridSummary.of(points), [k], seed=settings.seed)[k]
    profile = segments.profile_clusters(
        checkpoint(labelings.union_labelings({KMEANS: model.assign(points)}, FEATURES))
    )
    segment_by_cluster = dict(sorted(profile.select("label", "segment").collect()))
    return SegmentModel(
        model_id,
        model_name,
        offsets=[scaler.center(name) for name in FEATURES],
        scales=[scaler.scale(name) for name in FEATURES],
        cluster_ids=list(segment_by_cluster),
        segments=list(segment_by_cluster.values()),
        centers=[
            model.centers[cluster_id].tolist() for cluster_id in segment_by_cluster
        ],
    )


def save_models(models: Sequence[SegmentModel], out: OutputFolder) -> DataFrame:
    """Write models to ``saved_scalers`` and ``saved_centers``, overwriting only their ``model_id`` partitions.

    Returns the centers joined with their scaler parameters.
    """
    scalers, centers = saved_models.to_dataframes(out.spark, models)
    out.replace_partitions(
        "saved_centers.parquet", centers.coalesce(1), partition_by="model_id"
    )
    out.replace_partitions(
        "saved_scalers.parquet", scalers.coalesce(1), partition_by="model_id"
    )
    return centers.join(scalers, "model_id")
