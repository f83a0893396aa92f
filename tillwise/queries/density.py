"""Neighbour density in the customer feature space, and DBSCAN clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.clustering import dbscan
from tillwise.operators.labelings import NOISE_LABEL
from tillwise.operators.neighbours import counts, nearest
from tillwise.operators.ranking import with_row_number
from tillwise.operators.rfm import FEATURES
from tillwise.plans import algorithms
from tillwise.queries.common import POINTS_CTE, distance_sql, points
from tillwise.runtime import checkpoint
from tillwise.settings import DEFAULTS, Settings

SWEEP_RADII = (0.1, 0.2, 0.3, 0.4, 0.5)

_NEIGHBOURS_CTE = f"""{POINTS_CTE},
pairs AS (SELECT a.customer_id, b.customer_id AS other FROM points a JOIN points b ON {distance_sql("a", "b")} <= 0.3),
crowding AS (SELECT customer_id, count(*) AS n_neighbours FROM pairs GROUP BY customer_id),
cores AS (SELECT customer_id FROM crowding WHERE n_neighbours >= 10)"""


def _fit_dbscan(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return dbscan.fit(points(spark, data_dir), [settings.eps], settings.min_points)


def neighbour_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the neighbours within ``eps`` of each customer, including the customer itself."""
    return counts.count_neighbours(points(spark, data_dir), settings.eps)


NEIGHBOUR_COUNTS_SQL = f"WITH {_NEIGHBOURS_CTE} SELECT * FROM crowding"


def dbscan_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's DBSCAN cluster ID (-1 for noise) and core point flag."""
    return _fit_dbscan(spark, data_dir, settings).select(
        "customer_id", "cluster_id", "is_core"
    )


DBSCAN_CLUSTERS_SQL = f"""
WITH RECURSIVE {_NEIGHBOURS_CTE},
links AS (FROM pairs WHERE customer_id IN (FROM cores) AND other IN (FROM cores)),
reached(other, seed) AS (
    SELECT customer_id, customer_id FROM links GROUP BY customer_id HAVING customer_id = min(other)
    UNION SELECT links.customer_id, seed FROM reached JOIN links USING (other)),
numbered AS (SELECT other, dense_rank() OVER (ORDER BY min(seed)) - 1 AS cluster_id FROM reached GROUP BY other)
SELECT customer_id, coalesce(min(cluster_id), -1)::INT AS cluster_id, count(*) >= 10 AS is_core
FROM pairs LEFT JOIN numbered USING (other) GROUP BY customer_id"""


def dbscan_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a one-row DBSCAN summary: cluster count, noise share and silhouette score excluding noise."""
    return algorithms.fit_report(_fit_dbscan(spark, data_dir, settings))


def dbscan_outlier_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the accounts DBSCAN labels as noise, ranked by descending spend, for individual review."""
    noise = _fit_dbscan(spark, data_dir, settings).filter(f"cluster_id = {NOISE_LABEL}")
    outliers = checkpoint(noise.select("customer_id", *FEATURES, "n_neighbours"))
    ranked = with_row_number(outliers, [F.desc("monetary"), "customer_id"])
    return ranked.select("customer_id", "position", *FEATURES, "n_neighbours")


DBSCAN_OUTLIER_ACCOUNTS_SQL = f"""
WITH {_NEIGHBOURS_CTE}
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS position,
       recency, frequency, monetary, n_neighbours::INT AS n_neighbours
FROM customers JOIN crowding USING (customer_id)
WHERE customer_id NOT IN (SELECT customer_id FROM pairs WHERE other IN (FROM cores))"""


def dbscan_eps_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count clusters and core, border and noise points at ``SWEEP_RADII`` and the configured ``eps``, for tuning."""
    return dbscan.sweep(
        points(spark, data_dir),
        sorted({*SWEEP_RADII, settings.eps}),
        settings.min_points,
    )


def nearest_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's nearest neighbours, with the customer itself ranked first."""
    return nearest.find_nearest_neighbours(points(spark, data_dir), settings.min_points)


def k_distance_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all customers' sorted k-distances for k = ``min_points``; the curve's elbow suggests ``eps``."""
    return nearest.k_distance_curve(
        nearest.compute_k_distances(points(spark, data_dir), settings.min_points)
    )


K_DISTANCE_CURVE_SQL = f"""
WITH {POINTS_CTE}, tenth AS (
    SELECT min({distance_sql("a", "b")}, 10)[10] AS k_distance FROM points a, points b GROUP BY a.customer_id)
SELECT row_number() OVER (ORDER BY k_distance) AS position, k_distance FROM tenth WHERE k_distance IS NOT NULL"""


def k_distance_quantiles_approx(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Approximate the k-distance curve with 99 percentiles, so it can be plotted for any number of customers."""
    return nearest.estimate_k_distance_percentiles(
        points(spark, data_dir), settings.min_points, seed=settings.seed
    )
