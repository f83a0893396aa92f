"""Segment profiles and customer assignments for stored labelings and saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, labelings, rfm, saved_models, scaling, segments
from tillwise.plans import business, models
from tillwise.queries.common import (
    ALL_PURCHASES_CTE,
    CUSTOMERS_CTE,
    POINTS_CTE,
    PURCHASES_CTE,
    load_customers,
    nearest_center_sql,
    points,
    load_purchases,
    load_labels,
    load_models,
)
from tillwise.runtime import checkpoint, run_concurrently
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.tables import read_table

# Labelings that are pivoted into columns of the wide customer table.
WIDE_LABELINGS = (
    "account_tier",
    "crm_persona",
    "risk_review",
    "sales_territory",
    "newsletter",
    "pending_review",
)

_SEGMENT_NAMES_SQL = ", ".join(f"$${name}$$" for name in segments.SEGMENT_NAMES)
_MEANS_SQL = ", ".join(
    f"round_even(avg({name})::DECIMAL(30, 9), 2)::DOUBLE AS {name}"
    for name in rfm.FEATURES
)
_PROFILE_CTE = f"""{CUSTOMERS_CTE},
labelled AS (FROM customers JOIN customer_labels USING (customer_id)),
means AS (
    SELECT labeling, label, {_MEANS_SQL}, count(*) AS customer_count
    FROM labelled WHERE label != -1 GROUP BY labeling, label),
ranked AS (
    SELECT a.*, sum(sign(a.recency - b.recency) + sign(b.frequency - a.frequency) + sign(b.monetary - a.monetary))
                AS net_losses
    FROM means a JOIN means b USING (labeling) GROUP BY ALL),
profile AS (
    SELECT * EXCLUDE (net_losses),
           [{_SEGMENT_NAMES_SQL}][least(row_number() OVER (PARTITION BY labeling ORDER BY net_losses, label), 8)]
           AS segment
    FROM ranked)"""
_METRICS_SQL = "unnest(['Recency', 'Frequency', 'Monetary']) AS metric, unnest([recency, frequency, monetary]) AS x"
_MIN_MAX_SQL = (
    "(x - min(x) OVER scale) / nullif(max(x) OVER scale - min(x) OVER scale, 0)"
)


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelings.join_labels(
        load_customers(spark, data_dir), load_labels(spark, data_dir)
    )


def labels_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer, with scaled features and a column for each labeling."""
    features = scaling.scale(load_customers(spark, data_dir)).select(
        "customer_id", *scaling.SCALED
    )
    return labelings.join_labels(
        features,
        labelings.pivot_labels(load_labels(spark, data_dir), WIDE_LABELINGS),
        "left",
    )


LABELS_WIDE_SQL = f"""
WITH {POINTS_CTE}
SELECT customer_id, x AS recency_scaled, y AS frequency_scaled, z AS monetary_scaled,
       {", ".join(f"max(label) FILTER (labeling = '{name}') AS {name}" for name in WIDE_LABELINGS)}
FROM points LEFT JOIN customer_labels USING (customer_id) GROUP BY ALL"""


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers with clean lines per cluster of each labeling, including noise."""
    customer_ids = load_purchases(spark, data_dir).select("customer_id").distinct()
    return labelings.sizes(
        labelings.join_labels(customer_ids, load_labels(spark, data_dir))
    )


CLUSTER_SIZES_SQL = f"""
WITH {PURCHASES_CTE}
SELECT labeling, label, count(*) AS n_customers FROM customer_labels SEMI JOIN purchases USING (customer_id)
GROUP BY ALL"""


def cluster_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each cluster's feature means, size and segment name as CSV, and report noise counts separately."""
    out = OutputFolder.at(spark, output)
    labelled = _load_labelled_customers(spark, data_dir)
    noise_counts = labelings.sizes(
        labelled.filter(f"label = {labelings.NOISE_LABEL}")
    ).drop("label")
    profile, _ = run_concurrently(
        spark,
        lambda: checkpoint(segments.profile_clusters(labelled)),
        lambda: out.write_report("noise_left_out", noise_counts, "labeling"),
    )
    out.write_report("cluster_profile", profile, "labeling", "position")
    return profile


CLUSTER_PROFILE_SQL = f"""
WITH {_PROFILE_CTE}
SELECT labeling, label, (row_number() OVER (PARTITION BY labeling ORDER BY monetary DESC, label))::INT AS position,
       recency, frequency, monetary, customer_count, segment
FROM profile"""


def snake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snake plot table: each segment's feature means after min-max scaling across customers."""
    return segments.build_snake_plot_table(_load_labelled_customers(spark, data_dir))


SNAKE_TABLE_SQL = f"""
WITH {_PROFILE_CTE}, normalised AS (
    SELECT labeling, label, metric, coalesce({_MIN_MAX_SQL}, 0) AS share
    FROM (SELECT labeling, label, {_METRICS_SQL} FROM labelled) WINDOW scale AS (PARTITION BY labeling, metric))
SELECT labeling, label, metric, segment, avg(share) AS norm_value
FROM normalised JOIN profile USING (labeling, label) GROUP BY ALL"""


def profile_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap table: each segment's feature means, both raw and min-max scaled across segments."""
    return segments.build_heatmap_table(
        segments.profile_clusters(_load_labelled_customers(spark, data_dir))
    )


PROFILE_HEATMAP_SQL = f"""
WITH {_PROFILE_CTE}
SELECT labeling, label, metric, segment, x AS mean_value, {_MIN_MAX_SQL} AS norm_value
FROM (SELECT labeling, label, segment, {_METRICS_SQL} FROM profile) WINDOW scale AS (PARTITION BY labeling, metric)"""


def pca_by_labeling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project each labeling's customers onto shared PCA axes, and report its clusters, noise and explained variance."""
    scaled = points(spark, data_dir).drop(*rfm.FEATURES)
    labelled = checkpoint(labelings.join_labels(scaled, load_labels(spark, data_dir)))
    return business.project_labelings(scaled, labelled, OutputFolder.at(spark, output))


def assign_saved_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all customers with each saved model, without refitting, and write the assignments."""
    scored = saved_models.assign(
        load_customers(spark, data_dir), load_models(spark, data_dir)
    )
    assignments = saved_models.with_default_names(scored).drop(*rfm.FEATURES)
    return OutputFolder.at(spark, output).write_table("assignments", assignments)


ASSIGN_SAVED_SEGMENTS_SQL = f"""
WITH {PURCHASES_CTE}
SELECT model_id, customer_id, cluster_id, coalesce(segment, 'Cluster ' || cluster_id) AS segment, distance
FROM ({nearest_center_sql("purchases")})"""


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer migrations between each saved model's clusters after the feed is added to the history."""
    feed_purchases = cleaning.clean_deliveries(
        read_table(spark, data_dir, "invoice_feed"), *rfm.PURCHASE_COLUMNS
    )
    rfm_before_after = rfm.build_rfm_before_and_after(
        load_purchases(spark, data_dir), feed_purchases
    )
    return saved_models.count_migrations(rfm_before_after, load_models(spark, data_dir))


SEGMENT_MIGRATION_SQL = f"""
WITH {ALL_PURCHASES_CTE},
earlier AS ({nearest_center_sql("purchases")}),
later AS ({nearest_center_sql("all_purchases")})
SELECT model_id, earlier.cluster_id AS from_cluster, later.cluster_id AS to_cluster, count(*) AS n_customers
FROM later LEFT JOIN earlier USING (model_id, customer_id) GROUP BY ALL"""


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat buyers and revenue per saved segment from feed purchases made after the history ends."""
    totals = checkpoint(rfm.aggregate_by_customer(load_purchases(spark, data_dir)))
    holdout_lines = read_table(spark, data_dir, "invoice_feed").filter(
        f"invoice_date > {rfm.latest_purchase_sql(totals)}"
    )
    holdout_purchases = cleaning.clean_deliveries(
        holdout_lines, "customer_id", "total_price"
    )
    return saved_models.backtest(
        rfm.with_recency(totals), holdout_purchases, load_models(spark, data_dir)
    )


SEGMENT_BACKTEST_SQL = f"""
WITH {ALL_PURCHASES_CTE}, later AS (
    SELECT customer_id, fsum(total_price) AS spend FROM sent
    WHERE invoice_date > (SELECT max(invoice_date) FROM purchases) GROUP BY customer_id),
totals AS (
    SELECT model_id, cluster_id, count(*) AS n_customers, count(spend) AS n_buyers, coalesce(fsum(spend), 0) AS revenue
    FROM ({nearest_center_sql("purchases")}) LEFT JOIN later USING (customer_id) GROUP BY ALL)
SELECT *, n_buyers / n_customers AS repeat_rate,
       revenue / n_customers / nullif(sum(revenue) OVER model / sum(n_customers) OVER model, 0) AS revenue_lift
FROM totals WINDOW model AS (PARTITION BY model_id)"""


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit each saved model from its existing centers, keeping cluster IDs stable, and write the result."""
    out = OutputFolder.at(spark, output)
    refitted_models, centers = saved_models.refit(
        load_customers(spark, data_dir), load_models(spark, data_dir)
    )
    models.save_models(refitted_models, out)
    return out.write_table("refitted_centers", centers)
