"""Shared query inputs and their reference SQL definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, labelings, rfm, saved_models, scaling
from tillwise.sources.tables import read_table


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the historical invoice lines."""
    return cleaning.clean(read_table(spark, data_dir, "invoice_lines"))


def clean_sql(source: str) -> str:
    """Return SQL that selects the valid rows from a table of invoice lines and adds ``total_price``."""
    return f"""
    SELECT *, quantity * unit_price AS total_price FROM {source}
    WHERE customer_id IS NOT NULL AND NOT coalesce(starts_with(invoice_no, 'C'), false)
      AND quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)"""


PURCHASES_CTE = f"purchases AS ({clean_sql('invoice_lines')})"
FEED_CTE = (
    f"sent AS ({clean_sql('(SELECT DISTINCT ON (line_id) * FROM invoice_feed)')})"
)
ALL_PURCHASES_CTE = f"""{PURCHASES_CTE}, {FEED_CTE},
all_purchases AS (FROM purchases UNION ALL BY NAME FROM sent)"""


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer RFM table from the invoice history."""
    return rfm.build_rfm(load_purchases(spark, data_dir))


def rfm_sql(source: str) -> str:
    """Return SQL that computes RFM features from a table of purchases."""
    return f"""
    SELECT customer_id,
           1 + (epoch_us(max(max(invoice_date)) OVER ()) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
           count(DISTINCT invoice_no) AS frequency,
           fsum(total_price) AS monetary
    FROM {source} GROUP BY customer_id"""


CUSTOMERS_CTE = f"{PURCHASES_CTE}, customers AS ({rfm_sql('purchases')})"


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RFM table with each customer's coordinates in the scaled feature space."""
    return scaling.as_points(scaling.scale(load_customers(spark, data_dir)))


POINTS_CTE = f"""{CUSTOMERS_CTE},
logged AS (
    SELECT customer_id, recency::DOUBLE AS recency, ln(1 + frequency) AS frequency, ln(1 + monetary) AS monetary
    FROM customers),
quartiles AS (
    SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r, quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
           quantile_cont(monetary, [0.25, 0.5, 0.75]) AS m
    FROM logged),
points AS (
    SELECT customer_id,
           (recency - r[2]) / if(r[3] = r[1], 1, r[3] - r[1]) AS x,
           (frequency - f[2]) / if(f[3] = f[1], 1, f[3] - f[1]) AS y,
           (monetary - m[2]) / if(m[3] = m[1], 1, m[3] - m[1]) AS z
    FROM logged, quartiles)"""


def distance_sql(a: str, b: str) -> str:
    """Return SQL for the Euclidean distance between the points of two table aliases."""
    return f"sqrt(({a}.x - {b}.x) ** 2 + ({a}.y - {b}.y) ** 2 + ({a}.z - {b}.z) ** 2)"


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer labels assigned by staff and external tools."""
    return read_table(spark, data_dir, "customer_labels")


def load_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join ``points`` to the stored labels, returning one row per customer for each labeling that includes them."""
    return labelings.join_labels(points(spark, data_dir), load_labels(spark, data_dir))


def load_models(spark: SparkSession, data_dir: str) -> list[saved_models.SegmentModel]:
    """Load the saved segment models, skipping incomplete ones."""
    return saved_models.load(
        read_table(spark, data_dir, "saved_scalers"),
        read_table(spark, data_dir, "saved_centers"),
    )


def nearest_center_sql(source: str) -> str:
    """Return SQL that finds the nearest center per saved model for each customer in a table of purchases."""
    return f"""
    SELECT model_id, r.*, c.cluster_id, c.segment, sqrt(
        ((r.recency - recency_center) / if(recency_scale = 0, 1, recency_scale) - c.recency) ** 2
      + ((ln(1 + r.frequency) - frequency_center) / if(frequency_scale = 0, 1, frequency_scale) - c.frequency) ** 2
      + ((ln(1 + r.monetary) - monetary_center) / if(monetary_scale = 0, 1, monetary_scale) - c.monetary) ** 2
    ) AS distance
    FROM ({rfm_sql(source)}) r, saved_scalers JOIN saved_centers c USING (model_id)
    QUALIFY row_number() OVER (PARTITION BY model_id, customer_id ORDER BY distance, cluster_id) = 1"""
