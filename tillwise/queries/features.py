"""Customer features: recency, frequency and monetary value (RFM), with scaling and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import rfm, scaling
from tillwise.operators.pca import PrincipalAxes
from tillwise.operators.scaling import RobustScaler
from tillwise.plans import business, refresh
from tillwise.queries.common import (
    ALL_PURCHASES_CTE,
    CUSTOMERS_CTE,
    POINTS_CTE,
    PURCHASES_CTE,
    load_customers,
    points,
    rfm_sql,
)
from tillwise.queries.profiles import description_sql, histogram_sql
from tillwise.sinks.folder import OutputFolder
from tillwise.sources import purchases
from tillwise.sources.tables import read_table


def _feature_values_sql(table: str) -> str:
    return f"""
    WITH {POINTS_CTE}
    SELECT unnest(['recency', 'frequency', 'monetary']) AS feature, unnest([recency, frequency, monetary]) AS x
    FROM {table}"""


def rfm_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the RFM table: days since last purchase, invoice count and total spend per customer."""
    return OutputFolder.at(spark, output).write_table(
        "rfm", load_customers(spark, data_dir)
    )


RFM_TABLE_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"


def rfm_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the RFM features, with exact quartiles."""
    return business.build_feature_summary(load_customers(spark, data_dir))


RFM_DESCRIBE_SQL = description_sql(_feature_values_sql("customers"), "feature")


def rfm_scaler_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and write the robust scaler: the exact median and interquartile range of each log-transformed feature."""
    scaler = RobustScaler.fit(load_customers(spark, data_dir))
    return OutputFolder.at(spark, output).write_table("scaler", scaler.to_frame(spark))


RFM_SCALER_FIT_SQL = f"""
SELECT feature, n_values AS n_customers, q50 AS center, q25, q75, if(q75 = q25, 1, q75 - q25) AS scale
FROM ({description_sql(_feature_values_sql("logged"), "feature")})"""


def rfm_scaler_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the robust scaler in one scan using approximate quartiles (at most 0.1% rank error)."""
    return RobustScaler.fit_approximately(load_customers(spark, data_dir)).to_frame(
        spark
    )


def rfm_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's log-transformed features alongside their robust-scaled values."""
    log_exprs = (
        f"{scaling.log_transform_sql()[name]} AS {name}_log"
        for name in ("frequency", "monetary")
    )
    return scaling.scale(load_customers(spark, data_dir)).selectExpr(
        "customer_id", "recency", *log_exprs, *scaling.SCALED
    )


RFM_SCALED_SQL = f"""
WITH {POINTS_CTE}
SELECT customer_id, recency::BIGINT AS recency, frequency AS frequency_log, monetary AS monetary_log,
       x AS recency_scaled, y AS frequency_scaled, z AS monetary_scaled
FROM logged JOIN points USING (customer_id)"""


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the untransformed features."""
    return business.build_feature_histograms(load_customers(spark, data_dir))


RFM_HISTOGRAMS_SQL = histogram_sql(
    _feature_values_sql("customers"), "feature", 50, "n_customers"
)


def rfm_log_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the log-transformed features."""
    return business.build_feature_histograms(
        scaling.log_transform(load_customers(spark, data_dir))
    )


RFM_LOG_HISTOGRAMS_SQL = histogram_sql(
    _feature_values_sql("logged"), "feature", 50, "n_customers"
)


def rfm_month_end_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill month-end snapshots of the RFM table, partitioned by month."""
    return refresh.backfill_snapshots(
        read_table(spark, data_dir, "invoice_lines"), OutputFolder.at(spark, output)
    )


RFM_MONTH_END_BACKFILL_SQL = f"""
WITH {PURCHASES_CTE},
months AS (SELECT strftime(invoice_date, '%Y-%m') AS snapshot_month, max(invoice_date) AS latest
           FROM purchases GROUP BY ALL)
SELECT snapshot_month, customer_id, 1 + (epoch_us(latest) - epoch_us(max(invoice_date))) // 86400000000 AS recency,
       count(DISTINCT invoice_no) AS frequency, fsum(total_price) AS monetary
FROM purchases JOIN months ON invoice_date <= latest GROUP BY snapshot_month, latest, customer_id"""


def rfm_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the RFM table from the invoice history, then upsert the deduplicated feed in monthly batches."""
    history = read_table(spark, data_dir, "invoice_lines")
    feed = read_table(spark, data_dir, "invoice_feed")
    return refresh.merge_deliveries(history, feed, OutputFolder.at(spark, output))


RFM_INCREMENTAL_MERGE_SQL = f"""
WITH {ALL_PURCHASES_CTE}
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM purchases) THEN 'inserted'
               WHEN customer_id IN (SELECT customer_id FROM sent) THEN 'updated' ELSE 'kept' END AS merge_status
FROM ({rfm_sql("all_purchases")})"""


def rfm_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features per user from the purchase events in ``events``."""
    user_rfm = rfm.build_rfm(
        purchases.from_events(read_table(spark, data_dir, "events"))
    )
    return user_rfm.withColumnRenamed("customer_id", "user_id")


RFM_FROM_EVENTS_SQL = f"""
WITH bought AS (
    SELECT user_id AS customer_id, event_id AS invoice_no, ts AS invoice_date, value AS total_price FROM events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL AND value > 0 AND NOT isnan(value))
SELECT customer_id AS user_id, recency, frequency, monetary FROM ({rfm_sql("bought")})"""


def rfm_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM features per customer from the ``orders`` and ``lineitem`` warehouse tables."""
    orders = read_table(spark, data_dir, "orders")
    order_lines = read_table(spark, data_dir, "lineitem")
    return rfm.build_rfm(purchases.from_orders(orders, order_lines))


RFM_FROM_ORDERS_SQL = f"""
WITH bought AS (
    SELECT o_custkey AS customer_id, o_orderkey AS invoice_no, o_orderdate AS invoice_date,
           l_extendedprice AS total_price
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND l_returnflag IS DISTINCT FROM 'R'
      AND l_quantity > 0 AND NOT isnan(l_quantity) AND l_extendedprice > 0 AND NOT isnan(l_extendedprice))
{rfm_sql("bought")}"""


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each customer's scaled features onto the first two principal components."""
    scaled = points(spark, data_dir)
    return PrincipalAxes.fit(scaled).project(scaled).select("customer_id", "pc1", "pc2")


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two principal components and their explained variance ratios."""
    return PrincipalAxes.fit(points(spark, data_dir)).to_frame(spark)
