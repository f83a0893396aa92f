"""Invoice history cleaning and revenue aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, revenue
from tillwise.plans import refresh
from tillwise.queries.common import (
    ALL_PURCHASES_CTE,
    PURCHASES_CTE,
    load_purchases,
    load_labels,
)
from tillwise.settings import DEFAULTS, Settings
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.tables import read_table


def clean_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the invoice lines with their totals, excluding guest purchases, cancellations and non-positive lines."""
    return OutputFolder.at(spark, output).write_table(
        "clean_lines", load_purchases(spark, data_dir)
    )


CLEAN_LINES_SQL = f"WITH {PURCHASES_CTE} SELECT * FROM purchases"


def clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row audit counting raw lines, lines dropped per rule, and remaining lines and customers."""
    return cleaning.audit_cleaning(read_table(spark, data_dir, "invoice_lines")).drop(
        f"n_{cleaning.BAD_DATE}"
    )


CLEAN_AUDIT_SQL = f"""
WITH {PURCHASES_CTE}, kept AS (SELECT count(*) AS n_clean, count(DISTINCT customer_id) AS n_customers FROM purchases),
raw AS (
    SELECT count(*) AS n_raw, count(*) FILTER (customer_id IS NULL) AS n_no_customer,
           count(customer_id) FILTER (starts_with(invoice_no, 'C')) AS n_cancelled
    FROM invoice_lines)
SELECT raw.*, n_raw - n_no_customer - n_cancelled - n_clean AS n_non_positive, kept.* FROM raw, kept"""


def positive_quantity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines with a positive quantity, including guest purchases, with their totals."""
    return cleaning.filter_positive_quantities(
        read_table(spark, data_dir, "invoice_lines")
    )


POSITIVE_QUANTITY_LINES_SQL = "SELECT *, quantity * unit_price AS total_price FROM invoice_lines WHERE quantity > 0"


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean revenue per calendar month."""
    return revenue.aggregate_by_month(load_purchases(spark, data_dir)).drop("n_lines")


MONTHLY_REVENUE_SQL = f"""
WITH {PURCHASES_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, fsum(total_price) AS revenue FROM purchases GROUP BY ALL"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from clean lines by country, without normalizing country names."""
    return revenue.aggregate_by_country(load_purchases(spark, data_dir))


REVENUE_BY_COUNTRY_SQL = f"""
WITH {PURCHASES_CTE}
SELECT country, fsum(total_price) AS revenue FROM purchases WHERE country IS NOT NULL GROUP BY country"""


def top_countries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top N countries by revenue, with ranks and formatted chart labels."""
    return revenue.top_countries(
        revenue.aggregate_by_country(load_purchases(spark, data_dir)), settings.top_n
    )


TOP_COUNTRIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, country))::INT AS position, country, revenue,
       format('£{{:,}}', round(revenue)::BIGINT) AS revenue_text
FROM ({REVENUE_BY_COUNTRY_SQL}) QUALIFY position <= 10"""


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, active customers and revenue share per label of each stored labeling."""
    return revenue.aggregate_by_segment_and_month(
        load_purchases(spark, data_dir), load_labels(spark, data_dir)
    )


SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH {PURCHASES_CTE}, totals AS (
    SELECT labeling, label, strftime(invoice_date, '%Y-%m') AS invoice_month,
           fsum(total_price) AS revenue, count(DISTINCT customer_id) AS n_customers
    FROM (FROM purchases, (SELECT DISTINCT labeling FROM customer_labels))
    LEFT JOIN customer_labels USING (customer_id, labeling) GROUP BY ALL)
SELECT *, revenue / sum(revenue) OVER (PARTITION BY labeling, invoice_month) AS revenue_share FROM totals"""


def segment_top_countries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top N countries by revenue per cluster of each stored labeling."""
    return revenue.top_countries_by_segment(
        load_purchases(spark, data_dir), load_labels(spark, data_dir), settings.top_n
    )


SEGMENT_TOP_COUNTRIES_SQL = f"""
WITH {PURCHASES_CTE}, totals AS (
    SELECT labeling, label, country, fsum(total_price) AS revenue, count(DISTINCT customer_id) AS n_customers
    FROM purchases JOIN customer_labels USING (customer_id) WHERE label != -1 AND country IS NOT NULL GROUP BY ALL)
SELECT labeling, label,
       (row_number() OVER (PARTITION BY labeling, label ORDER BY revenue DESC, country))::INT AS position,
       country, revenue, n_customers
FROM totals QUALIFY position <= 10"""


def monthly_revenue_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write revenue by month and country, then merge in the feed, overwriting only the affected months."""
    out = OutputFolder.at(spark, output)
    refresh.store_revenue(read_table(spark, data_dir, "invoice_lines"), out)
    return refresh.refresh_revenue(read_table(spark, data_dir, "invoice_feed"), out)


MONTHLY_REVENUE_REFRESH_SQL = f"""
WITH {ALL_PURCHASES_CTE}, totals AS (
    SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, country, fsum(total_price) AS revenue,
           fsum(total_price) FILTER (line_id IS NULL) AS previous_revenue, count(line_id) > 0 AS touched
    FROM all_purchases WHERE country IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (touched), bool_or(touched) OVER (PARTITION BY invoice_month) AS month_rewritten FROM totals"""
