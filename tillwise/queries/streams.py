"""Streaming jobs that process all available data or, given a trigger ``interval``, run until stopped.

Each job resumes from its checkpoint when rerun with the same ``output``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.queries.common import (
    ALL_PURCHASES_CTE,
    FEED_CTE,
    nearest_center_sql,
    rfm_sql,
    load_models,
)
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.tables import read_table, stream_table
from tillwise.streaming import customers, lines, revenue
from tillwise.streaming.runner import StreamRunner


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "invoice_feed")


def _create_runner(
    spark: SparkSession, output: str | None, interval: str | None
) -> StreamRunner:
    return StreamRunner(OutputFolder.at(spark, output), interval)


def stream_export_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Append each new export's clean lines once, quarantine invalid files, and return a per-file ingestion log."""
    return lines.ingest_exports(
        stream_table(spark, data_dir, "export_files"),
        _create_runner(spark, output, interval),
    )


def stream_clean_lines(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming invoice lines, and append them to the clean table."""
    return lines.append_clean_lines(
        _read_feed_stream(spark, data_dir), _create_runner(spark, output, interval)
    )


STREAM_CLEAN_LINES_SQL = f"WITH {FEED_CTE} SELECT * FROM sent"


def stream_clean_audit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily counts of received lines, duplicates and lines dropped by each cleaning rule."""
    return lines.audit_by_day(
        _read_feed_stream(spark, data_dir), _create_runner(spark, output, interval)
    )


STREAM_CLEAN_AUDIT_SQL = f"""
WITH {FEED_CTE}, days AS (
    SELECT sent_at::DATE AS sent_day, count(*) AS n_received, count(*) - count(DISTINCT line_id) AS n_copies,
           count(DISTINCT line_id) FILTER (customer_id IS NULL) AS n_no_customer,
           count(DISTINCT line_id) FILTER (customer_id IS NOT NULL AND starts_with(invoice_no, 'C')) AS n_cancelled,
           count(DISTINCT line_id) FILTER (line_id IN (SELECT line_id FROM sent)) AS n_clean
    FROM invoice_feed GROUP BY sent_day)
SELECT * EXCLUDE (n_clean), n_received - n_copies - n_no_customer - n_cancelled - n_clean AS n_non_positive, n_clean
FROM days"""


def stream_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain monthly revenue, attributing late-arriving lines to their invoice month."""
    return revenue.track_monthly_revenue(
        _read_feed_stream(spark, data_dir), _create_runner(spark, output, interval)
    )


STREAM_MONTHLY_REVENUE_SQL = f"""
WITH {FEED_CTE}
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, fsum(total_price) AS revenue, count(*) AS n_lines
FROM sent GROUP BY ALL"""


def stream_top_countries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain a ranking of the top ten countries by revenue in the feed."""
    return revenue.track_top_countries(
        _read_feed_stream(spark, data_dir), _create_runner(spark, output, interval)
    )


STREAM_TOP_COUNTRIES_SQL = f"""
WITH {FEED_CTE},
totals AS (SELECT country, fsum(total_price) AS revenue FROM sent WHERE country IS NOT NULL GROUP BY country)
SELECT (row_number() OVER (ORDER BY revenue DESC, country))::INT AS position, * FROM totals QUALIFY position <= 10"""


def stream_rfm(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the RFM features of each customer in the feed."""
    return customers.track_rfm(
        _read_feed_stream(spark, data_dir), _create_runner(spark, output, interval)
    )


STREAM_RFM_SQL = f"""
WITH {FEED_CTE}
SELECT * FROM (SELECT customer_id, max(invoice_date) AS last_purchase FROM sent GROUP BY customer_id)
JOIN ({rfm_sql("sent")}) USING (customer_id)"""


def stream_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each customer's segment assignments using the saved models as the feed extends the history."""
    history = read_table(spark, data_dir, "invoice_lines")
    models = load_models(spark, data_dir)
    return customers.track_segments(
        history,
        _read_feed_stream(spark, data_dir),
        models,
        _create_runner(spark, output, interval),
    )


STREAM_SEGMENT_SCORING_SQL = f"""
WITH {ALL_PURCHASES_CTE} SELECT * EXCLUDE (distance) FROM ({nearest_center_sql("all_purchases")})"""
