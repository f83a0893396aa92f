"""Recency, frequency and monetary value (RFM) of every customer.

The functions take purchases: rows with ``customer_id``, ``invoice_no``, ``invoice_date`` and
``total_price``, such as clean invoice lines. Purchases are aggregated by invoice and then by
customer, which avoids data skew even when one account has a third of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    month_label,
    month_start,
    recency_days,
    stable_sum,
    text_literal,
)
from tillwise.runtime import broadcast_if_small, checkpoint

FEATURES = ("recency", "frequency", "monetary")
PURCHASE_COLUMNS = ("customer_id", "invoice_no", "invoice_date", "total_price")
TOTALS_SCHEMA = (
    "customer_id bigint, last_purchase timestamp_ntz, frequency bigint, monetary double"
)


def aggregate_by_invoice(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases to one row per customer and invoice number, preserving RFM values."""
    return purchases.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("invoice_date"),
        stable_sum("total_price").alias("total_price"),
    )


def aggregate_by_customer(purchases: DataFrame, *keys: str) -> DataFrame:
    """Compute each customer's ``last_purchase``, distinct invoice count (``frequency``) and spend (``monetary``)."""
    return purchases.groupBy(*keys, "customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct("invoice_no").alias("frequency"),
        stable_sum("total_price").alias("monetary"),
    )


def latest_purchase_sql(
    totals: DataFrame, timestamp_column: str = "last_purchase"
) -> str:
    """Return the latest timestamp in materialised totals as a SQL literal, avoiding Python time zone conversion."""
    row = (
        totals.orderBy(F.desc(timestamp_column))
        .selectExpr(f"string({timestamp_column})")
        .first()
    )
    timestamp_sql = text_literal(row[0]) if row and row[0] else "NULL"
    return f"CAST({timestamp_sql} AS {totals.schema[timestamp_column].dataType.simpleString()})"


def with_recency(
    totals: DataFrame,
    timestamp_column: str = "last_purchase",
    output_column: str = "recency",
) -> DataFrame:
    """Add recency to materialised totals, as of one day after the latest purchase across all customers."""
    return totals.withColumn(
        output_column,
        recency_days(timestamp_column, latest_purchase_sql(totals, timestamp_column)),
    )


def build_rfm(purchases: DataFrame) -> DataFrame:
    """Build the RFM table, one row per customer, in a single scan of the purchases."""
    return with_recency(checkpoint(aggregate_by_customer(purchases))).select(
        "customer_id", *FEATURES
    )


def build_rfm_by_group(purchases: DataFrame, key: str) -> DataFrame:
    """Build the RFM table per non-null value of ``key``, with recency relative to that group's latest purchase."""
    totals = checkpoint(
        aggregate_by_customer(purchases.filter(F.col(key).isNotNull()), key)
    )
    latest_by_group = broadcast_if_small(
        checkpoint(totals.groupBy(key).agg(F.max("last_purchase").alias("latest")))
    )
    rfm = totals.join(latest_by_group, key).withColumn(
        "recency", recency_days("last_purchase", "latest")
    )
    return rfm.select(key, "customer_id", *FEATURES)


def build_rfm_before_and_after(
    history: DataFrame, new_purchases: DataFrame
) -> DataFrame:
    """Compute RFM features with and without (``*_before``) the new purchases, scanning each input once.

    The ``*_before`` features are null for customers who appear only in ``new_purchases``.
    """
    purchases = history.select(*PURCHASE_COLUMNS, F.lit(True).alias("old")).unionByName(
        new_purchases.select(*PURCHASE_COLUMNS, F.lit(False).alias("old"))
    )
    invoices = purchases.groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("invoice_date"),
        stable_sum("total_price").alias("total_price"),
        F.expr("max(if(old, invoice_date, NULL)) AS old_date"),
        stable_sum("if(old, total_price, NULL)").alias("old_price"),
    )
    totals = invoices.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count("invoice_no").alias("frequency"),
        stable_sum("total_price").alias("monetary"),
        F.max("old_date").alias("last_before"),
        F.expr(
            "sum(if(old_date IS NULL, NULL, bigint(invoice_no IS NOT NULL))) AS frequency_before"
        ),
        stable_sum("old_price").alias("monetary_before"),
    )
    rfm = with_recency(
        with_recency(checkpoint(totals)), "last_before", "recency_before"
    )
    return rfm.select(
        "customer_id", *FEATURES, *(f"{name}_before" for name in FEATURES)
    )


def _aggregate_monthly_activity(purchases: DataFrame) -> DataFrame:
    """Compute the last purchase, spend and number of first-seen invoices per customer and month."""
    aggregates = (
        purchases.withColumn("month", month_start("invoice_date"))
        .groupingSets(
            [["customer_id", "invoice_no"], ["customer_id", "month"]],
            "customer_id",
            "invoice_no",
            "month",
        )
        .agg(
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
            stable_sum("total_price").alias("spend"),
        )
        .withColumn("is_month", F.col("month").isNotNull())
    )
    return aggregates.groupBy(
        "customer_id", month_start("first_purchase").alias("month")
    ).agg(
        F.expr("max(if(is_month, last_purchase, NULL)) AS last_purchase"),
        F.expr("max(if(is_month, spend, NULL)) AS spend"),
        F.count("invoice_no").alias("new_invoices"),
    )


def build_month_end_snapshots(purchases: DataFrame) -> DataFrame:
    """Build a month-end RFM snapshot for every month with a purchase, in a single scan.

    Each customer's running totals are forward-filled through their inactive months.
    Both the window and the shared calendar hold one entry per month.
    """
    activity = checkpoint(_aggregate_monthly_activity(purchases))
    month_ends = activity.groupBy("month").agg(F.max("last_purchase").alias("latest"))
    calendar = month_ends.selectExpr(
        "collect_list(struct(month AS snapshot, latest))"
    ).scalar()
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    running_totals = activity.withColumns(
        {
            "frequency": F.sum("new_invoices").over(customer_window),
            "monetary": F.sum("spend").over(customer_window),
            "next_month": F.lead("month").over(customer_window),
        }
    )
    snapshot_filter_sql = "entry -> entry.snapshot >= month AND (next_month IS NULL OR entry.snapshot < next_month)"
    return (
        running_totals.withColumn("calendar", calendar)
        .selectExpr("*", f"inline(filter(calendar, {snapshot_filter_sql}))")
        .select(
            month_label("snapshot").alias("snapshot_month"),
            "customer_id",
            recency_days("last_purchase", "latest").alias("recency"),
            "frequency",
            "monetary",
        )
    )
