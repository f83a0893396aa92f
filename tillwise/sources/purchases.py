"""Adapters that map sales data from other systems to the purchase schema used by the RFM operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import stable_sum


def _is_positive_sql(col_name: str) -> str:
    return f"{col_name} > 0 AND NOT isnan({col_name})"


def from_events(events_df: DataFrame) -> DataFrame:
    """Convert valid clickstream ``purchase`` events to purchases, treating each event ID as one invoice."""
    is_valid = f"event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL AND {_is_positive_sql('value')}"
    return events_df.filter(is_valid).selectExpr(
        "user_id AS customer_id",
        "event_id AS invoice_no",
        "ts AS invoice_date",
        "value AS total_price",
    )


def from_orders(orders_df: DataFrame, order_lines_df: DataFrame) -> DataFrame:
    """Convert warehouse orders to purchases, totaling non-returned line items before discount and tax.

    Line items are aggregated before the join, so each order contributes one row regardless of its size.
    """
    is_valid = f"l_returnflag IS DISTINCT FROM 'R' AND {_is_positive_sql('l_quantity')} AND {_is_positive_sql('l_extendedprice')}"
    totals_df = (
        order_lines_df.filter(is_valid)
        .groupBy(F.col("l_orderkey").alias("invoice_no"))
        .agg(stable_sum("l_extendedprice").alias("total_price"))
    )
    headers_df = orders_df.filter(
        "o_custkey IS NOT NULL AND o_orderdate IS NOT NULL"
    ).selectExpr(
        "o_custkey AS customer_id",
        "o_orderkey AS invoice_no",
        "o_orderdate AS invoice_date",
    )
    return totals_df.join(headers_df, "invoice_no")
