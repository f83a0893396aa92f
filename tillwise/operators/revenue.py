"""Revenue by month, country and customer segment, computed from cleaned invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import (
    month_label,
    month_start,
    format_pounds,
    split_amount,
    stable_sum,
)
from tillwise.operators.labelings import join_labels, drop_noise
from tillwise.runtime import checkpoint


def aggregate_by_month(lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``revenue`` and ``n_lines`` by ``invoice_month`` and ``keys``. Also supports streaming DataFrames."""
    return (
        lines.groupBy(month_start("invoice_date").alias("month"), *keys)
        .agg(stable_sum("total_price").alias("revenue"), F.count("*").alias("n_lines"))
        .select(
            month_label("month").alias("invoice_month"), *keys, "revenue", "n_lines"
        )
    )


def aggregate_by_country(lines: DataFrame) -> DataFrame:
    """Aggregate ``revenue`` by country, excluding null countries. Country names are not normalised."""
    return (
        lines.filter("country IS NOT NULL")
        .groupBy("country")
        .agg(stable_sum("total_price").alias("revenue"))
    )


def top_countries(country_revenue: DataFrame, n: int = 10) -> DataFrame:
    """Rank the top ``n`` rows of ``aggregate_by_country`` by revenue and add a formatted label for charts."""
    sort_keys = (F.desc("revenue"), "country")
    position = F.row_number().over(Window.orderBy(*sort_keys))
    return (
        country_revenue.orderBy(*sort_keys)
        .limit(n)
        .select(
            position.alias("position"),
            "country",
            "revenue",
            format_pounds("revenue").alias("revenue_text"),
        )
    )


def aggregate_by_segment_and_month(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute monthly revenue, active customers and revenue share for each label of each labeling.

    Customers missing from a labeling are grouped under a null label. That group is computed by
    subtracting the labelled totals from the monthly totals, which avoids a cross join of customers
    and labelings. Amounts stay split into coarse and fine parts so that the subtraction is exact.
    """
    coarse, fine = split_amount("total_price")
    measures = ("coarse", "fine", "n_customers")
    sums = [F.sum(name).alias(name) for name in measures]
    spend = lines.groupBy(
        "customer_id", month_start("invoice_date").alias("month")
    ).agg(
        F.expr(f"sum({coarse}) AS coarse"),
        F.expr(f"sum({fine}) AS fine"),
        F.expr("1L AS n_customers"),
    )
    spend = checkpoint(spend)
    monthly_totals = spend.groupBy("month").agg(*sums)
    labelled = checkpoint(
        join_labels(spend, labels).groupBy("labeling", "label", "month").agg(*sums)
    )

    totals_subquery = monthly_totals.agg(
        F.collect_list(F.struct("month", *measures))
    ).scalar()
    labelings_with_totals = (
        labels.select("labeling").distinct().withColumn("calendar", totals_subquery)
    )
    unlabelled = (
        labelings_with_totals.select("labeling", F.inline("calendar"))
        .unionByName(
            labelled.selectExpr(
                "labeling", "month", *(f"-{name} AS {name}" for name in measures)
            )
        )
        .groupBy("labeling", "month")
        .agg(*sums)
        .filter("n_customers > 0")
    )
    return (
        labelled.unionByName(unlabelled, allowMissingColumns=True)
        .join(
            monthly_totals.selectExpr("month", "coarse + fine AS month_revenue"),
            "month",
        )
        .select(
            "labeling",
            "label",
            month_label("month").alias("invoice_month"),
            F.expr("coarse + fine AS revenue"),
            "n_customers",
            F.expr("(coarse + fine) / month_revenue AS revenue_share"),
        )
    )


def top_countries_by_segment(
    lines: DataFrame, labels: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` countries by revenue in each cluster, with their customer counts.

    Lines are pre-aggregated by customer and country so that very large accounts do not skew the join.
    """
    spend = (
        lines.filter("country IS NOT NULL")
        .groupBy("customer_id", "country")
        .agg(stable_sum("total_price").alias("spend"))
    )
    rank_window = Window.partitionBy("labeling", "label").orderBy(
        F.desc("revenue"), "country"
    )
    return (
        join_labels(spend, drop_noise(labels))
        .groupBy("labeling", "label", "country")
        .agg(stable_sum("spend").alias("revenue"), F.count("*").alias("n_customers"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= n)
        .select("labeling", "label", "position", "country", "revenue", "n_customers")
    )
