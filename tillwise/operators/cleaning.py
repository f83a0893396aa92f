"""Cleaning rules that filter invoice lines to valid purchases, and an audit of the dropped lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLEAN = "clean"
BAD_DATE = "bad_date"

# Predicates a line must satisfy, keyed by rejection reason. A line is attributed to the first rule it fails.
# Spark orders NaN above every number, so NaN prices must be rejected explicitly.
CLEANING_RULES = {
    "no_customer": "customer_id IS NOT NULL",
    "cancelled": "invoice_no IS NULL OR NOT startswith(invoice_no, 'C')",
    "non_positive": "quantity > 0 AND unit_price > 0 AND NOT isnan(unit_price)",
    BAD_DATE: "invoice_date IS NOT NULL",
}


def is_clean() -> Column:
    """Return a predicate for lines that pass every rule. A plain conjunction allows pushdown to the Parquet scan."""
    return F.expr(" AND ".join(f"({rule})" for rule in CLEANING_RULES.values()))


def cleaning_outcome() -> Column:
    """Return the name of the first rule a line fails, or ``clean`` if it passes them all."""
    cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in CLEANING_RULES.items()
    )
    return F.expr(f"CASE {cases} ELSE '{CLEAN}' END")


def with_total_price(lines: DataFrame) -> DataFrame:
    """Add ``total_price``, the unrounded line total."""
    return lines.withColumn("total_price", F.expr("quantity * unit_price"))


def clean(lines: DataFrame) -> DataFrame:
    """Filter to valid purchases by known customers and add ``total_price``. Duplicate lines are preserved."""
    return with_total_price(lines.filter(is_clean()))


def clean_deliveries(feed: DataFrame, *columns: str) -> DataFrame:
    """Clean a batch or stream of delivered lines and deduplicate by ``line_id``.

    Duplicates are identical in every column, so cleaning and projecting to ``columns`` can run first
    to minimize the shuffle. Streams use no watermark because a duplicate may arrive arbitrarily late.
    """
    lines = clean(feed).select("line_id", *columns) if columns else clean(feed)
    # Keep only the ids in streaming state. In batch mode, deduplicating by id would require a sort.
    return lines.dropDuplicates(["line_id"]) if lines.isStreaming else lines.distinct()


def filter_positive_quantities(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity and add ``total_price``. This is a looser filter for exploratory analysis."""
    return with_total_price(lines.filter("quantity > 0"))


def audit_cleaning(lines: DataFrame) -> DataFrame:
    """Count the raw lines, the lines dropped by each rule, and the clean lines and customers in a single scan."""
    outcome_counts = (
        lines.withColumn("outcome", cleaning_outcome())
        .groupBy(
            "outcome", F.expr(f"if(outcome = '{CLEAN}', customer_id, NULL) AS buyer")
        )
        .agg(F.count("*").alias("n_lines"))
    )
    return outcome_counts.selectExpr(
        "coalesce(sum(n_lines), 0) AS n_raw",
        *(
            f"coalesce(sum(if(outcome = '{name}', n_lines, 0)), 0) AS n_{name}"
            for name in (*CLEANING_RULES, CLEAN)
        ),
        "count(buyer) AS n_customers",
    )
