"""Profile raw records before cleaning to find data quality issues that could affect clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import month_start, stable_sum
from tillwise.operators import cleaning, profiling
from tillwise.operators.distributions import Distributions
from tillwise.plans.business import write_revenue_charts
from tillwise.plans.ingest import RECORD_KEY, to_invoice_lines
from tillwise.runtime import checkpoint, run_concurrently
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.tables import LINE_COLUMNS

HISTOGRAM_BINS = 30


def _report_nulls(
    raw: DataFrame, out: OutputFolder, partial_counts: DataFrame | None = None
) -> DataFrame:
    null_report = checkpoint(profiling.build_null_report(raw, partial_counts))
    out.write_report("null_report", null_report, "position")
    out.write_report(
        "shape",
        null_report.selectExpr("max(n_rows) AS n_rows", "count(*) AS n_columns"),
    )
    return null_report


def _report_numeric_summary(
    distributions: Distributions, out: OutputFolder
) -> DataFrame:
    stats = checkpoint(distributions.describe())
    out.write_report("numeric_summary", stats, "column_name")
    return stats


def _report_nulls_and_revenue(
    records: DataFrame, overview: OutputFolder, charts: OutputFolder, top_n: int
) -> None:
    """Write the null report and revenue charts from one scan, grouped by month (clean lines only) and country."""
    raw = records.select(*LINE_COLUMNS)
    lines = cleaning.with_total_price(
        to_invoice_lines(records.withColumn("date_text", F.col("invoice_date")))
    )
    month = F.when(cleaning.is_clean(), month_start("invoice_date"))
    aggregates = checkpoint(
        lines.withColumns({"month": month, "invoice_date": F.col("date_text")})
        .groupBy("month", "country")
        .agg(
            stable_sum("total_price").alias("revenue"),
            F.count("*").alias("n_lines"),
            profiling.non_null_counts(raw),
        )
    )
    run_concurrently(
        overview.spark,
        lambda: _report_nulls(raw, overview, aggregates),
        lambda: write_revenue_charts(
            aggregates.filter("month IS NOT NULL"), charts, top_n
        ),
    )


def write_overview(
    records: DataFrame, overview: OutputFolder, charts: OutputFolder, top_n: int
) -> None:
    """Write the overview (``shape``, ``null_report``, ``numeric_summary``) and the revenue charts in two scans."""
    run_concurrently(
        overview.spark,
        lambda: _report_nulls_and_revenue(records, overview, charts, top_n),
        lambda: _report_numeric_summary(
            Distributions.of(records.select(*LINE_COLUMNS)), overview
        ),
    )


def _profile_numeric_columns(raw: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the reports for the numeric columns and return their summary statistics."""
    distributions = Distributions.of(raw)
    box_plots = distributions.box_plots()
    stats, *_ = run_concurrently(
        out.spark,
        lambda: _report_numeric_summary(distributions, out),
        lambda: out.write_report(
            "histograms",
            distributions.histograms(HISTOGRAM_BINS),
            "column_name",
            "bin_no",
        ),
        lambda: out.write_report("box_plots", box_plots, "column_name"),
    )
    return stats.selectExpr(
        "column_name",
        "'numeric' AS kind",
        "n_distinct",
        "mean",
        "min_value",
        "max_value",
    )


def _profile_text_columns(raw: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the value counts of the text columns and return their summary statistics."""
    counts = out.write_table(
        "value_counts",
        profiling.rank_values_by_frequency(profiling.count_text_values(raw)),
    )
    stats = profiling.describe_text(counts, profiling.text_columns(raw))
    return stats.selectExpr(
        "column_name", "'text' AS kind", "n_distinct", "top_value", "top_count"
    )


def write_full_profile(records: DataFrame, out: OutputFolder) -> DataFrame:
    """Write the full data profile and return one row of summary statistics per column.

    In addition to the overview, this writes ``head_and_tail``, ``histograms``, ``box_plots``,
    ``value_counts`` and ``positive_quantity_lines``.
    """
    keyed_records = records.select(*RECORD_KEY, *LINE_COLUMNS)
    raw = records.select(*LINE_COLUMNS)
    null_report, numeric_stats, text_stats, *_ = run_concurrently(
        out.spark,
        lambda: _report_nulls(raw, out),
        lambda: _profile_numeric_columns(raw, out),
        lambda: _profile_text_columns(raw, out),
        lambda: out.write_report(
            "head_and_tail",
            profiling.head_and_tail(keyed_records, RECORD_KEY),
            "part",
            *RECORD_KEY,
        ),
        lambda: out.write_table(
            "positive_quantity_lines",
            cleaning.filter_positive_quantities(keyed_records),
        ),
    )
    stats = numeric_stats.unionByName(text_stats, allowMissingColumns=True)
    return stats.join(F.broadcast(null_report), "column_name").select(
        "column_name", "kind", "n_rows", "n_nulls", *stats.columns[2:]
    )
