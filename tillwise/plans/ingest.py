"""Ingest CSV exports into a typed table and report all rejected files and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions import parsing
from tillwise.operators import cleaning
from tillwise.runtime import checkpoint, run_concurrently, stage
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.exports import (
    READABLE,
    parse_exports_any_layout,
    parse_exports,
    cast_columns,
)
from tillwise.sources.tables import LINE_COLUMNS

RECORD_KEY = ("file_id", "record_no")


def load(files: DataFrame, out: OutputFolder) -> DataFrame:
    """Parse each file once, writing records to ``transactions`` and listing rejected files in ``refused_files``.

    Returns the stored records. ``invoice_date`` remains a string; ``sold_at`` is the parsed timestamp, if valid.
    """
    is_readable = F.col("status") == READABLE
    parsed = cast_columns(parse_exports(files)).filter(
        F.col("record_no").isNotNull() | ~is_readable
    )
    transactions = out.write_table("transactions", parsed.drop("n_records", "n_fields"))
    out.write_csv(
        "refused_files",
        transactions.filter(~is_readable).select(
            "file_id", "file_name", "status", "reason"
        ),
    )
    return transactions.filter(is_readable).select(
        *RECORD_KEY, *LINE_COLUMNS, "sold_at"
    )


def _summarise_file_dates(records: DataFrame, *keys: str) -> DataFrame:
    """Return an ``example`` date per file, and flag files with records but no parseable date as ``undated``."""
    return records.groupBy("file_id", "file_name", *keys).agg(
        F.expr("count(record_no) > 0 AND count(sold_at) = 0 AS undated"),
        F.min("invoice_date").alias("example"),
    )


def load_records(records: DataFrame, out: OutputFolder) -> DataFrame:
    """Write records from ``read_csv`` to ``transactions``. Raises ``ValueError`` if a file has no parseable date."""
    transactions = out.write_table("transactions", records)
    if undated_file := _summarise_file_dates(transactions).filter("undated").first():
        raise ValueError(
            f"No date in {undated_file.file_name} can be read, such as {undated_file.example!r}; give their format."
        )
    return transactions.drop("file_name")


def harmonize(files: DataFrame, out: OutputFolder) -> DataFrame:
    """Normalise exports with varying headers and ISO, month-first or day-first dates into ``transactions``.

    A file is treated as day-first if its first date parses only in that format. Also writes
    ``refused_files``, ``file_layouts`` (missing and extra columns per file), ``unreadable_dates``
    (date strings that failed to parse) and ``undated_files`` (files with no parseable date).
    """
    is_day_first = (
        parsing.parse_flexible_timestamp("first_date").isNull()
        & parsing.parse_flexible_timestamp("first_date", "true").isNotNull()
    )
    parsed = stage(
        cast_columns(parse_exports_any_layout(files))
        .withColumn("day_first", is_day_first)
        .withColumn(
            "sold_at", parsing.parse_flexible_timestamp("invoice_date", "day_first")
        )
    )
    file_summary = checkpoint(
        _summarise_file_dates(
            parsed, "status", "reason", "absent_columns", "extra_columns", "day_first"
        )
    )
    file_columns = ("file_id", "file_name")
    is_readable = F.col("status") == READABLE
    layout_columns = (
        F.array_join(name, ", ").alias(name)
        for name in ("absent_columns", "extra_columns")
    )
    records = parsed.filter("record_no IS NOT NULL").select(
        *RECORD_KEY, *LINE_COLUMNS, "sold_at"
    )
    invalid_dates = records.filter("sold_at IS NULL AND invoice_date IS NOT NULL")
    transactions, *_ = run_concurrently(
        out.spark,
        lambda: out.write_table("transactions", to_invoice_lines(records)),
        lambda: out.write_table(
            "unreadable_dates",
            invalid_dates.selectExpr(*RECORD_KEY, "invoice_date AS date_text"),
        ),
        lambda: out.write_csv(
            "refused_files",
            file_summary.filter(~is_readable).select(*file_columns, "status", "reason"),
        ),
        lambda: out.write_csv(
            "file_layouts",
            file_summary.filter(is_readable).select(
                *file_columns, *layout_columns, "day_first"
            ),
        ),
        lambda: out.write_csv(
            "undated_files",
            file_summary.filter("undated").select(*file_columns, "example"),
        ),
    )
    return transactions


def to_invoice_lines(records: DataFrame) -> DataFrame:
    """Convert ingested records to invoice lines, with ``invoice_date`` as a timestamp (null if invalid)."""
    return records.withColumn("invoice_date", F.col("sold_at")).drop("sold_at")


def report_cleaning(records: DataFrame, out: OutputFolder) -> None:
    """Write the ``cleaning_audit`` and quarantine records dropped for a bad date in ``invalid_dates``."""
    undated_lines = to_invoice_lines(
        records.filter("sold_at IS NULL").withColumn("date_text", F.col("invoice_date"))
    )
    quarantined = undated_lines.filter(
        cleaning.cleaning_outcome() == cleaning.BAD_DATE
    ).drop("invoice_date")
    run_concurrently(
        out.spark,
        lambda: out.write_report(
            "cleaning_audit", cleaning.audit_cleaning(to_invoice_lines(records))
        ),
        lambda: out.write_table("invalid_dates", quarantined),
    )


def store_clean_lines(records: DataFrame, out: OutputFolder) -> DataFrame:
    """Clean ingested records, write ``clean_lines`` and the cleaning reports, and return the clean lines."""
    lines, _ = run_concurrently(
        out.spark,
        lambda: out.write_table(
            "clean_lines", cleaning.clean(to_invoice_lines(records))
        ),
        lambda: report_cleaning(records, out),
    )
    return lines
