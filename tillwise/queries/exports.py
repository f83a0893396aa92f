"""Validation, loading and cleaning of the CSV files in ``export_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import file_checks, profiling
from tillwise.plans import ingest
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.exports import parse_exports
from tillwise.sources.tables import read_table


def validate_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a validation report with each file's status (missing, malformed or readable) and suspect record count."""
    report = file_checks.validate_files(
        parse_exports(read_table(spark, data_dir, "export_files"))
    )
    return OutputFolder.at(spark, output).write_table("validation_report", report)


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and count nulls in each readable file, to detect schema drift."""
    return file_checks.infer_column_types(
        parse_exports(read_table(spark, data_dir, "export_files"))
    )


def export_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five records of each readable file."""
    return file_checks.head_and_tail(
        parse_exports(read_table(spark, data_dir, "export_files"))
    )


def load_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all readable files into one typed table, and report its shape and the rejected files."""
    out = OutputFolder.at(spark, output)
    records = ingest.load(read_table(spark, data_dir, "export_files"), out).drop(
        "sold_at"
    )
    out.write_report("shape", profiling.shape(records.drop(*ingest.RECORD_KEY)))
    return records


def harmonize_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the exports' headers, encodings and date formats, and write one table with parsed timestamps."""
    return ingest.harmonize(
        read_table(spark, data_dir, "export_files"), OutputFolder.at(spark, output)
    )


def clean_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the exports' clean lines, an audit of dropped rows, and the records with invalid dates."""
    out = OutputFolder.at(spark, output)
    return ingest.store_clean_lines(
        ingest.load(read_table(spark, data_dir, "export_files"), out), out
    )
