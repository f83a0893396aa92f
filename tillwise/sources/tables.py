"""Batch and streaming readers for the retail Parquet tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import escape_glob

LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, unit_price double, customer_id bigint, country string"
)
LINE_COLUMNS = tuple(field.split()[0] for field in LINE_SCHEMA.split(", "))

SCHEMAS = {
    "invoice_lines": LINE_SCHEMA,
    "invoice_feed": f"line_id bigint, sent_at timestamp_ntz, {LINE_SCHEMA}",
    "export_files": (
        "file_id bigint, file_name string, received_at timestamp_ntz, "
        "encoding string, delimiter string, content binary"
    ),
    "customer_labels": "customer_id bigint, labeling string, label int",
    "saved_scalers": (
        "model_id bigint, model_name string, recency_center double, recency_scale double, "
        "frequency_center double, frequency_scale double, monetary_center double, monetary_scale double"
    ),
    "saved_centers": (
        "model_id bigint, cluster_id int, segment string, recency double, frequency double, monetary double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet``, inferring the schema if it is not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that processes each file once."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; a brace glob with one alternative also matches a single file.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
