"""Streaming ingestion of export files and invoice lines. Each job returns a snapshot of its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import stable_sum
from tillwise.operators import cleaning
from tillwise.plans.ingest import RECORD_KEY, to_invoice_lines
from tillwise.runtime import run_concurrently
from tillwise.sinks.batches import AppendTable, UpsertTable
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.exports import READABLE, parse_exports, cast_columns
from tillwise.sources.tables import LINE_COLUMNS, LINE_SCHEMA
from tillwise.streaming.runner import StreamRunner

# Feed lines always have a date, so the BAD_DATE cleaning rule never drops them.
_FEED_OUTCOMES = [
    name
    for name in (*cleaning.CLEANING_RULES, cleaning.CLEAN)
    if name != cleaning.BAD_DATE
]


class ExportTables:
    """Output tables of the export stream: per-file ingestion receipts, clean lines and quarantined files."""

    def __init__(self, out: OutputFolder):
        self.receipts = AppendTable(
            out.subfolder("receipts"),
            "file_id bigint, status string, n_records bigint, n_clean bigint, revenue double",
        )
        self.clean_lines = AppendTable(
            out.subfolder("clean_lines"),
            f"file_id bigint, record_no bigint, {LINE_SCHEMA}, total_price double",
        )
        self.quarantine = AppendTable(
            out.subfolder("quarantine"),
            "file_id bigint, file_name string, status string, reason string",
        )

    def take(self, files: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch of files once and append the results to all three tables."""
        records = cleaning.with_total_price(
            to_invoice_lines(cast_columns(parse_exports(files)))
        ).persist()
        clean_lines = records.filter(cleaning.is_clean()).select(
            *RECORD_KEY, *LINE_COLUMNS, "total_price"
        )
        rejected_files = records.filter(F.col("status") != READABLE).select(
            "file_id", "file_name", "status", "reason"
        )
        receipts = (
            records.withColumn(
                "counted", F.when(cleaning.is_clean(), F.col("total_price"))
            )
            .groupBy("file_id", "status", "n_records")
            .agg(
                F.count("counted").alias("n_clean"),
                stable_sum("coalesce(counted, 0D)").alias("revenue"),
            )
        )
        try:
            self.clean_lines.append(clean_lines, batch_id)
            run_concurrently(
                files.sparkSession,
                lambda: self.quarantine.append(rejected_files, batch_id),
                lambda: self.receipts.append(receipts, batch_id),
            )
        finally:
            records.unpersist()


def ingest_exports(files: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append each file's clean lines exactly once, quarantine unreadable files, and return the receipts."""
    tables = ExportTables(runner.out)
    runner.run_batches(files, "append", tables.take)
    return tables.receipts.read()


def append_clean_lines(feed: DataFrame, runner: StreamRunner) -> DataFrame:
    """Append clean lines, deduplicated by ``line_id``, to ``clean_lines`` using Spark's transactional file sink."""
    lines = cleaning.clean_deliveries(feed)
    runner.run(
        lines.writeStream.format("parquet").option(
            "path", runner.out.path("clean_lines")
        )
    )
    return runner.out.read_table("clean_lines", lines.schema)


def audit_by_day(feed: DataFrame, runner: StreamRunner) -> DataFrame:
    """Maintain counts per ``sent_day`` of received lines, duplicates, and unique lines by cleaning outcome."""
    received = feed.select(
        "line_id",
        F.expr("date(sent_at) AS sent_day"),
        cleaning.cleaning_outcome().alias("outcome"),
    )
    events = received.dropDuplicates(["line_id"]).unionByName(
        received.withColumn("outcome", F.lit("received"))
    )
    count_exprs = {
        "n_received": "count_if(outcome = 'received')",
        "n_copies": "count_if(outcome = 'received') - count_if(outcome != 'received')",
        **{f"n_{name}": f"count_if(outcome = '{name}')" for name in _FEED_OUTCOMES},
    }
    daily_counts = events.groupBy("sent_day").agg(
        *(F.expr(sql).alias(name) for name, sql in count_exprs.items())
    )
    table = UpsertTable(
        runner.out.subfolder("daily_audit"),
        daily_counts.schema.toDDL(),
        keys=["sent_day"],
    )
    runner.run_batches(daily_counts, "update", table.upsert)
    return table.read()
