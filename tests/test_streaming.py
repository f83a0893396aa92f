"""Test that streaming results match batch results regardless of micro-batching, arrival order and restarts."""

import inspect
import threading
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import NOON, Line, assert_matches_sql, assert_same_rows
from tillwise.queries import exports, streams
from tillwise.sinks.folder import OutputFolder
from tillwise.streaming.lines import ExportTables

FEED_STREAMS = [
    name
    for name, _ in inspect.getmembers(streams)
    if hasattr(streams, f"{name.upper()}_SQL")
]


def crash_before_checkpoint_commit(stream, *args):
    """Run a stream and fail it after a table write, before the batch is committed to the checkpoint."""
    original_write_table = OutputFolder.write_table

    def write_then_fail(*write_args, **write_kwargs):
        original_write_table(*write_args, **write_kwargs)
        raise ConnectionError("the machine is gone")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the machine is gone"
    ):
        patch.setattr(OutputFolder, "write_table", write_then_fail)
        stream(*args)


@pytest.mark.parametrize("name", FEED_STREAMS)
def test_handles_late_and_duplicate_lines_across_restart_and_crash(
    spark, tmp_path, name
):
    tables_dir = tmp_path / "tables"
    feed = odd_tables.invoice_feed_rows()
    stream = getattr(streams, name)
    args = (spark, str(tables_dir), tmp_path / "output")
    sql = getattr(streams, f"{name.upper()}_SQL")
    odd_tables.write_rows(spark, tables_dir, "invoice_lines", odd_tables.history_rows())
    odd_tables.write_models(spark, tables_dir)
    first_batch = [row for row in feed[:150] if Line(*row[2:]).invoice_date.month < 6]
    odd_tables.write_rows(spark, tables_dir, "invoice_feed", first_batch)
    assert_matches_sql(stream(*args), sql, tables_dir)

    second_batch = [row for row in feed[:150] if row not in first_batch] + feed[150:]
    odd_tables.write_rows(spark, tables_dir, "invoice_feed", second_batch, part=1)
    if stream is not streams.stream_clean_lines:
        crash_before_checkpoint_commit(stream, *args)
    assert_matches_sql(stream(*args), sql, tables_dir)


def test_batch_scores_only_customers_with_new_purchases_or_changed_recency(
    spark, tmp_path
):
    args = spark, str(tmp_path), tmp_path / "output"
    history = [
        Line(customer_id=hours, invoice_date=NOON - timedelta(hours=hours))
        for hours in (0, 5, 23, 47, 50)
    ]
    odd_tables.write_rows(spark, tmp_path, "invoice_lines", history)
    odd_tables.write_models(spark, tmp_path)
    for part, sold_at in enumerate(
        [NOON, NOON + timedelta(hours=1), NOON - timedelta(days=9)]
    ):
        feed_row = (part, NOON, *Line(customer_id=100 + part, invoice_date=sold_at))
        odd_tables.write_rows(spark, tmp_path, "invoice_feed", [feed_row], part)
        assert_matches_sql(
            streams.stream_segment_scoring(*args),
            streams.STREAM_SEGMENT_SCORING_SQL,
            tmp_path,
        )
    folder = OutputFolder.at(spark, tmp_path / "output" / "segments")
    ids_per_batch = [
        {row.customer_id for row in folder.read_table(name).collect()}
        for name in folder.completed()
    ]
    assert ids_per_batch[1:] == [{101, 23, 47}, {102}]


def test_exports_are_ingested_exactly_once_across_restart_and_crash(
    spark, tables, tmp_path
):
    files = pq.read_table(f"{tables}/export_files.parquet")
    source_dir = tmp_path / "export_files.parquet"
    args = spark, str(tmp_path), tmp_path / "output"
    source_dir.mkdir()
    pq.write_table(files[: len(files) // 2], source_dir / "first.parquet")
    assert streams.stream_export_ingest(*args).count() == len(files) // 2
    pq.write_table(files[len(files) // 2 :], source_dir / "second.parquet")
    crash_before_checkpoint_commit(streams.stream_export_ingest, *args)
    ingest_log_df = streams.stream_export_ingest(*args)

    lines_df = exports.clean_exports(spark, tables)
    validation_df = exports.validate_exports(spark, tables)
    totals_df = lines_df.groupBy("file_id").agg({"*": "count", "total_price": "sum"})
    expected_df = validation_df.join(totals_df, "file_id", "left").fillna(0)
    assert_same_rows(
        ingest_log_df,
        expected_df.select(
            "file_id", "status", "n_records", "count(1)", "sum(total_price)"
        ),
    )
    export_tables = ExportTables(OutputFolder.at(spark, tmp_path / "output"))
    assert_same_rows(export_tables.clean_lines.read(), lines_df)
    rejected_df = validation_df.filter("status != 'readable'").select(
        "file_id", "file_name", "status", "reason"
    )
    assert_same_rows(export_tables.quarantine.read(), rejected_df)


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    feed = odd_tables.invoice_feed_rows()
    args = (spark, str(tmp_path), tmp_path / "output")
    sink_folder = OutputFolder.at(spark, tmp_path / "output" / "monthly_revenue")

    def wait_for_batches(n_batches):
        deadline = time.monotonic() + 120
        while len(sink_folder.completed()) < n_batches:
            assert time.monotonic() < deadline
            time.sleep(0.1)

    odd_tables.write_rows(spark, tmp_path, "invoice_feed", feed[:100])
    odd_tables.write_rows(spark, tmp_path / "later", "invoice_feed", feed[100:], part=1)
    stream_thread = threading.Thread(
        target=streams.stream_monthly_revenue, args=(*args, "1 second")
    )
    stream_thread.start()
    try:
        wait_for_batches(1)
        second_file = "invoice_feed.parquet/part-1.parquet"
        (tmp_path / second_file).hardlink_to(tmp_path / "later" / second_file)
        wait_for_batches(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        stream_thread.join()
    assert_matches_sql(
        streams.stream_monthly_revenue(*args),
        streams.STREAM_MONTHLY_REVENUE_SQL,
        tmp_path,
    )
