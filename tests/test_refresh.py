"""Tests for overwriting and incrementally refreshing stored tables."""

from datetime import datetime

import pytest

from tests import odd_tables
from tests.support import (
    NOON,
    Line,
    assert_matches_sql,
    assert_same_rows,
    create_lines_df,
    physical_plan,
    read_report,
)
from tillwise.plans import refresh
from tillwise.queries import features, sales
from tillwise.runtime import create_local_dataframe
from tillwise.sinks.batches import KeyIndex, UpsertTable
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.tables import SCHEMAS, read_table


def list_parquet_files(folder):
    return sorted(folder.glob("*.parquet"))


def test_overwriting_output_preserves_other_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    out = OutputFolder.at(spark, tmp_path)
    out.write_report("report", spark.range(9))
    out.write_report(
        "report",
        create_local_dataframe(
            spark, [(2, ' £ "b",\nc '), (1, None)], "place int, name string"
        ),
        "place",
    )
    assert read_report(tmp_path / "report").fillna("").values.tolist() == [
        [1, ""],
        [2, ' £ "b",\nc '],
    ]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("writer", ["write_table", "write_csv", "write_report"])
def test_refuses_to_overwrite_unmanaged_folder(spark, tmp_path, writer):
    (tmp_path / "features").mkdir()
    (tmp_path / "features" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="features"):
        getattr(OutputFolder.at(spark, tmp_path), writer)("features", spark.range(1))
    assert (tmp_path / "features" / "notes.txt").read_text() == "keep me"


def test_upserts_survive_replays_and_compaction(spark, tmp_path):
    table = UpsertTable(
        OutputFolder.at(spark, tmp_path),
        "name string, key int",
        keys=["key"],
        compact_every=3,
    )
    assert table.read().isEmpty()
    latest = {}
    for batch_id, changes in enumerate(
        [{1: "a", 2: "b"}, {2: None, 3: "c"}, {1: "x", 3: "e"}, {1: "d"}, {}]
    ):
        assert_same_rows(
            table.read(before=batch_id), [(name, key) for key, name in latest.items()]
        )
        for _ in range(2):
            table.upsert(
                create_local_dataframe(spark, changes.items(), "key int, name string"),
                batch_id,
            )
        latest |= changes
    assert_same_rows(table.read(), [("d", 1), (None, 2), ("e", 3)])
    assert len({path.split("/")[-2] for path in table.read().inputFiles()}) <= 2
    assert "hashpartitioning" not in physical_plan(table.read())


def test_interrupted_merge_resumes_from_first_incomplete_batch(
    spark, tmp_path, monkeypatch
):
    odd_tables.write_rows(spark, tmp_path, "invoice_lines", odd_tables.history_rows())
    odd_tables.write_rows(
        spark, tmp_path, "invoice_feed", odd_tables.invoice_feed_rows()
    )
    args = (spark, str(tmp_path), tmp_path / "output")
    original_upsert = UpsertTable.upsert
    attempts = []

    def fail_third_upsert(table, df, batch_id):
        attempts.append(batch_id)
        if len(attempts) == 3:
            raise ConnectionError
        original_upsert(table, df, batch_id)

    monkeypatch.setattr(UpsertTable, "upsert", fail_third_upsert)
    with pytest.raises(ConnectionError):
        features.rfm_incremental_merge(*args)
    for _ in range(2):
        assert_matches_sql(
            features.rfm_incremental_merge(*args),
            features.RFM_INCREMENTAL_MERGE_SQL,
            tmp_path,
        )
    assert attempts == [refresh.HISTORY_BATCH_ID, 1, 2, 2]


def test_incremental_load_requires_history(spark):
    out = OutputFolder.at(spark)
    feed_df = create_local_dataframe(
        spark, [(1, NOON, *Line())], SCHEMAS["invoice_feed"]
    )
    for load_batch in (
        refresh.CustomerTotalsStore(out).deliver,
        lambda df: refresh.refresh_revenue(df, out),
    ):
        with pytest.raises(ValueError, match="history"):
            load_batch(feed_df)


def test_key_index_survives_replays_and_compaction_and_pushes_down_range_filters(
    spark, tmp_path
):
    key_index = KeyIndex(
        OutputFolder.at(spark, tmp_path), "key string", compact_every=2
    )
    for batch_id, keys in enumerate([["100", "A7"], ["101"], ["99", "102"], []]):
        key_index.record(
            create_local_dataframe(spark, [("abandoned",)], "key string"), batch_id
        )
        key_index.record(
            create_local_dataframe(spark, zip(keys), "key string"), batch_id
        )
    lookup_df = create_local_dataframe(
        spark, zip(["A7", "99", "101", "103", "abandoned"]), "key string"
    )
    assert_same_rows(key_index.unseen(lookup_df, 2), zip(["99", "103", "abandoned"]))
    assert_same_rows(
        unseen_df := key_index.unseen(lookup_df, 4), zip(["103", "abandoned"])
    )
    assert len({path.split("/")[-2] for path in unseen_df.inputFiles()}) <= 2
    assert "GreaterThanOrEqual(key,101)" in physical_plan(unseen_df)


def test_merging_partial_then_full_month_matches_rebuild(spark, tables):
    history_df, feed_df = (
        read_table(spark, tables, name) for name in ("invoice_lines", "invoice_feed")
    )
    out = OutputFolder.at(spark)
    failing_df = history_df.filter("raise_error('the history was read again') IS NULL")
    refresh.merge_deliveries(history_df, feed_df.filter("day(sent_at) <= 3"), out)
    assert_matches_sql(
        refresh.merge_deliveries(failing_df, feed_df, out),
        features.RFM_INCREMENTAL_MERGE_SQL,
        tables,
    )


def test_overlapping_revenue_batches_match_rebuild_after_failure(
    spark, tables, tmp_path, monkeypatch
):
    history_df, feed_df = (
        read_table(spark, tables, name) for name in ("invoice_lines", "invoice_feed")
    )
    out = OutputFolder.at(spark, tmp_path)
    refresh.store_revenue(history_df, out)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(OutputFolder, "replace_partitions", None)
        refresh.refresh_revenue(feed_df.filter("day(sent_at) <= 20"), out)
    rebuild_sql = sales.MONTHLY_REVENUE_REFRESH_SQL
    assert_matches_sql(
        refresh.refresh_revenue(feed_df.filter("day(sent_at) > 10"), out),
        rebuild_sql,
        tables,
    )

    files_before = sorted(tmp_path.rglob("*.parquet"))
    refresh.store_revenue(
        history_df.filter("raise_error('the history was read again') IS NULL"), out
    )
    assert_matches_sql(
        sales.monthly_revenue_refresh(spark, tables, tmp_path), rebuild_sql, tables
    )
    assert sorted(tmp_path.rglob("*.parquet")) == files_before


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(spark, tmp_path):
    out = OutputFolder.at(spark, tmp_path)
    may_dir = tmp_path / "revenue_by_month_and_country" / "invoice_month=2024-05"
    may_line = Line(invoice_date=datetime(2024, 5, 31, 23, 59))
    refresh.store_revenue(
        create_lines_df(spark, [may_line, Line(), Line(country="Away")]), out
    )
    files_before = list_parquet_files(may_dir)
    rows = [
        (1, Line()),
        (1, Line()),
        (2, Line(country="New")),
        (3, may_line._replace(country=None)),
    ]
    feed_df = create_local_dataframe(
        spark,
        [(line_id, NOON, *line) for line_id, line in rows],
        SCHEMAS["invoice_feed"],
    )
    expected = [
        ("2024-05", "Home", 2.0, 2.0, False),
        ("2024-06", "Home", 4.0, 2.0, True),
        ("2024-06", "Away", 2.0, 2.0, True),
        ("2024-06", "New", 2.0, None, True),
    ]
    for _ in range(2):
        assert_same_rows(refresh.refresh_revenue(feed_df, out), expected)
    assert list_parquet_files(may_dir) == files_before != []


def test_backfill_overwrites_only_selected_snapshot(spark, tmp_path):
    out = OutputFolder.at(spark, tmp_path)
    april_dir = tmp_path / "rfm_snapshots" / "snapshot_month=2024-04"
    lines = [Line(invoice_date=datetime(2024, 4, 30, 12)), Line(customer_id=2)]
    refresh.backfill_snapshots(create_lines_df(spark, lines), out)
    files_before = list_parquet_files(april_dir)
    corrected_df = refresh.backfill_snapshots(
        create_lines_df(spark, lines * 2), out, months=["2024-06"]
    )
    assert_same_rows(
        corrected_df,
        [
            ("2024-04", 1, 1, 1, 2.0),
            ("2024-06", 1, 33, 1, 4.0),
            ("2024-06", 2, 1, 1, 4.0),
        ],
    )
    assert list_parquet_files(april_dir) == files_before != []
