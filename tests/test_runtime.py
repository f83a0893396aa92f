"""Tests for the runtime safeguards that jobs need on a cluster."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import assert_same_rows, physical_plan
from tillwise import runtime
from tillwise.queries import density, profiles


def mock_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(mock_cluster_session({}))
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    runtime.get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_and_stage_write_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/*"))
    dfs = runtime.checkpoint(spark.range(3)), runtime.stage(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/*")) - paths_before) == 2 and [
        df.count() for df in dfs
    ] == [3, 3]


@pytest.mark.parametrize("query", [profiles.value_counts, density.k_distance_curve])
def test_result_is_unchanged_after_shuffle_file_loss(spark, tables, query):
    result_df = query(spark, tables)
    spark_env = spark.sparkContext._jsc.sc().env()
    expected = result_df.collect()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("n_rows", "join"), [(100, "BroadcastHashJoin"), (101, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, monkeypatch, n_rows, join):
    monkeypatch.setattr(runtime, "BROADCAST_ROWS", 100)
    right_df = runtime.broadcast_if_small(runtime.checkpoint(spark.range(n_rows)))
    assert join in physical_plan(spark.range(5).join(right_df, "id"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        runtime.collect_bounded(spark.range(4), 3, "things")


def test_run_concurrently_propagates_action_failure(spark):
    assert runtime.run_concurrently(
        spark, spark.range(2).count, spark.range(5).count
    ) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
