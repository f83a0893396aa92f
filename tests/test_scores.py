"""Test the three cluster quality metrics against brute-force references that use the full distance matrix."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_labelled_df, generate_rfm_points
from tillwise.operators import scores
from tillwise.operators.labelings import CLUSTER_KEYS

RNG = np.random.default_rng(0)
POINTS = generate_rfm_points(600, seed=1, copies=200)
LABELINGS = {
    "bands": np.digitize(POINTS[:, 2], [0.2, 1.0, 8.0]),
    "random": RNG.choice([-1, 0, 4, 9], len(POINTS)),
    "many_small": np.where(POINTS[:, 0] < 1.5, 30, RNG.integers(0, 70, len(POINTS))),
}
UNSCORABLE_LABELINGS = {
    "one_group": np.arange(len(POINTS)) % 2 - 1,
    "only_noise": np.full(len(POINTS), -1),
}


def exact_silhouettes(points, labels):
    non_noise = labels != -1
    return pd.Series(
        brute_force.silhouettes(points[non_noise], labels[non_noise]),
        index=labels[non_noise],
    )


def assert_estimates_are_close(estimates, exact):
    by_cluster = exact.groupby(level=0)
    assert (
        estimates.sort_values("label").n_customers.tolist()
        == by_cluster.size().tolist()
    )
    np.testing.assert_allclose(
        estimates.sort_values("label").cluster_silhouette, by_cluster.mean(), atol=0.02
    )
    np.testing.assert_allclose(estimates.labeling_silhouette, exact.mean(), atol=0.01)


def test_rounding_error_does_not_separate_identical_points(spark):
    labelled_df = create_labelled_df(
        spark, np.tile(POINTS[7], (100, 1)), tied=np.sqrt(np.arange(100)).astype(int)
    )
    assert_same_rows(
        scores.compare_labelings(labelled_df).ranking,
        [("tied", 1, 10, 0.0, 0.0, 1.0, 0.0)],
    )


def test_davies_bouldin_when_cluster_count_exceeds_chunk_size(spark, no_broadcasts):
    scores_df = scores.davies_bouldin(
        create_labelled_df(spark, POINTS, **LABELINGS, **UNSCORABLE_LABELINGS),
        per_list=8,
    )
    expected = [
        (name, brute_force.davies_bouldin(POINTS[v != -1], v[v != -1]))
        for name, v in LABELINGS.items()
    ]
    assert_same_rows(
        scores_df.select("labeling", "davies_bouldin").distinct(), expected
    )


def test_ranking_is_empty_when_all_labelings_are_unscorable(spark):
    comparison = scores.compare_labelings(
        create_labelled_df(
            spark, POINTS[:6], all_alone=np.arange(6), **UNSCORABLE_LABELINGS
        )
    )
    assert comparison.ranking.isEmpty()
    expected = [
        ("all_alone", 6, 6, 0, 0.0),
        ("one_group", 6, 1, 3, 50.0),
        ("only_noise", 6, 0, 6, 100.0),
    ]
    assert_same_rows(comparison.skipped, expected)


@pytest.fixture(scope="module")
def stored(tables, history):
    """Return the points and labels of each stored labeling."""
    labels = pd.read_parquet(f"{tables}/customer_labels.parquet")
    return {
        name: (
            history.points[history.ids.searchsorted(rows.customer_id)],
            rows.label.values,
        )
        for name, rows in labels[labels.customer_id.isin(history.ids)].groupby(
            "labeling"
        )
    }
