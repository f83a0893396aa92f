"""Test Ward clustering against a brute-force reference that merges the lowest-cost pair at each step."""

import itertools

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_customer,
    create_points_df,
    read_report,
    generate_rfm_points,
)
from tillwise.operators.clustering import nested, ward
from tillwise.operators.summary import ConvergenceError, GridSummary
from tillwise.queries import clusters

DATASETS = {
    "a third are alike": generate_rfm_points(900, seed=1, copies=300),
    "no two share a coordinate": np.random.default_rng(2).normal(size=(400, 3)),
    "ever wider gaps": np.outer(1.02 ** np.arange(200), [0, 0, 1]),
    "ties everywhere": np.array(
        list(itertools.product(range(8), range(4), range(4))), dtype=float
    ),
    "three distinct points": np.random.default_rng(3).choice(
        [[0, 0, 0], [1, 0, 0], [0, 3, 0]], 9
    ),
    "two customers": np.eye(3)[:2],
}


@pytest.mark.parametrize("shape", DATASETS)
def test_tree_is_exact_across_tiles(spark, shape):
    points = DATASETS[shape]
    tree = ward.fit(create_points_df(spark, points), n_groups=8, per_tile=64)
    merges = brute_force.ward_merges(points)
    np.testing.assert_allclose(tree.merges, merges[-7:], rtol=1e-9)
    labels = (
        tree.cuts([3, 8])
        .toPandas()
        .pivot(index="customer_id", columns="k", values="cluster_id")
    )
    for k in labels:
        assert (
            labels[k] == brute_force.cut_dendrogram(merges, min(k, len(points)))
        ).all()


def test_labels_are_exact_with_broadcasts_disabled(spark, no_broadcasts):
    points = generate_rfm_points(300, seed=4, copies=100)
    labels = collect_by_customer(
        ward.fit(create_points_df(spark, points), n_groups=3, per_tile=100).cut(3),
        "cluster_id",
    )
    assert (
        labels == brute_force.cut_dendrogram(brute_force.ward_merges(points), 3)
    ).all()


def test_raises_convergence_error_when_merging_stalls(spark, monkeypatch):
    monkeypatch.setattr(ward, "_MAX_GROWTH", 1)
    monkeypatch.setattr(
        ward,
        "merge_in_tiles",
        lambda clusters_df, *_: clusters_df.selectExpr("*", "id AS root"),
    )
    with pytest.raises(ConvergenceError, match="stuck at 400"):
        ward.fit(
            create_points_df(spark, DATASETS["no two share a coordinate"]),
            n_groups=3,
            per_tile=20,
        )


@pytest.mark.parametrize("seed", [11, 15, 25])
def test_approx_cuts_are_within_tolerance_with_mostly_duplicate_points(spark, seed):
    points = generate_rfm_points(500, seed, copies=400)
    tree = nested.fit(GridSummary.of(create_points_df(spark, points)), 8)
    merges = brute_force.ward_merges(points)
    labels = (
        tree.cuts(range(2, 9))
        .toPandas()
        .pivot(index="customer_id", columns="k", values="cluster_id")
    )
    for k in labels:
        exact_sse = brute_force.squared_error(
            points, brute_force.cut_dendrogram(merges, k)
        )
        assert brute_force.squared_error(points, labels[k].values) <= 1.2 * exact_sse


@pytest.fixture(scope="module")
def true_merges(history):
    return brute_force.ward_merges(history.points)


def test_ward_clusters_match_brute_force_on_sample_data(
    spark, tables, history, true_merges, tmp_path
):
    labels = collect_by_customer(
        clusters.ward_clusters(spark, tables, tmp_path), "cluster_id"
    )
    assert (labels == brute_force.cut_dendrogram(true_merges, 3)).all()
    exact_silhouette = brute_force.silhouettes(history.points, labels).mean()
    assert read_report(tmp_path / "fit_report").silhouette[0] == pytest.approx(
        exact_silhouette, abs=0.01
    )


def test_top_merges_match_brute_force_on_sample_data(
    spark, tables, history, true_merges
):
    ids = history.ids.tolist()
    top_merges = true_merges[::-1][:29]
    expected = [
        (n_clusters, ids[a], ids[b], *rest)
        for n_clusters, (a, b, *rest) in enumerate(top_merges, 1)
    ]
    assert_same_rows(clusters.dendrogram_top_merges(spark, tables), expected)


def test_dendrogram_is_full_tree_of_deterministic_sample(spark, tables, history):
    rows = sorted(clusters.dendrogram_sample(spark, tables).collect())
    ids = sorted(
        {customer_id for row in rows for customer_id in (row.left_id, row.right_id)}
    )
    assert len(ids) == min(500, len(history.ids))
    merges = brute_force.ward_merges(history.points[history.ids.searchsorted(ids)])
    assert_same_rows(
        rows,
        [
            (step, ids[a], ids[b], m + n, h)
            for step, (a, b, m, n, h) in enumerate(merges, 1)
        ],
    )
    assert sorted(clusters.dendrogram_sample(spark, tables).collect()) == rows


def test_approx_cuts_are_nested_and_within_tolerance(
    spark, tables, history, true_merges
):
    actual = clusters.ward_clusters_approx(spark, tables).toPandas()
    labels = actual.pivot(index="customer_id", columns="k", values="cluster_id")
    points = history.points
    assert list(labels) == list(range(2, 9))
    for k in labels:
        sse = brute_force.squared_error(points, labels[k].values)
        assert set(labels[k]) == set(range(k))
        assert sse <= 1.2 * brute_force.squared_error(
            points, brute_force.cut_dendrogram(true_merges, k)
        )
        if k + 1 in labels:
            assert (labels.groupby(k + 1)[k].nunique() == 1).all()
            candidates = (
                labels[k + 1].replace(a, b).values
                for a, b in itertools.combinations(range(k + 1), 2)
            )
            assert sse == pytest.approx(
                min(brute_force.squared_error(points, merged) for merged in candidates)
            )
