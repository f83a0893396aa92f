"""Test DBSCAN and connected components against a brute-force breadth-first search over all pairs."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_customer,
    physical_plan,
    create_points_df,
    generate_rfm_points,
)
from tillwise.operators.clustering import dbscan
from tillwise.operators.clustering.components import connected_components
from tillwise.queries import density
from tillwise.runtime import create_local_dataframe


def assert_matches_brute_force(spark, points, eps, min_points):
    result_df = dbscan.fit(create_points_df(spark, points), [eps], min_points)
    labels, neighbour_counts = brute_force.dbscan(points, eps, min_points)
    expected = [
        [label, n >= min_points, None if n >= min_points else n]
        for label, n in zip(labels, neighbour_counts)
    ]
    assert (
        collect_by_customer(result_df, "cluster_id", "is_core", "n_neighbours").tolist()
        == expected
    )
    return result_df, labels


def test_matches_brute_force_with_many_duplicate_points(spark):
    result_df, labels = assert_matches_brute_force(
        spark, generate_rfm_points(1200, seed=1, copies=400), eps=0.2, min_points=6
    )
    assert labels.max() > 3 and labels.min() == -1
    assert "hashpartitioning" not in physical_plan(result_df)


def test_matches_brute_force_with_broadcasts_disabled(spark, no_broadcasts):
    assert_matches_brute_force(
        spark, np.random.default_rng(2).normal(size=(800, 3)), eps=0.45, min_points=4
    )


def test_sparse_core_points_avoid_all_pairs_edges(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges_df, keys):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df, keys)

    monkeypatch.setattr(dbscan, "connected_components", connected_components_spy)
    points = np.random.default_rng(4).random((1500, 3)) * [50, 0, 3]
    assert_matches_brute_force(spark, points, eps=1.0, min_points=20)
    assert edge_counts[0] < 3 * len(points)


def test_shared_border_point_gets_lowest_cluster_id(spark):
    z_coords = [3.0, 3.0, 3.0, 2.5, 1.5, 1.0, 1.0, 1.0, 2.0, 9.0]
    _, labels = assert_matches_brute_force(
        spark, np.outer(z_coords, [0, 0, 1]), eps=0.5, min_points=4
    )
    assert labels.tolist() == [0, 0, 0, 0, 1, 1, 1, 1, 0, -1]


@pytest.mark.parametrize(("inner_corner", "n_clusters"), [(0.55, 1), (0.45, 2)])
def test_dense_cell_connectivity_when_extreme_points_are_inconclusive(
    spark, inner_corner, n_clusters
):
    first_cell = [[0.0, 0.57, 0.0], [0.57, 0.0, 0.2], [inner_corner, inner_corner, 0.1]]
    second_cell = [[1.16, 1.73, 0.0], [1.73, 1.16, 0.2], [1.2, 1.2, 0.1]]
    _, labels = assert_matches_brute_force(
        spark, np.array(first_cell + second_cell), eps=1.0, min_points=3
    )
    assert labels.max() + 1 == n_clusters


def test_connected_components_on_graph_too_large_for_one_task(spark):
    chains = np.random.default_rng(3).permutation(300).reshape(3, -1)
    edges = [
        (graph, *pair)
        for graph in "ab"
        for chain in chains
        for pair in zip(chain, chain[1:])
    ]
    edges.append(("b", chains[0, 0], chains[1, 0]))
    result_df = connected_components(
        create_local_dataframe(spark, edges, "graph string, src bigint, dst bigint"),
        ["graph"],
        200,
    )
    component_ids = {
        "a": chains.min(axis=1),
        "b": [chains[:2].min(), chains[:2].min(), chains[2].min()],
    }
    expected = [
        (graph, int(node), int(component_ids[graph][i]))
        for graph in "ab"
        for i in range(3)
        for node in chains[i]
    ]
    assert_same_rows(result_df, expected)


def test_sample_eps_sweep_matches_brute_force(spark, tables, history):
    expected = []
    for eps in density.SWEEP_RADII:
        labels, neighbour_counts = brute_force.dbscan(history.points, eps, 10)
        point_type_masks = (
            neighbour_counts >= 10,
            (neighbour_counts < 10) & (labels >= 0),
            labels < 0,
        )
        expected.append(
            (
                eps,
                int(labels.max()) + 1,
                *(int(mask.sum()) for mask in point_type_masks),
            )
        )
    assert_same_rows(density.dbscan_eps_sweep(spark, tables), expected)


def test_sample_report_matches_brute_force(spark, tables, history):
    labels, _ = brute_force.dbscan(history.points, 0.3, 10)
    report = density.dbscan_report(spark, tables).first()
    is_clustered = labels >= 0
    assert report[:4] == (
        len(labels),
        labels.max() + 1,
        (~is_clustered).sum(),
        round(100 * (~is_clustered).mean(), 1),
    )
    expected_silhouette = (
        brute_force.silhouettes(
            history.points[is_clustered], labels[is_clustered]
        ).mean()
        if labels.max() > 0
        else None
    )
    assert report.silhouette == pytest.approx(expected_silhouette, abs=0.01)
