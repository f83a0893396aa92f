"""Tests for nearest neighbours and neighbour counts against the full pairwise distance matrix."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import collect_by_customer, create_points_df, generate_rfm_points
from tillwise.operators.neighbours import counts, nearest, search
from tillwise.operators.neighbours.tiling import SAMPLES_PER_TILE, Tiling
from tillwise.queries import density

DATASETS = {
    "a third are alike": generate_rfm_points(900, seed=1, copies=300),
    "a few copies of each": generate_rfm_points(150, seed=2).repeat(4, axis=0),
    "no two share a coordinate": np.random.default_rng(3).normal(size=(500, 3)),
    "all alike": np.ones((30, 3)),
    "fewer than k": generate_rfm_points(4, seed=4),
}


def assert_exact_neighbours(neighbours_df, ids, points, k):
    distance_matrix = brute_force.distances(points, points)
    n_neighbours = min(k, len(ids))
    neighbours_pdf = neighbours_df.toPandas().sort_values(["customer_id", "position"])
    assert neighbours_pdf.position.tolist() == list(range(1, n_neighbours + 1)) * len(
        ids
    )
    neighbour_indices = ids.searchsorted(neighbours_pdf.neighbour_id).reshape(
        -1, n_neighbours
    )
    distances = neighbours_pdf.distance.to_numpy().reshape(-1, n_neighbours)
    np.testing.assert_allclose(
        distances, np.sort(distance_matrix, axis=1)[:, :n_neighbours], atol=1e-9
    )
    np.testing.assert_allclose(
        distances,
        np.take_along_axis(distance_matrix, neighbour_indices, axis=1),
        atol=1e-9,
    )
    assert (neighbour_indices[:, 0] == np.arange(len(ids))).all()
    assert all(len(set(row)) == n_neighbours for row in neighbour_indices)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 300),
    st.integers(1, 12),
    st.sampled_from([2, 5, 1000]),
    st.integers(0, 1000),
)
def test_tile_search_is_exact_and_breaks_ties_by_lowest_index(
    n_points, k, n_levels, seed
):
    rng = np.random.default_rng(seed)
    points = rng.integers(n_levels, size=(n_points, 3)) / 7
    queries = rng.integers(-1, 9, size=(80, 3)) / 7
    point_inv_weights = 1 / rng.integers(1, 4, n_points)
    query_inv_weights = 1 / rng.integers(1, 50, 80)
    indices, _ = search.find_lowest_cost_points(
        queries, points, k, query_inv_weights, point_inv_weights
    )
    costs = ((queries[:, None] - points) ** 2).sum(axis=2) / (
        query_inv_weights[:, None] + point_inv_weights
    )
    assert (indices == costs.argsort(axis=1, kind="stable")[:, :k]).all()


def test_tile_sizes_are_balanced():
    points = generate_rfm_points(50_000, seed=5)
    sizes = np.bincount(Tiling.of(points[: 32 * SAMPLES_PER_TILE]).locate(points))
    assert len(sizes) >= 24 and sizes.max() < 2.5 * len(points) / 32


@pytest.mark.parametrize("shape", DATASETS)
def test_nearest_neighbours_across_tiles(spark, shape):
    points = DATASETS[shape]
    neighbours_df = nearest.find_nearest_neighbours(
        create_points_df(spark, points), k=10, per_tile=48
    )
    assert_exact_neighbours(neighbours_df, np.arange(len(points)), points, k=10)


@pytest.mark.parametrize(
    ("shape", "radius"),
    [*((shape, 0.3) for shape in DATASETS), ("a third are alike", 2.5)],
)
def test_neighbour_counts_across_tiles(spark, shape, radius):
    points = DATASETS[shape]
    counts_df = counts.count_neighbours(
        create_points_df(spark, points), radius, per_tile=48
    )
    assert (
        collect_by_customer(counts_df, "n_neighbours")
        == (brute_force.distances(points, points) <= radius).sum(axis=1)
    ).all()


def test_radius_is_inclusive(spark):
    points = np.array(
        [[0, 0, 0], [0.5, 0, 0], [0, 0, 0.5], [0, 0.3, -0.4], [0, -0.500001, 0]]
    )
    counts_df = counts.count_neighbours(create_points_df(spark, points), 0.5)
    assert collect_by_customer(counts_df, "n_neighbours").tolist() == [4, 2, 2, 2, 1]


def test_neighbour_counts_with_shared_coordinates_and_multiple_batches_per_tile(
    spark, monkeypatch
):
    monkeypatch.setattr(counts, "_PARTY_POINTS", 100)
    points = generate_rfm_points(3000, seed=6, copies=500)
    counts_df = counts.count_neighbours(
        create_points_df(spark, points), 0.45, per_tile=400
    )
    assert (
        collect_by_customer(counts_df, "n_neighbours")
        == (brute_force.distances(points, points) <= 0.45).sum(axis=1)
    ).all()


@pytest.mark.parametrize("n_customers", [0, 4])
def test_k_distance_curve_is_empty_with_fewer_than_k_customers(spark, n_customers):
    points_df = create_points_df(spark, DATASETS["fewer than k"][:n_customers])
    assert nearest.k_distance_curve(
        nearest.compute_k_distances(points_df, k=10)
    ).isEmpty()
    assert nearest.estimate_k_distance_percentiles(points_df, k=10).isEmpty()


def test_sampled_k_distance_estimates_are_within_two_percentiles(spark):
    points_df = create_points_df(
        spark,
        generate_rfm_points(
            3 * nearest.CURVE_SAMPLE_SIZE, seed=7, copies=nearest.CURVE_SAMPLE_SIZE
        ),
    )
    k_distances = np.sort(
        nearest.compute_k_distances(points_df, k=10).toPandas().k_distance
    )
    percentiles, estimates = np.array(
        sorted(nearest.estimate_k_distance_percentiles(points_df, k=10).collect())
    ).T
    lower, upper = (
        np.percentile(k_distances, (percentiles + offset).clip(0, 100))
        for offset in (-2, 2)
    )
    assert len(estimates) == 99 and ((lower <= estimates) & (estimates <= upper)).all()


def test_nearest_customers_match_brute_force_on_sample_data(spark, tables, history):
    assert_exact_neighbours(
        density.nearest_customers(spark, tables), history.ids, history.points, k=10
    )


def test_k_distance_percentiles_match_brute_force_on_sample_data(
    spark, tables, history
):
    k_distances = np.sort(
        brute_force.distances(history.points, history.points), axis=1
    )[:, 9]
    actual = np.array(
        sorted(density.k_distance_quantiles_approx(spark, tables).collect())
    )
    np.testing.assert_allclose(
        actual.T, [range(1, 100), np.percentile(k_distances, range(1, 100))], atol=1e-9
    )
