"""Tests for k-means and saved models against a reference k-means with ten initializations on all points."""

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_by_customer,
    create_points_df,
    read_report,
    generate_rfm_points,
)
from tillwise.operators import saved_models, summary
from tillwise.operators.clustering import kmeans
from tillwise.operators.rfm import FEATURES
from tillwise.operators.summary import ConvergenceError, GridSummary
from tillwise.queries import clusters, common, segments
from tillwise.settings import Settings

RNG = np.random.default_rng(0)
DATASETS = {
    "a third are alike": generate_rfm_points(900, seed=1, copies=300),
    "tight groups far apart": RNG.normal(0, 0.01, (600, 3))
    + RNG.choice([40.0, 300.0], (600, 1)),
    **{
        f"heavy tails {seed}": np.random.default_rng(seed).standard_t(
            1.5 + seed / 2, (1200, 3)
        )
        for seed in range(3)
    },
}


def assert_near_optimal(points, labels, k, slack):
    assert set(labels) == set(range(k))
    best_inertia = brute_force.squared_error(points, brute_force.best_kmeans(points, k))
    assert (
        brute_force.squared_error(points, labels) <= (1 + slack) * best_inertia + 1e-12
    )


@pytest.mark.parametrize("shape", DATASETS)
def test_fit_is_near_optimal_on_edge_case_distributions(spark, shape):
    points_df = create_points_df(spark, DATASETS[shape])
    for k, model in kmeans.fit(GridSummary.of(points_df), [3, 4]).items():
        assert_near_optimal(
            DATASETS[shape],
            collect_by_customer(model.assign(points_df), "cluster_id"),
            k,
            slack=0.02,
        )


def test_fit_raises_when_grid_refinement_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(summary, "_MAX_REFINEMENTS", 1)
    with pytest.raises(ConvergenceError, match="coarse"):
        kmeans.fit(
            GridSummary.of(create_points_df(spark, DATASETS["tight groups far apart"])),
            [4],
        )


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_ITERATIONS", 1)
    points_df = create_points_df(spark, np.random.default_rng(0).normal(size=(2000, 3)))
    with pytest.raises(ConvergenceError, match="converge"):
        kmeans.fit(GridSummary.of(points_df), [6])
    with pytest.raises(ConvergenceError, match="converge"):
        kmeans.cluster_by_group(points_df.selectExpr("*", "1 AS market"), "market", k=6)


def test_cluster_by_group_converges_on_customer_points(spark):
    points = generate_rfm_points(3000, seed=3) * 0.6
    clustered_df = kmeans.cluster_by_group(
        create_points_df(spark, points).selectExpr("*", "1 AS market"), "market", k=6
    )
    labels = collect_by_customer(clustered_df, "cluster_id")
    center_distances = brute_force.distances(
        points, brute_force.cluster_means(points, labels)
    )
    assert (center_distances.argmin(axis=1) == labels).mean() >= 0.997


def test_fit_is_independent_of_partitioning(spark):
    dfs = (
        create_points_df(spark, DATASETS["a third are alike"], n_partitions)
        for n_partitions in (1, 7)
    )
    first_model, second_model = (kmeans.fit(GridSummary.of(df), [5])[5] for df in dfs)
    assert (first_model.centers == second_model.centers).all()


def test_fewer_distinct_points_than_clusters(spark):
    model = kmeans.fit(
        GridSummary.of(create_points_df(spark, np.eye(3)[[0, 2, 2, 0]])), [3]
    )[3]
    assert (model.centers.tolist(), model.inertia) == ([[0, 0, 1], [1, 0, 0]], 0)


def test_grid_refinement_in_one_group_does_not_affect_others(spark):
    groups = {
        "usual": generate_rfm_points(3000, seed=2),
        "tight": DATASETS["tight groups far apart"],
        "two": np.eye(3)[:2],
    }
    group_dfs = [
        create_points_df(spark, points).selectExpr("*", f"'{name}' AS market")
        for name, points in groups.items()
    ]
    clustered_df = kmeans.cluster_by_group(
        group_dfs[0].union(group_dfs[1]).union(group_dfs[2]), "market", k=4
    )
    labels = {
        name: collect_by_customer(
            clustered_df.where(f"market = '{name}'"), "cluster_id"
        )
        for name in groups
    }
    assert (
        labels["usual"]
        == collect_by_customer(
            kmeans.cluster_by_group(group_dfs[0], "market", k=4), "cluster_id"
        )
    ).all()
    assert_near_optimal(groups["tight"], labels["tight"], k=4, slack=0.03)
    assert labels["two"].tolist() == [None, None]


def test_clusters_are_near_optimal_on_sample_data(spark, tables, history, tmp_path):
    assignments = collect_by_customer(
        clusters.kmeans_clusters(spark, tables, tmp_path), "cluster_id", "distance"
    )
    labels = assignments[:, 0].astype(int)
    points = history.points
    assert_near_optimal(points, labels, k=3, slack=0.02)
    center_distances = brute_force.distances(
        points, brute_force.cluster_means(points, labels)
    )
    np.testing.assert_allclose(
        assignments[:, 1], center_distances[np.arange(len(labels)), labels], atol=0.01
    )
    assert (center_distances.argmin(axis=1) == labels).mean() >= 0.99
    expected_silhouette = brute_force.silhouettes(points, labels).mean()
    assert read_report(tmp_path / "fit_report").silhouette[0] == pytest.approx(
        expected_silhouette, abs=0.01
    )


def test_sweep_matches_brute_force_on_sample_data(spark, tables, history):
    rows = sorted(clusters.kmeans_sweep(spark, tables).collect())
    points = history.points
    assert [row.k for row in rows] == list(range(2, 9))
    assert (np.diff([row.inertia for row in rows]) <= 0).all()
    for row in rows:
        center_distances = brute_force.distances(points, np.array(row.centers))
        assert row.inertia == pytest.approx(
            (center_distances.min(axis=1) ** 2).sum(), rel=1e-9
        )
        assert_near_optimal(points, center_distances.argmin(axis=1), row.k, slack=0.03)
        expected_silhouette = brute_force.silhouettes(
            points, center_distances.argmin(axis=1)
        ).mean()
        assert row.silhouette == pytest.approx(expected_silhouette, abs=0.01)


def test_segment_profile_matches_written_labels(spark, tables, history, tmp_path):
    profile_pdf = (
        clusters.kmeans_segment_profile(spark, tables, tmp_path)
        .toPandas()
        .sort_values("cluster_id")
    )
    labels = (
        pd.read_parquet(tmp_path / "labels").sort_values("customer_id").label.values
    )
    np.testing.assert_allclose(
        profile_pdf[list(FEATURES)],
        brute_force.cluster_means(history.rfm, labels).round(2),
    )
    assert profile_pdf.customer_count.tolist() == np.bincount(labels).tolist()
    written_pdf = read_report(tmp_path / "cluster_profile")
    assert written_pdf.monetary.is_monotonic_decreasing
    assert sorted(written_pdf.segment) == [
        "Champions",
        "Loyal Customers",
        "Occasional Buyers",
    ]


def test_each_country_is_clustered_independently(spark, tables):
    result_pdf = clusters.kmeans_per_country(spark, tables).toPandas()
    lines_pdf = common.load_purchases(spark, tables).toPandas()
    assert set(result_pdf.country) == set(lines_pdf.country.dropna())
    for country, country_pdf in result_pdf.sort_values("customer_id").groupby(
        "country"
    ):
        by_customer = lines_pdf[lines_pdf.country == country].groupby("customer_id")
        last_purchase = by_customer.invoice_date.max()
        rfm = np.column_stack(
            [
                (last_purchase.max() - last_purchase).dt.days + 1,
                by_customer.invoice_no.nunique(),
                by_customer.total_price.sum(),
            ]
        )
        np.testing.assert_allclose(country_pdf[list(FEATURES)], rfm, rtol=1e-9)
        points = brute_force.scale_rfm(rfm)
        if len(np.unique(points, axis=0)) < 3:
            assert country_pdf.cluster_id.isna().all()
        else:
            assert_near_optimal(
                points,
                country_pdf.cluster_id.values,
                k=3,
                slack=0.03 if len(points) >= 1000 else 0.2,
            )


def test_warm_start_matches_lloyd_iterations(spark, tables, history, tmp_path):
    log_features = np.column_stack([history.rfm[:, 0], np.log1p(history.rfm[:, 1:])])
    expected = []
    for model in common.load_models(spark, tables):
        points = (log_features - model.offsets) / model.scales
        centers, labels, n_iterations = brute_force.run_lloyd(
            points, np.array(model.centers), tolerance=1e-4
        )
        for index, cluster_id in enumerate(model.cluster_ids):
            expected.append(
                (
                    model.model_id,
                    cluster_id,
                    *centers[index],
                    int((labels == index).sum()),
                    n_iterations,
                )
            )
    assert_same_rows(segments.kmeans_warm_start(spark, tables, tmp_path), expected)
    reloaded_models = common.load_models(spark, str(tmp_path))
    centers = [
        (m.model_id, cluster, *center)
        for m in reloaded_models
        for cluster, center in zip(m.cluster_ids, m.centers)
    ]
    assert_same_rows(centers, [row[:5] for row in expected])
    assert saved_models.assign(
        common.load_customers(spark, tables), reloaded_models
    ).count() == len(reloaded_models) * len(history.ids)


def test_save_model_upserts_by_model_id(spark, tables, tmp_path):
    for model_id, k in ((1, 4), (2, 3), (1, 2)):
        clusters.kmeans_save_model(
            spark, tables, tmp_path, Settings(kmeans_k=k), model_id
        )
    assert [
        (m.model_id, len(m.centers)) for m in common.load_models(spark, str(tmp_path))
    ] == [(1, 2), (2, 3)]


def test_saved_model_scoring_is_consistent_with_fit(spark, tables, history, tmp_path):
    model_df = clusters.kmeans_save_model(spark, tables, tmp_path, model_id=5)
    scored_df = saved_models.assign(
        common.load_customers(spark, tables), common.load_models(spark, str(tmp_path))
    )
    assert_near_optimal(
        history.points, collect_by_customer(scored_df, "cluster_id"), k=3, slack=0.02
    )
    segment_columns = ("model_id", "cluster_id", "segment")
    assert_same_rows(
        scored_df.select(*segment_columns).distinct(), model_df.select(*segment_columns)
    )
    assert model_df.where("cluster_id = 0").select(*segment_columns).first() == (
        5,
        0,
        "Champions",
    )
