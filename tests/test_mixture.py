"""Tests for Gaussian mixtures against reference expectation-maximization (EM) steps on all points."""

import math
from dataclasses import astuple

import numpy as np
import pytest

from tests import brute_force
from tests.support import collect_by_customer, create_points_df, read_report
from tillwise.operators.clustering import mixture
from tillwise.operators.summary import ConvergenceError, GridSummary
from tillwise.queries import clusters, common


def run_em_step(points, responsibilities):
    return brute_force.mixture_e_step(
        points, *brute_force.mixture_m_step(points, responsibilities)
    )


def kmeans_log_likelihood(points, k):
    return run_em_step(points, np.eye(k)[brute_force.best_kmeans(points, k)])[0]


def test_held_out_points_are_assigned_to_true_component(spark):
    rng = np.random.default_rng(0)
    true_labels = rng.choice(3, 3000, p=[0.5, 0.3, 0.2])
    means = np.array([[0, 0, 3], [0, 1, 0], [2, -1, -2]])
    stddevs = np.array([[1, 0.2, 0.3], [0.3, 0, 0.5], [0, 0, 0]])
    points = rng.normal(means[true_labels], stddevs[true_labels])
    model = mixture.fit(GridSummary.of(create_points_df(spark, points[:2000])), [3])[
        3
    ].mixture
    labels = collect_by_customer(
        model.assign(create_points_df(spark, points[2000:])), "cluster_id"
    )
    assert (labels == true_labels[2000:]).mean() > 0.99
    # Degenerate components (a plane or a single point) get the variance floor in their constant dimensions.
    np.testing.assert_allclose(
        model.covariances.diagonal(axis1=1, axis2=2), stddevs**2 + 1e-6, rtol=0.15
    )


@pytest.mark.parametrize("seed", range(3))
def test_fit_converges_and_outperforms_kmeans_on_heavy_tailed_data(spark, seed):
    points = np.random.default_rng(seed).standard_t(1.5 + seed / 2, (1200, 3))
    fit = mixture.fit(GridSummary.of(create_points_df(spark, points)), [3])[3]
    log_likelihood, responsibilities = brute_force.mixture_e_step(
        points, *astuple(fit.mixture)
    )
    assert log_likelihood >= kmeans_log_likelihood(points, 3)
    assert (
        np.abs(run_em_step(points, responsibilities)[1] - responsibilities).mean()
        < 0.01
    )


def test_fit_raises_when_not_converged(spark, history, monkeypatch):
    monkeypatch.setattr(mixture, "_MAX_ITERATIONS", 1)
    with pytest.raises(ConvergenceError, match="converge"):
        mixture.fit(GridSummary.of(create_points_df(spark, history.points)), [4])


def test_more_components_than_distinct_points(spark):
    points_df = create_points_df(spark, np.ones((5, 3)))
    fit = mixture.fit(GridSummary.of(points_df), [3])[3]
    assert fit.log_likelihood == pytest.approx(-7.5 * math.log(2 * math.pi * 1e-6))
    assignments = collect_by_customer(
        fit.mixture.assign(points_df), "cluster_id", "max_probability"
    )
    np.testing.assert_allclose(assignments, [[0, 1]] * 5, rtol=1e-12)


def test_membership_probabilities_on_sample_data(spark, tables, history, tmp_path):
    result_pdf = (
        clusters.gmm_clusters(spark, tables, tmp_path)
        .toPandas()
        .sort_values("customer_id")
    )
    responsibilities = np.array(result_pdf.probabilities.tolist())
    np.testing.assert_allclose(responsibilities.sum(axis=1), 1, rtol=1e-12)
    assert (result_pdf.cluster_id == responsibilities.argmax(axis=1)).all() and (
        result_pdf.max_probability == responsibilities.max(axis=1)
    ).all()
    log_likelihood, next_responsibilities = run_em_step(
        history.points, responsibilities
    )
    assert np.abs(next_responsibilities - responsibilities).mean() < 0.01
    assert log_likelihood >= kmeans_log_likelihood(history.points, 3)
    report = read_report(tmp_path / "fit_report").iloc[0]
    assert report.mean_max_probability == pytest.approx(
        result_pdf.max_probability.mean()
    )
    expected_silhouette = brute_force.silhouettes(
        history.points, result_pdf.cluster_id.values
    ).mean()
    assert report.silhouette == pytest.approx(expected_silhouette, abs=0.01)


def test_components_match_brute_force_and_round_trip_on_sample_data(
    spark, tables, history
):
    components_df = clusters.gmm_components(spark, tables)
    points = history.points
    components_pdf = components_df.toPandas().sort_values("cluster_id")
    log_likelihood, responsibilities = brute_force.mixture_e_step(
        points,
        components_pdf.weight,
        components_pdf["mean"],
        components_pdf.covariance.tolist(),
    )
    assert components_pdf.weight.sum() == pytest.approx(1, rel=1e-12)
    assert (
        components_pdf.n_customers.tolist()
        == np.bincount(responsibilities.argmax(axis=1)).tolist()
    )
    np.testing.assert_allclose(
        components_pdf.mean_log_likelihood, log_likelihood / len(points), rtol=1e-9
    )
    np.testing.assert_allclose(
        components_pdf.mean_max_probability,
        responsibilities.max(axis=1).mean(),
        rtol=1e-9,
    )
    assert run_em_step(points, responsibilities)[0] - log_likelihood < 0.005 * len(
        points
    )
    scored_df = mixture.Mixture.from_frame(components_df).assign(
        common.points(spark, tables)
    )
    np.testing.assert_allclose(
        collect_by_customer(scored_df, "probabilities"), responsibilities, atol=1e-8
    )


def test_sweep_matches_brute_force_on_sample_data(spark, tables, history):
    rows = sorted(clusters.gmm_sweep(spark, tables).collect())
    points = history.points
    assert [(row.k, len(row.weights)) for row in rows] == [(k, k) for k in range(2, 9)]
    for row in rows:
        log_likelihood, responsibilities = brute_force.mixture_e_step(
            points, row.weights, row.means, row.covariances
        )
        n_parameters = 10 * row.k - 1
        information_criteria = (
            n_parameters * math.log(len(points)) - 2 * log_likelihood,
            2 * n_parameters - 2 * log_likelihood,
        )
        assert (row.log_likelihood, row.bic, row.aic) == pytest.approx(
            (log_likelihood, *information_criteria), rel=1e-7
        )
        assert log_likelihood >= kmeans_log_likelihood(points, row.k)
        assert run_em_step(points, responsibilities)[0] - log_likelihood < 0.01 * len(
            points
        )
    assert sorted(clusters.gmm_sweep(spark, tables).collect()) == rows
