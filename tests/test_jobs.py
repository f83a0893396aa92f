"""End-to-end tests for job results and the outputs each job writes."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_by_customer,
    create_files_df,
    create_points_df,
    read_report,
)
from tillwise.operators.rfm import FEATURES
from tillwise.operators.scaling import SCALED
from tillwise.operators.segments import SEGMENT_NAMES
from tillwise.operators.summary import GridSummary
from tillwise.plans import segmentation, tuning
from tillwise.plans.features import load_or_build
from tillwise.queries import clusters, exports, jobs, segments
from tillwise.queries.common import rfm_sql
from tillwise.runtime import create_local_dataframe
from tillwise.settings import ALGORITHMS, Settings
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.tables import read_table

OUTPUTS = {
    "": "transactions refused_files invalid_dates cleaning_audit scaler features labels skipped "
    "algorithm_comparison cluster_profile rfm_with_clusters",
    "overview": "shape null_report numeric_summary",
    "diagnostics": "sweep dendrogram k_distance_curve",
    "charts": "monthly_revenue top_countries rfm_summary rfm_histograms rfm_log_histograms "
    "pca_axes pca_panels pca_scatter snake profile_heatmap cluster_sizes",
}


@pytest.fixture(scope="module")
def run(spark, tables, tmp_path_factory):
    """Run the full segmentation job once on the sample exports."""
    output_dir = tmp_path_factory.mktemp("run")
    result_pdf = (
        jobs.segmentation_run(spark, tables, output_dir)
        .toPandas()
        .sort_values("customer_id", ignore_index=True)
    )
    points = brute_force.scale_rfm(result_pdf[list(FEATURES)].values)
    return SimpleNamespace(folder=output_dir, result=result_pdf, points=points)


def test_segmentation_job_writes_all_outputs(spark, run):
    for subfolder, names in OUTPUTS.items():
        assert OutputFolder.at(spark, run.folder / subfolder).completed() == sorted(
            names.split()
        )


def test_business_tables_match_job_result(run):
    written_pdf = read_report(run.folder / "rfm_with_clusters").sort_values(
        "customer_id", ignore_index=True
    )
    pd.testing.assert_frame_equal(written_pdf, run.result, check_dtype=False)
    best_inertia = brute_force.squared_error(
        run.points, brute_force.best_kmeans(run.points, 3)
    )
    assert (
        brute_force.squared_error(run.points, written_pdf.cluster_id.values)
        <= 1.02 * best_inertia
    )
    means = (
        written_pdf.groupby(["cluster_id", "segment"], as_index=False)[list(FEATURES)]
        .mean()
        .round(2)
    )
    expected = means.sort_values("monetary", ascending=False, ignore_index=True)
    pd.testing.assert_frame_equal(
        read_report(run.folder / "cluster_profile")[list(means)], expected
    )


def test_overview_and_revenue_charts_match_pandas(spark, tables, run):
    records_pdf, lines_pdf = (
        query(spark, tables).toPandas()
        for query in (exports.load_exports, exports.clean_exports)
    )
    assert (
        read_report(run.folder / "overview/null_report").n_nulls.tolist()
        == records_pdf.isna().sum().tolist()[2:]
    )
    monthly_revenue = lines_pdf.groupby(
        lines_pdf.invoice_date.dt.strftime("%Y-%m")
    ).total_price.agg(["sum", "size"])
    assert_same_rows(
        read_report(run.folder / "charts/monthly_revenue").itertuples(index=False),
        monthly_revenue.itertuples(),
    )
    top_countries = read_report(run.folder / "charts/top_countries")
    assert_same_rows(
        zip(top_countries.country, top_countries.revenue),
        lines_pdf.groupby("country").total_price.sum().nlargest(10).items(),
    )


def test_features_are_built_from_cleaned_invoice_lines(spark, tables, run, tmp_path):
    exports.clean_exports(spark, tables).write.parquet(str(tmp_path / "lines.parquet"))
    features_df = jobs.features_from_exports(spark, tables)
    assert_matches_sql(features_df.drop(*SCALED), rfm_sql("lines"), tmp_path)
    np.testing.assert_allclose(
        collect_by_customer(features_df, *SCALED), run.points, atol=1e-9
    )


def test_algorithm_comparison_matches_written_labels_and_is_deterministic(
    spark, tables, run, tmp_path
):
    rows = (
        jobs.algorithm_comparison_run(spark, tables, tmp_path)
        .orderBy("position")
        .collect()
    )
    assert [list(row) for row in rows] == read_report(
        run.folder / "algorithm_comparison"
    ).values.tolist()
    labels_pdf = pd.read_parquet(tmp_path / "labels").pivot(
        index="customer_id", columns="labeling", values="label"
    )
    assert (labels_pdf["DBSCAN"] == brute_force.dbscan(run.points, 0.3, 10)[0]).all()
    assert (
        labels_pdf["Agglomerative"]
        == brute_force.cut_dendrogram(brute_force.ward_merges(run.points), 3)
    ).all()
    assert {row.algorithm for row in rows} == set(ALGORITHMS) - set(
        read_report(tmp_path / "skipped").algorithm
    )
    for row in rows:
        labels = labels_pdf[row.algorithm].values
        non_noise = run.points[labels != -1], labels[labels != -1]
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(*non_noise).mean(), abs=0.01
        )
        assert row.davies_bouldin == round(brute_force.davies_bouldin(*non_noise), 4)
        assert row.calinski_harabasz == round(
            brute_force.calinski_harabasz(*non_noise), 1
        )


def test_diagnostics_are_complete_and_deterministic(spark, tables, run, tmp_path):
    sweep_pdf = (
        jobs.cluster_diagnostics_run(spark, tables, tmp_path).orderBy("k").toPandas()
    )
    pd.testing.assert_frame_equal(
        sweep_pdf,
        read_report(run.folder / "diagnostics/sweep"),
        check_dtype=False,
        rtol=1e-9,
    )
    assert (
        sweep_pdf.k.tolist() == list(range(2, 9))
        and (sweep_pdf.n_customers == len(run.points)).all()
    )
    assert read_report(tmp_path / "diagnostics/dendrogram").n_clusters.tolist() == list(
        range(29, 0, -1)
    )
    curve_pdf = pd.read_parquet(tmp_path / "diagnostics/k_distance_curve").sort_values(
        "position"
    )
    k_distances = np.sort(brute_force.distances(run.points, run.points), axis=1)[:, 9]
    np.testing.assert_allclose(curve_pdf.k_distance, np.sort(k_distances), atol=1e-9)


def test_exploration_matches_pandas(spark, tables, tmp_path):
    profile_df = jobs.exploration_run(spark, tables, tmp_path)
    records_pdf = (
        exports.load_exports(spark, tables)
        .toPandas()
        .set_index(["file_id", "record_no"])
    )
    expected = []
    for name, values in records_pdf.items():
        counts = len(values), int(values.isna().sum()), values.nunique()
        if values.dtype == object:
            mode = values.mode().min()
            expected.append(
                (
                    name,
                    "text",
                    *counts,
                    None,
                    None,
                    None,
                    mode,
                    int((values == mode).sum()),
                )
            )
        else:
            expected.append(
                (
                    name,
                    "numeric",
                    *counts,
                    *values.agg(["mean", "min", "max"]),
                    None,
                    None,
                )
            )
    assert_same_rows(profile_df, expected)
    preview_keys = (
        read_report(tmp_path / "head_and_tail")
        .set_index(["file_id", "record_no"])
        .index.tolist()
    )
    assert (
        preview_keys == sorted(records_pdf.index)[:5] + sorted(records_pdf.index)[-5:]
    )
    assert (
        len(pd.read_parquet(tmp_path / "positive_quantity_lines"))
        == (records_pdf.quantity > 0).sum()
    )
    assert (
        len(read_report(tmp_path / "histograms")) == 90
        and len(read_report(tmp_path / "box_plots")) == 3
    )


def test_business_tables_overwrite_previous_output(spark, tables, tmp_path):
    OutputFolder.at(spark, tmp_path).write_csv(
        "rfm_with_clusters", spark.range(5).toDF("customer_id")
    )
    segmented_df = jobs.labels_to_business_tables(spark, tables, tmp_path)
    profile_sql = f"SELECT label, segment, customer_count AS count FROM ({segments.CLUSTER_PROFILE_SQL})"
    sizes_df = segmented_df.where("label != -1").groupBy("label", "segment").count()
    assert_matches_sql(
        sizes_df, f"{profile_sql} WHERE labeling = 'crm_persona'", tables
    )
    written_pdf = read_report(tmp_path / "rfm_with_clusters")
    assert (
        len(written_pdf) == segmented_df.count()
        and (written_pdf.segment.isna() == (written_pdf.label == -1)).all()
    )
    assert "crm_persona" in set(
        read_report(tmp_path / "algorithm_comparison").algorithm
    )


def test_resume_reuses_features_and_overwrites_business_tables(
    spark, tables, history, tmp_path
):
    labels = collect_by_customer(
        jobs.segmentation_resume(spark, tables, tmp_path), "cluster_id"
    )
    best_inertia = brute_force.squared_error(
        history.points, brute_force.best_kmeans(history.points, 4)
    )
    assert brute_force.squared_error(history.points, labels) <= 1.03 * best_inertia
    assert set(read_report(tmp_path / "cluster_profile").segment) == set(
        SEGMENT_NAMES[:4]
    )

    settings = Settings(algorithm="Agglomerative", ward_k=2, exact_ward=False)
    segmentation.resume(
        lambda: pytest.fail("the lines were read again"),
        OutputFolder.at(spark, tmp_path),
        settings,
    )
    written_pdf = read_report(tmp_path / "rfm_with_clusters")
    assert len(written_pdf) == len(history.ids) and set(written_pdf.segment) == set(
        SEGMENT_NAMES[:2]
    )


def test_partially_written_features_are_rebuilt(spark, tables, history, tmp_path):
    out = OutputFolder.at(spark, tmp_path)
    with pytest.raises(Exception, match="cut short"):
        out.write_table(
            "features", spark.range(1).where("raise_error('cut short') IS NULL")
        )
    (tmp_path / "features").mkdir(exist_ok=True)
    pd.DataFrame({"customer_id": [1]}).to_parquet(
        tmp_path / "features" / "part-0.parquet"
    )
    rebuilt_df = load_or_build(lambda: read_table(spark, tables, "invoice_lines"), out)
    np.testing.assert_allclose(
        collect_by_customer(rebuilt_df, *SCALED), history.points, atol=1e-9
    )


def test_segmentation_job_returns_empty_result_when_all_files_are_rejected(
    spark, tmp_path
):
    assert segmentation.run_on_exports(
        create_files_df(spark, [None, b""]), OutputFolder.at(spark, tmp_path)
    ).isEmpty()
    assert (
        len(read_report(tmp_path / "refused_files")) == 2
        and read_report(tmp_path / "cluster_profile").empty
    )


def test_all_algorithm_labels_returns_one_column_per_algorithm(spark, tables, history):
    labels_pdf = (
        clusters.all_algorithm_labels(spark, tables)
        .toPandas()
        .sort_values("customer_id")
    )
    assert labels_pdf.customer_id.tolist() == history.ids.tolist()
    assert (labels_pdf.dbscan == brute_force.dbscan(history.points, 0.3, 10)[0]).all()
    assert (
        labels_pdf.ward
        == brute_force.cut_dendrogram(brute_force.ward_merges(history.points), 3)
    ).all()
    inertias = {
        name: brute_force.squared_error(history.points, labels_pdf[name].values)
        for name in ("kmeans", "gmm")
    }
    assert (
        set(labels_pdf.kmeans) == set(labels_pdf.gmm) == {0, 1, 2}
        and inertias["kmeans"] < inertias["gmm"]
    )


def test_tuning_selection_rules(spark):
    sweep_df = create_local_dataframe(
        spark, [(2, None), (3, 0.4), (4, 0.4), (5, 0.1)], "k int, silhouette double"
    )
    assert tuning.select_best_k(sweep_df, "silhouette") == 3
    merges_df = create_local_dataframe(
        spark, enumerate([9.0, 8.0, 7.5, 2.0, 1.9], 1), "n_clusters int, height double"
    )
    assert tuning.select_k_by_dendrogram_gap(merges_df, range(2, 9)) == 4
    curve_df = create_local_dataframe(
        spark,
        enumerate([0.0] * 7 + [0.001, 0.01, 0.064], 1),
        "position bigint, k_distance double",
    )
    assert tuning.generate_candidate_radii(curve_df) == [
        0.001,
        0.002,
        0.004,
        0.008,
        0.016,
        0.032,
    ]
    assert tuning.generate_candidate_radii(curve_df.limit(7)) == []
    radius_scores = [
        (0.1, 30.0, 0.99),
        (0.2, 15.0, 0.6),
        (0.3, 1.0, 0.55),
        (0.4, 0.0, None),
    ]
    assert (
        tuning.select_best_radius(
            create_local_dataframe(
                spark, radius_scores, "eps double, noise_pct double, silhouette double"
            )
        )
        == 0.3
    )
    algorithm_scores = [
        ("discards", 1, 0.9, 0.1, 999, 60),
        ("narrow", 2, 0.5, 0.9, 10, 0),
        ("even", 3, 0.4, 0.5, 50, 5),
    ]
    schema = "algorithm string, position int, silhouette double, davies_bouldin double, calinski_harabasz double"
    assert (
        tuning.select_best_algorithm(
            create_local_dataframe(
                spark, algorithm_scores, f"{schema}, noise_pct double"
            )
        )
        == "even"
    )


@pytest.mark.parametrize("n_customers", [800, 8000])
def test_tuning_recovers_synthetic_clusters_across_dataset_sizes(spark, n_customers):
    true_labels = np.arange(n_customers) % 4
    points = np.random.default_rng(0).normal(0.06 * np.eye(4, 3)[true_labels], 0.003)
    summary = GridSummary.of(create_points_df(spark, points))
    tuned_params, assignments = tuning.tune_settings(
        summary, Settings(max_k=5), OutputFolder.at(spark)
    )
    assert tuned_params.pop("eps") < 0.03 and tuned_params == {
        "kmeans_k": 4,
        "mixture_k": 4,
        "ward_k": 4,
    }
    assert all(
        (collect_by_customer(clustered_df, "cluster_id") == true_labels).mean() > 0.98
        for clustered_df in assignments.values()
    )


def test_auto_tuning_segments_all_customers_with_reported_settings(
    spark, tables, history, tmp_path
):
    result_pdf = (
        jobs.auto_tuned_segmentation(spark, tables, tmp_path)
        .toPandas()
        .sort_values("customer_id")
    )
    tuned_params = read_report(tmp_path / "chosen_settings").iloc[0]
    sweep_pdf = read_report(tmp_path / "diagnostics/sweep")
    assert (tuned_params.kmeans_k, tuned_params.mixture_k) == (
        sweep_pdf.k[sweep_pdf.silhouette.idxmax()],
        sweep_pdf.k[sweep_pdf.bic.idxmin()],
    )
    labels_pdf = pd.read_parquet(tmp_path / "labels").pivot(
        index="customer_id", columns="labeling", values="label"
    )
    assert (
        labels_pdf["K-Means"].nunique() == tuned_params.kmeans_k
        and labels_pdf["Agglomerative"].nunique() == tuned_params.ward_k
    )
    assert (
        labels_pdf["DBSCAN"]
        == brute_force.dbscan(history.points, tuned_params.eps, 10)[0]
    ).all()
    assert result_pdf.customer_id.tolist() == history.ids.tolist() and set(
        result_pdf.algorithm
    ) == {tuned_params.algorithm}
    assert result_pdf.cluster_id.tolist() == labels_pdf[tuned_params.algorithm].tolist()
    heights = [merge[-1] for merge in brute_force.ward_merges(history.points)[:-9:-1]]
    assert tuned_params.ward_k == 2 + np.diff(heights).argmin()
    assert [
        tuned_params[f"{name}_reason"] for name in tuning.SELECTION_REASONS
    ] == list(tuning.SELECTION_REASONS.values())
