"""Tests for segment naming and segment chart data."""

import numpy as np
import pandas as pd

from tests.support import assert_same_rows, collect_by_customer, read_report
from tillwise.operators import segments
from tillwise.queries import features
from tillwise.queries.segments import pca_by_labeling
from tillwise.runtime import create_local_dataframe


def create_single_labeling_df(spark, rows):
    schema = (
        "labeling string, label int, recency bigint, frequency bigint, monetary double"
    )
    return create_local_dataframe(spark, [("only", *row) for row in rows], schema)


def names(spark, rows):
    return [
        row.segment
        for row in segments.profile_clusters(create_single_labeling_df(spark, rows))
        .orderBy("label")
        .collect()
    ]


def test_tied_clusters_use_average_rank_then_label_as_tiebreaker(spark):
    # The rank sums are 6, 5.5 and 6.5; giving ties their minimum rank would make the first two equal.
    assert names(spark, [(0, 5, 2, 10.0), (1, 5, 1, 30.0), (2, 9, 2, 20.0)]) == [
        "Loyal Customers",
        "Champions",
        "Occasional Buyers",
    ]
    assert names(spark, [(3, 5, 1, 10.001), (8, 5, 1, 10.004)]) == [
        "Champions",
        "Loyal Customers",
    ]


def test_clusters_beyond_eighth_reuse_last_segment_name(spark):
    actual = names(
        spark, [(label, label, 20 - label, 20.0 - label) for label in range(10)]
    )
    assert actual == [*segments.SEGMENT_NAMES, "Low Value / Lost", "Low Value / Lost"]


def test_noise_affects_snake_plot_scaling_but_has_no_segment(spark):
    customers_df = create_single_labeling_df(
        spark, [(-1, 11, 3, 0.125), (0, 1, 3, 0.125), (0, 5, 3, 0.125)]
    )
    profile_df = segments.profile_clusters(customers_df)
    assert_same_rows(profile_df, [("only", 0, 1, 3.0, 3.0, 0.12, 2, "Champions")])
    segmented_df = segments.with_segments(customers_df, profile_df)
    assert_same_rows(
        segmented_df.select("label", "segment"),
        [(-1, None), (0, "Champions"), (0, "Champions")],
    )
    snake_plot_values = dict(
        segments.build_snake_plot_table(customers_df)
        .select("metric", "norm_value")
        .collect()
    )
    assert snake_plot_values == {"Recency": 0.2, "Frequency": 0.0, "Monetary": 0.0}
    assert {
        row.norm_value for row in segments.build_heatmap_table(profile_df).collect()
    } == {None}


def test_pca_matches_svd(spark, tables, history, tmp_path):
    centered = history.points - history.points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:2]])
    variances = singular_values**2 / (len(centered) - 1)
    expected = [
        (i + 1, variances[i], 100 * variances[i] / variances.sum(), *axes[i])
        for i in range(2)
    ]
    assert_same_rows(features.pca_components(spark, tables), expected)
    projected = centered @ axes.T
    np.testing.assert_allclose(
        collect_by_customer(features.pca_projection(spark, tables), "pc1", "pc2"),
        projected,
        atol=1e-9,
    )

    scatter = pca_by_labeling(spark, tables, tmp_path).toPandas()
    assert (
        len(scatter)
        == pd.read_parquet(f"{tables}/customer_labels.parquet")
        .customer_id.isin(history.ids)
        .sum()
    )
    np.testing.assert_allclose(
        scatter[["pc1", "pc2"]],
        projected[history.ids.searchsorted(scatter.customer_id)],
        atol=1e-9,
    )
    assert scatter.legend.tolist() == [
        "Noise" if label == -1 else f"C{label}" for label in scatter.label
    ]
    assert read_report(tmp_path / "pca_panels").n_customers.sum() == len(scatter)
