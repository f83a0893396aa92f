"""Run the end-to-end segmentation pipeline, or resume from stored features with different settings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import labelings, scaling
from tillwise.operators.rfm import FEATURES
from tillwise.operators.summary import GridSummary
from tillwise.plans import (
    algorithms,
    business,
    diagnostics,
    exploration,
    features,
    ingest,
)
from tillwise.runtime import checkpoint, run_concurrently
from tillwise.settings import DEFAULTS, Settings
from tillwise.sinks.folder import OutputFolder


def _fit_and_publish(
    summary: GridSummary, out: OutputFolder, settings: Settings
) -> DataFrame:
    """Fit all algorithms, write their comparison and charts, and publish the selected algorithm's segments."""
    labels = algorithms.fit_all_algorithms(summary, settings, out)
    selected_labels = labels.filter(F.col("labeling") == settings.algorithm)
    charts = out.subfolder("charts")
    segmented, *_ = run_concurrently(
        out.spark,
        lambda: business.publish_segments(selected_labels, out, charts=True),
        lambda: algorithms.write_comparison(labels, out),
        lambda: charts.write_table(
            "pca_scatter", business.project_labelings(summary.points, labels, charts)
        ),
    )
    return segmented


def _run_segmentation(
    records: DataFrame, out: OutputFolder, settings: Settings
) -> DataFrame:
    """Build the features, then run the downstream clustering, diagnostics and chart steps."""
    customers = features.build_from_records(records, out)
    summary = GridSummary.of(scaling.as_points(customers))
    segmented, *_ = run_concurrently(
        out.spark,
        lambda: _fit_and_publish(summary, out, settings),
        lambda: diagnostics.run(summary, settings, out.subfolder("diagnostics")),
        lambda: business.write_feature_charts(customers, out.subfolder("charts")),
    )
    return segmented


def run(
    records: DataFrame, out: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full pipeline on ingested export records and return each customer with their segment.

    Also writes the raw data overview, the cleaning audit, the features, the diagnostics, the labels
    and comparison of all four algorithms, the cluster profile for ``settings.algorithm`` and the
    chart tables. Independent steps run concurrently.
    """
    segmented, *_ = run_concurrently(
        out.spark,
        lambda: _run_segmentation(records, out, settings),
        lambda: exploration.write_overview(
            records, out.subfolder("overview"), out.subfolder("charts"), settings.top_n
        ),
    )
    return segmented


def run_on_exports(
    files: DataFrame, out: OutputFolder, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest a table of CSV export files and ``run`` the full pipeline on it."""
    return run(ingest.load(files, out), out, settings)


def resume(
    read_lines: Callable[[], DataFrame],
    out: OutputFolder,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rerun segmentation with new settings and overwrite every output in ``out`` that depends on the clusters.

    After a full run, this covers all algorithms' labels, their comparison, their charts and the two
    business reports. Otherwise only ``settings.algorithm`` is fitted, to produce the business reports.

    Existing features in ``out`` are reused. ``read_lines`` is called to build them from invoice lines
    only if the feature table is missing or partially written.
    """
    summary = GridSummary.of(scaling.as_points(features.load_or_build(read_lines, out)))
    if out.was_begun("labels"):
        return _fit_and_publish(summary, out, settings)
    assignments = algorithms.cluster(settings.algorithm, summary, settings)
    labels = checkpoint(
        labelings.union_labelings(
            {settings.algorithm: assignments}, ["customer_id", *FEATURES]
        )
    )
    return business.publish_segments(labels, out)
