"""End-to-end jobs. Each writes its tables and reports to ``output`` and returns its main result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators import scaling
from tillwise.operators.summary import GridSummary
from tillwise.plans import (
    algorithms,
    business,
    diagnostics,
    exploration,
    features,
    ingest,
    segmentation,
    tuning,
)
from tillwise.queries.common import load_labelled_points
from tillwise.runtime import checkpoint, run_concurrently
from tillwise.settings import DEFAULTS, Settings
from tillwise.sinks.folder import OutputFolder
from tillwise.sources.tables import read_table


def _build_features_from_exports(data_dir: str, out: OutputFolder) -> DataFrame:
    return features.build_from_records(
        ingest.load(read_table(out.spark, data_dir, "export_files"), out), out
    )


def segmentation_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline from raw exports to named segments, with all reports, diagnostics and chart tables."""
    files = read_table(spark, data_dir, "export_files")
    return segmentation.run_on_exports(files, OutputFolder.at(spark, output), settings)


def exploration_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw exports and profile every column before any cleaning."""
    out = OutputFolder.at(spark, output)
    return exploration.write_full_profile(
        ingest.load(read_table(spark, data_dir, "export_files"), out), out
    )


def features_from_exports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the feature table and its scaler from raw exports."""
    return _build_features_from_exports(data_dir, OutputFolder.at(spark, output))


def cluster_diagnostics_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features from raw exports, run the four clustering diagnostics and return the cluster count sweep."""
    out = OutputFolder.at(spark, output)
    summary = GridSummary.of(
        scaling.as_points(_build_features_from_exports(data_dir, out))
    )
    return diagnostics.run(summary, settings, out.subfolder("diagnostics")).sweep


def algorithm_comparison_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build features from raw exports, fit all four algorithms and rank them on three quality metrics."""
    out = OutputFolder.at(spark, output)
    summary = GridSummary.of(
        scaling.as_points(_build_features_from_exports(data_dir, out))
    )
    return algorithms.write_comparison(
        algorithms.fit_all_algorithms(summary, settings, out), out
    )


def labels_to_business_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labeling: str = "crm_persona",
) -> DataFrame:
    """Write a comparison of the stored labelings, and the profile and customer segments for ``labeling``, as CSV."""
    out = OutputFolder.at(spark, output)
    labelled = checkpoint(load_labelled_points(spark, data_dir))
    segmented, _ = run_concurrently(
        spark,
        lambda: business.publish_segments(
            labelled.filter(F.col("labeling") == labeling), out, "label"
        ),
        lambda: algorithms.write_comparison(labelled, out),
    )
    return segmented


def segmentation_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 4
) -> DataFrame:
    """Build and write the features, then resume segmentation from them with ``k`` clusters."""
    out = OutputFolder.at(spark, output)

    def read_lines() -> DataFrame:
        return read_table(spark, data_dir, "invoice_lines")

    features.build_features(read_lines(), out)
    return segmentation.resume(read_lines, out, replace(DEFAULTS, kmeans_k=k))


def auto_tuned_segmentation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select cluster counts, ``eps`` and algorithm from the diagnostics and metrics, then segment all customers."""
    return tuning.run(
        read_table(spark, data_dir, "invoice_lines"),
        OutputFolder.at(spark, output),
        settings,
    )
