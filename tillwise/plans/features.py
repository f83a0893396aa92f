"""Build and write the customer feature table used by all clustering algorithms."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.operators import cleaning, rfm
from tillwise.operators.scaling import RobustScaler
from tillwise.plans import ingest
from tillwise.runtime import run_concurrently
from tillwise.sinks.folder import OutputFolder


def build_features(lines: DataFrame, out: OutputFolder) -> DataFrame:
    """Build and return scaled RFM features from raw invoice lines, writing the ``scaler`` and then ``features``."""
    customers = rfm.build_rfm(cleaning.clean(lines))
    scaler = RobustScaler.fit(customers)
    out.write_table("scaler", scaler.to_frame(out.spark))
    return out.write_table("features", scaler.transform(customers))


def build_from_records(records: DataFrame, out: OutputFolder) -> DataFrame:
    """Run ``build_features`` on ingested export records and write the cleaning reports."""
    features, _ = run_concurrently(
        out.spark,
        lambda: build_features(ingest.to_invoice_lines(records), out),
        lambda: ingest.report_cleaning(records, out),
    )
    return features


def load_or_build(read_lines: Callable[[], DataFrame], out: OutputFolder) -> DataFrame:
    """Load the feature table, calling ``read_lines`` to build it only if it is missing or partially written."""
    return (
        out.read_table("features")
        if out.is_complete("features")
        else build_features(read_lines(), out)
    )
