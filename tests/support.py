"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import checkpoint, create_local_dataframe
from tillwise.sources.exports import HEADER
from tillwise.sources.tables import LINE_SCHEMA, SCHEMAS

NOON = datetime(2024, 6, 1, 12)
HEADER_LINE = ",".join(HEADER) + "\n"


class History(NamedTuple):
    ids: np.ndarray
    rfm: np.ndarray
    points: np.ndarray


class Line(NamedTuple):
    """An invoice line whose default values pass all cleaning rules."""

    invoice_no: str | None = "1"
    stock_code: str = "K1"
    description: str | None = "Mug"
    quantity: int = 1
    invoice_date: datetime = NOON
    unit_price: float | None = 2.0
    customer_id: int | None = 1
    country: str | None = "Home"


def create_lines_df(spark: SparkSession, lines: Iterable[Line]) -> DataFrame:
    return create_local_dataframe(spark, lines, LINE_SCHEMA)


def create_files_df(
    spark: SparkSession,
    contents: Iterable[bytes | None],
    encoding="utf-8",
    delimiter=",",
) -> DataFrame:
    """Create an ``export_files`` DataFrame from file contents, with sequential file IDs starting at 0."""
    rows = [
        (file_id, f"{file_id}.csv", NOON, encoding, delimiter, content)
        for file_id, content in enumerate(contents)
    ]
    return create_local_dataframe(spark, rows, SCHEMAS["export_files"])


def generate_rfm_points(n: int, seed: int, copies: int = 0) -> np.ndarray:
    """Generate synthetic scaled RFM points, including one extreme outlier and ``copies`` identical points."""
    rng = np.random.default_rng(seed)
    frequency = rng.geometric(0.4, n)
    monetary = np.log(frequency) + rng.normal(0, 0.5, n)
    points = np.column_stack(
        [rng.integers(0, 60, n) / 23.7, np.log1p(frequency) / 1.07, monetary]
    )
    points[:copies], points[-1] = points[0], (0.1, 7.3, 9.2)
    return rng.permutation(points)


def create_labelled_df(
    spark: SparkSession, points: np.ndarray, **labelings: np.ndarray
) -> DataFrame:
    """Create a DataFrame with one row per labeling and point, using the point's index as the customer ID."""
    rows = [
        (name, int(label), customer_id, *point)
        for name, labels in labelings.items()
        for customer_id, (label, point) in enumerate(zip(labels, points.astype(float)))
    ]
    schema = (
        "labeling string, label int, customer_id bigint, x double, y double, z double"
    )
    return checkpoint(create_local_dataframe(spark, rows, schema).repartition(3))


def create_points_df(
    spark: SparkSession, points: np.ndarray, n_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of points, using each point's index as the customer ID."""
    rows = [
        (customer_id, *map(float, point)) for customer_id, point in enumerate(points)
    ]
    df = create_local_dataframe(
        spark, rows, "customer_id bigint, x double, y double, z double"
    )
    return checkpoint(df.repartition(n_partitions))


def collect_by_customer(df: DataFrame, *columns: str) -> np.ndarray:
    """Collect the columns into an array sorted by customer ID. A single column yields a 1-D array."""
    values = np.array(
        [list(row) for row in df.orderBy("customer_id").select(*columns).collect()]
    )
    return values[:, 0] if len(columns) == 1 else values


def read_report(report_dir: Path) -> pd.DataFrame:
    """Read and concatenate a report's CSV part files in filename order."""
    parts = [pd.read_csv(part) for part in sorted(Path(report_dir).glob("*.csv"))]
    # Skip header-only files: their dtypes cannot be inferred, so concat would upcast numeric columns to object.
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""

    def sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [repr(value) for value in row if not isinstance(value, float)]
            return non_floats, [
                f"{value:.6e}" for value in row if isinstance(value, float)
            ]

        return sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=sort_key,
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_close, left, right)
        ), f"{left} instead of {right}"


def run_sql(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run the SQL in DuckDB over the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            conn.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert actual_df.columns == columns
    assert_same_rows(actual_df, rows)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
