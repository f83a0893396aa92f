"""Data profiling for any DataFrame: null counts, distinct counts and most frequent values."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from tillwise.functions.columns import percent
from tillwise.operators.ranking import with_row_number
from tillwise.runtime import create_local_dataframe

# 2^16 retained hashes give a standard error of 0.4%, and exact counts below that cardinality.
_DISTINCT_SKETCH_BITS = 16


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], figures: Callable[[str], Sequence[str]]
) -> DataFrame:
    """Evaluate the SQL aggregates from ``figures(name)`` in a single scan, returning one row per column."""
    rows = [
        F.struct(F.lit(name).alias("column_name"), *map(F.expr, figures(name)))
        for name in columns
    ]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _nan_to_null_sql(df: DataFrame, name: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    is_float = isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    return f"nanvl(`{name}`, NULL)" if is_float else f"`{name}`"


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return df.selectExpr("count(*) AS n_rows", f"{len(df.columns)} AS n_columns")


def head_and_tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows in the given order, marked ``head`` or ``tail`` in ``part``."""

    def take_rows(part: str, direction: Callable[[str], Column]) -> DataFrame:
        return (
            df.orderBy(*map(direction, order_by))
            .limit(n)
            .select(F.lit(part).alias("part"), "*")
        )

    return take_rows("head", F.asc).unionByName(take_rows("tail", F.desc))


def non_null_counts(df: DataFrame) -> Column:
    """Build the array aggregate ``filled``: the row count, then each column's count of non-null, non-NaN values."""
    return F.array(
        F.count("*"),
        *(F.expr(f"count({_nan_to_null_sql(df, name)})") for name in df.columns),
    ).alias("filled")


def build_null_report(
    df: DataFrame, partial_counts: DataFrame | None = None
) -> DataFrame:
    """Report each column's position, data type, and non-null and null counts.

    To avoid an extra scan, add ``non_null_counts`` to an existing aggregation and pass the result as ``partial_counts``.
    """
    dtypes = dict(df.dtypes)
    counts = aggregate_per_column(
        df.agg(non_null_counts(df)) if partial_counts is None else partial_counts,
        df.columns,
        lambda name: (
            f"{df.columns.index(name) + 1} AS position",
            f"'{dtypes[name]}' AS data_type",
            "coalesce(sum(filled[0]), 0) AS n_rows",
            f"coalesce(sum(filled[{df.columns.index(name) + 1}]), 0) AS n_filled",
        ),
    )
    return counts.withColumn("n_nulls", F.expr("n_rows - n_filled")).withColumn(
        "null_pct", percent("n_nulls", "n_rows", 2)
    )


def count_text_values(df: DataFrame) -> DataFrame:
    """Count each non-null value in the string columns, returning ``(column_name, column_value, n_rows)`` rows."""
    return (
        df.unpivot([], text_columns(df), "column_name", "column_value")
        .filter("column_value IS NOT NULL")
        .groupBy("column_name", "column_value")
        .agg(F.count("*").alias("n_rows"))
    )


def rank_values_by_frequency(counts: DataFrame) -> DataFrame:
    """Rank the output of ``count_text_values`` per column by descending frequency, breaking ties by value."""
    return with_row_number(
        counts, [F.desc("n_rows"), "column_value"], within="column_name"
    )


def describe_text(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each given column's non-null count, distinct count and mode from the output of ``count_text_values``."""
    stats = counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_values"),
        F.count("*").alias("n_distinct"),
        F.expr(
            "min(struct(-n_rows AS rarity, column_value)).column_value AS top_value"
        ),
        F.max("n_rows").alias("top_count"),
    )
    all_columns = create_local_dataframe(
        counts.sparkSession, zip(columns), "column_name string"
    )
    return all_columns.join(stats, "column_name", "left").fillna(
        0, ["n_values", "n_distinct"]
    )


def estimate_distinct(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, without shuffling the rows.

    A theta sketch retains the smallest hashes, so row order and duplicates do not affect the estimate.
    """

    def build_aggregates(name: str) -> tuple[str, str]:
        value = _nan_to_null_sql(df, name)
        sketch = f"theta_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_DISTINCT_SKETCH_BITS})"
        return (
            f"count({value}) AS n_values",
            f"theta_sketch_estimate({sketch}) AS n_distinct",
        )

    return aggregate_per_column(df, df.columns, build_aggregates)


def estimate_frequent_values(df: DataFrame, support: float = 0.002) -> DataFrame:
    """Find values with a relative frequency of at least ``support`` per string column, using fixed-size sketches.

    The frequency error is below ``support / 4``, so a threshold of ``0.75 * support`` gives no
    false negatives and excludes every value with a frequency below ``support / 2``.
    """
    n_reported = math.ceil(2 / support)
    n_tracked = math.ceil(16 / support)
    top_values = aggregate_per_column(
        df,
        text_columns(df),
        lambda name: (
            f"count(`{name}`) AS n_values",
            f"approx_top_k(`{name}`, {n_reported}, {n_tracked}) FILTER (WHERE `{name}` IS NOT NULL) AS top",
        ),
    )
    return top_values.selectExpr(
        "column_name", "inline(top) AS (column_value, n_estimate)", "n_values"
    ).filter(F.col("n_estimate") >= F.col("n_values") * (0.75 * support))
