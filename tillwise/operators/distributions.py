"""Summary statistics, histograms and box plots of numeric columns.

Nulls, NaN and infinite values are ignored throughout.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators import quantiles
from tillwise.operators.profiling import numeric_columns, aggregate_per_column
from tillwise.operators.quantiles import QUARTILES
from tillwise.runtime import checkpoint, create_local_dataframe

DESCRIBE_COLUMNS = (
    "column_name",
    "n_values",
    "mean",
    "std",
    "min_value",
    "q25",
    "q50",
    "q75",
    "max_value",
)


def _finite_or_null_sql(name: str) -> str:
    return f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), NULL)"


@dataclass(frozen=True)
class Distributions:
    """Value counts for each numeric column, stored as ``(column_name, value, n_rows)``.

    The table is scanned once to build the counts, and all statistics are derived from them.
    Every DataFrame broadcast here has only one row per column.
    """

    names: list[str]
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> Distributions:
        """Compute value counts for all numeric columns of a DataFrame."""
        names = numeric_columns(df)
        counts = (
            df.selectExpr(
                *(f"{_finite_or_null_sql(name)} AS `{name}`" for name in names)
            )
            .unpivot([], None, "column_name", "value")
            .filter("value IS NOT NULL")
            .groupBy("column_name", "value")
            .agg(F.count("*").alias("n_rows"))
        )
        return cls(names, checkpoint(counts))

    @cached_property
    def quartiles(self) -> DataFrame:
        """One row per column with its exact quartiles, which are null if it has no values."""
        by_column = {
            name: column.quantiles
            for name, column in quantiles.compute_column_quantiles(self.counts).items()
        }
        rows = [
            (name, *by_column.get(name, [None] * len(QUARTILES))) for name in self.names
        ]
        return create_local_dataframe(
            self.counts.sparkSession,
            rows,
            "column_name string, q25 double, q50 double, q75 double",
        )

    def describe(self) -> DataFrame:
        """Return each column's count, mean, sample standard deviation, min, max, exact quartiles and ``n_distinct``."""
        # Centre moments on the median to avoid catastrophic cancellation with large values such as ids.
        mean_offset = "sum(n_rows * (value - q50)) / sum(n_rows)"
        sum_of_squares = f"sum(n_rows * (value - q50) * (value - q50)) - sum(n_rows) * pow({mean_offset}, 2)"
        return (
            self.counts.join(F.broadcast(self.quartiles), "column_name")
            # Add placeholder rows so that columns with no values still appear in the result.
            .unionByName(self.quartiles, allowMissingColumns=True)
            .groupBy("column_name", *QUARTILES)
            .agg(
                F.expr("coalesce(sum(n_rows), 0) AS n_values"),
                F.count("value").alias("n_distinct"),
                F.expr(f"q50 + {mean_offset} AS mean"),
                F.expr(
                    f"sqrt(try_divide(greatest({sum_of_squares}, 0D), sum(n_rows) - 1)) AS std"
                ),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
            )
            .select(*DESCRIBE_COLUMNS, "n_distinct")
        )

    def box_plots(self, iqr_multiplier: float = 1.5) -> DataFrame:
        """Compute quartiles, whiskers and outlier counts for each column.

        Each whisker ends at the most extreme value within ``iqr_multiplier`` interquartile ranges of the box.
        """
        lower_fence = f"q25 - {iqr_multiplier}D * (q75 - q25)"
        upper_fence = f"q75 + {iqr_multiplier}D * (q75 - q25)"
        aggregations = {
            "whisker_low": f"least(q25, min(if(value >= {lower_fence}, value, NULL)))",
            "whisker_high": f"greatest(q75, max(if(value <= {upper_fence}, value, NULL)))",
            "n_below": f"sum(if(value < {lower_fence}, n_rows, 0))",
            "n_above": f"sum(if(value > {upper_fence}, n_rows, 0))",
        }
        return (
            self.counts.join(F.broadcast(self.quartiles), "column_name")
            .groupBy("column_name", *QUARTILES)
            .agg(
                F.sum("n_rows").alias("n_values"),
                *(F.expr(sql).alias(name) for name, sql in aggregations.items()),
            )
            .select("column_name", "n_values", *QUARTILES, *aggregations)
        )

    def histograms(self, bins: int) -> DataFrame:
        """Count values in equal-width bins from each column's minimum to its maximum, including empty bins.

        The last bin includes its upper edge. A constant column's range is padded by 0.5 on each side.
        """
        padding = "if(min(value) = max(value), 0.5D, 0D)"
        bounds = F.expr(f"min(value) - {padding} AS low"), F.expr(
            f"max(value) + {padding} AS high"
        )
        ranges = self.counts.groupBy("column_name").agg(*bounds)
        empty_bins = ranges.selectExpr(
            "*", f"explode(sequence(0, {bins - 1})) AS bin_no", "0L AS n_rows"
        )
        return (
            self.counts.join(F.broadcast(ranges), "column_name")
            .withColumn(
                "bin_no",
                F.expr(
                    f"int(least(floor({bins} * (value - low) / (high - low)), {bins - 1}))"
                ),
            )
            .unionByName(empty_bins, allowMissingColumns=True)
            .groupBy("column_name", "low", "high", "bin_no")
            .agg(F.sum("n_rows").alias("n_values"))
            .selectExpr(
                "column_name",
                "bin_no",
                f"low + bin_no * (high - low) / {bins} AS bin_start",
                f"low + (bin_no + 1) * (high - low) / {bins} AS bin_end",
                "n_values",
            )
        )


def describe_approx(df: DataFrame) -> DataFrame:
    """Compute the ``Distributions.describe`` statistics with approximate quartiles, in one scan and no shuffle."""

    def build_aggregations(name: str) -> tuple[str, ...]:
        value = _finite_or_null_sql(name)
        return (
            f"count({value}) AS n_values",
            f"avg({value}) AS mean",
            f"stddev_samp({value}) AS std",
            f"min({value}) AS min_value",
            f"max({value}) AS max_value",
            f"{quantiles.approximate_quartiles(value)} AS quartiles",
        )

    quartiles = {name: F.col("quartiles")[i] for i, name in enumerate(QUARTILES)}
    return (
        aggregate_per_column(df, numeric_columns(df), build_aggregations)
        .withColumns(quartiles)
        .select(*DESCRIBE_COLUMNS)
    )
