"""Data profiling of the raw invoice history, before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import profiling
from tillwise.operators.distributions import (
    DESCRIBE_COLUMNS,
    Distributions,
    describe_approx,
)
from tillwise.plans.exploration import HISTOGRAM_BINS
from tillwise.sources.tables import LINE_SCHEMA, read_table

_NUMBERS_SQL = """
    SELECT * FROM (
        UNPIVOT (SELECT quantity::DOUBLE AS quantity, unit_price, customer_id::DOUBLE AS customer_id FROM invoice_lines)
        ON COLUMNS(*) INTO NAME column_name VALUE x)
    WHERE isfinite(x)"""


def description_sql(values: str, name: str) -> str:
    """Build SQL for summary statistics of ``x`` in the subquery ``values``, grouped by ``name``."""
    return f"""
    SELECT {name}, count(*) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75,
           max(x) AS max_value
    FROM ({values}) GROUP BY {name}"""


def histogram_sql(values: str, name: str, bins: int, count: str) -> str:
    """Build SQL for a histogram of ``x`` in the subquery ``values``, grouped by ``name``."""
    return f"""
    WITH numbers AS ({values}),
    ranges AS (
        SELECT {name}, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
        FROM numbers GROUP BY {name}),
    filled AS (
        SELECT {name}, least(floor({bins} * (x - lo) / (hi - lo)), {bins - 1})::INT AS bin_no, count(*) AS n
        FROM numbers JOIN ranges USING ({name}) GROUP BY ALL)
    SELECT {name}, bin_no, lo + bin_no * (hi - lo) / {bins} AS bin_start,
           lo + (bin_no + 1) * (hi - lo) / {bins} AS bin_end, coalesce(n, 0) AS {count}
    FROM (SELECT *, unnest(range({bins}))::INT AS bin_no FROM ranges) LEFT JOIN filled USING ({name}, bin_no)"""


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's position, data type and null count; NaN counts as null, blank strings do not."""
    return profiling.build_null_report(_read_raw_lines(spark, data_dir))


NULL_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {position} AS position, '{dtype}' AS data_type, count(*) AS n_rows,
           count({name}) {f"FILTER (NOT isnan({name}))" if dtype == "double" else ""} AS n_filled,
           n_rows - n_filled AS n_nulls, round_even(100 * n_nulls / nullif(n_rows, 0), 2) AS null_pct
    FROM invoice_lines"""
    for position, (name, dtype) in enumerate(map(str.split, LINE_SCHEMA.split(", ")), 1)
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return (
        Distributions.of(_read_raw_lines(spark, data_dir))
        .describe()
        .select(*DESCRIBE_COLUMNS)
    )


DESCRIBE_NUMERIC_SQL = description_sql(_NUMBERS_SQL, "column_name")


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``describe_numeric`` in one scan without a shuffle; quartiles have at most 0.1% rank error."""
    return describe_approx(_read_raw_lines(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each numeric column."""
    return Distributions.of(_read_raw_lines(spark, data_dir)).histograms(HISTOGRAM_BINS)


NUMERIC_HISTOGRAMS_SQL = histogram_sql(_NUMBERS_SQL, "column_name", 30, "n_values")


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of each numeric column."""
    return Distributions.of(_read_raw_lines(spark, data_dir)).box_plots()


BOX_PLOT_STATS_SQL = f"""
WITH numbers AS ({_NUMBERS_SQL}), boxes AS (
    SELECT column_name, n_values, q25, q50, q75,
           least(q25, min(x) FILTER (x >= q25 - 1.5 * (q75 - q25))) AS whisker_low,
           greatest(q75, max(x) FILTER (x <= q75 + 1.5 * (q75 - q25))) AS whisker_high
    FROM numbers JOIN ({DESCRIBE_NUMERIC_SQL}) USING (column_name) GROUP BY column_name, n_values, q25, q50, q75)
SELECT boxes.*, count(*) FILTER (x < whisker_low) AS n_below, count(*) FILTER (x > whisker_high) AS n_above
FROM numbers JOIN boxes USING (column_name) GROUP BY ALL"""


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value counts of each string column, ranked by frequency within the column."""
    return profiling.rank_values_by_frequency(
        profiling.count_text_values(_read_raw_lines(spark, data_dir))
    )


VALUE_COUNTS_SQL = """
SELECT column_name, column_value, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value) AS position
FROM (UNPIVOT (SELECT invoice_no, stock_code, description, country FROM invoice_lines)
      ON COLUMNS(*) INTO NAME column_name VALUE column_value)
GROUP BY column_name, column_value"""


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each string column."""
    raw_lines = _read_raw_lines(spark, data_dir)
    return profiling.describe_text(
        profiling.count_text_values(raw_lines), profiling.text_columns(raw_lines)
    )


DESCRIBE_TEXT_SQL = f"""
SELECT column_name, sum(n_rows)::BIGINT AS n_values, count(*) AS n_distinct,
       arg_min(column_value, position) AS top_value, max(n_rows) AS top_count
FROM ({VALUE_COUNTS_SQL}) GROUP BY column_name"""


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column using fixed-size sketches."""
    return profiling.estimate_distinct(_read_raw_lines(spark, data_dir))


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values with a frequency of at least 0.2% in each string column, with estimated counts."""
    return profiling.estimate_frequent_values(_read_raw_lines(spark, data_dir))
