"""Tests for quantiles, ranks, distributions and sketches."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_lines_df
from tillwise.operators import profiling, quantiles, ranking
from tillwise.operators.distributions import Distributions, describe_approx
from tillwise.queries import features, profiles
from tillwise.runtime import create_local_dataframe

RNG = np.random.default_rng(0)
COLUMNS = {
    "it's normal": RNG.normal(size=3001),
    "close ids": 5e15 + RNG.permutation(9000),
    "one hot value": np.append(np.full(1000, 2.5), RNG.normal(2.5, 1e-9, 2000)),
    "all magnitudes": RNG.choice([-1, 1], 400) * 10.0 ** RNG.integers(-12, 300, 400),
    "single": np.array([-0.0]),
}


@pytest.fixture
def counts(spark):
    rows = [
        (name, *pair)
        for name, values in COLUMNS.items()
        for pair in zip(*np.unique(values, return_counts=True))
    ]
    return create_local_dataframe(
        spark, rows, "column_name string, value double, n_rows bigint"
    )


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("fetch_limit", [0, 50_000])
def test_column_quantiles_are_exact(counts, fetch_limit):
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    actual = quantiles.compute_column_quantiles(counts, probabilities, fetch_limit)
    for name, values in COLUMNS.items():
        assert actual[name].n_values == len(values)
        np.testing.assert_array_max_ulp(
            actual[name].quantiles, np.quantile(values, probabilities), maxulp=1
        )


def test_grouped_quantiles_are_exact(counts, many_ranges):
    for name, *quartiles in quantiles.compute_grouped_quantiles(
        counts, ["column_name"]
    ).collect():
        np.testing.assert_array_max_ulp(
            quartiles, np.quantile(COLUMNS[name], [0.25, 0.5, 0.75]), maxulp=1
        )


def test_row_numbers_continue_across_partitions_and_restart_per_group(
    counts, many_ranges
):
    actual = ranking.with_row_number(
        counts, [F.desc("value")], within="column_name"
    ).toPandas()
    assert len(actual) == counts.count()
    assert (
        actual.position == actual.groupby("column_name").value.rank(ascending=False)
    ).all()


def test_distributions_handle_columns_with_few_or_no_values(spark):
    rows = [
        (0.0, 1, math.nan, 7.0),
        (1.0, 1, None, math.inf),
        (2.0, None, -math.inf, None),
        (10.0, None, None, None),
    ]
    df = create_local_dataframe(
        spark, rows, "spread double, constant int, empty double, `just.one` double"
    )
    distributions = Distributions.of(df)
    for stats_df in (distributions.describe().drop("n_distinct"), describe_approx(df)):
        stats_by_column = {name: stats for name, *stats in stats_df.collect()}
        assert stats_by_column["empty"] == [0, *[None] * 7]
        assert stats_by_column["just.one"] == [1, 7.0, None, *[7.0] * 5]

    bins = (
        distributions.histograms(5)
        .toPandas()
        .sort_values("bin_no")
        .groupby("column_name")
    )
    expected_counts = {
        "spread": [2, 1, 0, 0, 1],
        "constant": [0, 0, 2, 0, 0],
        "just.one": [0, 0, 1, 0, 0],
    }
    assert bins.n_values.agg(list).to_dict() == expected_counts
    assert (bins.bin_start.min()["constant"], bins.bin_end.max()["constant"]) == (
        0.5,
        1.5,
    )
    box_plot_df = distributions.box_plots().where("column_name = 'spread'")
    assert_same_rows(box_plot_df, [("spread", 4, 0.75, 1.5, 4.0, 0.0, 4.0, 0, 1)])


def test_profiling_handles_empty_table(spark):
    empty_df = create_lines_df(spark, [])
    assert {
        tuple(row[3:]) for row in profiling.build_null_report(empty_df).collect()
    } == {(0, 0, 0, None)}
    assert_same_rows(
        profiling.estimate_distinct(empty_df),
        [(name, 0, 0) for name in empty_df.columns],
    )
    assert profiling.estimate_frequent_values(empty_df).isEmpty()
    stats_df = profiling.describe_text(
        profiling.count_text_values(empty_df), ["country"]
    )
    assert_same_rows(stats_df, [("country", 0, 0, None, None)])


@pytest.fixture(scope="module")
def raw(tables):
    return pd.read_parquet(f"{tables}/invoice_lines.parquet")


def assert_quartiles_within_rank_error(quartiles, values):
    ordered, n = np.sort(values), len(values)
    for probability, actual in zip((0.25, 0.5, 0.75), quartiles):
        low = ordered[math.floor((probability - 0.001) * n) - 1]
        high = ordered[math.ceil((probability + 0.001) * n)]
        assert low - 1e-12 <= actual <= high + 1e-12


def test_approx_quartiles_are_within_rank_error(spark, tables, raw):
    rows = profiles.describe_numeric_approx(spark, tables).collect()
    assert [row.column_name for row in rows] == [
        "quantity",
        "unit_price",
        "customer_id",
    ]
    for row in rows:
        values = raw[row.column_name].dropna()
        exact = values.agg(["count", "mean", "std", "min", "max"]).tolist()
        assert [
            row.n_values,
            row.mean,
            row.std,
            row.min_value,
            row.max_value,
        ] == pytest.approx(exact, rel=1e-9)
        assert_quartiles_within_rank_error((row.q25, row.q50, row.q75), values)


def test_approx_scaler_is_within_rank_error(spark, tables, history):
    unscaled = {
        "recency": history.rfm[:, 0],
        **dict(zip(["frequency", "monetary"], np.log1p(history.rfm[:, 1:].T))),
    }
    for row in features.rfm_scaler_approx(spark, tables).collect():
        assert (row.n_customers, row.scale) == (len(history.ids), row.q75 - row.q25)
        assert_quartiles_within_rank_error(
            (row.q25, row.center, row.q75), unscaled.pop(row.feature)
        )
    assert not unscaled


def test_approx_distinct_counts_are_within_tolerance(spark, tables, raw):
    actual = (
        profiles.distinct_counts_approx(spark, tables)
        .toPandas()
        .set_index("column_name")
    )
    assert actual.n_values.to_dict() == raw.count().to_dict()
    assert actual.n_distinct.to_dict() == pytest.approx(
        raw.nunique().to_dict(), rel=0.03
    )


def test_saturated_sketch_is_invariant_to_order_and_duplicates(spark):
    asc_df = spark.range(400_000, numPartitions=1)
    desc_df = spark.range(399_999, -1, -1, numPartitions=5)
    first, second = (
        profiling.estimate_distinct(df).first().n_distinct
        for df in (asc_df, desc_df.union(asc_df))
    )
    assert first == second == pytest.approx(400_000, rel=0.03)


def test_approx_frequent_values_are_within_error_bounds(spark, tables, raw):
    actual = profiles.frequent_values_approx(spark, tables).toPandas()
    for name in ("invoice_no", "stock_code", "description", "country"):
        exact_counts = raw[name].value_counts()
        n_values = raw[name].count()
        estimates = (
            actual[actual.column_name == name].set_index("column_value").n_estimate
        )
        assert set(exact_counts.index[exact_counts >= 0.002 * n_values]) <= set(
            estimates.index
        )
        assert (exact_counts[estimates.index] >= 0.001 * n_values).all()
        assert (
            (exact_counts[estimates.index] - estimates).abs() <= 0.001 * n_values
        ).all()
