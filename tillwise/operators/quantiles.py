"""Exact distributed quantiles that avoid collecting a whole column on one node.

Quantile ``p`` lies at position ``p * (n - 1)`` of the sorted values and is interpolated linearly.
Spark's built-in ``percentile`` gives the same results but holds every distinct value in one task.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import double_literal, text_literal
from tillwise.operators.ranking import with_running_total

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# A sketch with accuracy A has a rank error of at most n / A.
_SKETCH_ACCURACY = 2500

# Nested buckets on a logarithmic scale. The coarsest level maps all doubles to 372,000 buckets and a
# typical column to a thousand. Each subsequent level splits a bucket into a few thousand sub-buckets.
_LOG_SCALE_SQL = "if(value = 0, 0D, signum(value) * (ln(abs(value)) + 745))"
_BUCKET_LEVELS = (
    *(f"floor({_LOG_SCALE_SQL} * {2**bits}D)" for bits in (7, 18, 29, 40)),
    "value",
)


def approximate_quartiles(value: str) -> str:
    """Return a SQL expression for an array of the three quartiles, with a rank error of at most 0.04%."""
    return f"percentile_approx({value}, array(0.25D, 0.5D, 0.75D), {_SKETCH_ACCURACY})"


def compute_grouped_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute quantiles for any number of groups from a frequency table ``(keys..., value, n_rows)``.

    The result has one row per group and one column per probability.
    """

    def value_at_rank(rank: str) -> str:
        return f"min(if(running > {rank}, value, NULL))"

    quantiles = []
    for name, probability in probabilities.items():
        position = f"({double_literal(probability)} * (total - 1))"
        lower = value_at_rank(f"floor({position})")
        upper = value_at_rank(f"ceil({position})")
        quantiles.append(
            F.expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)").alias(name)
        )
    return (
        with_running_total(counts, keys, "value", "n_rows")
        .groupBy(*keys)
        .agg(*quantiles)
    )


class ColumnQuantiles(NamedTuple):
    """A column's value count and its quantiles, in the requested order."""

    n_values: int
    quantiles: list[float]


class _Bucket(NamedTuple):
    """A histogram bucket of ``n_rows`` values in ``[low, high]``, preceded by ``n_before`` smaller values."""

    column_name: str
    number: float = 0
    low: float = -math.inf
    high: float = math.inf
    n_before: int = 0
    n_rows: int = 0

    def part_with(self, rank: int, histogram: pd.DataFrame) -> _Bucket:
        """Return the sub-bucket in ``histogram`` that contains the value at ``rank``."""
        if self.low == self.high:
            return self
        in_bucket = (histogram.column_name == self.column_name) & histogram.low.between(
            self.low, self.high
        )
        sub_buckets = histogram[in_bucket].sort_values("low")
        sub_buckets = sub_buckets.assign(
            n_before=self.n_before + sub_buckets.n_rows.cumsum() - sub_buckets.n_rows
        )
        return _Bucket(**sub_buckets[sub_buckets.n_before <= rank].iloc[-1].to_dict())


def _collect_bucket_counts(counts: DataFrame, level: str) -> pd.DataFrame:
    aggregates = map(
        F.expr, ("min(value) AS low", "max(value) AS high", "sum(n_rows) AS n_rows")
    )
    return (
        counts.groupBy("column_name", F.expr(f"{level} AS number"))
        .agg(*aggregates)
        .toArrow()
        .to_pandas()
    )


def _bucket_filter_sql(buckets: set[_Bucket], level: str) -> str:
    """Return a SQL predicate matching the values in the given buckets at ``level``."""
    bucket_ids = defaultdict(list)
    for bucket in sorted(buckets):
        bucket_ids[text_literal(bucket.column_name)].append(f"{bucket.number}L")
    return " OR ".join(
        f"column_name = {name} AND {level} IN ({', '.join(ids)})"
        for name, ids in bucket_ids.items()
    )


def compute_column_quantiles(
    counts: DataFrame,
    probabilities: Sequence[float] = tuple(QUARTILES.values()),
    collect_limit: int = 50_000,
) -> dict[str, ColumnQuantiles]:
    """Compute quantiles for a few columns from materialised ``(column_name, value, n_rows)`` rows without nulls or NaN.

    The first scan builds a histogram to locate the bucket containing each target rank. Later scans
    refine only those buckets, until each has one distinct value or together they hold at most
    ``collect_limit`` values. This takes two to five scans, and only bucket totals are shuffled.
    """
    histogram = _collect_bucket_counts(counts, _BUCKET_LEVELS[0])
    totals = histogram.groupby("column_name").n_rows.sum().to_dict()
    positions = {
        name: [probability * (total - 1) for probability in probabilities]
        for name, total in totals.items()
    }
    ranks = {
        (name, round_fn(pos))
        for name in totals
        for pos in positions[name]
        for round_fn in (math.floor, math.ceil)
    }
    rank_buckets = {
        (name, rank): _Bucket(name).part_with(rank, histogram) for name, rank in ranks
    }

    for level, next_level in itertools.pairwise(_BUCKET_LEVELS):
        if not (
            unresolved := {
                bucket for bucket in rank_buckets.values() if bucket.low < bucket.high
            }
        ):
            break
        candidates = counts.where(_bucket_filter_sql(unresolved, level))
        if sum(bucket.n_rows for bucket in unresolved) > collect_limit:
            histogram = _collect_bucket_counts(candidates, next_level)
        else:
            histogram = (
                candidates.selectExpr(
                    "column_name", "value AS low", "value AS high", "n_rows"
                )
                .toArrow()
                .to_pandas()
            )
        rank_buckets = {
            (name, rank): bucket.part_with(rank, histogram)
            for (name, rank), bucket in rank_buckets.items()
        }

    def interpolate(name: str, position: float) -> float:
        lower, upper = (
            rank_buckets[name, round_fn(position)].low
            for round_fn in (math.floor, math.ceil)
        )
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        name: ColumnQuantiles(
            totals[name], [interpolate(name, pos) for pos in positions[name]]
        )
        for name in totals
    }
