"""Row numbers and running totals that scale to groups of any size.

A plain window function would sort an entire group in one task. Instead, rows are range-partitioned,
each partition is processed independently, and only the per-partition totals are combined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.runtime import checkpoint, collect_bounded, create_local_dataframe

_MAX_RANGES = 1_000_000


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], within: str | None = None
) -> DataFrame:
    """Add ``position``, the 1-based row number in the given order, using a single shuffle.

    ``within`` names a low-cardinality string column, such as ``column_name``; numbering restarts for each value.
    """
    sort_keys = [within, *order_by] if within else list(order_by)
    partitioned = checkpoint(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    ).withColumn("_group", F.col(within) if within else F.lit(""))

    range_stats = partitioned.groupBy("_group", "_range").agg(
        F.min("_row"), F.count("*")
    )
    running_counts, offsets = Counter(), []
    for group, partition_id, first_row, n_rows in sorted(
        collect_bounded(range_stats, _MAX_RANGES, "sorted ranges")
    ):
        offsets.append((group, partition_id, running_counts[group] + 1 - first_row))
        running_counts[group] += n_rows
    offsets_df = create_local_dataframe(
        df.sparkSession, offsets, "_group string, _range int, _shift bigint"
    )
    return partitioned.join(F.broadcast(offsets_df), ["_group", "_range"]).select(
        *df.columns, F.expr("_row + _shift AS position")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str
) -> DataFrame:
    """Add each group's ``total`` of ``value_col`` and the ``running`` total up to and including the current row."""
    partitioned = checkpoint(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(F.sum(value_col).alias("_weight"))
        .select(
            *keys,
            "_range",
            (
                F.sum("_weight").over(group_window.orderBy("_range")) - F.col("_weight")
            ).alias("_offset"),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *df.columns,
        (F.col("_offset") + F.sum(value_col).over(running_window)).alias("running"),
        "total",
    )
