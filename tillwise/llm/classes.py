"""Shared steps for near-duplicate detection: exact deduplication, tiling of skewed buckets and cluster labeling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.execution import materialize
from tillwise.operators.clustering.components import connected_components

TILE_KEY = ("bucket", "low_block", "high_block")

_TASK_EDGES = 20_000


def digest(*cols: str | Column) -> Column:
    """Return a 128-bit content hash of the given columns."""
    return F.struct(
        F.xxhash64(*cols).alias("high"), F.xxhash64(F.lit(1), *cols).alias("low")
    ).alias("digest")


def collapse_exact_duplicates(df: DataFrame) -> DataFrame:
    """Materialize one row per ``digest``, with its minimum ``id``, its count of ``copies`` and a unique ``node``."""
    payload = (
        F.any_value(name).alias(name) for name in df.drop("digest", "id").columns
    )
    deduplicated = df.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), *payload
    )
    return materialize(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def deduplicate_buckets(buckets: DataFrame) -> DataFrame:
    """Deduplicate buckets on their statistics, including the ``members`` hash, keeping the smallest bucket key."""
    return (
        buckets.groupBy(*buckets.drop("bucket").columns)
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )


def assign_tiles(members: DataFrame, load: Column, block_load: int) -> DataFrame:
    """Assign ``(bucket, node, component)`` rows to tiles that cover every pair of components in a bucket.

    Each bucket is split into blocks of about ``block_load`` and each tile pairs two blocks, so a skewed
    bucket becomes many bounded tasks. If the largest component exceeds ``block_load``, it gets dedicated
    blocks that are paired only with those of other components. Single-component buckets are dropped.
    """
    by_component = members.groupBy("bucket", "component").agg(
        F.sum(load).alias("load"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    largest = F.max(F.when(F.col("load") > block_load, F.struct("load", "component")))
    largest_load = F.coalesce(largest.load, F.lit(0))
    buckets = by_component.groupBy("bucket").agg(
        F.count("*").alias("n_components"),
        F.bit_xor("members").alias("members"),
        largest.component.alias("main"),
        F.ceil(largest_load / block_load).alias("n_main"),
        F.ceil((F.sum("load") - largest_load) / block_load).alias("n_others"),
    )
    return (
        members.join(deduplicate_buckets(buckets.filter("n_components > 1")), "bucket")
        .selectExpr(
            *("bucket", "node", "component"),
            "if(component <=> main, n_others + pmod(xxhash64(node), n_main), pmod(xxhash64(node), n_others)) AS block",
            "explode(sequence(0L, n_others + if(component <=> main, 0, n_main) - 1)) AS partner",
        )
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components connected by ``(src, dst)`` edges, relabeling their nodes with the smallest ``component``."""
    mapping = connected_components(
        materialize(edges.distinct()), task_edges=_TASK_EDGES
    ).toDF("component", "merged")
    joined = nodes.join(mapping, "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def with_component_leaders(nodes: DataFrame) -> DataFrame:
    """Add each component's ``class_size`` (row count) and ``leader`` (id and digest of its lowest-id member)."""
    component_stats = nodes.groupBy("component").agg(
        F.min(F.struct(F.isnull("id").alias("anonymous"), "id", "digest")).alias(
            "leader"
        ),
        F.sum("copies").alias("class_size"),
    )
    return nodes.join(materialize(component_stats), "component")
