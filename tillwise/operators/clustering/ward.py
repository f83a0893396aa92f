"""Exact Ward clustering.

Ward's method always merges the two clusters whose union increases the squared error least. This merge
cost, stored in the ``rise`` column, is ``distance**2 / (1 / size + 1 / other_size)``.

Each pass partitions space into tiles and applies every merge that can be verified within a tile, which
leaves a fraction of the clusters. The next pass shifts the tile boundaries, and the last few thousand
clusters are merged in a single tile. Groups are then propagated back through the passes to every customer.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.geometry import AXES
from tillwise.operators.clustering.ward_tiles import (
    CLUSTER_COLUMNS,
    MERGED_SCHEMA,
    merge_in_tiles,
    merge_last_tile,
)
from tillwise.operators.neighbours.tiling import deduplicate_points, choose_tile_size
from tillwise.operators.summary import ConvergenceError
from tillwise.runtime import (
    broadcast_if_small,
    checkpoint,
    with_join_hint,
    create_local_dataframe,
)

# In smaller tiles, most clusters lie near the boundary, where they cannot be merged.
_MIN_TILE_CLUSTERS = 2560
_MAX_GROWTH = 16
_MAX_IDLE_PASSES = 8


class Merge(NamedTuple):
    """A merge of two clusters, each identified by its lowest member id. The height is ``sqrt(2 * cost)``."""

    left_id: int
    right_id: int
    left_size: int
    right_size: int
    height: float


def extract_group_merges(groups: pa.Table) -> list[Merge]:
    """Return the ordered merges between the roots of ``merge_last_tile``, undoing each to recover cluster sizes."""
    rows = groups.to_pylist()
    sizes = {row["id"]: row["weight"] for row in rows}
    merges = []
    for cost, left, right in sorted(
        ((row["rise"], row["parent"], row["id"]) for row in rows), reverse=True
    ):
        if left != right:
            sizes[left] -= sizes[right]
            # Merges of duplicate points were perturbed to order them; rounding restores their height to zero.
            merges.append(
                Merge(
                    left,
                    right,
                    sizes[left],
                    sizes[right],
                    round(math.sqrt(2 * cost), 20),
                )
            )
    return merges[::-1]


@dataclass(frozen=True)
class WardTree:
    """The top of a Ward tree: the points with their ``group``, and the merges that combine the groups into one."""

    members: DataFrame
    merges: list[Merge]

    def _numbering(self, k: int) -> str:
        """Build a SQL expression that maps ``group`` to one of ``k`` clusters, numbered by lowest member id."""
        root_by_group = {group: group for merge in self.merges for group in merge[:2]}
        for merge in self.merges[::-1][k - 1 :]:
            root_by_group[merge.right_id] = root_by_group[merge.left_id]
        cluster_ids = {
            root: cluster_id
            for cluster_id, root in enumerate(sorted(set(root_by_group.values())))
        }
        entries = ", ".join(
            f"{group}L, {cluster_ids[root]}" for group, root in root_by_group.items()
        )
        return f"map({entries})[group]" if root_by_group else "0"

    def cut(self, k: int) -> DataFrame:
        """Cut the tree into ``k`` clusters and return the points with their ``cluster_id``."""
        return self.members.selectExpr("*", f"{self._numbering(k)} AS cluster_id").drop(
            "group"
        )

    def cuts(self, k_values: Sequence[int]) -> DataFrame:
        """Cut the tree at each ``k`` and return the nested assignments as ``(customer_id, k, cluster_id)`` rows."""
        levels = ", ".join(
            f"struct({k} AS k, {self._numbering(k)} AS cluster_id)" for k in k_values
        )
        return self.members.selectExpr("customer_id", f"inline(array({levels}))")

    def merge_table(self) -> DataFrame:
        """Return the merges with their 1-based ``step`` and the ``n_clusters`` remaining after each."""
        rows = [
            (step, len(self.merges) + 1 - step, *merge)
            for step, merge in enumerate(self.merges, 1)
        ]
        child_fields = (
            "left_id bigint, right_id bigint, left_size bigint, right_size bigint"
        )
        return create_local_dataframe(
            self.members.sparkSession,
            rows,
            f"step int, n_clusters int, {child_fields}, height double",
        )


def _merge_in_passes(
    clusters: DataFrame, n_groups: int, per_tile: int | None = None
) -> tuple[DataFrame, list[Merge]]:
    """Run Ward's method on materialised clusters ``(id, weight, x, y, z)``.

    Returns a mapping from each ``id`` to its ``group`` among the final ``n_groups``, with a
    size-appropriate join hint, and the merges between those groups.
    """
    clusters = clusters.selectExpr("id", "weight", *AXES, "0D AS rise")
    min_tile_size = max(per_tile or _MIN_TILE_CLUSTERS, 4 * n_groups)
    n_clusters = clusters.count()
    growth = 1
    passes = []
    while n_clusters > 2 * growth * min_tile_size:
        size = growth * max(
            per_tile or choose_tile_size(clusters, n_clusters), min_tile_size
        )
        merged = checkpoint(merge_in_tiles(clusters, size, n_groups, len(passes)))
        passes.append((merged, n_clusters))
        clusters = merged.filter("id = root").select(*CLUSTER_COLUMNS)
        n_before = n_clusters
        n_clusters = clusters.count()
        if [n_rows for _, n_rows in passes].count(n_clusters) >= _MAX_IDLE_PASSES:
            raise ConvergenceError(
                f"Ward's method is stuck at {n_clusters:,} clusters; use its approximate form."
            )
        # Long chains of non-reciprocal nearest neighbours stall small tiles, so increase the tile size.
        if n_clusters > n_before / 3:
            growth = min(2 * growth, _MAX_GROWTH)

    last_tile = checkpoint(
        clusters.groupBy().applyInArrow(
            lambda table: merge_last_tile(table, n_groups), MERGED_SCHEMA
        )
    )
    groups = with_join_hint(last_tile.selectExpr("id", "root AS group"), n_clusters)
    for merged, n_rows in reversed(passes):
        groups = with_join_hint(
            merged.join(groups.toDF("root", "group"), "root").select("id", "group"),
            n_rows,
        )
    return groups, extract_group_merges(last_tile.filter("id = root").toArrow())


def fit(points: DataFrame, n_groups: int, per_tile: int | None = None) -> WardTree:
    """Fit the exact Ward tree on all customers, truncated to the top ``n_groups`` groups.

    Duplicate points are collapsed into one leaf, unless that would give fewer leaves than groups.
    Ties in merge cost are broken by lowest customer id.
    """
    unique_points = checkpoint(deduplicate_points(points))
    groups, merges = _merge_in_passes(unique_points, n_groups, per_tile)
    duplicated_points = broadcast_if_small(unique_points.filter("weight > 1"))
    leaves = points.join(duplicated_points, list(AXES), "left").withColumn(
        "id", F.coalesce("id", "customer_id")
    )
    members = leaves.join(groups, "id").select(*points.columns, "group")
    if len(merges) == n_groups - 1:
        return WardTree(members, merges)
    zero_cost_merges = _last_zero_cost_merges(leaves, n_groups - 1 - len(merges))
    is_split_off = F.col("customer_id").isin(
        [merge.right_id for merge in zero_cost_merges]
    )
    group = F.when(is_split_off, F.col("customer_id")).otherwise(F.col("group"))
    return WardTree(members.withColumn("group", group), zero_cost_merges + merges)


def _last_zero_cost_merges(leaves: DataFrame, n_merges: int) -> list[Merge]:
    """Return the last ``n_merges`` merges of duplicate points, which merge into their lowest id one at a time."""
    duplicates = leaves.filter("customer_id != id").select(
        "id", "customer_id", "weight"
    )
    sizes, merges = {}, []
    for leaf_id, duplicate_id, weight in duplicates.orderBy(
        F.desc("id"), F.desc("customer_id")
    ).take(n_merges):
        sizes[leaf_id] = sizes.get(leaf_id, weight) - 1
        merges.append(Merge(leaf_id, duplicate_id, sizes[leaf_id], 1, 0.0))
    return merges[::-1]


def fit_sample(points: DataFrame, size: int, seed: int) -> WardTree:
    """Fit the full Ward tree on a uniform, deterministic sample of customers small enough for a dendrogram."""
    sample = points.orderBy(
        F.xxhash64("customer_id", F.lit(seed)), "customer_id"
    ).limit(size)
    leaves = sample.selectExpr("customer_id AS id", "1L AS weight", *AXES, "0D AS rise")
    tree = leaves.groupBy().applyInArrow(
        lambda table: merge_last_tile(table, size), MERGED_SCHEMA
    )
    return WardTree(
        sample.withColumn("group", F.col("customer_id")),
        extract_group_merges(tree.toArrow()),
    )
