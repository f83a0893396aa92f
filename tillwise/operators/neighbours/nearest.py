"""Exact k-nearest-neighbour search over customers, and the resulting k-distance curve.

A local search in each customer's own tile gives an upper bound on the distance to their neighbours.
The query is then routed only to tiles within that bound (just its own, unless it is near a tile
boundary), and the per-tile results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arrays import column, matrix, squared_distance_to_box
from tillwise.functions.geometry import AXES
from tillwise.operators.neighbours.search import (
    compute_knn_distance_bounds,
    find_nearest_points,
)
from tillwise.operators.neighbours.tiling import (
    Tiling,
    sample_for_tiles,
    choose_tile_size,
)
from tillwise.operators.ranking import with_row_number
from tillwise.runtime import broadcast_if_small, checkpoint, create_local_dataframe

# By the Dvoretzky-Kiefer-Wolfowitz inequality, a random sample of this size has at most a one in four
# million chance of any percentile being off by over two percentile points, regardless of customer count.
CURVE_SAMPLE_SIZE = 20_000

_BATCHES_PER_SEARCH, _MAX_SEARCH_TASKS = 50, 8192
_QUERY_SCHEMA = "customer_id bigint, x double, y double, z double, asks boolean, tile int, travels boolean, resident boolean"
_RESULT_SCHEMA = "customer_id bigint, travels boolean, found array<struct<distance: double, neighbour_id: bigint>>"


def _route_queries_to_tiles(tile: pa.Table, tiling: Tiling, k: int) -> pa.Table:
    """Return a tile's rows, plus a replica of each query row for every other tile within its distance bound.

    ``asks`` marks query rows, ``travels`` marks queries that span multiple tiles, and ``resident``
    distinguishes the original rows from their replicas.
    """
    points = matrix(tile)
    is_query = column(tile, "asks")
    bounds = np.where(is_query, compute_knn_distance_bounds(points, k), 0.0)

    def is_within_bound(rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (
            squared_distance_to_box(points[rows], tiling.low[nodes], tiling.high[nodes])
            < bounds[rows]
        )

    rows, tile_ids = tiling.reach(len(points), is_within_bound)
    is_remote = tile_ids != tile["tile"][0].as_py()
    source_rows = np.append(np.arange(len(points)), rows[is_remote])
    return (
        tile.take(source_rows)
        .drop_columns("tile")
        .append_column(
            "tile", pa.array(np.append(column(tile, "tile"), tile_ids[is_remote]))
        )
        .append_column("travels", pa.array(np.isin(source_rows, rows[is_remote])))
        .append_column("resident", pa.array(np.arange(len(source_rows)) < len(points)))
    )


def _search_tile_neighbours(tile: pa.Table, k: int) -> pa.Table:
    """Find each query row's ``k`` nearest neighbours among the customers located in this tile."""
    queries = tile.filter(tile["asks"])
    candidates = tile.filter(tile["resident"]).sort_by("customer_id")
    rows, sq_distances = find_nearest_points(matrix(queries), matrix(candidates), k)
    entries = pa.StructArray.from_arrays(
        [
            np.sqrt(sq_distances).ravel(),
            column(candidates, "customer_id")[rows].ravel(),
        ],
        ["distance", "neighbour_id"],
    )
    offsets = np.arange(queries.num_rows + 1, dtype=np.int32) * rows.shape[1]
    return queries.select(["customer_id", "travels"]).append_column(
        "found", pa.ListArray.from_arrays(offsets, entries)
    )


def _build_neighbour_lists(
    points: DataFrame, k: int, per_tile: int | None
) -> DataFrame:
    """Return ``(customer_id, found)`` rows listing the ``k`` customers nearest to each one, sorted by distance.

    A list can contain at most ``k`` customers with the same coordinates, so each distinct point is capped at
    ``k`` before tiling. Points that reach the cap skip the search: those ``k`` are the result for all their customers.
    """
    distinct_points = checkpoint(
        points.withColumn(
            "copy",
            F.row_number().over(Window.partitionBy(*AXES).orderBy("customer_id")),
        )
        .filter(f"copy <= {k}")
        .groupBy(*AXES)
        .agg(F.collect_list("customer_id").alias("ids"))
    )
    coincident = points.join(
        broadcast_if_small(distinct_points.filter(f"size(ids) = {k}")), list(AXES)
    ).selectExpr(
        "customer_id",
        "transform(ids, id -> named_struct('distance', 0D, 'neighbour_id', id)) AS found",
    )

    tiling = Tiling.of(
        matrix(
            sample_for_tiles(
                distinct_points.select(*AXES),
                per_tile or choose_tile_size(distinct_points, distinct_points.count()),
            )
        )
    )
    tiled = tiling.with_tile(
        distinct_points.selectExpr(
            "explode(ids) AS customer_id", *AXES, f"size(ids) < {k} AS asks"
        )
    )
    routed = tiling.per_tile(
        tiled, lambda tile: _route_queries_to_tiles(tile, tiling, k), _QUERY_SCHEMA
    )
    results = checkpoint(
        tiling.per_tile(
            routed, lambda tile: _search_tile_neighbours(tile, k), _RESULT_SCHEMA
        )
    )
    top_k = F.expr(f"slice(sort_array(flatten(collect_list(found))), 1, {k}) AS found")
    merged = results.filter("travels").groupBy("customer_id").agg(top_k)
    return (
        results.filter("NOT travels")
        .drop("travels")
        .unionByName(merged)
        .unionByName(coincident)
    )


def find_nearest_neighbours(
    points: DataFrame, k: int, per_tile: int | None = None
) -> DataFrame:
    """Return ``(customer_id, position, neighbour_id, distance)`` rows; position 1 is always the self-match."""
    self_match = "array(named_struct('distance', 0D, 'neighbour_id', customer_id))"
    other_matches = (
        f"slice(filter(found, entry -> entry.neighbour_id != customer_id), 1, {k - 1})"
    )
    return (
        _build_neighbour_lists(points, k, per_tile)
        .selectExpr(
            "customer_id",
            f"posexplode(concat({self_match}, {other_matches})) AS (offset, entry)",
        )
        .selectExpr(
            "customer_id",
            "offset + 1 AS position",
            "entry.neighbour_id",
            "entry.distance",
        )
    )


def compute_k_distances(
    points: DataFrame, k: int, per_tile: int | None = None
) -> DataFrame:
    """Compute each customer's distance to their ``k``-th nearest point, counting their own as the first.

    The result is checkpointed, and is empty if there are fewer than ``k`` customers.
    """
    neighbours = _build_neighbour_lists(points, k, per_tile)
    return checkpoint(
        neighbours.selectExpr(
            "customer_id", f"get(found, {k - 1}).distance AS k_distance"
        )
    ).dropna()


def k_distance_curve(distances: DataFrame) -> DataFrame:
    """Rank the output of ``compute_k_distances`` in ascending order. The curve's elbow suggests a DBSCAN radius."""
    return with_row_number(distances.select("k_distance"), ["k_distance"]).select(
        "position", "k_distance"
    )


def _find_nearest_in_partition(
    batches: Iterator[pa.RecordBatch], probes: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's ``k`` smallest squared distances within a partition, padded with infinity if needed."""
    top_k = np.full((len(probes), k), np.inf)
    for chunk in batched(batches, _BATCHES_PER_SEARCH):
        distinct_points, counts = np.unique(
            matrix(pa.Table.from_batches(chunk)), axis=0, return_counts=True
        )
        _, sq_distances = find_nearest_points(
            probes, distinct_points.repeat(counts.clip(max=k), axis=0), k
        )
        top_k = np.sort(np.hstack([top_k, sq_distances]), axis=1)[:, :k]
    offsets = np.arange(len(probes) + 1, dtype=np.int32) * k
    yield pa.record_batch(
        {
            "probe": np.arange(len(probes)),
            "least": pa.ListArray.from_arrays(offsets, top_k.ravel()),
        }
    )


def estimate_k_distance_percentiles(
    points: DataFrame, k: int, n_probes: int = CURVE_SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Estimate percentiles 1 to 99 of the k-distance curve without shuffling the customers.

    A hash-based sample of ``n_probes`` customers is sent to every task to compute their exact
    k-distances against the full dataset. The result is empty if there are fewer than ``k`` customers.
    """
    probes = matrix(
        points.orderBy(F.xxhash64("customer_id", F.lit(seed)), "customer_id")
        .limit(n_probes)
        .toArrow()
    )
    search = partial(_find_nearest_in_partition, probes=probes, k=k)
    per_task = (
        points.select(*AXES)
        .coalesce(_MAX_SEARCH_TASKS)
        .mapInArrow(search, "probe bigint, least array<double>")
    )
    k_distance = F.expr(
        f"sqrt(sort_array(flatten(collect_list(least)))[{k - 1}]) AS k_distance"
    )
    distances = column(
        per_task.groupBy("probe").agg(k_distance).toArrow(), "k_distance"
    )
    curve = (
        np.percentile(distances, range(1, 100)) if np.isfinite(distances).any() else ()
    )
    return create_local_dataframe(
        points.sparkSession, enumerate(curve, 1), "percentile int, k_distance double"
    )
