"""Neighbour search over DBSCAN's sparse points, run per tile to avoid shuffling point pairs.

Sparse points have bounded density, so a fixed-size tile holds a bounded number of them. Each tile also
receives halo points: copies of the outside points within the radius of its boundary.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import column, matrix, squared_norm
from tillwise.functions.geometry import AXES, BOUNDARY_TOLERANCE_FACTOR
from tillwise.operators.clustering.components import find_component_roots
from tillwise.runtime import arrow_schema

# Both are multiples of the radius. The margin is slightly above 1 so rounding errors cannot drop a neighbour.
_TILE_SIDE, _MARGIN = 32, 1.0001
_PAIRS_PER_BATCH = 1 << 20
_SCHEMA = "eps double, node bigint, dense_contacts array<bigint>, n_neighbours bigint, contacts array<bigint>"


def _find_pairs_within_radius(
    points: np.ndarray, is_query: np.ndarray, eps: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of query rows, with the query's batch index and neighbour's row for each pair within ``eps``."""
    cells = (
        np.floor((points - points.min(axis=0)) / (eps * _MARGIN)).astype(np.int64) + 1
    )
    strides = (cells.max() + 2) ** np.arange(len(AXES))[::-1]
    keys = cells @ strides
    order = keys.argsort()
    query_rows = order[is_query[order]]
    # Three adjacent cells along the last axis form a contiguous slice of ``order``.
    centre_keys = (
        keys[query_rows, None]
        + np.array([*itertools.product((-1, 0, 1), (-1, 0, 1), [0])]) @ strides
    )
    starts = keys[order].searchsorted(centre_keys - 1)
    sizes = keys[order].searchsorted(centre_keys + 2) - starts
    splits = np.flatnonzero(np.diff(sizes.sum(axis=1).cumsum() // _PAIRS_PER_BATCH)) + 1
    for rows, start, size in zip(
        *(np.split(values, splits) for values in (query_rows, starts, sizes))
    ):
        query_idx = np.arange(len(rows)).repeat(size.sum(axis=1))
        size = size.ravel()
        candidates = order[
            np.arange(len(query_idx))
            + (start.ravel() + size - size.cumsum()).repeat(size)
        ]
        squared_dists = squared_norm(
            points[rows].take(query_idx, axis=0) - points.take(candidates, axis=0)
        )
        in_radius = squared_dists <= eps * eps * BOUNDARY_TOLERANCE_FACTOR
        yield rows, query_idx[in_radius], candidates[in_radius]


def _search_tile(tile: pa.Table, min_points: int, schema: pa.Schema) -> pa.Table:
    """Count each resident point's neighbours, reducing contacts between known core points to their component root."""
    nodes = column(tile, "node").astype(np.int64)
    n_dense = column(tile, "n_dense")
    parts = []
    for rows, query_idx, neighbours in _find_pairs_within_radius(
        matrix(tile), column(tile, "resident"), tile["eps"][0].as_py()
    ):
        n_neighbours = n_dense[rows] + np.bincount(query_idx)
        is_known_core = np.zeros(len(nodes), dtype=bool)
        query_rows = rows[query_idx]
        is_known_core[rows] = n_neighbours >= min_points
        is_core_pair = is_known_core[query_rows] & is_known_core[neighbours]
        is_unique_edge = is_core_pair & (query_rows < neighbours)
        roots = find_component_roots(
            len(nodes), query_rows[is_unique_edge], neighbours[is_unique_edge]
        )[rows]
        # A pair of core points is found in both directions, so only the higher id keeps the contact.
        is_contact = ~is_core_pair & (
            ~is_known_core[query_rows] | (nodes[neighbours] < nodes[query_rows])
        )
        sources = np.append(np.arange(len(rows)), query_idx[is_contact])
        contacts = nodes[np.append(roots, neighbours[is_contact])]
        offsets = np.append(0, np.bincount(sources).cumsum()).astype(np.int32)
        contact_lists = pa.ListArray.from_arrays(
            offsets, contacts[sources.argsort(kind="stable")]
        )
        eps, dense_contacts = tile.select(["eps", "dense_contacts"]).take(rows).columns
        parts.append(
            pa.table(
                [eps, nodes[rows], dense_contacts, n_neighbours, contact_lists],
                schema.names,
            ).cast(schema)
        )
    return pa.concat_tables(parts)


def add_sparse_contacts(sparse_points: DataFrame, min_points: int) -> DataFrame:
    """Compute each sparse point's ``n_neighbours`` and ``contacts``, given its ``n_dense`` and ``dense_contacts``.

    A non-core point lists every node within the radius. A core point lists enough to keep its cluster connected.
    """
    tile_columns = [f"tile_{axis}" for axis in AXES]
    home_conditions = []
    schema = arrow_schema(_SCHEMA)
    for tile_column, axis in zip(tile_columns, AXES):
        low, home, high = (
            f"floor(({axis} / eps + {offset}D) / {_TILE_SIDE} + 0.5D)"
            for offset in (-_MARGIN, 0, _MARGIN)
        )
        sparse_points = sparse_points.withColumn(
            tile_column, F.expr(f"explode(sequence({low}, {high}))")
        )
        home_conditions.append(f"{tile_column} = {home}")
    return (
        sparse_points.withColumn("resident", F.expr(" AND ".join(home_conditions)))
        .groupBy("eps", *tile_columns)
        .applyInArrow(lambda tile: _search_tile(tile, min_points, schema), _SCHEMA)
        .selectExpr(
            "eps",
            "node",
            "n_neighbours",
            "concat(contacts, dense_contacts) AS contacts",
        )
    )
