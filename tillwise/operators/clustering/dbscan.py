"""Exact grid-based DBSCAN that scales with the number of points rather than the number of neighbour pairs.

Space is partitioned into cells whose diagonal is the radius, so all points in a cell are neighbours.

* A cell with at least ``min_points`` customers is *dense*. All of them are core points, and the cell is
  a single node in the cluster graph regardless of its size.
* Every other customer is a separate node. Only these *sparse* points are joined to the surrounding
  dense cells. They are compared with each other within tiles, each of which holds a bounded number of them.
* Two dense cells are linked by comparing their extreme points. If that test is inconclusive and the
  cells are not otherwise connected, they are subdivided until the link is confirmed or ruled out.

The graph size therefore depends on the occupied volume, not on the customer count. As long as its
tables are small enough to broadcast, the customers are scanned four times and never shuffled.
The radius is a column, ``eps``, so several radii are clustered in the same scans.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import array_literal, double_literal
from tillwise.functions.geometry import (
    AXES,
    BOUNDARY_TOLERANCE_FACTOR,
    coordinate_columns,
    squared_distance,
)
from tillwise.operators.clustering.components import connected_components
from tillwise.operators.clustering.sparse_contacts import add_sparse_contacts
from tillwise.operators.labelings import NOISE_LABEL
from tillwise.runtime import (
    broadcast_if_small,
    can_broadcast,
    checkpoint,
    run_concurrently,
    with_join_hint,
    create_local_dataframe,
)

_GRID = dict(zip("ijk", AXES))
_CELL = ["eps", *_GRID]
_NODE = ["eps", "node"]
_LINK = ["eps", "src", "dst"]

# Just under eps / sqrt(3) and just over 2 * eps, so that despite rounding all points in a cell are
# neighbours and an eps-ball overlaps at most two search cells per axis.
_CELL_SIDE = "(eps * 0.57735D)"
_SEARCH_SIDE = "(eps * 2.0001D)"
_REACH = f"a.eps * a.eps * {double_literal(BOUNDARY_TOLERANCE_FACTOR)}"
_SAME_CELL = " AND ".join(f"a.{name} = b.{name}" for name in _CELL)


def _with_grid_cell(df: DataFrame, cell_side: str, shift: float = 0.0) -> DataFrame:
    return df.withColumns(
        {
            name: F.expr(f"floor({axis} / {cell_side} + {shift}D)")
            for name, axis in _GRID.items()
        }
    )


def _replicate_to_nearby_cells(df: DataFrame, offsets: range) -> DataFrame:
    """Replicate each row to the grid cells at the given offsets along each axis."""
    for name in _GRID:
        df = df.withColumn(
            name,
            F.expr(f"explode(sequence({name} + {offsets[0]}, {name} + {offsets[-1]}))"),
        )
    return df


def _compute_bounding_boxes(points: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute each group's customer count, minimum id, bounding box and six extreme points (``marks``)."""

    def extreme_point_expr(bound: str, axis: str) -> str:
        values = (
            f"{bound}({axis})" if other == axis else f"{bound}_by({other}, {axis})"
            for other in AXES
        )
        return f"struct({', '.join(f'{value} AS {name}' for value, name in zip(values, AXES))})"

    faces = list(itertools.product(("min", "max"), AXES))
    extreme_points = ", ".join(itertools.starmap(extreme_point_expr, faces))
    box_exprs = (f"{bound}({axis}) AS {bound}_{axis}" for bound, axis in faces)
    agg_exprs = (
        "count(*) AS weight",
        "min(customer_id) AS id",
        *box_exprs,
        f"array({extreme_points}) AS marks",
    )
    return points.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def _filter_box_pairs(pairs: DataFrame, *columns: str) -> DataFrame:
    """Keep pairs of bounding boxes ``a`` and ``b`` within ``eps``; ``linked`` flags those with confirmed neighbours."""
    gaps = [
        f"greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0D)"
        for axis in AXES
    ]
    within_eps = f"{squared_distance(coordinate_columns('p.'), coordinate_columns('q.'))} <= {_REACH}"
    return pairs.filter(
        f"{' + '.join(f'{gap} * {gap}' for gap in gaps)} <= {_REACH}"
    ).selectExpr(
        "a.eps",
        *columns,
        f"exists(a.marks, p -> exists(b.marks, q -> {within_eps})) AS linked",
    )


def _find_candidate_cell_pairs(dense_cells: DataFrame, n_dense: int) -> DataFrame:
    """Return the pairs of dense cells that may be linked, including self-pairs."""
    # Scale the size estimate because a bounding box row is as wide as several ordinary rows.
    hinted_cells = with_join_hint(dense_cells, 8 * n_dense)
    nearby_pairs = (
        _replicate_to_nearby_cells(dense_cells, range(-2, 3))
        .alias("a")
        .join(hinted_cells.alias("b"), F.expr(f"{_SAME_CELL} AND a.id <= b.id"))
    )
    return _filter_box_pairs(nearby_pairs, "a.id AS src", "b.id AS dst")


def _find_dense_contacts(
    sparse_points: DataFrame, n_sparse: int, members: DataFrame
) -> DataFrame:
    """Return one row per sparse point and dense cell member within ``eps``, with that cell as ``contact``.

    An eps-ball overlaps at most two search cells per axis, so each sparse point probes eight cells.
    """
    probes = _replicate_to_nearby_cells(
        _with_grid_cell(
            with_join_hint(sparse_points, 8 * n_sparse), _SEARCH_SIDE, shift=-0.5
        ),
        range(2),
    )
    within_eps = f"{squared_distance(coordinate_columns('a.'), coordinate_columns('b.'))} <= {_REACH}"
    return (
        probes.alias("a")
        .join(
            _with_grid_cell(members, _SEARCH_SIDE).alias("b"),
            F.expr(f"{_SAME_CELL} AND {within_eps}"),
        )
        .selectExpr("a.eps", "a.node", "b.node AS contact", *coordinate_columns("a."))
    )


def _compute_sparse_neighbourhoods(
    sparse_points: DataFrame,
    n_sparse: Mapping[float, int],
    point_nodes: DataFrame,
    min_points: int,
) -> DataFrame:
    """Compute each sparse point's ``n_neighbours`` and ``contacts``, the nodes that its neighbours belong to.

    ``n_sparse`` maps each radius to its sparse point count. The customers are shuffled only for radii
    with too many sparse points to broadcast.
    """
    radii = sorted(n_sparse, key=n_sparse.get)
    n_broadcastable = sum(
        can_broadcast(8 * total)
        for total in itertools.accumulate(map(n_sparse.get, radii))
    )

    def find_contacts(selected_radii: list[float]) -> DataFrame:
        radius_filter = F.col("eps").isin(selected_radii)
        return _find_dense_contacts(
            sparse_points.filter(radius_filter),
            sum(map(n_sparse.get, selected_radii)),
            point_nodes.filter("dense").filter(radius_filter),
        )

    pairs = sparse_points.selectExpr(*_NODE, "NULL AS contact", *AXES)
    for selected_radii in filter(
        None, (radii[:n_broadcastable], radii[n_broadcastable:])
    ):
        pairs = pairs.union(find_contacts(selected_radii))
    dense_contacts = (
        pairs.groupBy(*_NODE, *AXES, "contact")
        .agg(F.count("contact").alias("count"))
        .repartition(*_NODE)
        .groupBy(*_NODE, *AXES)
        .agg(
            F.sum("count").alias("n_dense"),
            F.collect_list("contact").alias("dense_contacts"),
        )
    )
    return add_sparse_contacts(dense_contacts, min_points)


def _verify_candidate_pairs(candidates: DataFrame, point_nodes: DataFrame) -> DataFrame:
    """Return the candidate dense cell pairs that contain neighbours, subdividing cells until every pair is resolved."""

    def subcell_index(level: int) -> Column:
        indices = (
            f"floor({axis} / {_CELL_SIDE} * {4**level}D)" if level else "0L"
            for axis in AXES
        )
        return F.expr(f"array({', '.join(indices)})")

    candidate_nodes = broadcast_if_small(
        candidates.selectExpr("eps", "explode(array(src, dst)) AS node")
    )
    members = checkpoint(
        point_nodes.join(candidate_nodes, _NODE, "left_semi").select(
            *_NODE, "customer_id", *AXES
        )
    )
    unresolved = candidates.withColumns(
        {"src_part": subcell_index(0), "dst_part": subcell_index(0)}
    )
    links = candidates.limit(0)
    for level in itertools.count(1):
        subcells = _compute_bounding_boxes(
            members,
            *_NODE,
            subcell_index(level - 1).alias("whole"),
            subcell_index(level).alias("part"),
        )
        pairs = unresolved.alias("u")
        for side, endpoint in (("a", "src"), ("b", "dst")):
            join_condition = f"{side}.eps = u.eps AND {side}.node = u.{endpoint} AND {side}.whole = u.{endpoint}_part"
            pairs = pairs.join(subcells.alias(side), F.expr(join_condition))
        tested_pairs = checkpoint(
            _filter_box_pairs(
                pairs, "src", "dst", "a.part AS src_part", "b.part AS dst_part"
            )
        )
        confirmed = tested_pairs.filter("linked").select(_LINK)
        links = links.union(confirmed)
        unresolved = tested_pairs.join(confirmed, _LINK, "left_anti").drop("linked")
        if unresolved.isEmpty():
            return links


def _find_core_components(
    point_nodes: DataFrame,
    sparse_links: DataFrame,
    dense_pairs: DataFrame,
    n_nodes: int,
) -> DataFrame:
    """Return ``(eps, node, component)`` for all core nodes, identifying each component by its minimum customer id."""
    components = connected_components(
        sparse_links.union(dense_pairs.filter("linked").select(_LINK)), ["eps"]
    )
    unconfirmed = dense_pairs.filter("NOT linked")
    lookup = with_join_hint(components, n_nodes)
    for endpoint in ("src", "dst"):
        unconfirmed = unconfirmed.join(
            lookup.toDF("eps", endpoint, f"{endpoint}_component"), ["eps", endpoint]
        )
    candidates = checkpoint(
        unconfirmed.filter("src_component != dst_component").select(_LINK)
    )
    if candidates.isEmpty():
        return components
    return connected_components(
        components.toDF(*_LINK).union(_verify_candidate_pairs(candidates, point_nodes)),
        ["eps"],
    )


def _label_nodes(
    components: DataFrame, non_core_points: DataFrame, n_nodes: int
) -> DataFrame:
    """Assign a ``cluster_id`` to every node, keeping ``n_neighbours`` for non-core points."""
    cluster_index = (
        F.row_number().over(Window.partitionBy("eps").orderBy("component")) - 1
    )
    cluster_ids = components.filter("node = component").select(
        "eps", "component", cluster_index.alias("cluster_id")
    )
    non_core_assignments = (
        non_core_points.withColumn("contact", F.explode("contacts"))
        .join(
            with_join_hint(components, n_nodes).withColumnRenamed("node", "contact"),
            ["eps", "contact"],
            "left",
        )
        .groupBy(*_NODE, "n_neighbours")
        .agg(F.min("component").alias("component"))
    )
    return (
        components.unionByName(non_core_assignments, allowMissingColumns=True)
        .join(cluster_ids, ["eps", "component"], "left")
        .selectExpr(
            *_NODE,
            f"coalesce(cluster_id, {NOISE_LABEL}) AS cluster_id",
            "int(n_neighbours)",
        )
    )


def fit(points: DataFrame, radii: Sequence[float], min_points: int) -> DataFrame:
    """Return one row per customer and radius ``eps``, with ``cluster_id``, ``is_core`` and ``n_neighbours``.

    A core point has at least ``min_points`` customers within the radius (inclusive), counting itself;
    its ``n_neighbours`` is null. Clusters are numbered from 0 by their minimum core customer id.
    A non-core point joins the lowest-numbered cluster with a core point within ``eps``, or is noise.
    """
    gridded = _with_grid_cell(
        points.selectExpr("*", f"explode({array_literal(sorted(set(radii)))}) AS eps"),
        _CELL_SIDE,
    )
    dense_cells = checkpoint(
        _compute_bounding_boxes(gridded, *_CELL).filter(f"weight >= {min_points}")
    )
    n_dense = dense_cells.count()
    point_nodes = gridded.join(
        with_join_hint(dense_cells.selectExpr(*_CELL, "id AS cell_id"), n_dense),
        _CELL,
        "left",
    ).selectExpr(
        *points.columns,
        "eps",
        "coalesce(cell_id, customer_id) AS node",
        "cell_id IS NOT NULL AS dense",
    )
    if not can_broadcast(n_dense):
        # Checkpoint to avoid reshuffling the customers on every later scan.
        point_nodes = checkpoint(point_nodes)
    sparse_points = checkpoint(point_nodes.filter("NOT dense").select(*_NODE, *AXES))
    sparse_by_radius = dict(sparse_points.groupBy("eps").count().collect())
    n_sparse = sum(sparse_by_radius.values())
    neighbourhoods, dense_pairs = run_concurrently(
        points.sparkSession,
        lambda: checkpoint(
            _compute_sparse_neighbourhoods(
                sparse_points, sparse_by_radius, point_nodes, min_points
            )
        ),
        lambda: checkpoint(_find_candidate_cell_pairs(dense_cells, n_dense)),
    )

    non_core_points = neighbourhoods.filter(f"n_neighbours < {min_points}")
    sparse_links = (
        neighbourhoods.filter(f"n_neighbours >= {min_points}")
        .selectExpr("eps", "node AS src", "explode(contacts) AS dst")
        .join(
            with_join_hint(non_core_points.selectExpr("eps", "node AS dst"), n_sparse),
            ["eps", "dst"],
            "left_anti",
        )
        .select(_LINK)
    )
    n_nodes = n_dense + n_sparse
    node_labels = checkpoint(
        _label_nodes(
            _find_core_components(point_nodes, sparse_links, dense_pairs, n_nodes),
            non_core_points,
            n_nodes,
        )
    )
    return point_nodes.join(with_join_hint(node_labels, n_nodes), _NODE).selectExpr(
        *points.columns,
        "eps",
        "cluster_id",
        "n_neighbours IS NULL AS is_core",
        "n_neighbours",
    )


def sweep(points: DataFrame, radii: Sequence[float], min_points: int) -> DataFrame:
    """Count the clusters and the core, border and noise points for each radius."""
    conditions = {
        "core": "is_core",
        "border": f"NOT is_core AND cluster_id != {NOISE_LABEL}",
        "noise": f"cluster_id = {NOISE_LABEL}",
    }
    return (
        fit(points, radii, min_points)
        .unionByName(
            create_local_dataframe(points.sparkSession, zip(radii), "eps double"),
            allowMissingColumns=True,
        )
        .groupBy("eps")
        .agg(
            F.expr("coalesce(max(cluster_id) + 1, 0) AS n_clusters"),
            *(
                F.expr(f"count_if({condition}) AS n_{point_type}")
                for point_type, condition in conditions.items()
            ),
        )
    )
