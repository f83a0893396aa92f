"""Connected components of a graph given as rows ``(keys..., src, dst)``."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import resolve_roots, matrix
from tillwise.runtime import checkpoint, stage

MAX_EDGES_PER_TASK = 1_000_000
_BATCHES_PER_CHUNK = 100


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node id in each node's component by repeatedly linking roots to their smallest adjacent root."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        root = resolve_roots(root)
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _find_local_components(edges: pa.Table, keys: Sequence[str]) -> pa.Table:
    nodes, endpoints = np.unique(
        matrix(edges, ("src", "dst")).ravel(), return_inverse=True
    )
    root = find_component_roots(len(nodes), endpoints[0::2], endpoints[1::2])
    key_values = edges.select(keys).take(np.zeros(len(nodes), dtype=np.int64))
    return pa.table(
        {**dict(zip(keys, key_values.columns)), "node": nodes, "component": nodes[root]}
    )


def _sparsify_edges(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Sparsify a partition in bounded chunks, preserving connectivity without increasing the edge count."""
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        indexed = edges.append_column("row", pa.array(np.arange(len(edges))))
        groups = (
            indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])[
                "row_list"
            ]
            if keys
            else ()
        )
        for group in [edges.take(rows.values) for rows in groups] or [edges]:
            star_edges = _find_local_components(group, keys)
            nodes, roots = matrix(star_edges, ("node", "component")).T
            keep_mask = (nodes != roots) | ~np.isin(nodes, roots[nodes != roots])
            yield from star_edges.filter(keep_mask).rename_columns(
                edges.column_names
            ).cast(edges.schema).to_batches()


def _find_components_by_contraction(
    edges: DataFrame, keys: list[str], task_edges: int, level: int
) -> DataFrame:
    """Contract the materialised graph, solve it recursively, and map the components back to the original nodes."""
    if edges.count() <= task_edges:
        schema = edges.selectExpr(
            *keys, "src AS node", "dst AS component"
        ).schema.simpleString()
        return edges.groupBy(*keys).applyInArrow(
            lambda group: _find_local_components(group, keys), schema
        )

    endpoints = edges.selectExpr(
        *keys, "src", "dst", "explode(array(src, dst)) AS node"
    )
    src_priority, dst_priority = (
        f"named_struct('lot', xxhash64({endpoint}, {level}), 'id', {endpoint})"
        for endpoint in ("src", "dst")
    )
    leaders = stage(
        endpoints.groupBy(*keys, "node").agg(
            F.expr(f"min(least({src_priority}, {dst_priority})).id AS leader")
        )
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            leaders.withColumnRenamed("node", endpoint), [*keys, endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    contracted = _find_components_by_contraction(
        stage(edges.filter("src != dst").distinct()), keys, task_edges, level + 1
    )

    assignments = stage(
        leaders.join(
            contracted.withColumnRenamed("node", "leader"), [*keys, "leader"], "left"
        ).selectExpr(*keys, "node", "coalesce(component, leader) AS chief")
    )
    component_ids = assignments.groupBy(*keys, "chief").agg(
        F.min("node").alias("component")
    )
    return assignments.join(component_ids, [*keys, "chief"]).select(
        *keys, "node", "component"
    )


def connected_components(
    edges: DataFrame, keys: Sequence[str] = (), task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return rows ``(keys..., node, component)``, where ``component`` is the minimum node id reachable from ``node``.

    While there are more than ``task_edges`` edges, every node is contracted into the node with the lowest
    hash in its neighbourhood, which shrinks even a long chain by a constant factor. The remaining graph is
    solved in a single task per group. Large graphs are first sparsified within each partition to avoid
    shuffling redundant edges.
    """
    edges = checkpoint(edges.select(*keys, "src", "dst"))
    if edges.count() > task_edges:
        edges = stage(
            edges.mapInArrow(partial(_sparsify_edges, keys=list(keys)), edges.schema)
        )
    return checkpoint(_find_components_by_contraction(edges, list(keys), task_edges, 0))
