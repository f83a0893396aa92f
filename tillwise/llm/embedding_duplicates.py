"""Near-duplicate detection for embeddings using lattice hashing.

Vectors that probe the same E8 cell in any hash table are compared exactly. Only keys are shuffled to
find cells with multiple members, and vectors are shuffled only for those cells. Each task compares two
blocks of a cell with one matrix product and returns a count and a root per vector instead of the pairs.
A pair that collides in several cells is counted in the one with the smallest key.

Exact duplicates are collapsed first. In an oversized cell, vectors within half the threshold angle of the
centroid form a clique: every pair matches, so their links are counted without pairwise comparisons.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import column, resolve_roots
from tillwise.llm.batches import list_array, intersection_counts
from tillwise.llm.classes import (
    TILE_KEY,
    digest,
    deduplicate_buckets,
    collapse_exact_duplicates,
    assign_tiles,
    merge_components,
    with_component_leaders,
)
from tillwise.llm.execution import materialize, use_small_batches
from tillwise.llm.lattice import LatticeHash
from tillwise.runtime import broadcast_if_small, create_local_dataframe

_LINKS = "src bigint, dst bigint, n_links bigint"
_ROUNDING = 1e-9
_USABLE = """
    label IS NOT NULL AND exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))
"""


def _to_matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _units(vectors: pa.ListArray) -> np.ndarray:
    scaled = _to_matrix(vectors).astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _probe_cells(
    vectors: pa.ListArray, groups: pa.Array, hasher: LatticeHash, threshold: float
) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    cells = np.empty((len(vectors), hasher.tables * (1 + hasher.probes)), np.int64)
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        cells[indices] = hasher.cells(
            _units(vectors.take(indices)), groups.to_numpy()[indices], threshold
        )
    return list_array(cells.ravel(), np.full(len(cells), cells.shape[1]))


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    (src, dst), root = np.nonzero(np.triu(adjacency)), np.arange(len(adjacency))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        root = resolve_roots(root)
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    bucket, low_block, high_block = (tile[name][0].as_py() for name in TILE_KEY)
    unit_vectors = _units(tile["embedding"].combine_chunks())
    nodes = column(tile, "node")
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= threshold)
    for name in ("component",) if low_block == high_block else ("component", "block"):
        adjacency &= column(tile, name)[:, None] != column(tile, name)
    if adjacency.any():
        cells = _to_matrix(tile["cells"].combine_chunks())
        has_smaller_key = cells < bucket
        adjacency &= (
            intersection_counts(
                np.nonzero(has_smaller_key)[0], cells[has_smaller_key], len(nodes)
            )
            == 0
        )
    adjacency |= adjacency.T
    has_edges = adjacency.any(axis=1)
    n_links = adjacency[has_edges] @ column(tile, "copies")
    return pa.table(
        {
            "src": nodes[has_edges],
            "dst": nodes[_component_roots(adjacency)[has_edges]],
            "n_links": n_links,
        }
    )


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, term) -> total + term)"


def _find_clique_edges(
    oversized: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Return edges in the ``_compare_tile`` format for nodes near the centroid of the largest cell they probe."""
    largest_cells = oversized.groupBy("node").agg(
        F.max(F.struct("n", "bucket")).bucket.alias("bucket")
    )
    vectors = materialize(
        largest_cells.join(items.select("node", "copies", "embedding"), "node")
    )
    centroids = (
        vectors.selectExpr(
            "bucket",
            "embedding",
            f"sqrt({_dot_product_sql('embedding', 'embedding')}) AS norm",
        )
        .selectExpr("bucket", "norm", "posexplode(embedding) AS (axis, value)")
        .groupBy("bucket", "axis")
        .agg(F.avg(F.try_divide("value", "norm")).alias("mean"))
        .groupBy("bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "mean"))).mean.alias("center")
        )
    )
    norms = f"sqrt({_dot_product_sql('embedding', 'embedding')} * {_dot_product_sql('center', 'center')})"
    cosine = F.expr(f"try_divide({_dot_product_sql('embedding', 'center')}, {norms})")
    in_clique = cosine.between(
        math.cos(math.acos(threshold) / 2) + _ROUNDING, 1 + _ROUNDING
    )
    members = materialize(
        vectors.join(centroids, "bucket")
        .filter(in_clique)
        .select("bucket", "node", "copies")
    )
    totals = members.groupBy("bucket").agg(
        F.min("node").alias("dst"), F.sum("copies").alias("total")
    )
    return materialize(
        members.join(totals, "bucket").selectExpr(
            "node AS src", "dst", "total - copies AS n_links"
        )
    )


def _find_similarity_edges(
    items: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each linked node ``src`` per tile or clique, with its linked row count and local root ``dst``."""
    probes = items.select("node", F.explode("cells").alias("bucket"))
    buckets = probes.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")
    )
    members = materialize(
        probes.join(
            broadcast_if_small(
                materialize(deduplicate_buckets(buckets.filter("n > 1")))
            ),
            "bucket",
        )
    )
    oversized = members.filter(F.col("n") > block_size)
    cliques = (
        create_local_dataframe(items.sparkSession, [], _LINKS)
        if oversized.isEmpty()
        else _find_clique_edges(oversized, items, threshold)
    )

    labeled = members.join(cliques, F.expr("node = src"), "left").withColumn(
        "component", F.coalesce("dst", "node")
    )
    tile_edges = (
        assign_tiles(labeled, F.lit(1), block_size)
        .join(items.select("node", "copies", "embedding", "cells"), "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: _compare_tile(tile, threshold), _LINKS)
    )
    return materialize(tile_edges).union(cliques)


def find_duplicates(
    vectors: DataFrame,
    threshold: float = 0.98,
    hasher: LatticeHash = LatticeHash(),
    block_size: int = 512,
) -> DataFrame:
    """Link ``(vec_id, embedding, label)`` rows with equal labels and a cosine similarity of at least ``threshold``.

    Returns, per input row, ``vec_id``, ``n_links`` (number of other directly linked rows), ``component_id``
    (smallest id in the connected component) and ``kept`` (whether that is the row's own id). Similarities are
    computed in double precision, so there are no false positives; see ``LatticeHash`` for the false negative rate.

    A row is never linked if its label is null or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to each other
    and get the same result, and null ids sort last. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")
    use_small_batches(vectors.sparkSession)

    @F.arrow_udf("array<bigint>")
    def probe_cells_udf(embeddings: pa.Array, groups: pa.Array) -> pa.Array:
        return _probe_cells(embeddings, groups, hasher, threshold)

    content_hash = F.when(F.expr(_USABLE), digest("label", "embedding")).alias("digest")
    hashed = vectors.select(
        F.col("vec_id").alias("id"), content_hash, "embedding", "label"
    )
    cells = probe_cells_udf(
        "embedding", F.xxhash64("label", F.size("embedding"))
    ).alias("cells")
    items = collapse_exact_duplicates(
        hashed.filter("digest IS NOT NULL").select("id", "digest", "embedding", cells)
    )

    edges = _find_similarity_edges(items, threshold, block_size)
    nodes = items.selectExpr("digest", "id", "copies", "node", "node AS component")
    degrees = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("n_links").alias("n_others")
    )
    components = with_component_leaders(
        merge_components(nodes, edges.filter("src != dst").select("src", "dst"))
    )
    results = components.join(degrees, "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(n_others, 0) AS n_links",
        "leader.id AS component_id",
    )
    valid_df = hashed.join(results, "digest").selectExpr(
        "id AS vec_id", "n_links", "component_id"
    )
    invalid_df = hashed.filter("digest IS NULL").selectExpr("id", "0L", "id")
    return valid_df.union(invalid_df).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )
