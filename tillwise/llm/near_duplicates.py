"""Cluster near-duplicate texts using Order MinHash and banded alignment.

Exact duplicates are collapsed first. Texts that share an LSH bucket become candidates and are verified
in two passes, neither of which materializes all pairs in a bucket:

1. Each text is aligned with the pivots (first texts) of a few of its buckets. This connects most of any
   duplicate group, however large, at a cost linear in its size.
2. Buckets that still contain multiple clusters are searched exhaustively, in bounded tiles. A matrix product
   prunes pairs that share too few shingles, and pairs within the same cluster are skipped.

The clusters are exactly the connected components of all similar candidate pairs. Only candidate texts are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.arrays import column
from tillwise.llm.batches import intersection_counts
from tillwise.llm.classes import (
    TILE_KEY,
    digest,
    collapse_exact_duplicates,
    assign_tiles,
    merge_components,
    with_component_leaders,
)
from tillwise.llm.columns import join_lookup, sanitized_text
from tillwise.llm.execution import materialize, use_small_batches
from tillwise.llm.order_minhash import OrderMinHash, labelled
from tillwise.runtime import broadcast_if_small

BLOCK_BYTES = 2 << 20

_MAX_PIVOTS = 2
# Each text counts as at least 1 / _BLOCK_TEXTS of a block, which bounds the matrix size for tiles of short texts.
_BLOCK_TEXTS = 1024


def _compute_sketches(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    @F.arrow_udf("array<bigint>")
    def compute_buckets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [minhash.band_keys(shingles) for shingles in minhash.shingles(texts)],
            pa.list_(pa.int64()),
        )

    sketch_cols = F.octet_length("text").alias("size"), compute_buckets("text").alias(
        "buckets"
    )
    return collapse_exact_duplicates(docs.select("id", "digest", *sketch_cols))


def _find_candidates(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot)`` rows for buckets that contain more than one text."""
    memberships = sketches.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        memberships.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.min("node").alias("pivot"))
        .filter("n > 1")
    )
    return materialize(
        memberships.join(
            broadcast_if_small(materialize(shared_buckets.drop("n"))), "bucket"
        )
    )


def _find_pivot_edges(
    candidates: DataFrame, texts: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    @F.arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            map(minhash.similar, minhash.shingles(left), minhash.shingles(right)),
            pa.bool_(),
        )

    pivot_rank = F.row_number().over(
        Window.partitionBy("src").orderBy(F.desc("count"), "dst")
    )
    pairs = (
        candidates.filter("node != pivot")
        .selectExpr("node AS src", "pivot AS dst")
        .groupBy("src", "dst")
        .count()
    )
    return (
        pairs.withColumn("rank", pivot_rank)
        .filter(F.col("rank") <= _MAX_PIVOTS)
        .join(texts.selectExpr("node AS dst", "text AS pivot_text"), "dst")
        .join(texts.selectExpr("node AS src", "text"), "src")
        .select(
            "src",
            "dst",
            is_similar.asNondeterministic()("text", "pivot_text").alias("similar"),
        )
        .filter("similar")
        .drop("similar")
    )


def _search_tile(tile: pa.Table, minhash: OrderMinHash) -> pa.Table:
    """Return a minimal set of edges connecting the tile's components that share a similar pair."""
    shingles = minhash.shingles(tile["text"].combine_chunks())
    sizes = np.array([len(doc_shingles) for doc_shingles in shingles])
    components = column(tile, "component")
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    shared_counts = intersection_counts(
        doc_indices, np.concatenate([*map(labelled, shingles)]), len(sizes)
    )
    candidate_mask = np.triu(shared_counts >= minhash.needed(sizes[:, None] + sizes), 1)
    cluster_ids, edges = components.copy(), []
    for left in np.flatnonzero(candidate_mask.any(axis=1)):
        for right in np.flatnonzero(
            candidate_mask[left] & (cluster_ids != cluster_ids[left])
        ):
            if cluster_ids[right] != cluster_ids[left] and minhash.similar(
                shingles[left], shingles[right]
            ):
                cluster_ids[cluster_ids == cluster_ids[right]] = cluster_ids[left]
                edges.append((left, right))
    return pa.table(
        list(components[np.array(edges, np.intp).reshape(-1, 2).T]), ["src", "dst"]
    )


def _find_remaining_edges(
    members: DataFrame, texts: DataFrame, minhash: OrderMinHash, block_bytes: int
) -> DataFrame:
    effective_size = F.greatest("size", F.lit(block_bytes // _BLOCK_TEXTS + 1))
    return (
        assign_tiles(members, effective_size, block_bytes)
        .join(texts, "node")
        .select(*TILE_KEY, "component", "text")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _search_tile(tile, minhash), "src bigint, dst bigint"
        )
    )


def _find_duplicate_classes(
    docs: DataFrame, minhash: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Return ``(digest, leader, class_size)`` rows for texts in clusters with more than one row."""
    use_small_batches(docs.sparkSession)
    hashed_docs = docs.select(
        F.col("doc_id").alias("id"),
        digest(sanitized_text()),
        sanitized_text().alias("text"),
    )
    sketches = _compute_sketches(hashed_docs, minhash)
    candidates = _find_candidates(sketches)
    candidate_nodes = (
        candidates.select("node")
        .union(sketches.filter("copies > 1").select("node"))
        .distinct()
    )
    nodes = materialize(
        sketches.join(candidate_nodes, "node")
        .drop("buckets")
        .withColumn("component", F.col("node"))
    )
    candidate_docs = hashed_docs.join(
        broadcast_if_small(nodes.select("digest", "node")), "digest"
    )
    texts = materialize(
        candidate_docs.groupBy("node").agg(F.any_value("text").alias("text"))
    )

    nodes = materialize(
        merge_components(nodes, _find_pivot_edges(candidates, texts, minhash))
    )
    members = candidates.join(
        broadcast_if_small(nodes.select("node", "size", "component")), "node"
    )
    nodes = merge_components(
        nodes, _find_remaining_edges(members, texts, minhash, block_bytes)
    )
    return materialize(
        with_component_leaders(nodes)
        .filter("class_size > 1")
        .select("digest", "leader", "class_size")
    )


def find(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for each input row.

    ``class_id`` is the smallest id in the cluster, and ``kept`` flags the representative row with that id.
    Texts are compared in full. Null text is treated as empty, and all texts without words form one cluster.
    Duplicate rows are counted individually and get the same result. Null ids sort last, and ties between
    texts with the same id are broken by hash. Other columns are ignored. Each task holds about twice
    ``block_bytes`` of text.
    """
    hashed_docs = docs.select("doc_id", digest(sanitized_text()))
    return hashed_docs.join(
        broadcast_if_small(_find_duplicate_classes(docs, minhash, block_bytes)),
        "digest",
        "left",
    ).selectExpr(
        "doc_id",
        "if(leader IS NULL, doc_id, leader.id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "leader IS NULL OR (leader.id <=> doc_id AND leader.digest = digest) AS kept",
    )


def deduplicate(
    docs: DataFrame,
    minhash: OrderMinHash = OrderMinHash(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return exactly one row per ``find`` cluster, even if that row is duplicated, with all columns of ``docs``."""
    clusters = _find_duplicate_classes(docs, minhash, block_bytes)
    text_digest = digest(sanitized_text())
    leaders = clusters.filter("digest = leader.digest").selectExpr(
        "digest", "leader.id AS doc_id"
    )
    singleton_docs = join_lookup(
        docs, broadcast_if_small(clusters.select("digest")), [text_digest], "anti"
    )
    leader_docs = join_lookup(
        docs, broadcast_if_small(leaders), [text_digest, "doc_id"], "semi"
    )
    unique_leaders = (
        leader_docs.select(text_digest, F.struct("*").alias("row"))
        .groupBy("digest")
        .agg(F.any_value("row").alias("row"))
    )
    return singleton_docs.union(unique_leaders.select("row.*"))
