"""Test lattice LSH duplicate detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import min_component_ids
from tests.support import assert_same_rows
from tillwise.llm import embedding_duplicates, lattice, queries
from tillwise.runtime import create_local_dataframe

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def brute_force_duplicates(rows):
    ids, vectors, labels = zip(*rows)
    unit_vectors = l2_normalize(np.array(vectors, np.float32).astype(float))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = min_component_ids(ids, np.argwhere(adjacency))
    return [
        (vec_id, int(n) - 1, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, adjacency.sum(axis=1), component_ids)
    ]


def test_e8_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    minimal_vectors = lattice.minimal_vectors()
    nearest = lattice.nearest_e8(points)
    assert (
        minimal_vectors.shape == (240, 8)
        and (minimal_vectors**2).sum(axis=1).tolist() == [2] * 240
    )
    assert not (nearest.sum(axis=1) % 2).any() and not np.ptp(nearest % 1, axis=1).any()
    assert ((points - nearest) @ minimal_vectors.T).max() <= 1 + 1e-9


@pytest.mark.parametrize("size", [8, 64, 768])
def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs(size):
    anchors, unrelated = l2_normalize(
        np.random.default_rng(size).normal(size=(2, 1000, size))
    )
    similar = 0.98 * anchors + math.sqrt(1 - 0.98**2) * l2_normalize(
        unrelated - (anchors * unrelated).sum(axis=1, keepdims=True) * anchors
    )
    anchor_cells, similar_cells, unrelated_cells = (
        lattice.LatticeHash().cells(vectors, np.zeros(1000, np.int64), 0.98)
        for vectors in (anchors, similar, unrelated)
    )
    assert (anchor_cells[:, :, None] == similar_cells[:, None]).any(
        axis=(1, 2)
    ).mean() >= 0.998
    assert (anchor_cells[:, :, None] == unrelated_cells[:, None]).any(
        axis=(1, 2)
    ).mean() <= 0.002


@pytest.mark.parametrize("block_size", [512, 40])
def test_clusters_chains_and_exact_duplicates_match_brute_force(spark, block_size):
    rng = np.random.default_rng(1)
    centers = l2_normalize(rng.normal(size=(60, 32)))
    cluster = centers[0] + rng.normal(0, 0.023, (150, 32))
    dense_core = centers[0] + rng.normal(0, 0.014, (100, 32))
    pairs = np.repeat(centers[3:], 2, axis=0) + rng.normal(0, 0.025, (114, 32))
    chain = [
        math.cos(0.17 * i) * centers[1] + math.sin(0.17 * i) * centers[2]
        for i in range(20)
    ]
    vectors = np.vstack(
        [
            cluster,
            dense_core,
            pairs,
            chain,
            cluster[:1].repeat(30, axis=0),
            3 * cluster[:5],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (ids[i], vector.tolist(), int(i < 150 and i % 7 == 3))
        for i, vector in enumerate(vectors)
    ]
    result = embedding_duplicates.find_duplicates(
        create_local_dataframe(spark, rows, SCHEMA).repartition(3),
        block_size=block_size,
    )
    assert_same_rows(result, brute_force_duplicates(rows))


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "_compare_tile", None)
    vectors = 1 + np.random.default_rng(2).normal(0, 0.01, (6000, 16))
    df = create_local_dataframe(
        spark, [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)], SCHEMA
    )
    assert_same_rows(
        embedding_duplicates.find_duplicates(df),
        [(i, 5999, 0, i == 0) for i in range(6000)],
    )


def test_sample_matches_brute_force(spark, tables):
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").collect()
    assert_same_rows(
        queries.embedding_near_duplicates(spark, tables), brute_force_duplicates(rows)
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [
        (20, [1.0, 2.0], 1),
        (20, [1.0, 2.0], 1),
        (None, [1e38, 2e38], 1),
        (14, [1.0, 2.0, 0.0], 1),
    ]
    df = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(("id", "x", "digest", "kept"), F.lit("extra"))
    )
    expected = [(i, 0, i, True) for i in range(15)] + [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (None, 2, 20, False),
    ]
    assert_same_rows(embedding_duplicates.find_duplicates(df), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_duplicates.find_duplicates(
            create_local_dataframe(spark, [], SCHEMA)
        ).collect()
        == []
    )
