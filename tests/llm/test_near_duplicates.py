"""Test near-duplicate clusters against a brute-force pairwise longest common subsequence (LCS)."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Doc,
    create_docs_df,
    edge_case_docs,
    generate_text,
    load_sample_docs,
    min_component_ids,
    split,
)
from tests.support import assert_same_rows
from tillwise.llm import near_duplicates, queries
from tillwise.llm.order_minhash import OrderMinHash, has_common_subsequence


def lcs_length(left, right):
    dp_row = np.zeros(len(right) + 1, int)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def brute_force_duplicates(docs):
    doc_tokens = [split(doc.text.lower()) for doc in docs]
    shingles = [
        np.array(
            [hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))]
        )
        for tokens in doc_tokens
    ]
    shingle_sets = [set(hashes.tolist()) for hashes in shingles]

    def is_near_duplicate(left, right):
        sizes = len(shingles[left]), len(shingles[right])
        is_candidate = 5 * min(sizes) >= 4 * max(sizes) and not shingle_sets[
            left
        ].isdisjoint(shingle_sets[right])
        return is_candidate and 9 * lcs_length(
            shingles[left], shingles[right]
        ) >= 4 * sum(sizes)

    ids = [doc.doc_id for doc in docs]
    component_ids = min_component_ids(
        ids,
        (
            pair
            for pair in combinations(range(len(docs)), 2)
            if is_near_duplicate(*pair)
        ),
    )
    return [
        (doc_id, min_id, component_ids.count(min_id), doc_id == min_id)
        for doc_id, min_id in zip(ids, component_ids)
    ]


def apply_random_edits(text, n_edits, seed):
    rng, tokens = random.Random(seed), split(text)
    for edit in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randrange(2)] = [f"edit{seed}x{edit}"]
    return " ".join(tokens)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=90), st.lists(st.integers(1, 6), max_size=90)
)
def test_banded_alignment_matches_exact_lcs(left, right):
    left, right = np.array(left), np.array(right)
    expected_length = lcs_length(left, right)
    assert has_common_subsequence(
        left, right, expected_length
    ) and not has_common_subsequence(left, right, expected_length + 1)


def test_alignment_band_widens_for_moved_passage():
    assert has_common_subsequence(np.arange(3000), np.roll(np.arange(3000), 300), 2700)
    assert not has_common_subsequence(
        np.arange(3000), np.roll(np.arange(3000), 300), 2701
    )


def test_minhash_sketch_is_order_sensitive():
    minhash = OrderMinHash(bands=200)
    passages = [generate_text(300, seed) for seed in range(10)]
    texts = [
        " ".join(passages),
        apply_random_edits(" ".join(passages), 9, 0),
        " ".join(reversed(passages)),
    ]
    original_keys, edited_keys, reordered_keys = map(
        minhash.band_keys, minhash.shingles(pa.array(texts))
    )
    assert (original_keys == edited_keys).mean() > 0.6 and (
        original_keys == reordered_keys
    ).mean() < 0.05


@pytest.mark.parametrize("block_bytes", [near_duplicates.BLOCK_BYTES, 8000])
def test_dense_cluster_and_edit_chain_match_brute_force(
    spark, block_bytes, no_broadcasts
):
    texts = [apply_random_edits(generate_text(150, 0), i % 6, i) for i in range(90)] + [
        generate_text(100, i) for i in range(1, 30)
    ]
    for step in range(12):
        texts.append(apply_random_edits(texts[-1], 2, 1000 + step))
    texts += [
        texts[-1].upper(),
        " ".join(reversed(generate_text(300, 50).split("\n"))),
        generate_text(300, 50),
        "a b",
        "b a",
        "A  b",
    ]
    docs = [
        Doc(doc_id, text)
        for doc_id, text in zip(random.Random(0).sample(range(999), len(texts)), texts)
    ]
    assert_same_rows(
        near_duplicates.find(create_docs_df(spark, docs), block_bytes=block_bytes),
        brute_force_duplicates(docs),
    )


def test_sample_matches_brute_force(spark, tables):
    assert_same_rows(
        queries.text_near_duplicates(spark, tables),
        brute_force_duplicates(load_sample_docs(tables)),
    )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    df = create_docs_df(
        spark,
        [
            *edge_case_docs(),
            Doc(9500, apply_random_edits(generate_text(60_000, 9006), 300, 0)),
            Doc(9501, generate_text(80, 9003)),
        ],
    )
    expected = [
        (9000, 9000, 4),
        (9001, 9000, 4),
        (9002, 9000, 4),
        (None, 9000, 4),
        (None, 9501, 2),
        (9501, 9501, 2),
    ]
    expected += [(9006, 9006, 2), (9500, 9006, 2), (9009, 9009, 2), (9009, 9009, 2)]
    expected += [
        (singleton_id, singleton_id, 1)
        for singleton_id in (9004, 9005, 9007, 9008, 9009)
    ]
    assert_same_rows(
        near_duplicates.find(df), [(*row, row[0] == row[1]) for row in expected]
    )
    deduplicated_df = near_duplicates.deduplicate(df)
    assert deduplicated_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [9000, 9501, *range(9004, 9010), 9009]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.find(create_docs_df(spark, [])).collect() == []
