"""Test source mixing: per-source targets, even interleaving and block contents."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    Doc,
    assert_no_python_or_cross_join,
    create_docs_df,
    edge_case_docs,
    generate_text,
    load_sample_docs,
    split,
)
from tests.support import assert_same_rows
from tillwise.llm import mixing, queries


def expected_capped_targets(sizes, weights, volume=1.5):
    capped = set()
    while len(capped) < len(sizes):
        remaining_budget = volume * sum(sizes) - sum(2 * sizes[i] for i in capped)
        words_per_weight = remaining_budget / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            2 * size if i in capped else words_per_weight * weights[i]
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return targets
        capped |= over_cap


def assert_valid_usage(rows, docs):
    assert_same_rows(
        [row[:2] for row in rows], [(doc.doc_id, len(split(doc.text))) for doc in docs]
    )
    sources = sorted(
        {doc.source for doc in docs}, key=lambda name: (name is None, name)
    )
    sizes = [
        sum(len(split(doc.text)) for doc in docs if doc.source == source)
        for source in sources
    ]
    for source, size, target in zip(
        sources,
        sizes,
        expected_capped_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))]),
    ):
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.51
    assert all(0 <= row.taken <= 2 * row.size for row in rows)


@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_capped_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    assert mixing.capped_targets(sizes, weights, 1.5, 2) == pytest.approx(
        expected_capped_targets(sizes, weights)
    )


@given(st.integers(1, 3000))
def test_golden_stride_visits_every_slot(n_slots):
    assert (
        len(np.unique(np.arange(n_slots) * mixing.golden_stride(n_slots) % n_slots))
        == n_slots
    )


def test_sample_mix_meets_source_targets(spark, tables):
    result = queries.source_mix(spark, tables)
    assert_no_python_or_cross_join(result)
    assert_valid_usage(result.collect(), load_sample_docs(tables))


def test_edge_case_usage_is_valid_and_independent_of_partitioning(spark):
    sources = ["Z", "a", "￿", "😀"]
    docs = (
        edge_case_docs()
        + [Doc(i, generate_text(500, i), source=sources[i % 4]) for i in range(40)]
        + [Doc(50, "", source="0")]
    )
    first_run, second_run = (
        mixing.plan_mix(create_docs_df(spark, docs, n), (5, 2, 1), 1.5)
        .usage()
        .collect()
        for n in (2, 5)
    )
    assert_valid_usage(first_run, docs)
    assert_same_rows(first_run, second_run)


def test_schedule_prefixes_match_weights_and_blocks_are_full(spark):
    weights = {"a": 6, "b": 3, "c": 1}
    docs = create_docs_df(
        spark,
        [
            Doc(i, generate_text(20 + i % 90, i), source="abcd"[i % 4])
            for i in range(600)
        ],
    )
    mix = mixing.plan_mix(docs, weights, volume=0.7, block_words=32)
    pieces = mix.pieces.orderBy("slot", "slot_offset").collect()
    slots = defaultdict(list)
    for piece in pieces:
        assert piece.slot_offset == sum(
            prev_piece.n_words for prev_piece in slots[piece.slot]
        )
        slots[piece.slot].append(piece)
    assert list(slots) == list(range(len(slots)))
    assert sum(
        sum(piece.n_words for piece in slot) != 32 for slot in slots.values()
    ) <= len(weights)
    for source, weight in weights.items():
        cumulative_slots = np.cumsum(
            [slot[0].source == source for slot in slots.values()]
        )
        assert (
            np.abs(cumulative_slots - np.arange(1, len(slots) + 1) * weight / 10).max()
            < 5
        )
    sampled_words = [
        (p.doc_id, p.epoch, word_idx)
        for p in pieces
        for word_idx in range(p.first_word, p.first_word + p.n_words)
    ]
    assert len(sampled_words) == len(set(sampled_words))

    resampled = mix.resample(docs)
    assert resampled.columns == docs.columns
    epoch_counts = Counter(
        doc_id for doc_id, _ in {(piece.doc_id, piece.epoch) for piece in pieces}
    )
    assert (
        Counter(row.doc_id for row in resampled.collect()) == epoch_counts
        and max(epoch_counts.values()) == 2
    )


def test_resampled_rows_follow_schedule_order(spark, no_broadcasts):
    docs = create_docs_df(
        spark,
        [
            Doc(i, generate_text(20 + i % 50, i), source=("a", "b", None)[i % 3])
            for i in range(150)
        ],
    )
    mix = mixing.plan_mix(docs, (5, 2, 1), volume=1.5, block_words=32)
    doc_epochs = dict.fromkeys(
        (piece.doc_id, piece.epoch)
        for piece in mix.pieces.orderBy("slot", "slot_offset").collect()
    )
    assert [row.doc_id for row in mix.resample(docs).collect()] == [
        doc_id for doc_id, _ in doc_epochs
    ]


def test_empty_input_returns_no_rows(spark):
    assert mixing.plan_mix(create_docs_df(spark, []), (5, 2, 1)).usage().collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        mixing.plan_mix(create_docs_df(spark, []), {"a": -1})
