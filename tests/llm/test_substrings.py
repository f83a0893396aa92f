"""Test substring deduplication against a brute-force index of all sliding windows."""

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Doc,
    assert_extra_columns_preserved,
    create_docs_df,
    edge_case_docs,
    generate_text,
    load_sample_docs,
    split,
)
from tests.support import assert_same_rows
from tillwise.llm import queries, recompression, substrings
from tillwise.llm.batches import WordBatch

LONG_WORDS = [letter * length for letter, length in zip("abcd", (3, 7, 8, 13))]


def expected_kept_words(docs, width):
    seen, results_by_doc = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc.doc_id is None, doc.doc_id or 0)):
        tokens, removed = split(doc.text), set()
        for start in range(len(tokens) - width + 1):
            if (window := tuple(tokens[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results_by_doc[doc] = (
            len(tokens),
            len(removed),
            [token for i, token in enumerate(tokens) if i not in removed],
        )
    return [(doc.doc_id, *results_by_doc[doc]) for doc in docs]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(LONG_WORDS), max_size=30), min_size=4, max_size=4
    ),
    st.integers(1, 20),
)
def test_identical_windows_select_matching_anchors_at_distinct_offsets(parts, width):
    before, passage, between, after = parts
    texts = [before + passage * 3 + between, between + passage + after, passage * 2]
    words = WordBatch.of(pa.array([" ".join(text) for text in texts]))
    anchors = recompression.select_anchors(words, width)
    tokens = sum(texts, [])
    anchor_index_by_start = {
        start: i
        for i, span in enumerate(zip(anchors.first, anchors.last + 1))
        for start in range(*span)
    }
    indices_by_window = {}
    for start in range(len(tokens) - width + 1):
        if words.owner[start] == words.owner[start + width - 1]:
            indices_by_window.setdefault(
                tuple(tokens[start : start + width]), []
            ).append(anchor_index_by_start.pop(start, None))
    assert not anchor_index_by_start
    for indices in indices_by_window.values():
        assert set(indices) == {None} or (
            len(set(anchors.name[indices])) == 1 and len(set(indices)) == len(indices)
        )


def test_sample_deduplication_matches_reference(spark, tables):
    rows = expected_kept_words(load_sample_docs(tables), 20)
    expected = [
        (*counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in rows
    ]
    assert sum(row[2] for row in expected) > 0
    assert_same_rows(queries.repeated_passages(spark, tables), expected)


@pytest.mark.parametrize("width", [1, 7, 20])
def test_deduplicates_edge_cases_periodic_texts_and_shared_passage(spark, width):
    rng = random.Random(width)
    passage = split(generate_text(60, 0))
    docs = [
        Doc(i, " ".join(rng.choices(LONG_WORDS[1 : 2 + i % 3], k=1 + i) * 9))
        for i in range(30)
    ]
    docs += [
        Doc(
            100 + n,
            f"{generate_text(30, n)} {' '.join(passage[:n])}\t{generate_text(n % 3, n)}",
        )
        for n in range(15, 60)
    ]
    docs += [
        *edge_case_docs(),
        Doc(None, " ".join(passage)),
        Doc(-5, generate_text(60_000, 9006)[5000:9000]),
    ]
    result_df = substrings.remove_duplicate_substrings(
        create_docs_df(spark, docs), width
    )
    assert_extra_columns_preserved(result_df, replaced=["n_words", "removed"])
    rows = result_df.collect()
    actual = [(row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in rows]
    assert_same_rows(actual, expected_kept_words(docs, width))
    assert sum(row.text is None for row in rows) == 2


def test_preserves_whitespace_in_remaining_text(spark):
    result_df = substrings.remove_duplicate_substrings(
        create_docs_df(spark, [Doc(1, "a b é"), Doc(2, " x\n\na  b é y\tz a b é")]), 3
    )
    assert_same_rows(
        result_df.select("text", "removed"),
        [("a b é", []), (" x\n\ny\tz ", [(1, 4), (6, 9)])],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_duplicate_substrings(create_docs_df(spark, [])).collect()
        == []
    )
