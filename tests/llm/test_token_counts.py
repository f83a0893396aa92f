"""Test WordPiece token counts against naive greedy longest-match-first tokenization."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import (
    Doc,
    assert_extra_columns_preserved,
    create_docs_df,
    edge_case_docs,
    load_sample_docs,
    split,
    tokenizer_path,
)
from tests.support import assert_same_rows
from tillwise.llm import queries, token_counts


def count_greedy_pieces(word, pieces):
    n_pieces = 0
    while word:
        match_ends = [
            end
            for end in range(1, len(word) + 1)
            if "##" * bool(n_pieces) + word[:end] in pieces
        ]
        if not match_ends:
            return None
        word, n_pieces = word[max(match_ends) :], n_pieces + 1
    return n_pieces


@pytest.fixture(scope="module")
def pieces():
    return token_counts.read_vocabulary(tokenizer_path(queries.WORD_PIECE_FILE))


@pytest.fixture(scope="module")
def expected(pieces):
    piece_ids = {piece: i for i, piece in enumerate(["[UNK]", *pieces])}
    tokenizer = Tokenizer(
        models.WordPiece(piece_ids, unk_token="[UNK]", max_input_chars_per_word=10_000)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def build_expected_row(doc):
        token_ids = tokenizer.encode(doc.text or "").ids
        return doc.doc_id, len(split(doc.text)), len(token_ids), token_ids.count(0)

    return build_expected_row


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(r"(##)?[ab]{1,4}", fullmatch=True), max_size=20),
    st.text("ab", min_size=1, max_size=12),
)
def test_automaton_counts_match_greedy_reference(vocabulary, word):
    assert token_counts.LongestMatchAutomaton(vocabulary).length(
        word
    ) == count_greedy_pieces(word, vocabulary)


def test_sample_counts_match_huggingface_tokenizer(spark, tables, expected):
    assert_same_rows(
        queries.word_piece_counts(spark, tables),
        map(expected, load_sample_docs(tables)),
    )


def test_edge_case_counts_match_huggingface_tokenizer(spark, pieces, expected):
    docs = [
        doc
        for doc in edge_case_docs()
        if max(map(len, split(doc.text)), default=0) < 100
    ]
    result_df = token_counts.count(create_docs_df(spark, docs), pieces)
    assert_extra_columns_preserved(result_df, replaced=["n_words"])
    assert_same_rows(
        result_df.select("doc_id", *token_counts.COUNT_COLUMNS), map(expected, docs)
    )


def test_counts_very_long_word_and_aggregates_totals(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("z\n##z\n##zzz\n,\n")
    docs_df = create_docs_df(
        spark, [Doc(1, "z" * 300_001), Doc(2, "zz,zy z"), Doc(3, None, None)]
    )
    totals_df = token_counts.aggregate_token_counts(
        token_counts.count(
            docs_df, token_counts.read_vocabulary(tmp_path / "vocab.txt")
        ),
        ["lang"],
    )
    assert_same_rows(
        totals_df, [("en", 2, 3, 100_006, 1, 100_006 / 3), (None, 1, 0, 0, 0, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert token_counts.count(create_docs_df(spark, []), ["a"]).collect() == []
