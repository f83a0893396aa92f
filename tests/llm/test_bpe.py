"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    create_docs_df,
    edge_case_docs,
    load_sample_docs,
    tokenizer_path,
)
from tests.support import assert_same_rows, physical_plan
from tillwise.llm import bpe, queries
from tillwise.runtime import create_local_dataframe

EDGE_CASE_FRAGMENTS = [
    *"aab  \n\t's1.=-é中\x1c\x85\xa0　՘\U000323b0😀",
    "<|endoftext|>",
    "'ll",
    " the",
    "ing",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(tokenizer_path(queries.BPE_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_path(queries.BPE_FILE)))


def expected_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(
    text=st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join)
)
def test_encode_matches_reference_tokenizer(encoder, library, text):
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected_ids(
        library, text
    )


def test_merge_ties_resolve_leftmost_first(encoder, library):
    for text in (character * n for character in "a=-. \n0" for n in range(140)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected_ids(
            library, text
        )


def test_sample_digests_match_reference_tokenizer(spark, tables, library):
    def build_expected_row(doc):
        ids = expected_ids(library, doc.text)
        payloads = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result = queries.bpe_round_trip(spark, tables)
    assert physical_plan(result).count("token_ids(") == 1
    assert_same_rows(result, map(build_expected_row, load_sample_docs(tables)))


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    result = bpe.decode(
        bpe.encode(create_docs_df(spark, edge_case_docs()), vocabulary), vocabulary
    )
    assert_extra_columns_preserved(result, replaced=["ids"])
    expected = [
        (doc.doc_id, expected_ids(library, doc.text), doc.text or "")
        for doc in edge_case_docs()
    ]
    assert_same_rows(result.select("doc_id", "ids", "decoded"), expected)


def test_decode_handles_invalid_ids(spark, vocabulary, library):
    id_lists = [[127], [64, 172, 253, 65], [64, 99_999, 65], []]
    df = create_local_dataframe(
        spark,
        [(ids,) for ids in [*id_lists, None, [64, None, -1, 65]]],
        "ids array<int>",
    )
    assert [row.decoded for row in bpe.decode(df, vocabulary).collect()] == [
        *map(library.decode, id_lists),
        "",
        "ab",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_docs_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary(tokenizer_path("word_bpe_49k.json"))
