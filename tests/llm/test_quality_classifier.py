"""Test sharded Kneser-Ney scoring against a reference implementation, and the classifier against held-out labels."""

import math
from collections import Counter
from dataclasses import replace
from statistics import fmean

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
    load_sample_quality_labels,
    split,
)
from tests.support import assert_same_rows
from tillwise.llm import kneser_ney, ngrams, quality_classifier, queries
from tillwise.runtime import create_local_dataframe


def extract_ngrams(text, order):
    """Return the n-gram ending at each word and at the end token, with shorter context at the start of the text."""
    tokens = ngrams.tokens(pa.array([text or ""]))[0].tolist()
    return [
        tuple(tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


def build_reference_scorer(train_texts, order):
    counts = Counter(
        gram for text in train_texts for gram in extract_ngrams(text, order)
    )
    counts_by_context = {}
    discount = {}
    for size in range(order, 0, -1):
        grams = [gram for gram in counts if len(gram) == size]
        counts.update(gram[1:] for gram in grams)
        n = Counter(counts[gram] for gram in grams)
        discount[size] = [0] + [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        for gram in grams:
            counts_by_context.setdefault(gram[:-1], []).append(counts[gram])
    totals = {
        context: sum(gram_counts) for context, gram_counts in counts_by_context.items()
    }
    backoff_mass = {
        context: sum(discount[len(context) + 1][min(n, 3)] for n in gram_counts)
        for context, gram_counts in counts_by_context.items()
    }

    def probability(gram):
        lower_order_prob = probability(gram[1:]) if gram[1:] else 1 / ngrams.VOCABULARY
        context = gram[:-1]
        if context not in totals:
            return lower_order_prob
        return (
            counts[gram]
            - discount[len(gram)][min(counts[gram], 3)]
            + backoff_mass[context] * lower_order_prob
        ) / totals[context]

    return lambda text: math.exp(
        -fmean(math.log(probability(gram)) for gram in extract_ngrams(text, order))
    )


def test_tokenizes_words_and_adds_boundary_tokens():
    (start, a, b, second_a, third_a, fourth_a, end), n_words = ngrams.tokens(
        pa.array([" a b\na a  a"])
    )
    assert (
        start == end == ngrams.EDGE
        and a == second_a == third_a
        and len({start, a, b, fourth_a}) == 4
    )
    assert n_words.tolist() == [5]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 2**62), st.integers(-(2**63), 2**63 - 1), st.integers(0, 300)
        )
    )
)
def test_pack_unpack_round_trip(rows):
    columns = np.array(sorted(rows), np.int64).reshape(-1, 3).T
    assert np.array_equal(ngrams.unpack(ngrams.pack(*columns)), columns)


@pytest.mark.parametrize(("order", "passes"), [(2, 1), (3, 1), (3, 3)])
def test_sharded_scores_match_reference(spark, order, passes):
    train_texts = [generate_text(200, seed) for seed in range(150)] + [
        None,
        "",
        "ne",
        "ne ro",
    ]
    model = kneser_ney.train(
        create_docs_df(spark, [Doc(0, text) for text in train_texts]),
        order,
        shard_words=2500,
    )
    docs = edge_case_docs() + [
        Doc(0, "ne"),
        *(Doc(seed, generate_text(200, seed)) for seed in range(140, 160)),
    ]
    docs_df = create_docs_df(spark, docs)
    reference_scorer = build_reference_scorer(train_texts, order)
    rows = model.score(docs_df.withColumn("copy", docs_df.text), passes).collect()
    assert Counter((row.doc_id, row.copy) for row in rows) == Counter(
        doc[:2] for doc in docs
    )
    for row in rows:
        assert row.n_words == len(split(row.copy))
        assert row.perplexity == (
            pytest.approx(reference_scorer(row.copy), rel=1e-5) if row.n_words else None
        )


@pytest.mark.parametrize(("order", "head_words"), [(2, 100), (3, 0), (3, 100)])
def test_tail_word_scores_match_reference(spark, order, head_words):
    train_texts = [generate_text(200, seed) for seed in range(150)] + [
        None,
        "ne",
        "ne ro",
    ]
    model = kneser_ney.train(
        create_docs_df(spark, [Doc(0, text) for text in train_texts]),
        order,
        2500,
        head_words,
    )
    assert model.figures.head_tables.value.shape[1] <= head_words + 2
    # Saturate the filter, as a huge vocabulary would, so every out-of-vocabulary word is routed to a shard.
    layout = model.figures.layout
    saturated_lexicon = replace(
        layout.lexicon.value, trusted=np.full_like(layout.lexicon.value.trusted, -1)
    )
    unfiltered_params = model.figures._replace(
        layout=replace(layout, lexicon=spark.sparkContext.broadcast(saturated_lexicon))
    )
    texts = [generate_text(200, seed) for seed in range(140, 160)] + [
        "ne",
        "la " * 9,
        generate_text(50, 0).upper(),
    ]
    docs_df = create_docs_df(spark, [Doc(*doc) for doc in enumerate(texts)])
    reference_scorer = build_reference_scorer(train_texts, order)
    for params in (model.figures, unfiltered_params):
        scores = dict(
            replace(model, figures=params)
            .score(docs_df, 1)
            .select("doc_id", "perplexity")
            .collect()
        )
        assert scores == pytest.approx(
            dict(enumerate(map(reference_scorer, texts))), rel=1e-5
        )


def test_oov_words_score_as_unseen_with_large_vocabulary(spark):
    text_expr = "array_join(transform(sequence(1, 1000), at -> concat('w', id * 1000 + at)), ' ') AS text"
    model = kneser_ney.train(spark.range(2200).selectExpr(text_expr))
    docs = [Doc(i, f"junk{i}") for i in range(200)] + [
        Doc(200 + i, f"w{i}500") for i in range(1, 200)
    ]
    scores = dict(
        model.score(create_docs_df(spark, docs), passes=1)
        .select("doc_id", "perplexity")
        .collect()
    )
    # Each word has a continuation count of 1 (discount 0.5); the end token has a count of 2,200 (discount 1.5).
    n_words, n_bigrams = 2_200_000, 2_202_200
    p_unseen = (0.5 * n_words + 1.5) / n_bigrams / (n_words + 2)
    p_seen = 0.5 / n_bigrams + p_unseen
    p_end = (2200 - 1.5) / n_bigrams + p_unseen
    unseen_perplexity = (0.5 * p_unseen * p_end) ** -0.5
    seen_perplexity = (0.5 * p_seen * 0.5 * p_end) ** -0.5
    assert len({scores[i] for i in range(200)}) == 1
    assert scores == pytest.approx(
        {
            doc.doc_id: unseen_perplexity if doc.doc_id < 200 else seen_perplexity
            for doc in docs
        },
        rel=1e-5,
    )


def test_unseen_trigram_of_seen_bigrams_increases_perplexity(spark):
    model = kneser_ney.train(
        create_docs_df(spark, [Doc(0, "tea is hot"), Doc(1, "ice is cold")] * 20)
    )
    scored_df = model.score(
        create_docs_df(spark, [Doc(0, "tea is hot"), Doc(1, "ice is hot")]), passes=1
    )
    perplexity = dict(scored_df.select("doc_id", "perplexity").collect())
    assert perplexity[1] > 2 * perplexity[0]


def test_predictions_match_held_out_labels(spark, tables):
    trusted_df = quality_classifier.trusted_ids(
        spark.read.parquet(f"{tables}/labels.parquet")
    ).filter("doc_id % 2 = 0")
    rows = quality_classifier.classify(
        spark.read.parquet(f"{tables}/documents.parquet"), trusted_df
    ).collect()
    labels = load_sample_quality_labels(tables)
    good_kept, bad_kept = (
        [
            row.kept
            for row in rows
            if row.role is None and labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )


def test_query_classifies_all_documents_and_matches_labels(spark, tables):
    predictions = dict(
        queries.perplexity_quality(spark, tables).select("doc_id", "kept").collect()
    )
    matches = [
        predictions[doc_id] == label
        for doc_id, label in load_sample_quality_labels(tables).items()
    ]
    assert len(predictions) == len(load_sample_docs(tables)) and sum(
        matches
    ) >= 0.98 * len(matches)


def test_filter_uses_per_language_thresholds_and_handles_edge_cases(
    spark, no_broadcasts
):
    docs = [Doc(i, generate_text(150, i)) for i in range(400)]
    docs += [Doc(500 + i, generate_text(150, i, "qwxyjvbg"), "zz") for i in range(20)]
    docs += [Doc(600 + i, generate_text(150, 0)) for i in range(300)]
    low_quality_docs = [
        Doc(1000, generate_text(150, 0, "qwxyjvbg")),
        Doc(1001, generate_text(150, 1).upper()),
        Doc(1002, "ne " * 100),
    ]
    docs_df = create_docs_df(spark, docs + low_quality_docs + edge_case_docs())
    trusted_df = create_local_dataframe(
        spark, [(doc_id,) for doc_id in [*range(300), 0, None]], "doc_id bigint"
    )
    filtered_df = quality_classifier.filter_by_perplexity(docs_df, trusted_df)
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [doc.doc_id for doc in docs] + [None, 9004, 9006, 9007, 9009, 9009, 9009]
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(expected)


def test_trusted_ids_exclude_conflicting_and_null_quality_labels(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (5, 1, None),
    ]
    labels_df = create_local_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    )
    assert_same_rows(quality_classifier.trusted_ids(labels_df), [(1,), (5,)])


@pytest.mark.parametrize("texts", [[], ["a b c", None, "x y z"]])
def test_keeps_all_non_empty_documents_without_training_data(spark, texts):
    docs_df = create_docs_df(spark, [Doc(i, text) for i, text in enumerate(texts)])
    classified_df = quality_classifier.classify(
        docs_df, create_local_dataframe(spark, [], "doc_id bigint")
    )
    assert_same_rows(
        classified_df.select("doc_id", "kept"),
        [(i, text is not None) for i, text in enumerate(texts)],
    )
