"""Test quality counts against a pure Python reference, and per-source thresholds."""

from collections import Counter

from tests.llm.corpus import (
    Doc,
    assert_extra_columns_preserved,
    assert_no_python_or_cross_join,
    create_docs_df,
    edge_case_docs,
    generate_text,
    load_sample_docs,
    load_sample_quality_labels,
    split,
)
from tests.support import assert_same_rows
from tillwise.llm import quality_rules, queries

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted(doc):
    text, tokens = doc.text or "", split(doc.text)
    lines = [line for line in text.split("\n") if split(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc.doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def add_hashtags(text):
    return text.replace(" ", " #")


def test_sample_counts_match_reference_and_predictions_match_labels(spark, tables):
    result_df = queries.adaptive_quality_rules(spark, tables)
    labels = load_sample_quality_labels(tables)
    rows = result_df.collect()
    assert result_df.columns[:8] == [*COLUMNS, "kept"]
    assert_same_rows([row[:7] for row in rows], map(counted, load_sample_docs(tables)))
    assert not any(row.kept and row.base_failed for row in rows)
    good_kept, bad_kept = (
        [
            row.kept
            for row in rows
            if not row.base_failed and labels.get(row.doc_id) == label
        ]
        for label in (1, 0)
    )
    assert sum(good_kept) >= 0.98 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )


def test_edge_case_counts_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\n\nx\n \n \nx\r\nx",
        "1 2",
    ]
    docs = edge_case_docs() + [Doc(i, text) for i, text in enumerate(texts)]
    docs_df = create_docs_df(spark, docs)
    assert_no_python_or_cross_join(quality_rules.with_quality_counts(docs_df))
    result_df = quality_rules.evaluate_quality(docs_df)
    assert_no_python_or_cross_join(result_df)
    assert_extra_columns_preserved(
        result_df, replaced=["n_words", "kept", "thresholds"]
    )
    assert_same_rows(result_df.select(COLUMNS), map(counted, docs))
    assert all(row.kept != row.base_failed for row in result_df.collect())
    filtered_df = quality_rules.filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select(*Doc._fields), [doc for doc in docs if not counted(doc)[-1]]
    )


def test_thresholds_are_per_source_with_language_fallback(spark):
    docs = [Doc(i, generate_text(120, i), "en", "books") for i in range(200)]
    docs += [
        Doc(200 + i, add_hashtags(generate_text(120, i)), "en", None) for i in range(40)
    ]
    docs += [
        Doc(300, add_hashtags(generate_text(120, 300)), "en", "books"),
        Doc(301, add_hashtags(generate_text(120, 301)), "en", "tiny"),
    ]
    docs += [
        Doc(302, generate_text(120, 302).upper(), "rare", "tiny"),
        Doc(303, generate_text(120, 303), "rare", "tiny"),
    ]
    rejected_df = (
        quality_rules.evaluate_quality(create_docs_df(spark, docs))
        .filter("NOT kept")
        .select("doc_id", "failed_rules")
    )
    assert_same_rows(
        rejected_df, [(300, ["symbols"]), (301, ["symbols"]), (302, ["capitals"])]
    )


def test_handles_empty_input_and_null_text(spark):
    assert quality_rules.evaluate_quality(create_docs_df(spark, [])).collect() == []
    assert [
        row.kept
        for row in quality_rules.evaluate_quality(
            create_docs_df(spark, [Doc(1, None)])
        ).collect()
    ] == [False]
