"""Test licence scanning: base phrases against a sliding-window search, and rules on synthetic notices."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Doc,
    assert_extra_columns_preserved,
    assert_no_python_or_cross_join,
    create_docs_df,
    edge_case_docs,
    load_sample_docs,
)
from tests.support import assert_same_rows
from tillwise.llm import licenses, queries
from tillwise.llm.license_rules import RULES, Rule

PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "under the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: GPL-2.0 OR BSD-3-Clause": ["gpl-2.0", "bsd-3-clause"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
    "Copyright (c) 2019 Nobody. All Rights Reserved.": [
        "copyright-notice",
        "all-rights-reserved",
    ],
    "Tous droits réservés. GPLv3.": ["all-rights-reserved", "gpl-3.0"],
    "This photo is not in the public domain.": [],
    "It is not licensed under the MIT License.": [],
    "Er kam mit dem Rad; the public likes a general.": [],
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def base_row(doc):
    tokens = tokenize(doc.text)
    ngrams = (
        (start, tuple(tokens[start : start + n]))
        for n in (2, 3)
        for start in range(len(tokens) - n + 1)
    )
    matches = [(start, PHRASES[ngram]) for start, ngram in ngrams if ngram in PHRASES]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc.doc_id,
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def brute_force_detections(text, rules):
    """Match every rule against the text and resolve overlaps by comparing all pairs of matches."""
    normalized_text = f" {' '.join(tokenize(text))} "
    matches = []
    for priority, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized_text):
            first_word = normalized_text.count(" ", 0, match.start())
            matches.append(
                (
                    set(range(first_word, first_word + match[0].count(" "))),
                    priority,
                    rule.label,
                )
            )
    return sorted(
        (min(span), max(span), label)
        for span, priority, label in matches
        if label
        and not any(
            other > span
            or (other & span and other_priority < priority and not span > other)
            for other, other_priority, _ in matches
        )
    )


def detection_spans(row):
    return [
        (detection.first_word, detection.last_word, detection.label)
        for detection in row.detections
    ]


def assert_valid_scan_output(rows, docs):
    assert_same_rows([row[:6] for row in rows], map(base_row, docs))
    for row in rows:
        labels = row.labels.split(",")
        assert labels == sorted(set(labels)) and set(row.base_labels.split(",")) <= {
            "",
            *labels,
        }
        assert 0 <= row.score <= 1


def test_detects_base_phrases_in_sample(spark, tables):
    result = queries.license_scan(spark, tables)
    assert_no_python_or_cross_join(result)
    assert_valid_scan_output(result.collect(), load_sample_docs(tables))


def test_detects_base_phrases_in_edge_case_rows(spark, tmp_path):
    texts = [
        "MIT_LICENSE mit-license",
        "mİt license mit licenses émit license",
        "mit license",
        *NOTICES,
    ]
    docs = edge_case_docs() + [
        Doc(i, text) for i, text in enumerate([*texts, "Apache License " * 20_000])
    ]
    create_docs_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    assert_valid_scan_output(queries.license_scan(spark, str(tmp_path)).collect(), docs)


def test_assigns_most_specific_labels_to_notices(spark):
    result = licenses.scan(
        create_docs_df(spark, [Doc(0, text) for text in [*NOTICES, " ".join(NOTICES)]])
    )
    assert_extra_columns_preserved(result, replaced=["n_words", "score"])
    for row in result.collect():
        assert detection_spans(row) == brute_force_detections(row.text, RULES)
        assert (
            row.text not in NOTICES
            or [detection.label for detection in row.detections] == NOTICES[row.text]
        )


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = ["b c", "a b", "c", "a b", "c( a){2,9}", "a a"]
    rules = [
        Rule(f"rule{i}", (pattern[0],), pattern, 1.0)
        for i, pattern in enumerate(patterns)
    ]
    texts = ["a b c", "a b", "c a a a a a a a a b c a b", "a a a b c c a a " * 40]
    for row in licenses.scan(
        create_docs_df(spark, [Doc(0, text) for text in texts]), rules
    ).collect():
        assert detection_spans(row) == brute_force_detections(row.text, rules)


@pytest.mark.parametrize("start", range(0, len(RULES), 50))
@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data())
def test_every_rule_match_contains_a_keyword(start, data):
    for rule in RULES[start : start + 50]:
        assert set(
            data.draw(st.from_regex(rule.pattern, fullmatch=True)).split(" ")
        ) & set(rule.keywords), rule


def test_empty_input_returns_no_rows(spark):
    assert licenses.scan(create_docs_df(spark, [])).collect() == []
