"""Detect licences and rights statements with priority-ordered regex rules.

Rules are prefiltered by keyword, so a typical document costs one set lookup per word even with
hundreds of patterns. Overlapping matches are resolved by specificity and then by rule order:
"GNU Lesser General Public License" is not also detected as the GPL. Only DataFrame operations are
used, and no shuffle is required.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import (
    let,
    struct_array_literal,
    sanitized_text,
    with_struct_fields,
    words,
)
from tillwise.llm.license_rules import RULES, Rule

# Matches digits, lowercase letters and all non-ASCII characters.
SCAN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_FIELDS = (
    "priority int, label string, pattern string, confidence double, base boolean"
)


def _prefilter_rules(tokens: Column, rules: Sequence[Rule]) -> Column:
    """Return the rules with a keyword in ``tokens``, with patterns rewritten to match position-prefixed words."""
    priorities_by_keyword = defaultdict(list)
    rule_rows = []
    for priority, rule in enumerate(rules):
        pattern = f" (?:{rule.pattern})".replace(" ", r"(?: \d+:)") + "(?= )"
        rule_rows.append((priority, rule.label, pattern, rule.confidence, rule.base))
        for keyword in rule.keywords:
            priorities_by_keyword[keyword].append(priority)
    keyword_map = F.map_from_entries(
        struct_array_literal(
            priorities_by_keyword.items(), "keyword string, priorities array<int>"
        )
    )
    matched_priorities = F.transform(
        F.array_intersect(tokens, F.map_keys(keyword_map)),
        lambda keyword: keyword_map[keyword],
    )
    rule_table = struct_array_literal(rule_rows, _RULE_FIELDS)
    return F.transform(
        F.array_distinct(F.flatten(matched_priorities)),
        lambda priority: rule_table[priority],
    )


def _find_hits(tokens: Column, candidate_rules: Column) -> Column:
    """Return all matches in text order, reading positions from word prefixes such as `` 0:the 1:mit 2:license ``."""
    indexed_tokens = F.transform(
        tokens, lambda word, i: F.concat(F.lit(" "), i.cast("string"), F.lit(":"), word)
    )
    indexed_text = F.when(
        F.size(candidate_rules) > 0,
        F.concat(F.array_join(indexed_tokens, ""), F.lit(" ")),
    )

    def parse_position(entry: Column) -> Column:
        return F.substring_index(entry, ":", 1).cast("bigint")

    def match_rule(text: Column, rule: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(text, rule.pattern, 0),
            lambda match: F.struct(
                parse_position(F.ltrim(match)).alias("first_word"),
                parse_position(F.substring_index(match, " ", -1)).alias("last_word"),
                *(
                    rule[name].alias(name)
                    for name in ("priority", "label", "confidence", "base")
                ),
            ),
        )

    return let(
        indexed_text,
        lambda text: F.sort_array(
            F.flatten(F.transform(candidate_rules, lambda rule: match_rule(text, rule)))
        ),
    )


def _hit_length(hit: Column) -> Column:
    return hit.last_word - hit.first_word + 1


def _encloses(outer: Column, inner: Column) -> Column:
    is_contained = (outer.first_word <= inner.first_word) & (
        inner.last_word <= outer.last_word
    )
    return is_contained & (_hit_length(outer) > _hit_length(inner))


def _suppresses(other: Column, hit: Column) -> Column:
    overlaps = (other.first_word <= hit.last_word) & (hit.first_word <= other.last_word)
    return _encloses(other, hit) | (
        overlaps & (other.priority < hit.priority) & ~_encloses(hit, other)
    )


def _drop_suppressed_hits(hits: Column) -> Column:
    """Return the labelled hits that are not suppressed by another hit.

    A rule matches at most once per start position, so the index distance between overlapping hits is
    bounded by the longest hit's length times the number of matching rules. Searching only that radius
    keeps the cost linear in the number of hits.
    """
    n_rules = F.size(F.array_distinct(hits.priority))
    search_radius = F.least(
        F.array_max(F.transform(hits, _hit_length)) * n_rules, F.size(hits)
    ).cast("int")

    def should_keep(hit: Column, i: Column, radius: Column) -> Column:
        nearby_hits = F.slice(
            hits, F.greatest(i + 1 - radius, F.lit(1)), 2 * radius + 1
        )
        return hit.label.isNotNull() & ~F.exists(
            nearby_hits, lambda other: _suppresses(other, hit)
        )

    return let(
        search_radius,
        lambda radius: F.filter(hits, lambda hit, i: should_keep(hit, i, radius)),
    )


def _build_scan_result(tokens: Column, hits: Column, detections: Column) -> Column:
    base_hits = F.filter(hits, lambda hit: hit.base)
    return F.struct(
        F.size(tokens).cast("bigint").alias("n_words"),
        base_hits.alias("base_hits"),
        detections.alias("detections"),
        F.sort_array(F.array_union(base_hits.label, detections.label)).alias("labels"),
        F.coalesce(F.array_max(detections.confidence), F.lit(0.0)).alias("score"),
    )


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full ``text`` of each document and append the licence detection columns.

    ``detections`` holds the matches that are neither enclosed by another match nor partially overlapped
    by an earlier rule, and ``score`` is their maximum confidence. ``base_hits`` holds all base rule
    matches, including suppressed ones. ``labels`` holds the distinct labels of both. Positions are
    zero-based word indices, and ``n_words`` is the word count. Only ASCII letters are lowercased.

    Null or empty text yields no words, no labels and a score of 0. Duplicate rows are preserved.
    """

    def scan_tokens(tokens: Column) -> Column:
        all_hits = let(
            _prefilter_rules(tokens, rules),
            lambda candidate_rules: _find_hits(tokens, candidate_rules),
        )
        return let(
            all_hits,
            lambda hits: let(
                _drop_suppressed_hits(hits),
                lambda detections: _build_scan_result(tokens, hits, detections),
            ),
        )

    lowercase_text = F.translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs, let(words(lowercase_text, SCAN_WORD_PATTERN), scan_tokens)
    )
