"""Quality rules with adaptive thresholds per language and source.

Typical word length and symbol frequency differ between, say, German legal text and English forums.
Each signal's quartiles are therefore estimated per language and source with mergeable quantile
sketches, and extreme outliers are rejected. Unlike a fixed percentile cutoff, interquartile range
(IQR) bounds reject nothing from a clean source. Only DataFrame operations are used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    join_lookup,
    document_key,
    let,
    sanitized_text,
    with_struct_fields,
    words,
)
from tillwise.runtime import broadcast_if_small, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUP_KEY = ("lang", "source")

_WINDOW = 3
_SKETCH_ACCURACY = 2000


class QualitySignal(NamedTuple):
    """A ratio of quality counts. ``least_spread`` is a floor on the IQR for groups with almost no variation."""

    name: str
    formula: str
    least_spread: float
    two_sided: bool = False


SIGNALS = (
    QualitySignal(
        "word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True
    ),
    QualitySignal("symbols", "try_divide(n_symbols, n_words)", 0.03),
    QualitySignal("capitals", "try_divide(n_capitals, word_chars)", 0.06),
    QualitySignal("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.125),
    QualitySignal("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1),
)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""
    n_ngrams = F.size(tokens) - (_WINDOW - 1)

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(" ", *(tokens[start + offset] for offset in range(_WINDOW)))
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.text == F.get(sorted_ngrams, index - 1).text) | (
                ngram.text == F.get(sorted_ngrams, index + 1).text
            )

        positions = F.transform(
            F.filter(sorted_ngrams, is_duplicate).start,
            lambda start: F.sequence(start, start + _WINDOW - 1),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    ngrams = F.transform(F.sequence(F.lit(0), n_ngrams - 1), build_ngram)
    return F.when(
        n_ngrams > 1, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def _quality_counts(text: Column, tokens: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def with_quality_counts(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules, computed over the full text without a shuffle.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (lines containing a word), ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words covered by repeated trigrams). ``base_failed`` flags texts that are too
    short or too repetitive regardless of source. Null or blank text gets zero counts and fails.
    """

    def compute_counts(text: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return let(
            words(text),
            lambda tokens: let(
                lines,
                lambda nonblank_lines: _quality_counts(text, tokens, nonblank_lines),
            ),
        )

    failure_condition = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_struct_fields(docs, let(sanitized_text(), compute_counts)).withColumn(
        "base_failed", F.expr(failure_condition)
    )


def _iqr_bounds(signal: QualitySignal, iqr_multiplier: float) -> Column:
    value = F.when(~F.col("base_failed"), F.expr(signal.formula))
    quartiles = F.percentile_approx(value, [0.25, 0.75], _SKETCH_ACCURACY)
    margin = iqr_multiplier * F.greatest(
        quartiles[1] - quartiles[0], F.lit(signal.least_spread)
    )
    low = quartiles[0] - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high")).alias(
        signal.name
    )


def fit(
    doc_counts: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Return ``(lang, source, thresholds)`` rows, with each signal's bounds ``iqr_multiplier`` IQRs beyond its quartiles.

    Uses all documents that pass the base rules. A source with fewer than ``min_documents`` of them
    falls back to its language's thresholds, and a language with too few falls back to the corpus
    thresholds. Null languages and sources form their own groups. Sketches are merged before the
    shuffle, so a skewed source adds no extra cost.
    """
    group_stats = stage(
        doc_counts.rollup(*GROUP_KEY).agg(
            F.grouping_id().alias("level"),
            F.count_if(~F.col("base_failed")).alias("n_documents"),
            F.struct(
                *(_iqr_bounds(signal, iqr_multiplier) for signal in SIGNALS)
            ).alias("fences"),
        )
    )
    reliable_bounds = F.when(F.col("n_documents") >= min_documents, F.col("fences"))
    source_bounds = group_stats.filter("level = 0").select(
        *GROUP_KEY, reliable_bounds.alias("of_source")
    )
    language_bounds = group_stats.filter("level = 1").select(
        "lang", reliable_bounds.alias("of_language")
    )
    corpus_bounds = group_stats.filter("level = 3").select("fences").scalar()
    return join_lookup(source_bounds, language_bounds, ["lang"]).select(
        *GROUP_KEY,
        F.coalesce("of_source", "of_language", corpus_bounds).alias("thresholds"),
    )


def apply_thresholds(doc_counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add the ``thresholds``, ``failed_rules`` and ``kept`` columns.

    Thresholds are inclusive. If a language and source have no thresholds, only the base rules apply.
    """

    def name_if_failed(signal: QualitySignal) -> Column:
        bounds = F.col("thresholds")[signal.name]
        return F.when(
            ~F.expr(signal.formula).between(bounds.low, bounds.high), signal.name
        )

    return (
        join_lookup(doc_counts, broadcast_if_small(thresholds), GROUP_KEY, "left")
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(name_if_failed, SIGNALS)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def evaluate_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Fit and apply the thresholds, scanning the texts once. Returns all rows, including duplicates, without ``text``."""
    doc_counts = stage(with_quality_counts(docs).drop("text"))
    return apply_thresholds(doc_counts, fit(doc_counts, iqr_multiplier, min_documents))


def filter_by_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 30
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` keeps, preserving all columns."""
    evaluated = evaluate_quality(
        docs.select(*document_key(), *GROUP_KEY, "text"), iqr_multiplier, min_documents
    )
    rejected = stage(
        evaluated.filter("NOT kept").select(*DOCUMENT_KEY, *GROUP_KEY).distinct()
    )
    return join_lookup(
        docs, broadcast_if_small(rejected), [*document_key(), *GROUP_KEY], "anti"
    )
