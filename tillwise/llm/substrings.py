"""Deduplicate substrings across the corpus using recompression, keeping the first occurrence.

1. Recompress each text and select one high-level symbol per window as its anchor. Shuffle the
   anchors (about one per eight words) to find those that occur once, and keep their windows.
2. Compare windows with shared anchors by 64-bit fingerprint, and keep the first occurrence of each.
3. Remove all other windows.

Both shuffles use map-side partial aggregation, so even a passage found in a third of all documents
produces only one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import WordBatch, arrow_type, expand_spans, window_hashes
from tillwise.llm.columns import (
    DOCUMENT_KEY,
    join_lookup,
    document_key,
    sanitized_text,
    with_struct_fields,
)
from tillwise.llm.execution import materialize, use_small_batches
from tillwise.llm.recompression import select_anchors

# A span is up to ``width`` consecutive windows of one text, encoded as first * (width + 1) + n_windows.
_SPAN_SCHEMA = "doc_id bigint, text_tag bigint, name bigint, span bigint"
_RESULT_SCHEMA = "struct<text: string, n_words: bigint, n_removed: bigint, removed: array<struct<start: int, end: int>>>"


def _build_span_batch(
    batch: pa.RecordBatch,
    row_indices: np.ndarray,
    hashes: np.ndarray,
    spans: np.ndarray,
) -> pa.RecordBatch:
    keys = batch.select(DOCUMENT_KEY).take(row_indices)
    return keys.append_column("name", pa.array(hashes.view(np.int64))).append_column(
        "span", pa.array(spans)
    )


def _anchored_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = WordBatch.of(batch["text"])
        anchors = select_anchors(words, width)
        row_indices = words.owner[anchors.first]
        spans = (
            (anchors.first - words.bounds[row_indices]) * (width + 1)
            + anchors.last
            - anchors.first
            + 1
        )
        yield _build_span_batch(batch, row_indices, anchors.name, spans)


def _window_starts_outside_spans(
    words: WordBatch, spans: pa.ListArray, width: int
) -> np.ndarray:
    """Return the start positions in the batch of windows not covered by their text's spans."""
    is_outside = np.arange(len(words.owner)) + width <= words.bounds[words.owner + 1]
    first, n_windows = np.divmod(spans.flatten().to_numpy(), width + 1)
    is_outside[
        expand_spans(
            words.bounds[pc.list_parent_indices(spans).to_numpy()] + first, n_windows
        )
    ] = False
    return np.flatnonzero(is_outside)


def _fingerprint_candidate_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = WordBatch.of(batch["text"])
        starts = _window_starts_outside_spans(words, batch["spans"], width)
        row_indices = words.owner[starts]
        fingerprints = window_hashes(words.hashes(), width)[starts]
        yield _build_span_batch(
            batch,
            row_indices,
            fingerprints,
            (starts - words.bounds[row_indices]) * (width + 1) + 1,
        )


def _remove_word_ranges(text: str, ranges: np.ndarray) -> str:
    """Remove the words in the given ranges, along with their trailing whitespace."""
    data = np.frombuffer(text.encode(), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.append(
        np.flatnonzero(np.diff(in_word, prepend=False) & in_word), len(data)
    )
    return b"".join(np.split(data, word_starts[ranges.ravel()])[::2]).decode()


def _remove_spans(
    texts: pa.Array, spans_to_keep: pa.ListArray, width: int
) -> Iterator[tuple]:
    words = WordBatch.of(texts)
    dup_starts = _window_starts_outside_spans(words, spans_to_keep, width)
    starts_by_text = np.split(
        dup_starts - words.bounds[words.owner[dup_starts]],
        np.searchsorted(dup_starts, words.bounds[1:-1]),
    )
    for text, n_words, starts in zip(
        texts.to_pylist(), np.diff(words.bounds).tolist(), starts_by_text
    ):
        if not len(starts):
            yield text, n_words, 0, []
            continue
        is_range_start = np.diff(starts, prepend=-width - 1) > width
        ranges = np.column_stack(
            [starts[is_range_start], starts[np.roll(is_range_start, -1)] + width]
        )
        yield _remove_word_ranges(text, ranges), n_words, int(
            np.diff(ranges).sum()
        ), list(map(tuple, ranges.tolist()))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    return materialize(
        spans.groupBy(*DOCUMENT_KEY).agg(F.collect_list("span").alias("spans"))
    )


def remove_duplicate_substrings(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove from ``text`` every word covered by a window of ``width`` words that duplicates an earlier window.

    Windows are ordered by ``doc_id``, then by start position, and are compared on the original input.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed`` (half-open ranges of word indices).
    The remaining text keeps its formatting.

    Null text and text shorter than one window are unchanged. Duplicate rows are treated as one
    document and get the same result. Null ids sort last, and different texts with the same id are
    ordered by hash.
    """
    if not 1 <= width <= 10_000:
        raise ValueError("width must be between 1 and 10,000.")
    use_small_batches(docs.sparkSession)
    texts = docs.select(*document_key(), sanitized_text().alias("text"))

    anchored_spans = texts.mapInArrow(
        partial(_anchored_spans, width=width), _SPAN_SCHEMA
    )
    location_aggs = (F.max(name).alias(name) for name in (*DOCUMENT_KEY, "span"))
    unique_spans = _group_spans_by_document(
        anchored_spans.groupBy("name")
        .agg(F.count("*").alias("n"), *location_aggs)
        .filter("n = 1")
    )

    candidates = join_lookup(texts, unique_spans, DOCUMENT_KEY, "left").mapInArrow(
        partial(_fingerprint_candidate_windows, width=width), _SPAN_SCHEMA
    )
    earliest = F.min(F.struct(F.isnull("doc_id"), *DOCUMENT_KEY, "span")).alias(
        "earliest"
    )
    first_occurrences = _group_spans_by_document(
        candidates.groupBy("name").agg(earliest).select("earliest.*")
    )

    retained_spans = (
        unique_spans.union(first_occurrences)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.flatten(F.collect_list("spans")).alias("removed"))
    )
    result_type = arrow_type(_RESULT_SCHEMA)

    @F.arrow_udf(_RESULT_SCHEMA)
    def deduplicate_udf(text_batch: pa.Array, spans_to_keep: pa.Array) -> pa.Array:
        return pa.array(
            list(_remove_spans(text_batch, spans_to_keep, width)), result_type
        )

    # The retained spans are joined under the output column name "removed" to avoid overwriting any other column.
    return with_struct_fields(
        join_lookup(docs, retained_spans, document_key(), "left"),
        deduplicate_udf(F.make_valid_utf8("text"), "removed"),
    )
