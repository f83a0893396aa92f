"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded counts.

    P(w | uv) = (c(uvw) - D(c(uvw)) + mass(uv) * P(w | v)) / c(uv)

There are three discounts D per order, and ``mass(uv)`` is the total discounted from trigrams that start
with ``uv``. ``P(w | v)`` and ``P(w)`` apply the same formula to continuation counts: the number of distinct
words preceding ``vw`` and ``w``. A text's first word has no longer history, so its bigram keeps its raw count.

A text's log probability is a sum of per-word terms and three corrections: for a seen bigram ``vw``,
for a seen trigram ``uvw``, and for ``vw`` as the next word's context. All three are stored in the shard of
``vw``, so one join retrieves them. Statistics are broadcast only for a bounded set of frequent (head) words.
Those of the remaining (tail) words are joined to the shards of their bigrams and supply a fourth correction.
The vocabulary and the n-gram counts grow with the corpus; neither is pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import column
from tillwise.llm.batches import run_starts
from tillwise.llm.columns import quoted, sanitized_text
from tillwise.llm.execution import materialize, use_small_batches
from tillwise.llm.ngrams import (
    EDGE,
    HEAD_WORDS,
    MESSAGE_SCHEMA,
    NO_WORD,
    RADIX,
    VOCABULARY,
    ShardLayout,
    Message,
    from_batches,
    pack,
    pair_keys,
    plan_layout,
    to_batch,
    tokens,
    trigram_keys,
    unpack,
)

SHARD_WORDS = 750_000
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Message kinds: a shard's tail words, contexts or trigrams; a batch's lookup requests/responses or document rows.
_WORDS, _CONTEXTS, _TRIGRAMS, _LOOKUP, _ROSTER = range(5)
# A word's continuation count, then the total count and count profile of the bigrams that start with it.
_WORD_COUNTS = ("n_contexts", "total", "once", "twice", "more")
# Corrections are fixed-point integers in this unit, so their sum does not depend on arrival order.
_LOG_UNIT = 2.0**-20


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if min(n1, n2, n3) > 0:
        ratio = n1 / (n1 + 2 * n2)
        estimates = np.array(
            [
                0,
                1 - 2 * ratio * n2 / n1,
                2 - 3 * ratio * n3 / n2,
                3 - 4 * ratio * n4 / n3,
            ]
        )
        if estimates[1:].min() > 0:
            return estimates
    return np.array(FALLBACK_DISCOUNTS)


def _counts_of_counts(counts: np.ndarray) -> list[int]:
    return [int((counts == count).sum()) for count in range(1, 5)]


def _count_profiles(
    group_idx: np.ndarray, counts: np.ndarray, n_groups: int = 0
) -> np.ndarray:
    return np.array(
        [
            np.bincount(group_idx, np.minimum(counts, 3) == bucket, n_groups)
            for bucket in (1, 2, 3)
        ],
        np.int32,
    )


def _merge_trigram_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Merge matrices with rows (first, second, third, count), summing counts into one column per distinct trigram."""
    trigrams = np.concatenate(partial_counts, axis=1)
    keys, inverse = np.unique(
        trigram_keys(pair_keys(*trigrams[:2]), trigrams[2]), return_inverse=True
    )
    merged = np.empty((4, len(keys)), np.int64)
    merged[:3, inverse], merged[3] = trigrams[:3], np.bincount(inverse, trigrams[3])
    return merged


def _emit_trigram_counts(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Count each batch's trigrams and route the counts to shards by context."""
    for batch in batches:
        first, second, third = layout.trigrams(tokens(batch["text"])[0])
        yield layout.route(
            _TRIGRAMS,
            *_merge_trigram_counts(
                [np.array([first, second, third, np.ones_like(third)])]
            ),
        )


def _sum_counts(messages: Iterator[Message], layout: ShardLayout) -> np.ndarray:
    """Aggregate a shard's counts incrementally, so a frequent context only needs memory for its distinct trigrams."""
    partial_counts = [np.zeros((4, 0), np.int64)]
    n_buffered = 0
    for message in messages:
        partial_counts.append(layout.read(message))
        n_buffered += partial_counts[-1].shape[1]
        if n_buffered > SHARD_WORDS:
            partial_counts = [_merge_trigram_counts(partial_counts)]
            n_buffered = 0
    return _merge_trigram_counts(partial_counts)


def _sort_by_pair(trigrams: np.ndarray) -> np.ndarray:
    """Sort the columns in place, by the key of their first two rows and then by the third row."""
    sort_idx = np.lexsort((trigrams[2], pair_keys(*trigrams[:2])))
    for row in trigrams:
        row[:] = row[sort_idx]
    return trigrams


def _emit_context_profiles(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Attach each trigram's context profile and route it to the shard of its last two words.

    A profile counts the words that follow the context 1, 2 and 3+ times. Its dot product with the discounts is the mass.
    """
    first, second, third, counts = _sort_by_pair(
        _sum_counts(from_batches(batches), layout)
    )
    is_context_start = run_starts(first, second)
    context_idx = np.cumsum(is_context_start) - 1
    profile = _count_profiles(context_idx, counts)
    is_full_context = first[is_context_start] != NO_WORD
    if is_full_context.any():
        # Context keys are omitted: they match the shard's bigrams that do not end a text, in the same order.
        content = pack(
            np.cumsum(np.bincount(context_idx, counts)[is_full_context]),
            *profile[:, is_full_context],
        )
        yield to_batch(
            [Message(layout.shard(first[:1], second[:1]).item(), _CONTEXTS, 0, content)]
        )

    sort_idx = np.argsort(trigram_keys(pair_keys(second, third), first))
    trigrams = (row[sort_idx] for row in (second, third, first, counts))
    yield layout.route(_TRIGRAMS, *trigrams, *profile[:, context_idx[sort_idx]])


def _bigram_counts(trigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct suffix bigrams, their Kneser-Ney counts, and each trigram's bigram index."""
    second, third, first, counts = trigrams[:4]
    is_start = run_starts(second, third)
    bigram_idx = np.cumsum(is_start) - 1
    return (
        trigrams[:2, is_start],
        np.bincount(bigram_idx, np.where(first == NO_WORD, counts, 1)).astype(np.int64),
        bigram_idx,
    )


def _build_shard(messages: pa.Table, layout: ShardLayout) -> pa.Table:
    """Merge a shard's trigrams into one row, with the bigram and trigram counts of counts in its ``rare`` column."""
    is_trigram = column(messages, "kind") == _TRIGRAMS
    chunks = map(layout.read, from_batches(messages.filter(is_trigram).to_batches()))
    trigrams = _sort_by_pair(np.concatenate([*chunks], axis=1))
    count_freqs = [
        _counts_of_counts(counts)
        for counts in (_bigram_counts(trigrams)[1], trigrams[3, trigrams[2] != NO_WORD])
    ]
    shard = to_batch(
        from_batches(
            [
                layout.route(_TRIGRAMS, *trigrams),
                *messages.filter(~is_trigram).to_batches(),
            ]
        )
    )
    return pa.table(shard).append_column(
        "rare", pa.array([count_freqs] + [None] * (len(shard) - 1))
    )


def _word_counts(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's partial ``_WORD_COUNTS`` for every word in its bigrams."""
    for message in from_batches(batches):
        bigrams, counts, _ = _bigram_counts(layout.read(message))
        words, (left, right) = np.unique(bigrams, return_inverse=True)
        n_words = len(words)
        partial_counts = (
            np.bincount(right, None, n_words),
            np.bincount(left, counts, n_words),
            *_count_profiles(left, counts, n_words),
        )
        yield pa.record_batch(
            [words, *np.array(partial_counts, np.int64)], ["token", *_WORD_COUNTS]
        )


def _tail_words(
    batches: Iterator[pa.RecordBatch], layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct tail words in each shard's bigrams."""
    for message in from_batches(batches):
        bigrams = layout.read(message)[:2]
        words = np.unique(bigrams[bigrams < 0])
        yield pa.record_batch(
            {"shard": np.full(len(words), message.shard), "token": words}
        )


def _pack_words(words: pa.Table) -> pa.Table:
    words = words.sort_by("token")
    content = pack(*(column(words, name) for name in ("token", *_WORD_COUNTS)))
    return pa.table(to_batch([Message(words["shard"][0].as_py(), _WORDS, 0, content)]))


class UnigramStats(NamedTuple):
    """Unigram discounts, the total continuation count, and the probability of an ``unseen`` word."""

    discount: np.ndarray
    total: int
    unseen: float

    @classmethod
    def of(cls, words: DataFrame) -> UnigramStats:
        """Aggregate the vocabulary, spreading the discounted mass uniformly over all words and at least one unseen word."""
        count_exprs = (
            F.count_if(F.col("n_contexts") == count) for count in range(1, 5)
        )
        n_words, total, n1, n2, n3, n4 = words.select(
            F.count("*"), F.sum("n_contexts"), *count_exprs
        ).first()
        discount = estimate_discounts(n1, n2, n3, n4)
        backoff = (
            _discount_mass(np.array([n1, n2, n_words - n1 - n2]), discount) / total
            if total
            else 1.0
        )
        return cls(discount, total or 1, backoff / max(n_words + 1, VOCABULARY))


def _word_tables(
    counts: np.ndarray, unigrams: UnigramStats, bigram_discount: np.ndarray
) -> np.ndarray:
    """Compute ``P(w)``, ``mass(v)`` and the backoff ``mass(v) / c(v)`` (1 for unseen ``v``) from ``_WORD_COUNTS`` rows."""
    n_contexts, total, mass = *counts[:2], _discount_mass(counts[2:], bigram_discount)
    unigram_prob = (
        n_contexts - unigrams.discount[np.minimum(n_contexts, 3)]
    ) / unigrams.total + unigrams.unseen
    backoff = np.divide(mass, total, out=np.ones(len(total)), where=total > 0)
    return np.array([unigram_prob, mass, backoff], np.float32)


class _Corrections:
    """Lookup table of fixed-point log-probability corrections. Missing keys return 0."""

    def __init__(self, keys: np.ndarray, log_corrections: np.ndarray) -> None:
        sort_idx = np.argsort(keys, kind="stable")
        self._keys = keys[sort_idx]
        self._units = np.rint(log_corrections[sort_idx] / _LOG_UNIT).astype(np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys[:-1], keys)
        return self._units[indices] * (self._keys[indices] == keys)


class ModelStats(NamedTuple):
    """Bounded-size model state sent to every task. The last column of ``head_tables`` represents unseen words."""

    layout: ShardLayout
    head_tables: Broadcast
    unigrams: UnigramStats
    bigram_discount: np.ndarray
    trigram_discount: np.ndarray


def _discount_mass(profile: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return sum(discount * n_words for discount, n_words in zip(discounts[1:], profile))


def _log_backoffs(message: Message, figures: ModelStats) -> np.ndarray:
    """Return the log backoff weight of each trigram context in a shard."""
    contexts = unpack(message.content)
    return np.log(
        _discount_mass(contexts[1:], figures.trigram_discount)
        / np.diff(contexts[0], prepend=0)
    )


def _tail_word_corrections(
    tail_counts: np.ndarray, figures: ModelStats
) -> _Corrections:
    """Compute log-probability ratios of a shard's tail words to unseen words, including each word's backoff weight."""
    unigram_prob, _, backoff = _word_tables(
        tail_counts[1:], figures.unigrams, figures.bigram_discount
    ).astype(float)
    return _Corrections(
        tail_counts[0], np.log(unigram_prob * backoff / figures.unigrams.unseen)
    )


def _lookup_word_tables(
    words: np.ndarray, tail_counts: np.ndarray, figures: ModelStats
) -> np.ndarray:
    """Look up the ``_word_tables`` values for words in the broadcast head or in a shard's ``tail_counts``."""
    tables = figures.head_tables.value[:, np.maximum(words, -1)]
    tail_idx = np.searchsorted(tail_counts[0], words[words < 0])
    tables[:, words < 0] = _word_tables(
        tail_counts[1:, tail_idx], figures.unigrams, figures.bigram_discount
    )
    return tables


def _ngram_corrections(
    message: Message,
    tail_counts: np.ndarray,
    log_backoffs: np.ndarray,
    figures: ModelStats,
) -> tuple[_Corrections, _Corrections]:
    """Compute log-probability ratios of a shard's bigrams and trigrams to unseen ones, including bigram backoff weights."""
    trigrams = figures.layout.read(message)
    (second, third), counts, bigram_idx = _bigram_counts(trigrams)
    (_, mass, backoff), unigram_prob = (
        _lookup_word_tables(second, tail_counts, figures),
        _lookup_word_tables(third, tail_counts, figures)[0],
    )
    gain = (
        (counts - figures.bigram_discount[np.minimum(counts, 3)]) / mass / unigram_prob
    )
    log_corrections = np.log1p(gain)
    bigram_prob = (1 + gain) * backoff * unigram_prob
    log_corrections[third != EDGE] += log_backoffs

    keys, (first, counts), discount = (
        pair_keys(second, third),
        trigrams[2:4],
        figures.trigram_discount,
    )
    gain = (
        (counts - discount[np.minimum(counts, 3)])
        / _discount_mass(trigrams[4:], discount)
        / bigram_prob[bigram_idx]
    )
    gain[first == NO_WORD] = 0
    return _Corrections(keys, log_corrections), _Corrections(
        trigram_keys(keys[bigram_idx], first), np.log1p(gain)
    )


def _emit_lookup_requests(
    batches: Iterator[pa.RecordBatch], figures: ModelStats
) -> Iterator[pa.RecordBatch]:
    """Compute baseline scores that treat all n-grams and tail words as unseen, and request corrections from the shards."""
    layout, (unigram_prob, mass, backoff) = figures.layout, figures.head_tables.value
    for batch_id, batch in enumerate(
        batches, start=TaskContext.get().partitionId() << 32
    ):
        token_hashes, n_words = tokens(batch["text"])
        (first, second, third), doc_idx = layout.trigrams(token_hashes), np.repeat(
            np.arange(len(batch)), n_words + 1
        )
        context = np.maximum(second, -1)
        word = np.maximum(third, -1)
        base_log_prob = np.bincount(
            doc_idx, np.log(backoff[context] * unigram_prob[word], dtype=np.float64)
        )
        docs = batch.drop_columns("text").append_column("n_words", pa.array(n_words))
        docs = docs.append_column("log_probability", pa.array(base_log_prob))
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(stream, docs.schema) as writer:
            writer.write_batch(docs)
        docs_shard = hash((batch_id,)) % layout.n_shards
        yield to_batch(
            [Message(docs_shard, _ROSTER, batch_id, stream.getvalue().to_pybytes())]
        )

        lookup_idx = np.flatnonzero(
            (third < 0) | ((mass[word] > 0) & ((second < 0) | (mass[context] > 0)))
        )
        lookup_idx = lookup_idx[
            np.argsort(trigram_keys(pair_keys(second, third), first)[lookup_idx])
        ]
        yield layout.route(
            _LOOKUP,
            second[lookup_idx],
            third[lookup_idx],
            first[lookup_idx],
            doc_idx[lookup_idx],
            batch=batch_id,
        )


def _resolve_lookup_requests(
    batches: Iterator[pa.RecordBatch], figures: ModelStats
) -> Iterator[pa.RecordBatch]:
    """Join one shard's counts with its stream of trigram lookup requests. The counts must arrive first."""
    log_backoffs = np.zeros(1)
    tail_counts = np.zeros((1 + len(_WORD_COUNTS), 0), np.int64)
    words = bigrams = trigrams = _Corrections(np.array([-1]), log_backoffs)
    for batch in batches:
        responses = []
        for message in from_batches([batch]):
            if message.kind == _WORDS:
                tail_counts = unpack(message.content)
                words = _tail_word_corrections(tail_counts, figures)
            elif message.kind == _CONTEXTS:
                log_backoffs = _log_backoffs(message, figures)
            elif message.kind == _TRIGRAMS:
                bigrams, trigrams = _ngram_corrections(
                    message, tail_counts, log_backoffs, figures
                )
            elif message.kind == _LOOKUP:
                second, third, first, doc_idx = figures.layout.read(message)
                suffix_keys = pair_keys(second, third)
                sums = np.bincount(
                    doc_idx,
                    words[third]
                    + bigrams[suffix_keys]
                    + trigrams[trigram_keys(suffix_keys, first)],
                )
                responses.append(
                    message._replace(
                        content=pack(np.flatnonzero(sums), sums[sums != 0])
                    )
                )
            else:
                responses.append(message)
        yield to_batch(responses)


def _aggregate_perplexity(messages: pa.Table) -> pa.Table:
    kinds = column(messages, "kind")
    contents = column(messages, "content")
    docs = pa.ipc.open_stream(contents[kinds == _ROSTER].item()).read_all()
    corrections = np.zeros(len(docs), np.int64)
    n_words = column(docs, "n_words")
    for doc_idx, sums in map(unpack, contents[kinds == _LOOKUP]):
        corrections[doc_idx] += sums
    perplexity = np.exp(
        -(column(docs, "log_probability") + corrections * _LOG_UNIT) / (n_words + 1)
    )
    return docs.drop_columns("log_probability").append_column(
        "perplexity", pa.array(perplexity, mask=n_words == 0)
    )


@dataclass(frozen=True)
class Model:
    """Materialized shards of n-gram counts and the statistics needed to convert them to probabilities."""

    counts: DataFrame
    figures: ModelStats

    def _scored(self, df: DataFrame) -> DataFrame:
        # Responses refer to row indices within a batch, so a retried task must produce the same batches.
        sorted_df = df.sortWithinPartitions(F.xxhash64("text", "others"))
        requests = sorted_df.mapInArrow(
            partial(_emit_lookup_requests, figures=self.figures), MESSAGE_SCHEMA
        )
        shuffled = self.figures.layout.deliver(
            self.counts.union(requests)
        ).sortWithinPartitions("kind")
        responses = shuffled.mapInArrow(
            partial(_resolve_lookup_requests, figures=self.figures), MESSAGE_SCHEMA
        )
        schema_df = df.selectExpr(
            "others", "bigint(NULL) AS n_words", "double(NULL) AS perplexity"
        )
        return (
            responses.groupBy("batch")
            .applyInArrow(_aggregate_perplexity, schema_df.schema)
            .select("others.*", "n_words", "perplexity")
        )

    def score(self, docs: DataFrame, passes: int = 3) -> DataFrame:
        """Replace ``text`` with ``n_words`` and ``perplexity``. Perplexity is null for null or blank text.

        Each row is scored in exactly one of the ``passes``. Each pass is materialized and its shuffle files
        released before the next starts, so more passes need less scratch space and give the same result.
        """
        if passes < 1:
            raise ValueError("There must be at least one pass.")
        use_small_batches(docs.sparkSession)
        passthrough = F.struct(
            *map(quoted, docs.drop("text", "n_words", "perplexity").columns)
        ).alias("others")
        df = docs.select(sanitized_text().alias("text"), passthrough)
        pass_id = F.pmod(F.xxhash64("text", "others"), passes)
        return reduce(
            DataFrame.union,
            [materialize(self._scored(df.filter(pass_id == i))) for i in range(passes)],
        )


def train(
    corpus: DataFrame,
    order: int = 3,
    shard_words: int = SHARD_WORDS,
    head_words: int = HEAD_WORDS,
) -> Model:
    """Train a model of ``order`` 2 or 3 by counting n-grams over the full ``text`` of every row.

    Null text is treated as empty, and duplicate rows are counted each time. An empty corpus gives a uniform model.
    ``head_words`` limits the broadcast size and does not affect the scores.
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3.")
    if not 0 <= head_words < RADIX - 1:
        raise ValueError(f"head_words must be between 0 and {RADIX - 2:,}.")
    spark = corpus.sparkSession
    use_small_batches(spark)
    texts = corpus.select(sanitized_text().alias("text"))
    layout = plan_layout(texts, order, shard_words, head_words)
    by_context = layout.deliver(
        texts.mapInArrow(partial(_emit_trigram_counts, layout=layout), MESSAGE_SCHEMA)
    )
    by_suffix = by_context.mapInArrow(
        partial(_emit_context_profiles, layout=layout), MESSAGE_SCHEMA
    )
    schema = f"{MESSAGE_SCHEMA}, rare array<array<bigint>>"
    shards = materialize(
        by_suffix.groupBy("shard").applyInArrow(
            lambda messages: _build_shard(messages, layout), schema
        )
    )

    count_freqs = shards.selectExpr(
        *(f"coalesce(sum(rare[{n}][{i}]), 0)" for n in range(2) for i in range(4))
    ).first()
    counts = shards.drop("rare")
    bigram_discount = estimate_discounts(*count_freqs[:4])
    trigram_discount = estimate_discounts(*count_freqs[4:])
    trigrams = counts.filter(F.col("kind") == _TRIGRAMS)
    schema = ", ".join(f"{name} bigint" for name in _WORD_COUNTS)
    partial_counts = trigrams.mapInArrow(
        partial(_word_counts, layout=layout), f"token bigint, {schema}"
    )
    word_counts = materialize(
        partial_counts.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in _WORD_COUNTS)
        )
    )
    tail_words = trigrams.mapInArrow(
        partial(_tail_words, layout=layout), "shard bigint, token bigint"
    )
    tail_counts = tail_words.join(
        word_counts.filter("token < 0").hint("merge"), "token"
    )
    tail_messages = materialize(
        tail_counts.groupBy("shard").applyInArrow(_pack_words, MESSAGE_SCHEMA)
    )

    # Collects at most one row per rank to the driver, regardless of corpus size.
    head_rows = word_counts.filter("token >= 0").toArrow()
    unigrams = UnigramStats.of(word_counts)
    head_counts = np.zeros((len(_WORD_COUNTS), layout.n_ranks + 1), np.int64)
    head_counts[:, column(head_rows, "token")] = [
        column(head_rows, name) for name in _WORD_COUNTS
    ]
    head_tables = spark.sparkContext.broadcast(
        _word_tables(head_counts, unigrams, bigram_discount)
    )
    return Model(
        counts.union(tail_messages),
        ModelStats(layout, head_tables, unigrams, bigram_discount, trigram_discount),
    )
