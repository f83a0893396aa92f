"""Encode word trigrams as integers and serialize them into messages for a sharded model.

One row per n-gram would shuffle several times the corpus size. Instead, the most frequent words (the head)
get ids in descending frequency order, so most ids are small, and each batch sends one compressed list per
shard. All other words (the tail) are identified by fingerprints: negative integers holding a 63-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.arrays import column
from tillwise.llm.batches import (
    WordBatch,
    pair_hash,
    positions_in_runs,
    run_starts,
    splitmix64,
)
from tillwise.llm.execution import materialize
from tillwise.runtime import get_parallelism

# Assumed vocabulary size, unless the trusted corpus has more words. Determines the out-of-vocabulary probability.
VOCABULARY = 2_097_143
# Maximum number of words whose statistics are broadcast. The rest are joined, with the same result.
HEAD_WORDS = 1_000_000
# A prime larger than any rank, so the shard of the pair ``left * RADIX + right`` depends on both words.
RADIX = 2_097_143
# The text boundary token, and the padding token for the missing context of a text's first word.
EDGE, NO_WORD = 0, RADIX
MESSAGE_SCHEMA = "shard bigint, kind bigint, batch bigint, content binary"

_TOKEN_BITS = NO_WORD.bit_length()
_FILTER_CELLS = 1 << 20
_MESSAGE_TYPE = pa.struct(
    {
        "shard": pa.int64(),
        "kind": pa.int64(),
        "batch": pa.int64(),
        "content": pa.binary(),
    }
)


class Message(NamedTuple):
    """A payload sent to a shard, or from a shard to a batch of documents."""

    shard: int
    kind: int
    batch: int
    content: bytes


def to_batch(messages: Iterable[Message]) -> pa.RecordBatch:
    """Convert messages to a record batch matching ``MESSAGE_SCHEMA``."""
    return pa.RecordBatch.from_struct_array(pa.array(list(messages), _MESSAGE_TYPE))


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Message]:
    """Iterate over the messages in record batches matching ``MESSAGE_SCHEMA``."""
    return (Message(**row) for batch in batches for row in batch.to_pylist())


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Compress mostly ascending keys and columns of whole numbers, byte position by byte position."""
    columns = [
        array.astype("<i8").view("<u8") for array in (np.diff(keys, prepend=0), *values)
    ]
    widths = [(int(array.max(initial=1)).bit_length() + 7) // 8 for array in columns]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(sum(widths) * len(keys))
    blocks = [
        compressor.compress(array.view(np.uint8)[offset::8].tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for array, width in zip(columns, widths)
        for offset in range(width)
    ]
    return b"".join([bytes([len(widths), *widths]), *blocks, compressor.flush()])


def unpack(content: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into a matrix with one row for the keys and one per value column."""
    widths = list(content[1 : 1 + content[0]])
    compressed = content[1 + content[0] :]
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        sum(widths), -1
    )
    table = np.zeros((len(widths), planes.shape[1]), "<i8")
    destinations = (
        (row, offset) for row, width in zip(table, widths) for offset in range(width)
    )
    for (row, offset), plane in zip(destinations, planes):
        row.view(np.uint8)[offset::8] = plane
    np.cumsum(table[0], out=table[0])
    return table


def _fingerprints(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pair_hash(splitmix64(left), right).view(np.int64) | np.iinfo(np.int64).min


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word fingerprints, with ``EDGE`` around each text, and each text's word count.

    The third and later consecutive occurrences of a word each get a distinct token. Otherwise a text
    that only repeats a common word would score as more fluent than any real text.
    """
    words = WordBatch.of(texts)
    hashes = words.hashes()
    repeat_indices = np.maximum(positions_in_runs(run_starts(hashes, words.owner)), 1)
    stream = np.full(len(hashes) + len(texts) + 1, EDGE)
    stream[np.arange(len(hashes)) + words.owner + 1] = _fingerprints(
        hashes, repeat_indices
    )
    return stream, np.diff(words.bounds)


def _combine_keys(left: np.ndarray, right: np.ndarray, radix: int) -> np.ndarray:
    keys = left * radix + right
    tail_indices = np.flatnonzero((left | right) < 0)
    keys[tail_indices] = _fingerprints(left[tail_indices], right[tail_indices])
    return keys


def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each token pair as one integer key: the packed ranks, or a fingerprint if either token is in the tail."""
    return _combine_keys(left, right, RADIX)


def trigram_keys(bigram_keys: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
    """Combine each bigram key with the trigram's remaining token into one integer key, as in ``pair_keys``."""
    return _combine_keys(bigram_keys, token_ids, 1 << _TOKEN_BITS)


def _shard_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.where(right < 0, right, np.where(left < 0, left, left * RADIX + right))


@dataclass(frozen=True)
class Lexicon:
    """The sorted ``head`` fingerprints, their ``ranks``, and a Bloom filter of all ``trusted`` words.

    The filter is only an optimization to reduce lookups: a false positive is looked up in its shard and not found.
    """

    head: np.ndarray
    ranks: np.ndarray
    trusted: np.ndarray

    def number(self, stream: np.ndarray) -> np.ndarray:
        """Map head words to their ranks and Bloom filter misses to the last rank plus one. Others are unchanged."""
        encoded = pa.array(stream).dictionary_encode()
        unique_tokens = encoded.dictionary.to_numpy()
        head_indices = np.searchsorted(self.head[:-1], unique_tokens)
        in_filter = (
            self.trusted[(unique_tokens >> 6) % _FILTER_CELLS] >> (unique_tokens & 63)
            & 1
        )
        fallback_ids = np.where(in_filter, unique_tokens, len(self.head))
        return np.where(
            self.head[head_indices] == unique_tokens,
            self.ranks[head_indices],
            fallback_ids,
        )[encoded.indices.to_numpy()]


@dataclass(frozen=True)
class ShardLayout:
    """Defines how an n-gram model of a given ``order`` encodes tokens and partitions token pairs across shards."""

    order: int
    lexicon: Broadcast
    n_ranks: int
    n_shards: int

    def trigrams(self, stream: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first, second and third token ids of the trigram ending at each word and end-of-text token."""
        token_ids = self.lexicon.value.number(stream)
        second, third = token_ids[:-1], token_ids[1:]
        return (
            np.where((second == EDGE) | (self.order < 3), NO_WORD, np.roll(second, 1)),
            second,
            third,
        )

    def shard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the shard id of each pair. Pairs that end in the same tail word are co-located."""
        return _shard_keys(left, right) % self.n_shards

    def route(
        self,
        kind: int,
        left: np.ndarray,
        right: np.ndarray,
        *values: np.ndarray,
        batch: int = 0,
    ) -> pa.RecordBatch:
        """Serialize pairs and their values into one message per shard, preserving their order.

        A pair's shard key is its last tail word, with the other word stored in ``before`` or ``after``, or
        its packed ranks if it has no tail word. The key modulo ``n_shards`` is the shard id; the quotient is stored.
        """
        before = left * (right < 0)
        after = (right + 1) * ((left < 0) & (right >= 0))
        keys, shards = np.divmod(_shard_keys(left, right), self.n_shards)
        sort_order = np.argsort(
            shards.astype(np.min_scalar_type(self.n_shards)), kind="stable"
        )
        return to_batch(
            Message(
                int(shards[indices[0]]),
                kind,
                batch,
                pack(*(array[indices] for array in (keys, before, after, *values))),
            )
            for indices in np.split(
                sort_order, np.flatnonzero(run_starts(shards[sort_order]))
            )[1:]
        )

    def read(self, message: Message) -> np.ndarray:
        """Decode a message from ``route`` into a matrix whose rows are the left tokens, right tokens and values."""
        table = unpack(message.content)
        shard_keys = table[0] * self.n_shards + message.shard
        before = table[1]
        after = table[2]
        left, right = np.divmod(shard_keys, RADIX)
        table[1] = np.where(
            after > 0, shard_keys, np.where(shard_keys < 0, before, left)
        )
        table[2] = np.where(
            after > 0, after - 1, np.where(shard_keys < 0, shard_keys, right)
        )
        return table[1:]

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Repartition messages into one partition per shard."""
        return messages.repartitionById(self.n_shards, F.col("shard").cast("int"))


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        unique_tokens, counts = np.unique(
            tokens(batch["text"])[0][1:], return_counts=True
        )
        yield pa.record_batch({"token": unique_tokens, "count": counts})


def _bloom_filter(vocabulary: DataFrame) -> np.ndarray:
    cells = vocabulary.groupBy(
        F.pmod(F.shiftright("token", 6), _FILTER_CELLS).alias("cell")
    )
    cell_masks = materialize(
        cells.agg(F.expr("bit_or(shiftleft(1L, int(token & 63))) AS bits"))
    ).toArrow()
    bits = np.zeros(_FILTER_CELLS, np.int64)
    bits[column(cell_masks, "cell")] = column(cell_masks, "bits")
    return bits


def plan_layout(
    texts: DataFrame, order: int, shard_words: int, head_words: int
) -> ShardLayout:
    """Count tokens, rank up to ``head_words`` of them, and allocate a shard per ``shard_words``, at least one per core."""
    totals = (
        texts.mapInArrow(_token_counts, "token bigint, count bigint")
        .groupBy("token")
        .sum("count")
    )
    vocabulary = materialize(totals.toDF("token", "count"))
    # Safe to collect: a corpus of n words has fewer than sqrt(2n) distinct counts.
    count_histogram = (
        vocabulary.groupBy("count")
        .agg(F.count("*").alias("n"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    counts = column(count_histogram, "count")
    n_tokens = column(count_histogram, "n")
    max_tail_count = int(counts[np.cumsum(n_tokens) > head_words].max(initial=0))

    head_table = (
        vocabulary.filter((F.col("count") > max_tail_count) & (F.col("token") != EDGE))
        .toArrow()
        .sort_by("token")
    )
    head = np.append(column(head_table, "token"), EDGE)
    ranks = np.full(len(head), EDGE, np.int32)
    ranks[np.argsort(-column(head_table, "count"), kind="stable")] = np.arange(
        1, len(head)
    )
    lexicon = texts.sparkSession.sparkContext.broadcast(
        Lexicon(head, ranks, _bloom_filter(vocabulary))
    )
    return ShardLayout(
        order,
        lexicon,
        len(head),
        max(int(counts @ n_tokens) // shard_words, get_parallelism(texts)),
    )
