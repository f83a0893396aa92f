"""Mix sources to target weights with a low-discrepancy schedule.

Each source is shuffled once per epoch and split into blocks with a fixed word count. Slot ``i`` of the
mix selects a source by looking up the ``i``-th golden-ratio point in the cumulative weights, and a
source's ``r``-th slot is assigned its ``r``-th block. Source proportions therefore hold over any contiguous
range of the mix as well as overall. Only DataFrame operations are used, and planning does not shuffle text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.columns import (
    DOCUMENT_KEY,
    join_lookup,
    document_key,
    struct_array_literal,
    sanitized_text,
    words,
)
from tillwise.llm.execution import materialize
from tillwise.runtime import broadcast_if_small, collect_bounded, stage

MAX_SOURCES = 100_000

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_SOURCE_FIELDS = (
    "source string, source_no int, source_size bigint, n_documents bigint, target double, "
    "quota bigint, first_point bigint, n_blocks bigint"
)

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing sources.

    Attributes:
        documents: One row per input row, identified by ``row``, with its word count and source statistics.
        pieces: The document segments in each ``slot``. A segment covers words ``first_word`` to
            ``first_word + n_words`` of a document in a given ``epoch`` and starts at ``slot_offset``.
        seed: Random seed for the per-epoch shuffles.
    """

    documents: DataFrame
    pieces: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return each input row's sampled word count (``taken``, including repeats) and its ``first_slot``."""
        row_usage = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.documents.join(row_usage, "row", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "first_slot",
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, untruncated, once per epoch in which it is sampled.

        Rows are sorted by the mix position of their first word in that epoch. A written table preserves this order
        by file name and row. Duplicate rows within an epoch are grouped at the position of the first occurrence.
        """
        first_position = F.min(F.struct("slot", "slot_offset")).alias("place")
        positions = materialize(
            self.pieces.groupBy(*DOCUMENT_KEY, "source", "epoch")
            .agg(first_position)
            .drop("epoch")
        )
        keyed_docs = docs.select(*document_key(), "source", F.struct("*").alias("row"))
        positioned_docs = join_lookup(
            keyed_docs, broadcast_if_small(positions), [*DOCUMENT_KEY, "source"]
        )
        return (
            positioned_docs.select("place.*", "row")
            .orderBy("slot", "slot_offset")
            .select("row.*")
        )


def _shuffle_key(seed: int) -> Column:
    """Return a 52-bit pseudorandom sort key for a document within its ``epoch``."""
    return F.shiftrightunsigned(F.xxhash64(*DOCUMENT_KEY, "epoch", F.lit(seed)), 12)


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_epochs: int
) -> list[float]:
    """Allocate ``volume * sum(sizes)`` by weight, redistributing any excess over ``max_epochs`` times a size."""
    exact_weights = [Fraction(weight) for weight in weights]
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(exact_weights)
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        targets[i] = min(
            max_epochs * sizes[i], remaining_words * exact_weights[i] / remaining_weight
        )
        remaining_words = remaining_words - targets[i]
        remaining_weight = remaining_weight - exact_weights[i]
    return [float(target) for target in targets]


def golden_stride(n_slots: int) -> int:
    """Return a stride near the golden section of ``n_slots`` and coprime to it, so each point is visited once.

    The discrepancy of the stride's multiples is bounded by the sum of the continued fraction
    coefficients of ``stride / n_slots``, so the nearby stride with the smallest sum is chosen.
    """

    def discrepancy_bound(stride: int) -> float:
        total, dividend = 0, n_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total if dividend == 1 else math.inf

    ideal = round(n_slots * _GOLDEN_SECTION)
    return min(
        range(max(ideal - 50, 1), ideal + 50),
        key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal)),
    )


def _with_offset(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``offset``, the exclusive running total of ``size`` per source, ordered by ``bucket`` and ``order_cols``.

    One window runs within each bucket and another over the bucket totals, so no task processes an entire source.
    """
    keys = ["source_no", "bucket"]
    source_window = Window.partitionBy("source_no").orderBy("bucket")
    bucket_totals = df.groupBy(*keys).agg(F.sum("size").alias("size"))
    bucket_offsets = bucket_totals.select(
        *keys, (F.sum("size").over(source_window) - F.col("size")).alias("base")
    )
    bucket_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.join(bucket_offsets, keys).withColumn(
        "offset", F.col("base") + F.sum("size").over(bucket_window) - F.col("size")
    )


def _build_schedule(sources: DataFrame, n_sources: int, n_slots: int) -> DataFrame:
    """Return ``(slot, source_no, block)`` rows. Equal-width binning turns the source range lookup into an equi-join."""
    bin_width = n_slots // max(n_sources, 1) + 1
    intervals = sources.filter("n_blocks > 0").withColumn(
        "cell",
        F.expr(
            f"explode(sequence(first_point DIV {bin_width}, (first_point + n_blocks - 1) DIV {bin_width}))"
        ),
    )
    points = sources.sparkSession.range(n_slots).selectExpr(
        "id AS slot",
        f"CAST(CAST(id AS DECIMAL(19)) * {golden_stride(n_slots)} % {max(n_slots, 1)} AS BIGINT) AS point",
    )
    slots = (
        points.withColumn("cell", F.expr(f"point DIV {bin_width}"))
        .join(F.broadcast(intervals), "cell")
        .filter("point >= first_point AND point < first_point + n_blocks")
        .selectExpr(
            "slot",
            "source_no",
            f"slot DIV {math.isqrt(n_slots) + 1} AS bucket",
            "1 AS size",
        )
    )
    return _with_offset(slots, ["slot"]).selectExpr(
        "slot", "source_no", "offset AS block"
    )


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split the result into blocks."""
    epoch_docs = (
        documents.filter("size > 0 AND quota > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, (quota - 1) DIV source_size))")
        )
        .withColumn("lot", _shuffle_key(seed))
        .withColumn(
            "bucket",
            F.expr(f"floor((epoch + lot / {2**52}) * ceil(sqrt(n_documents)))"),
        )
    )
    return (
        _with_offset(epoch_docs, ["epoch", "lot", *DOCUMENT_KEY, "row"])
        .filter("offset < quota")
        .withColumn("end", F.expr("least(offset + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(offset DIV {block_words}, (end - 1) DIV {block_words}))"
            ),
        )
        .withColumn("start", F.expr(f"greatest(offset, block * {block_words})"))
        .selectExpr(
            *("source_no", "block", "source", "row", *DOCUMENT_KEY, "epoch"),
            f"start % {block_words} AS slot_offset",
            "start - offset AS first_word",
            f"least(end, (block + 1) * {block_words}) - start AS n_words",
        )
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the corpus word count, sampling each document at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a list that is
    cycled over the sources in code point order. Each source contributes its target rounded to the nearest
    word, so its last block may be partial. More than ``MAX_SOURCES`` sources raises an error.

    A null source is treated as a separate source and sorts last. Null or blank text has size 0 and is never
    sampled, long text spans multiple blocks, and duplicate rows are counted individually. The order is
    deterministic and depends only on ids, texts and the seed.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, volume) < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "Give weights and a volume that are not negative, and at least one epoch and word per block."
        )
    size = F.size(words(sanitized_text())).cast("bigint").alias("size")
    doc_sizes = stage(
        docs.select(
            *document_key(),
            "source",
            size,
            F.monotonically_increasing_id().alias("row"),
        )
    )

    source_totals = collect_bounded(
        doc_sizes.groupBy("source").agg(F.sum("size"), F.count("*")),
        MAX_SOURCES,
        "sources",
    )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    names, sizes, counts = ([row[i] for row in source_totals] for i in range(3))
    is_mapping = isinstance(weights, Mapping)
    source_weights = (
        [weights.get(name, 0) for name in names]
        if is_mapping
        else list(islice(cycle(weights), len(names)))
    )
    targets = capped_targets(sizes, source_weights, volume, max_epochs)
    quotas = [round(target) for target in targets]
    n_blocks = [-(-quota // block_words) for quota in quotas]
    rows = zip(
        names,
        range(len(names)),
        sizes,
        counts,
        targets,
        quotas,
        accumulate(n_blocks, initial=0),
        n_blocks,
    )
    sources = docs.sparkSession.range(1).select(
        F.inline(struct_array_literal(rows, _SOURCE_FIELDS))
    )

    documents = join_lookup(doc_sizes, F.broadcast(sources), ["source"])
    schedule = _build_schedule(sources, len(names), sum(n_blocks))
    pieces = schedule.join(
        _split_into_blocks(documents, block_words, seed), ["source_no", "block"]
    ).drop("source_no", "block")
    return MixPlan(documents, pieces, seed)
