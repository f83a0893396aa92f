"""Corpus pipeline from raw documents to token ids: filter, deduplicate, pseudonymize, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns. See the operators' docstrings for details.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import (
    bpe,
    mixing,
    near_duplicates,
    pseudonyms,
    quality_classifier,
    queries,
)
from tillwise.llm.execution import (
    sort_by_file_order,
    materialize,
    repartition_small_file,
)
from tillwise.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by perplexity under a model trained on documents labelled high quality. Also drops null and blank texts."""
    return quality_classifier.filter_by_perplexity(
        docs, quality_classifier.trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated rows and exact or near-duplicate texts, keeping one row with the smallest id per cluster."""
    return near_duplicates.deduplicate(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and null texts remain null."""
    return pseudonyms.pseudonymize_in_place(docs, queries.pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and interleave whole documents to match the source weights. Documents with no words are dropped."""
    return mixing.plan_mix(docs, queries.SOURCE_WEIGHTS, queries.MIX_VOLUME).resample(
        docs
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE ids (empty for null text) and a decode round-trip flag, preserving the mix order."""
    vocabulary = bpe.Vocabulary(queries.tokenizer_file(queries.BPE_FILE))
    encoded = bpe.encode_and_verify(sort_by_file_order(docs), vocabulary)
    return encoded.selectExpr(
        "doc_id", "source", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("pseudonyms", pseudonymize),
    ("source_mix", mix_sources),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory.

    The final result is left for the caller to write, so its rows are returned in mix order. After
    writing, use ``sort_by_file_order`` to restore that order on read.
    """
    docs = repartition_small_file(read_table(spark, sf_dir, "documents"))
    *upstream_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    for stage_fn in upstream_stages:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
