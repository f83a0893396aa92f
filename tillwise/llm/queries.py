"""Predefined corpus queries. Each applies one operator to a full table in ``data_dir``.

Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import logging
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    bpe,
    embedding_duplicates,
    licenses,
    mixing,
    near_duplicates,
    pseudonyms,
    quality_classifier,
    quality_rules,
    substrings,
    token_counts,
)
from tillwise.llm.columns import sanitized_text, words
from tillwise.llm.execution import repartition_small_file
from tillwise.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
BPE_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"
PSEUDONYM_KEY_SETTING = "spark.tillwise.pseudonym.secret"

_PUBLIC_KEY = "a public key for trial runs"
_log = logging.getLogger(__name__)


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key configured in ``PSEUDONYM_KEY_SETTING``, or warn and fall back to a publicly known default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms.",
            PSEUDONYM_KEY_SETTING,
        )
    return (key or _PUBLIC_KEY).encode()


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_file(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words used per document in a mix sized at 150% of the corpus, with source weights cycling 5, 2, 1."""
    return mixing.plan_mix(
        _read_documents(spark, data_dir), SOURCE_WEIGHTS, MIX_VOLUME
    ).usage()


def _ids_sha256(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary(tokenizer_file(BPE_FILE, tokenizer_dir))
    return bpe.decode(
        bpe.encode(_read_documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.arrow_udf(_ids_sha256, "string")("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the thresholds for its language and source."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", *quality_rules.GROUP_KEY
    )
    return quality_rules.evaluate_quality(docs).select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown tokens in each document."""
    vocabulary = token_counts.read_vocabulary(
        tokenizer_file(WORD_PIECE_FILE, tokenizer_dir)
    )
    return token_counts.count(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id", *token_counts.COUNT_COLUMNS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's licences and rights statements, and where it names the MIT, Apache or GPL licence."""
    return licenses.scan(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base_hits)) AS n_base",
        "array_min(base_hits.first_word) AS first_word",
        "array_max(base_hits.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base_hits.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, replacement count and the kinds of PII replaced."""
    return pseudonyms.pseudonymize(
        _read_documents(spark, data_dir), pseudonym_key(spark)
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(replacements)) AS n_replaced",
        "array_join(sort_array(array_distinct(replacements.kind)), ',') AS kinds",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return each document's word counts and a digest of its remaining words."""
    kept_digest = F.sha2(F.array_join(words(sanitized_text()), " "), 256).alias(
        "kept_sha256"
    )
    return substrings.remove_duplicate_substrings(
        _read_documents(spark, data_dir)
    ).select("doc_id", "n_words", "n_removed", kept_digest)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine similarity >= 0.98) and its connected component."""
    return embedding_duplicates.find_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    trusted = quality_classifier.trusted_ids(read_table(spark, data_dir, "labels"))
    classified = quality_classifier.classify(_read_documents(spark, data_dir), trusted)
    return classified.select(
        "doc_id", "lang", "n_words", "perplexity", "threshold", "kept"
    )


def text_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, at a similarity threshold of 0.8 on five-word shingles."""
    return near_duplicates.find(_read_documents(spark, data_dir))
