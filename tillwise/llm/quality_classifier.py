"""Filter documents by their perplexity under a Kneser-Ney model trained on trusted text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import kneser_ney
from tillwise.llm.columns import DOCUMENT_KEY, join_lookup, document_key
from tillwise.llm.execution import materialize
from tillwise.runtime import broadcast_if_small


@dataclass(frozen=True)
class Calibration:
    """Settings for calibrating the per-language perplexity thresholds.

    Attributes:
        held_out: Fraction of trusted texts held out from training to estimate the perplexity of good unseen text.
        quantile: Quantile of the held-out perplexities used as the baseline.
        min_held_out: Languages with fewer held-out texts use the median of their non-training texts as the baseline.
        margin: Multiplier applied to the baseline to get the threshold.
        noise: Scales the threshold by ``exp(noise / sqrt(n))`` to allow for sampling noise in a mean over n words.
    """

    held_out: float = 0.1
    quantile: float = 0.9
    min_held_out: int = 20
    margin: float = 2.0
    noise: float = 10.0


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ids of documents with at least one good label and no bad or toxic labels."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    return doc_labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def _compute_thresholds(scored: DataFrame, calibration: Calibration) -> DataFrame:
    """Compute one threshold per language, deduplicating texts first so that duplicates cannot bias it."""
    unique_texts = scored.groupBy("lang", "text_tag").agg(
        F.max("perplexity").alias("perplexity"), F.max("role").alias("role")
    )
    held_out = F.when(F.col("role") == "held_out", F.col("perplexity"))
    non_training = F.when(~F.col("role").eqNullSafe("training"), F.col("perplexity"))
    baseline = F.when(
        F.count(held_out) >= calibration.min_held_out,
        F.percentile_approx(held_out, calibration.quantile),
    ).otherwise(F.percentile_approx(non_training, 0.5))
    return materialize(
        unique_texts.groupBy("lang").agg(
            (calibration.margin * baseline).alias("threshold")
        )
    )


def classify(
    docs: DataFrame, trusted: DataFrame, calibration: Calibration = Calibration()
) -> DataFrame:
    """Train on documents whose ``doc_id`` is in ``trusted``, excluding the held-out set, and classify every row.

    Returns each input row's key, ``lang``, training ``role``, ``n_words``, ``perplexity``, the
    ``threshold`` for its language and length, and ``kept``. The threshold is inclusive.

    Null or blank text has no perplexity and is rejected. A null language forms its own group, and a
    null id is never trusted. If there is no trusted text, or a language has only training text, every
    text with at least one word is kept. Duplicate rows get the same result; other columns are ignored.
    """
    ids = broadcast_if_small(
        materialize(
            trusted.select("doc_id")
            .dropna()
            .distinct()
            .withColumn("trusted", F.lit(True))
        )
    )
    keyed_docs = docs.select(*document_key(), "lang", "text")
    is_held_out = F.col("text_tag") / 2.0**64 + 0.5 < calibration.held_out
    model = kneser_ney.train(
        keyed_docs.filter(~is_held_out).join(ids, "doc_id", "semi")
    )

    role = F.when(
        F.col("trusted"), F.when(is_held_out, "held_out").otherwise("training")
    )
    scored = (
        model.score(keyed_docs)
        .join(ids, "doc_id", "left")
        .withColumn("role", role)
        .drop("trusted")
    )
    return (
        join_lookup(
            scored,
            broadcast_if_small(_compute_thresholds(scored, calibration)),
            ["lang"],
        )
        .withColumn(
            "threshold",
            F.col("threshold")
            * F.exp(calibration.noise / F.sqrt(F.col("n_words") + 1)),
        )
        .withColumn(
            "kept", F.expr("n_words > 0 AND coalesce(perplexity <= threshold, true)")
        )
    )


def filter_by_perplexity(
    docs: DataFrame, trusted: DataFrame, calibration: Calibration = Calibration()
) -> DataFrame:
    """Return the rows of ``docs`` that ``classify`` keeps, preserving all columns."""
    rejected = materialize(
        classify(docs, trusted, calibration)
        .filter("NOT kept")
        .select(*DOCUMENT_KEY, "lang")
        .distinct()
    )
    return join_lookup(
        docs, broadcast_if_small(rejected), [*document_key(), "lang"], "anti"
    )
