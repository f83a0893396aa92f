"""Replace PII with format-preserving pseudonyms.

A card number maps to another number with a valid check digit, a date to another valid date, and an
address to another address in the same format. The mapping is a keyed Feistel permutation, so it is
deterministic and collision-free across all documents and needs no lookup table or shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.batches import arrow_type
from tillwise.llm.columns import with_struct_fields
from tillwise.llm.execution import use_small_batches
from tillwise.llm.feistel import FeistelCipher
from tillwise.llm.personal_data import PII_KINDS, PREFILTER_PATTERN

_RESULT_SCHEMA = "struct<text: string, replacements: array<struct<kind: string, start: int, length: int>>>"
_PREFILTER_REGEX = re.compile(PREFILTER_PATTERN)


def _find_pii(
    line: str, ciphers: Sequence[FeistelCipher]
) -> Iterator[tuple[int, int, str, str]]:
    """Yield ``(start, end, kind, pseudonym)`` for each valid match, masking it so later PII kinds skip it."""
    for kind, cipher in zip(PII_KINDS, ciphers):
        parts, prev_end, search_pos = [], 0, 0
        while match := kind.pattern.search(line, search_pos):
            if (pseudonym := kind.permute(match, cipher)) is None:
                # A valid value may start inside a rejected match.
                search_pos = match.start() + 1
                continue
            yield *match.span("value"), kind.name, pseudonym
            parts += line[prev_end : match.start()], "\n" * len(match[0])
            prev_end = search_pos = match.end()
        line = "".join(parts) + line[prev_end:]


def _pseudonymize_text(
    text: str, ciphers: Sequence[FeistelCipher]
) -> tuple[str, list[tuple[str, int, int]]]:
    parts, replacements, output_len = [], [], 0
    for line in text.splitlines(keepends=True):
        prev_end = 0
        for start, end, kind, pseudonym in (
            sorted(_find_pii(line, ciphers)) if _PREFILTER_REGEX.search(line) else ()
        ):
            replacements.append((kind, output_len + start - prev_end, len(pseudonym)))
            parts += line[prev_end:start], pseudonym
            output_len = output_len + start - prev_end + len(pseudonym)
            prev_end = end
        parts.append(line[prev_end:])
        output_len += len(line) - prev_end
    return "".join(parts), replacements


def _pseudonymize_column(key: bytes, inverse: bool) -> Column:
    if not key:
        raise ValueError("The pseudonym key must not be empty.")
    ciphers = [FeistelCipher(key, kind.name, inverse) for kind in PII_KINDS]
    result_type = arrow_type(_RESULT_SCHEMA)

    @F.arrow_udf(_RESULT_SCHEMA)
    def pseudonymize_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _pseudonymize_text(text, ciphers) if text else (text, [])
                for text in texts.to_pylist()
            ],
            result_type,
        )

    return pseudonymize_udf(F.make_valid_utf8("text"))


def pseudonymize(docs: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """Pseudonymize the PII in ``text`` and add a ``replacements`` column.

    Each replacement holds a pseudonym's ``kind``, ``start`` and ``length``, measured in code points of
    the output text. Invalid dates and numbers that fail check-digit or range validation are left as is.
    Only dates can change length. ``inverse`` reverses the mapping; a restored date may be formatted
    differently, and day-first dates with slashes may be parsed incorrectly.

    Text without PII, including empty text, is unchanged. Null text stays null and has no
    replacements. Duplicate rows are preserved.
    """
    use_small_batches(docs.sparkSession)
    return with_struct_fields(docs, _pseudonymize_column(key, inverse))


def pseudonymize_in_place(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` without adding ``replacements``, and recompute ``n_chars`` if present."""
    use_small_batches(docs.sparkSession)
    replaced = docs.withColumn("text", _pseudonymize_column(key, inverse=False).text)
    return (
        replaced.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else replaced
    )
