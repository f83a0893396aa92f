"""Expressions that parse CSV strings into nulls, numbers and timestamps. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import text_literal

# Strings that represent a missing value in an export.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"
DECIMAL_PATTERN = (
    r"\A[ \t]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \t]*\z"
)
_WHOLE_NUMBER_PATTERN = r"\A[ \t]*([+-]?[0-9]+)(?:\.0*)?[ \t]*\z"
_SALE_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"
_FLEXIBLE_TIMESTAMP_PATTERN = (
    r"\A(?:(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})"
    r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-5][0-9])?)?\z"
)


def text_or_null(text: str) -> Column:
    """Convert null tokens to null and return other strings untrimmed."""
    return F.expr(
        f"if(array_contains(array({', '.join(map(text_literal, NULL_TOKENS))}), {text}), NULL, {text})"
    )


def whole_number(text: str) -> Column:
    """Parse a 64-bit integer, accepting spreadsheet-style values such as ``12.0``."""
    return F.regexp_extract(text, _WHOLE_NUMBER_PATTERN, 1).try_cast("bigint")


def decimal_number(text: str) -> Column:
    """Parse a decimal number as a double. A plain cast would also accept ``1d`` or ``Infinity``."""
    return F.when(F.col(text).rlike(DECIMAL_PATTERN), F.col(text).try_cast("double"))


def sale_time(text: str) -> Column:
    """Parse a valid ``M/d/yyyy H:mm`` string as a ``timestamp_ntz``.

    The timestamp is built from its parts because Spark's lenient parser uses the session time
    zone, which would shift times that fall into a daylight-saving gap.
    """
    parts = (
        f"substring_index({text}, '/', 1)",
        f"substring_index(substring_index({text}, '/', 2), '/', -1)",
        f"left(substring_index({text}, '/', -1), 4)",
        f"substring_index(substring_index({text}, ' ', -1), ':', 1)",
        f"right({text}, 2)",
    )
    month, day, year, hour, minute = (f"try_cast({part} AS int)" for part in parts)
    timestamp = F.expr(
        f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, 0)"
    )
    return F.when(F.col(text).rlike(_SALE_TIME_PATTERN), timestamp)


def parse_flexible_timestamp(text: str, day_first: str = "false") -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy``, with an optional ``H:mm`` or ``H:mm:ss``, as a ``timestamp_ntz``.

    A space or ``T`` separates the date and time. Where the SQL condition ``day_first`` is true,
    ``d/M/yyyy`` is used instead of ``M/d/yyyy``.
    """
    first = f"substring_index({text}, '/', 1)"
    second = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    month = f"if({day_first}, {second}, {first})"
    day = f"if({day_first}, {first}, {second})"
    rearranged = f"overlay(substring_index({text}, '/', -1), concat('-', {month}, '-', {day}), 5, 0)"
    iso = f"if(contains({text}, '-'), {text}, {rearranged})"
    return F.expr(
        f"try_cast(if(rlike({text}, {text_literal(_FLEXIBLE_TIMESTAMP_PATTERN)}), {iso}, NULL) AS timestamp_ntz)"
    )


def parse_formatted_timestamp(text: str, pattern: str) -> Column:
    """Parse a ``timestamp_ntz`` with a Spark datetime pattern, in UTC so the session time zone cannot shift it."""
    instant = f"try_to_timestamp(concat({text}, ' Z'), {text_literal(f'{pattern} X')})"
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({instant}) * INTERVAL '0.000001' SECOND"
    )
