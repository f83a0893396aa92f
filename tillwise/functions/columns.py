"""Expressions for dates, money and counts. None of them depends on the session's time zone."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_literal(value: float) -> str:
    """Format a float as a SQL double literal that round-trips exactly."""
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"double('{float(value)}')"
    )


def text_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_literal(values: Iterable) -> str:
    """Format a vector or matrix of floats as a SQL array literal."""
    elements = (
        array_literal(value) if isinstance(value, Iterable) else double_literal(value)
        for value in values
    )
    return f"array({', '.join(elements)})"


def month_start(timestamp: str) -> Column:
    """Truncate a wall-clock timestamp to the first day of its month, a cheaper grouping key than a string."""
    return F.expr(f"trunc(cast({timestamp} AS date), 'month')")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def recency_days(last_purchase: str, reference_time: str) -> Column:
    """Return one plus the number of full 24-hour periods (not calendar days) between two timestamps."""
    return F.expr(f"1L + extract(DAY FROM {reference_time} - {last_purchase})")


def split_amount(amount: str) -> tuple[str, str]:
    """Return SQL expressions that split a double into a multiple of 2^-12 and the remainder.

    Sums of the first part are exact up to about two trillion, and the remainder is too small
    for its rounding error to affect a total.
    """
    quantized = f"(rint({amount} * 4096D) / 4096D)"
    return quantized, f"nanvl({amount} - {quantized}, 0D)"


def stable_sum(amount: str) -> Column:
    """Sum doubles so that the result is independent of row order and partitioning.

    Customers with the same purchases then get the same total, which ties and ranks rely on.
    """
    quantized, remainder = split_amount(amount)
    return F.expr(f"sum({quantized}) + sum({remainder})")


def percent(numerator: str, denominator: str, decimals: int) -> Column:
    """Return a percentage rounded half-even, or null if the denominator is zero."""
    return F.expr(f"bround(try_divide(100D * {numerator}, {denominator}), {decimals})")


def format_pounds(amount: str) -> Column:
    """Format an amount in whole pounds with thousands separators, such as ``£12,345``."""
    return F.concat(F.lit("£"), F.format_number(amount, 0))
