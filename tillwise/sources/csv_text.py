"""Row-by-row parsing of the exports' CSV dialect within a single task."""

from __future__ import annotations

import csv
import io
import itertools
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
RECORDS_PER_BATCH = 5000

# Decoders never emit lone surrogates, so they are safe to use as sentinels in decoded text.
_END_MARK, _CARRIAGE_MARK = "\ud800", "\ud801"
# A lone carriage return is field data, but the csv module would treat it as a record terminator.
_LONE_CR_PATTERN = re.compile("\r(?!\n)")


def _read_records(lines: Iterable[str], delimiter: str) -> Iterable[list[str]]:
    """Return the non-empty records followed by a sentinel record, unless an unclosed quoted field consumes it."""
    csv.field_size_limit(2**31 - 1)
    return filter(
        None, csv.reader(itertools.chain(lines, [_END_MARK]), delimiter=delimiter)
    )


def _restore_carriage_returns(record: Sequence[str]) -> tuple[str, ...]:
    return tuple(field.replace(_CARRIAGE_MARK, "\r") for field in record)


def parse_all_records(text: str, delimiter: str) -> list[tuple[str, ...]]:
    """The records of a whole file, header included. A file that ends inside a quoted field is an error."""
    text, n_lone_crs = _LONE_CR_PATTERN.subn(
        _CARRIAGE_MARK, text.removeprefix(BYTE_ORDER_MARK)
    )
    records = list(
        map(tuple, _read_records(io.StringIO(f"{text}\n", newline=""), delimiter))
    )
    if records.pop() != (_END_MARK,):
        raise ValueError("the file ends inside a quoted field")
    return list(map(_restore_carriage_returns, records)) if n_lone_crs else records


def iter_complete_records(
    lines: Iterable[str], delimiter: str
) -> Iterator[tuple[str, ...]]:
    """Yield the complete records in a stream of lines, dropping any trailing partial record."""
    escaped_lines = (
        _LONE_CR_PATTERN.sub(_CARRIAGE_MARK, line) if "\r" in line else line
        for line in lines
    )
    for record, _ in itertools.pairwise(_read_records(escaped_lines, delimiter)):
        yield (
            _restore_carriage_returns(record)
            if _CARRIAGE_MARK in "".join(record)
            else tuple(record)
        )


def records_to_columns(
    records: Sequence[Sequence[str | None]], col_indices: Iterable[int]
) -> list[pa.Array]:
    """Return the columns at ``col_indices`` as Arrow arrays, null-padded for short records."""
    n_fields = np.fromiter(map(len, records), np.int32)
    fields = pa.array(list(itertools.chain.from_iterable(records)), pa.string())
    offsets = n_fields.cumsum() - n_fields
    return [
        fields.take(pa.array(offsets + idx, mask=n_fields <= idx))
        for idx in col_indices
    ]
