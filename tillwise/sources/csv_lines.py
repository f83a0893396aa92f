"""Vectorized parsing of the exports' CSV dialect over Arrow arrays of lines. Lines have no trailing line feed."""

from __future__ import annotations

import codecs
import itertools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

from tillwise.sources.csv_text import (
    RECORDS_PER_BATCH,
    iter_complete_records,
    records_to_columns,
)


def decoded(raw: pa.Array, encoding: str) -> Iterable[pa.Array]:
    """Decode raw lines or whole files into batches of lines. Undecodable bytes raise ``UnicodeError``."""
    if codecs.lookup(encoding).name == "utf-8":
        with suppress(pa.ArrowInvalid):
            return [raw.cast(pa.string())]
    lines = (
        line
        for content in raw.to_numpy(zero_copy_only=False)
        for line in content.decode(encoding).split("\n")
    )
    return (
        pa.array(batch, pa.string())
        for batch in itertools.batched(lines, RECORDS_PER_BATCH)
    )


def _matches(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, rf"\A(?:{pattern})\z").to_numpy(
        zero_copy_only=False
    )


def _escape_delimiter(delimiter: str) -> str:
    return rf"\x{{{ord(delimiter):x}}}"


def _join_lines(lines: pa.Array, offsets: Sequence[int] | np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines), "\n"
    )


def is_non_empty(lines: pa.Array) -> np.ndarray:
    """Return a mask of the lines that contain more than a line terminator."""
    return ~pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def lines_to_text(lines: pa.Array) -> str:
    """Concatenate the lines, restoring their line feeds."""
    return "".join(f"{line}\n" for line in lines.to_pylist())


def ends_inside_quotes(
    lines: pa.Array, delimiter: str, starts_open: bool
) -> np.ndarray:
    """Which lines end inside a quoted field.

    A line either settles that whatever came before it, or passes on the state that it found, as it is or flipped.
    """
    sep = _escape_delimiter(delimiter)
    to_closing_quote = '(?:[^"]|"")*"'
    unquoted = f'(?:[^"{sep}][^{sep}]*)?'
    field_pattern = f'(?:"{to_closing_quote})?{unquoted}'
    remaining_fields = f"(?:{sep}{field_pattern})*"
    state_if_closed = ~_matches(lines, field_pattern + remaining_fields)
    state_if_open = ~_matches(lines, to_closing_quote + unquoted + remaining_fields)
    last_reset = np.maximum.accumulate(
        np.where(state_if_closed == state_if_open, np.arange(1, len(lines) + 1), 0)
    )
    n_toggles = np.append(0, np.cumsum(state_if_closed & ~state_if_open))
    return np.append(starts_open, state_if_closed)[last_reset] ^ (
        (n_toggles[1:] - n_toggles[last_reset]) % 2 == 1
    )


def iter_raw_records(
    line_batches: Iterable[pa.Array], delimiter: str, partial_record: str
) -> Iterator[pa.Array]:
    """Yield batches of complete, unsplit records. ``partial_record`` is any text carried over from earlier lines."""
    for lines in line_batches:
        if partial_record:
            lines = pa.concat_arrays(
                [pa.array([partial_record.removesuffix("\n")]), lines]
            )
        offsets = np.append(
            0,
            np.flatnonzero(~ends_inside_quotes(lines, delimiter, starts_open=False))
            + 1,
        )
        records = _join_lines(lines, offsets)
        partial_record = lines_to_text(lines[offsets[-1] :])
        if len(records := records.filter(is_non_empty(records))):
            yield records


def split_records(
    records: pa.Array, delimiter: str, n_columns: int, col_indices: Sequence[int]
) -> tuple[list[pa.Array], np.ndarray]:
    """Return the columns at ``col_indices``, null-padded for short records, and each record's field count.

    Arrow's reader cannot handle mismatched field counts, NUL characters, unquoted lone carriage returns
    or non-ASCII delimiters, so those records fall back to row-by-row parsing.
    """
    sep = _escape_delimiter(delimiter)
    names = [*map(str, col_indices)]
    field_pattern = rf'(?:"(?:[^"\x00]|"")*")?(?:[^"{sep}\r\x00][^{sep}\r\x00]*)?'
    is_regular = (
        _matches(records, sep.join([field_pattern] * n_columns) + r"\r?")
        & delimiter.isascii()
    )
    n_fields = np.full(len(records), n_columns)
    tables = []
    if len(regular_records := records.filter(is_regular)):
        # The empty first line keeps the reader from dropping a byte order mark that belongs to a field.
        buffer = _join_lines(
            pa.concat_arrays([pa.array([""]), regular_records]),
            [0, len(regular_records) + 1],
        )[0].as_buffer()
        read_options = csv.ReadOptions(
            use_threads=False,
            block_size=buffer.size,
            column_names=[*map(str, range(n_columns))],
        )
        parse_options = csv.ParseOptions(delimiter=delimiter, newlines_in_values=True)
        convert_options = csv.ConvertOptions(
            column_types=dict.fromkeys(names, pa.string()), include_columns=names
        )
        tables.append(
            csv.read_csv(
                pa.BufferReader(buffer), read_options, parse_options, convert_options
            )
        )
    if len(regular_records) < len(records):
        fallback_records = list(
            iter_complete_records(
                (f"{text}\n" for text in records.filter(~is_regular).to_pylist()),
                delimiter,
            )
        )
        n_fields[~is_regular] = [*map(len, fallback_records)]
        tables.append(
            pa.table(records_to_columns(fallback_records, col_indices), names)
        )
    table = pa.concat_tables(tables)
    if len(tables) > 1:
        table = table.take(
            np.where(
                is_regular,
                is_regular.cumsum(),
                len(regular_records) + (~is_regular).cumsum(),
            )
            - 1
        )
    return [column.combine_chunks() for column in table.columns], n_fields
