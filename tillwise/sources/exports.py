"""Parsers for CSV exports stored as binary rows, each with its own encoding and delimiter.

Spark's CSV reader supports one encoding and delimiter per scan and cannot reject a whole file,
so files are tokenized in parallel with Python's ``csv`` module. Nulls, numbers and dates are
then parsed with Spark expressions.
"""

from __future__ import annotations

import codecs
import csv
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.functions import parsing
from tillwise.functions.parsing import NULL_TOKENS
from tillwise.runtime import arrow_schema, spread
from tillwise.sources.csv_text import (
    RECORDS_PER_BATCH,
    parse_all_records,
    records_to_columns,
)
from tillwise.sources.tables import LINE_COLUMNS

# Expected export header, in the same order as LINE_COLUMNS.
HEADER = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

READABLE = "readable"
MALFORMED = "malformed"
MISSING = "missing"

_STATUS_FIELDS = "status string, reason string"
_LAYOUT_FIELDS = (
    "absent_columns array<string>, extra_columns array<string>, first_date string"
)
_RECORD_FIELDS = f"record_no bigint, n_fields int, {', '.join(f'{name} string' for name in LINE_COLUMNS)}"

_Records = list[tuple[str | None, ...]]


class _ParsedFile(NamedTuple):
    """A file's records and the file-level metadata attached to each of its rows."""

    records: _Records
    facts: dict


def _parse_header_and_records(
    text: str, delimiter: str, expected_header: tuple[str, ...] | None = None
) -> tuple[tuple, _Records]:
    """Parse a file into its header and data records, raising ``ValueError`` if it is malformed."""
    if not (records := parse_all_records(text, delimiter)):
        raise ValueError("the file is empty")
    header = records.pop(0)
    if expected_header not in (None, header):
        raise ValueError(f"the header is not {', '.join(expected_header)}")
    if max(map(len, records), default=0) > len(header):
        raise ValueError(f"a record has more than {len(header)} fields")
    return header, records


def _read_standard(content: bytes, encoding: str, delimiter: str) -> _ParsedFile:
    return _ParsedFile(
        _parse_header_and_records(content.decode(encoding), delimiter, HEADER)[1],
        {"status": READABLE},
    )


def _read_any_layout(content: bytes, encoding: str, delimiter: str) -> _ParsedFile:
    header, records = _parse_header_and_records(
        content.removeprefix(codecs.BOM_UTF8).decode(encoding), delimiter
    )
    col_indices = [
        header.index(name) if name in header else len(header) for name in HEADER
    ]
    if header != HEADER:
        records = [
            tuple(record[idx] if idx < len(record) else None for idx in col_indices)
            for record in records
        ]
    date_idx = HEADER.index("InvoiceDate")
    dates = (record[date_idx] for record in records if len(record) > date_idx)
    metadata = {
        "status": READABLE,
        "absent_columns": [name for name in HEADER if name not in header],
        "extra_columns": [
            name for idx, name in enumerate(header) if idx not in col_indices
        ],
        "first_date": next(
            (date for date in dates if date and date not in NULL_TOKENS), None
        ),
    }
    return _ParsedFile(records, metadata)


def _read_file(
    read: Callable[..., _ParsedFile],
    content: bytes | None,
    encoding: str,
    delimiter: str,
) -> _ParsedFile:
    if content is None:
        return _ParsedFile([], {"status": MISSING, "reason": "the file has no content"})
    try:
        return read(content, encoding, delimiter)
    except (ValueError, LookupError, TypeError, csv.Error) as error:
        return _ParsedFile([], {"status": MALFORMED, "reason": str(error)})


def _to_record_batch(
    file_batch: pa.RecordBatch, parsed_files: list[_ParsedFile], fact_schema: pa.Schema
) -> pa.RecordBatch:
    """Build a batch with one row per record, plus a placeholder row with null fields for each file without records."""
    records_by_file, metadata = zip(*parsed_files)
    n_records = np.array([*map(len, records_by_file)])
    file_indices = np.arange(len(parsed_files)).repeat(n_records.clip(1))
    record_no = (
        np.arange(len(file_indices)) - file_indices.searchsorted(file_indices) + 1
    )
    is_placeholder = n_records[file_indices] == 0
    file_columns = (
        file_batch["file_id"],
        file_batch["file_name"],
        *pa.RecordBatch.from_pylist(metadata, fact_schema).columns,
    )

    rows = [row for file_records in records_by_file for row in file_records or [()]]
    columns = [
        *(values.take(file_indices) for values in (*file_columns, n_records)),
        *(
            pa.array(values, mask=is_placeholder)
            for values in (record_no, np.fromiter(map(len, rows), np.int32))
        ),
        *records_to_columns(rows, range(len(HEADER))),
    ]
    names = [
        "file_id",
        "file_name",
        *fact_schema.names,
        "n_records",
        "record_no",
        "n_fields",
        *LINE_COLUMNS,
    ]
    return pa.record_batch(columns, names)


def _parse_file_batches(
    batches: Iterator[pa.RecordBatch],
    read: Callable[..., _ParsedFile],
    fact_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Parse a partition's files sequentially, flushing at ``RECORDS_PER_BATCH`` records and after each input batch."""
    for batch in batches:
        parsed_files, n_records = [], 0
        for n_processed, file_row in enumerate(
            zip(batch["content"], batch["encoding"], batch["delimiter"]), 1
        ):
            parsed_files.append(
                _read_file(read, *(value.as_py() for value in file_row))
            )
            n_records += len(parsed_files[-1].records)
            if n_records >= RECORDS_PER_BATCH or n_processed == batch.num_rows:
                yield _to_record_batch(
                    batch[n_processed - len(parsed_files) : n_processed],
                    parsed_files,
                    fact_schema,
                )
                parsed_files, n_records = [], 0


def _parse_files(
    files_df: DataFrame, read: Callable[..., _ParsedFile], metadata_ddl: str
) -> DataFrame:
    input_df = spread(
        files_df.select("file_id", "file_name", "encoding", "delimiter", "content")
    )
    records_df = input_df.mapInArrow(
        partial(_parse_file_batches, read=read, fact_schema=arrow_schema(metadata_ddl)),
        f"file_id bigint, file_name string, {metadata_ddl}, n_records bigint, {_RECORD_FIELDS}",
    )
    return records_df.withColumns(
        {name: parsing.text_or_null(name) for name in LINE_COLUMNS}
    )


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Return one row per record, with its eight fields as strings and null tokens converted to nulls.

    Each row also includes its file's ``file_id``, ``file_name``, ``status``, ``reason`` and
    ``n_records``, and its own ``record_no`` (1-based) and ``n_fields``. A rejected or header-only
    file produces one row with a null ``record_no``, so every input file appears in the output.
    """
    return _parse_files(files_df, _read_standard, _STATUS_FIELDS)


def parse_exports_any_layout(files_df: DataFrame) -> DataFrame:
    """Like ``parse_exports``, but accept any header and match columns by name, using the first of any duplicates.

    Rows also include their file's ``absent_columns``, ``extra_columns`` and ``first_date`` (the first non-null date).
    """
    return _parse_files(
        files_df, _read_any_layout, f"{_STATUS_FIELDS}, {_LAYOUT_FIELDS}"
    )


def cast_columns(records_df: DataFrame) -> DataFrame:
    """Cast the numeric columns and parse ``invoice_date`` into a ``sold_at`` timestamp, null if invalid."""
    return records_df.withColumns(
        {
            "quantity": parsing.whole_number("quantity"),
            "unit_price": parsing.decimal_number("unit_price"),
            "customer_id": parsing.whole_number("customer_id"),
            "sold_at": parsing.sale_time("invoice_date"),
        }
    )
