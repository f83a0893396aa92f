"""Readers for CSV exports stored as plain files on any Hadoop file system.

Spark's CSV reader cannot both split a file and handle multiline quoted fields, and it silently accepts
unclosed quotes and undecodable bytes. Large files are therefore read as lines, in two parallel passes. The
first computes each block's end state for both possible start states: outside or inside a quoted field. Chaining
these summaries determines the record each block starts in, so the second pass can parse blocks independently.
"""

from __future__ import annotations

import itertools
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.functions import parsing
from tillwise.functions.arrays import matrix
from tillwise.runtime import arrow_schema, checkpoint, collect_bounded
from tillwise.sources.csv_lines import (
    lines_to_text,
    decoded,
    is_non_empty,
    ends_inside_quotes,
    iter_raw_records,
    split_records,
)
from tillwise.sources.csv_text import BYTE_ORDER_MARK, iter_complete_records
from tillwise.sources.exports import HEADER, cast_columns
from tillwise.sources.tables import LINE_COLUMNS

MAX_BLOCKS = 2_000_000
# Fail the job if a quoted field is still unclosed at the end of a block after this many characters.
MAX_PARTIAL_RECORD_CHARS = 2_000_000

_BLOCK_SUMMARY_SCHEMA = (
    "file_id bigint, file_name string, block bigint, fault string, first_record array<string>, "
    "endings array<struct<n_records: bigint, n_open: bigint, open_record: string>>"
)
_RECORD_SCHEMA = f"file_id bigint, file_name string, record_no bigint, {', '.join(f'{n} string' for n in LINE_COLUMNS)}"


def _load(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.load(str(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"There are no exports at {path}") from error
        raise


def read_deliveries(
    spark: SparkSession, path: str, delimiter: str = ",", encoding: str = "utf-8"
) -> DataFrame:
    """Read many small files as an ``export_files`` table, so each can be accepted or rejected independently."""
    return _load(spark.read.format("binaryFile"), path).select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
        F.lit(encoding).alias("encoding"),
        F.lit(delimiter).alias("delimiter"),
        "content",
    )


def _read_raw_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read undecoded lines by file and block, or whole files if the newline is not a single LF byte (e.g. UTF-16)."""
    if b"\n".decode(encoding, errors="replace") == "\n":
        raw_df = _load(spark.read.format("text").option("lineSep", "\n"), path)
        content_expr = "binary(value)"
    else:
        raw_df = _load(spark.read.format("binaryFile"), path)
        content_expr = "content"
    return raw_df.selectExpr(
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        f"{content_expr} AS line",
    )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], encoding: str
) -> Iterator[tuple[dict, Iterator[pa.Array]]]:
    """Yield each block in a partition as its metadata and an iterator over batches of decoded lines."""

    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = (
                np.flatnonzero(
                    np.diff(matrix(batch, ("file_id", "block")), axis=0).any(axis=1)
                )
                + 1
            )
            yield from (
                batch[start:end]
                for start, end in itertools.pairwise([0, *boundaries, len(batch)])
            )

    def decode_lines(chunks: Iterable[pa.RecordBatch], bom: str) -> Iterator[pa.Array]:
        line_batches = (
            lines for chunk in chunks for lines in decoded(chunk["line"], encoding)
        )
        first_batch = next(line_batches)
        yield pa.concat_arrays(
            [pa.array([first_batch[0].as_py().removeprefix(bom)]), first_batch[1:]]
        )
        yield from line_batches

    for block, chunks in itertools.groupby(
        split_by_block(), lambda chunk: chunk.drop_columns("line")[:1].to_pylist()[0]
    ):
        yield block, decode_lines(chunks, "" if block["block"] else BYTE_ORDER_MARK)


@dataclass
class _BlockScan:
    """A block's complete record count and trailing partial record, for one assumed initial quote state."""

    is_open: bool
    n_records: int = 0
    n_open: int = 0
    open_record: str = ""

    def add(self, lines: pa.Array, in_quotes: np.ndarray) -> None:
        """Read more lines, given which of them end inside a quoted field."""
        record_ends, self.is_open = np.flatnonzero(~in_quotes), bool(in_quotes[-1])
        if len(record_ends):
            self.n_records += int(is_non_empty(lines)[record_ends].sum())
            self.n_open, self.open_record, lines = 0, "", lines[record_ends[-1] + 1 :]
        self.n_open += pc.sum(pc.utf8_length(lines), min_count=0).as_py() + len(lines)
        if self.n_open <= MAX_PARTIAL_RECORD_CHARS:
            self.open_record += lines_to_text(lines)


def _summarize_blocks(
    batches: Iterator[pa.RecordBatch], encoding: str, delimiter: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    def scan_lines(
        line_batches: Iterator[pa.Array], scans: list[_BlockScan]
    ) -> Iterator[pa.Array]:
        for lines in line_batches:
            quote_masks = {
                starts_open: ends_inside_quotes(lines, delimiter, starts_open)
                for starts_open in {s.is_open for s in scans}
            }
            for scan in scans:
                scan.add(lines, quote_masks[scan.is_open])
            yield lines

    for block, line_batches in _decode_blocks(batches, encoding):
        scans = (
            [_BlockScan(False), _BlockScan(True)]
            if block["block"]
            else [_BlockScan(False)]
        )
        try:
            line_batches = scan_lines(line_batches, scans)
            text_lines = (
                f"{line.as_py()}\n"
                for line_batch in line_batches
                for line in line_batch
            )
            summary = (
                {}
                if block["block"]
                else {
                    "first_record": next(
                        iter_complete_records(text_lines, delimiter), None
                    )
                }
            )
            deque(line_batches, maxlen=0)
        except UnicodeError as error:
            summary = {"fault": f"it cannot be decoded: {error}"}
        yield pa.RecordBatch.from_pylist(
            [block | summary | {"endings": [*map(asdict, scans)]}], schema
        )


class _BlockStart(NamedTuple):
    """A block's initial state: file name, header, preceding record count (header included) and partial record."""

    file_name: str
    header: list[str]
    n_records: int
    open_record: str


def _resolve_file_block_starts(blocks: list[Row]) -> Iterator[_BlockStart]:
    """Yield the initial state of each block in a file, raising ``ValueError`` if the file is malformed."""
    if not blocks:
        raise ValueError("it is empty")
    state = _BlockStart(blocks[0].file_name, blocks[0].first_record, 0, "")
    for block in blocks:
        yield state
        scan = block.endings[bool(state.open_record)]
        if block.fault:
            raise ValueError(block.fault)
        partial_record = (
            scan.open_record if scan.n_records else state.open_record + scan.open_record
        )
        if max(scan.n_open, len(partial_record)) > MAX_PARTIAL_RECORD_CHARS:
            raise ValueError(
                f"a quoted field is not closed within {MAX_PARTIAL_RECORD_CHARS:,} characters"
            )
        state = state._replace(
            n_records=state.n_records + scan.n_records, open_record=partial_record
        )
    if state.open_record:
        raise ValueError(f"it ends inside a quoted field of record {state.n_records}")
    if not state.header:
        raise ValueError("it is empty")
    if missing_cols := [name for name in HEADER if name not in state.header]:
        raise ValueError(f"its header lacks {', '.join(missing_cols)}")


def _compute_block_starts(
    lines_df: DataFrame, encoding: str, delimiter: str
) -> dict[tuple[int, int], _BlockStart]:
    summarize = partial(
        _summarize_blocks,
        encoding=encoding,
        delimiter=delimiter,
        schema=arrow_schema(_BLOCK_SUMMARY_SCHEMA),
    )
    blocks_by_file = {urlparse(name).path: [] for name in lines_df.inputFiles()}
    for block in collect_bounded(
        checkpoint(lines_df.mapInArrow(summarize, _BLOCK_SUMMARY_SCHEMA)),
        MAX_BLOCKS,
        "blocks of files",
    ):
        blocks_by_file[urlparse(block.file_name).path].append(block)
    starts = {}
    for name, blocks in blocks_by_file.items():
        blocks.sort(key=lambda block: block.block)
        try:
            starts |= {
                (block.file_id, block.block): start
                for start, block in zip(_resolve_file_block_starts(blocks), blocks)
            }
        except ValueError as error:
            raise ValueError(f"{name} is malformed: {error}.") from None
    return starts


def _parse_blocks(
    batches: Iterator[pa.RecordBatch],
    encoding: str,
    delimiter: str,
    starts: dict[tuple[int, int], _BlockStart],
) -> Iterator[pa.RecordBatch]:
    for block, line_batches in _decode_blocks(batches, encoding):
        file_name, header, record_no, partial_record = starts[
            block["file_id"], block["block"]
        ]
        for records in iter_raw_records(line_batches, delimiter, partial_record):
            fields, n_fields = split_records(
                records, delimiter, len(header), [*map(header.index, HEADER)]
            )
            record_numbers = record_no + np.arange(len(records))
            if len(too_long := record_numbers[n_fields > len(header)]):
                raise ValueError(
                    f"{file_name} is malformed: record {too_long[0]} has more than {len(header)} fields."
                )
            file_columns = [
                pa.repeat(value, len(records))
                for value in (block["file_id"], file_name)
            ]
            batch = pa.record_batch(
                [*file_columns, record_numbers, *fields],
                ["file_id", "file_name", "record_no", *LINE_COLUMNS],
            )
            yield batch if record_no else batch.filter(record_numbers > 0)
            record_no += len(records)


def _add_pushdown_barrier(df: DataFrame, *cols: str) -> DataFrame:
    """Pass columns through a single-row generator so Spark does not duplicate their parsing in pushed-down filters."""
    other_cols = [name for name in df.columns if name not in cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*cols)))).select(df.columns)


def read_csv(
    spark: SparkSession,
    path: str,
    delimiter: str = ",",
    encoding: str = "utf-8",
    date_format: str | None = None,
) -> DataFrame:
    """Read large exports as typed records like those of ``ingest.load``, splitting each file across tasks.

    The eight columns are matched by name and extra columns are ignored. ``encoding`` can be any Python codec.
    Dates are parsed with ``date_format``, a Spark pattern, or as ISO or month-first by default. Short records
    are padded with nulls. The job fails with the file's name if a file is empty or undecodable, is missing a
    column, ends inside a quoted field or has a record with more fields than its header.
    """
    lines_df = _read_raw_lines(spark, path, encoding)
    parse = partial(
        _parse_blocks,
        encoding=encoding,
        delimiter=delimiter,
        starts=_compute_block_starts(lines_df, encoding, delimiter),
    )
    normalized_cols = {name: parsing.text_or_null(name) for name in LINE_COLUMNS}
    sold_at = (
        parsing.parse_formatted_timestamp("invoice_date", date_format)
        if date_format
        else parsing.parse_flexible_timestamp("invoice_date")
    )
    typed_df = cast_columns(
        lines_df.drop("file_name")
        .mapInArrow(parse, _RECORD_SCHEMA)
        .withColumns(normalized_cols)
    )
    return _add_pushdown_barrier(
        typed_df.withColumn("sold_at", sold_at),
        "quantity",
        "unit_price",
        "customer_id",
        "sold_at",
    )
