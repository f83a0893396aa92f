"""Parquet tables written in numbered batches, with one folder per batch.

A batch becomes visible only once its write completes, and rewriting it is idempotent. This gives
exactly-once semantics when a job restarts or a micro-batch is replayed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.runtime import create_local_dataframe
from tillwise.sinks.folder import OutputFolder

_CHANGES, _WHOLE = "changes", "whole"
_N_KEY_RANGES = 64


def _format_folder_name(batch: int, batch_type: str) -> str:
    return f"{batch:012d}-{batch_type}"


def _parse_batch_id(name: str) -> int:
    return int(name.partition("-")[0])


def _with_batch_id(df: DataFrame, batch: int) -> DataFrame:
    return df.withColumn("_batch", F.lit(batch).cast("bigint"))


def _list_active_folders(folder: OutputFolder, before: int | None) -> list[str]:
    """List a table's active folders, newest first: the deltas, then the latest snapshot if there is one."""
    names = []
    for name in folder.completed_backwards():
        if before is None or _parse_batch_id(name) < before:
            names.append(name)
            if name.endswith(_WHOLE):
                break
    return names


def _read_batches(folder: OutputFolder, names: Sequence[str], schema: str) -> DataFrame:
    if not names:
        return create_local_dataframe(folder.spark, [], schema)
    return folder.spark.read.schema(schema).parquet(*map(folder.path, names))


@dataclass(frozen=True)
class AppendTable:
    """An append-only table containing the rows of every batch."""

    folder: OutputFolder
    schema: str

    def batches(self) -> list[int]:
        """Return the completed batch IDs in ascending order."""
        return [*map(_parse_batch_id, self.folder.completed())]

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Write a batch and read it back."""
        return self.folder.write_table(_format_folder_name(batch, _CHANGES), df)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all completed batches by default."""
        names = (
            self.folder.completed()
            if batch_ids is None
            else [_format_folder_name(batch, _CHANGES) for batch in batch_ids]
        )
        return _read_batches(self.folder, names, self.schema)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with the latest row for each key. Keys must not be null.

    Each batch writes only its changed rows as a delta. Every ``compact_every`` batches a full snapshot is
    written instead, so a read opens a bounded number of folders and older ones can be expired.
    """

    folder: OutputFolder
    schema: str
    keys: Sequence[str]
    compact_every: int = 16

    def batches(self) -> list[int]:
        """Return the completed batch IDs in ascending order."""
        return [*map(_parse_batch_id, self.folder.completed())]

    def _versions(self, names: Sequence[str]) -> DataFrame:
        return _read_batches(self.folder, names, f"{self.schema}, _batch bigint")

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = (
            F.max_by(name, "_batch").alias(name)
            for name in versions_df.columns
            if name not in self.keys
        )
        return (
            versions_df.groupBy(*self.keys)
            .agg(*latest_values)
            .select(versions_df.columns)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        The oldest folder holds nearly all rows. As long as the deltas are small, it is filtered without a shuffle.
        """
        names = _list_active_folders(self.folder, before)
        base_df = self._versions(names[-1:])
        delta_folders = names[:-1]
        if not delta_folders:
            return base_df.drop("_batch")
        delta_df = self._versions(delta_folders)
        unchanged_df = base_df.join(delta_df, list(self.keys), "left_anti")
        return (
            (self._latest(delta_df) if len(delta_folders) > 1 else delta_df)
            .unionByName(unchanged_df)
            .drop("_batch")
        )

    def replace(self, df: DataFrame, batch: int) -> DataFrame:
        """Write ``df`` as a full snapshot of the table and read it back."""
        return self.folder.write_table(
            _format_folder_name(batch, _WHOLE), _with_batch_id(df, batch)
        ).drop("_batch")

    def upsert(self, df: DataFrame, batch: int) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key.

        Returns the rows written for the batch: the delta, or the full snapshot if compaction was due.
        """
        prior_folders = _list_active_folders(self.folder, before=batch)
        if len(prior_folders) < self.compact_every:
            return self.folder.write_table(
                _format_folder_name(batch, _CHANGES), _with_batch_id(df, batch)
            ).drop("_batch")
        return self.replace(
            self._latest(
                _with_batch_id(df, batch).unionByName(self._versions(prior_folders))
            ),
            batch,
        )


@dataclass(frozen=True)
class KeyIndex:
    """An index of the keys seen so far, for deduplication across batches. Keys must not be null.

    Files are sorted by the first key column and lookups filter on key ranges, so Parquet predicate
    pushdown skips old keys. Every ``compact_every`` batches all keys are compacted into one sorted snapshot.
    """

    folder: OutputFolder
    schema: str
    compact_every: int = 16

    def record(self, keys: DataFrame, batch: int) -> None:
        """Add a batch's new keys to the index."""
        prior_folders = _list_active_folders(self.folder, before=batch)
        batch_type = _CHANGES if len(prior_folders) < self.compact_every else _WHOLE
        index_df = _read_batches(
            self.folder, prior_folders if batch_type == _WHOLE else [], self.schema
        )
        index_df, sort_cols = (
            index_df.union(keys.select(index_df.columns)),
            index_df.columns,
        )
        self.folder.write_table(
            _format_folder_name(batch, batch_type),
            index_df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols),
        )

    def unseen(self, df: DataFrame, batch: int) -> DataFrame:
        """Return the rows whose key is not in any earlier batch. ``df`` is scanned three times."""
        if not (prior_folders := _list_active_folders(self.folder, before=batch)):
            return df
        index_df = _read_batches(self.folder, prior_folders, self.schema)
        first_key = F.col(index_df.columns[0])
        # IDs with a letter prefix or a different length sort far from the rest, so compute one range per bucket.
        bucket = F.pmod(
            F.hash(F.length(first_key), F.substring(first_key, 1, 1)),
            F.lit(_N_KEY_RANGES),
        )
        key_ranges = (
            df.filter(first_key.isNotNull())
            .groupBy(bucket)
            .agg(F.min(first_key), F.max(first_key))
            .collect()
        )
        candidates_df = index_df.filter(
            reduce(
                or_,
                (first_key.between(low, high) for _, low, high in key_ranges),
                F.lit(False),
            )
        )
        return df.join(
            candidates_df.join(df, index_df.columns, "left_semi"),
            index_df.columns,
            "left_anti",
        )
