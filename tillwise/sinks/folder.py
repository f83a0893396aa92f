"""Output folder for a job's tables and reports."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillwise.runtime import escape_glob, new_scratch_path

logger = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"
# Holds an ownership marker (an empty directory) for every output written here.
_INTERNAL_DIR = "_tillwise"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under one root on any Hadoop file system.

    Writing to an existing name overwrites only that output. The root and its other contents are
    never modified, including an unrelated folder that happens to share an output's name.
    """

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> OutputFolder:
        """Use ``root``, or without one a new folder under ``spark.checkpoint.dir``."""
        return cls(spark, str(root) if root else new_scratch_path(spark, "output"))

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> OutputFolder:
        """Return an output folder nested under this one."""
        return OutputFolder(self.spark, self.path(name))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and read it back, so downstream steps do not recompute it."""
        self._writer(name, df).parquet(self.path(name), partitionBy=partition_by)
        return self.read_table(name, df.schema)

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the full table."""
        writer = self._writer(name, df).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path(name), partitionBy=partition_by)
        return self.read_table(name, df.schema)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a table of any size as UTF-8 CSV files with headers, in parallel."""
        self._writer(name, df).csv(self.path(name), **_CSV_OPTIONS)

    def write_report(self, name: str, df: DataFrame, *sort_cols: str | Column) -> None:
        """Write a small aggregated summary as a single CSV file, sorted by ``sort_cols``."""
        coalesced_df = df.coalesce(1)
        self.write_csv(
            name,
            (
                coalesced_df.sortWithinPartitions(*sort_cols)
                if sort_cols
                else coalesced_df
            ),
        )

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table. An explicit schema sets the column order and allows reading an empty table."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return (
            self.spark.read.schema(struct)
            .parquet(self.path(name))
            .select(*struct.names)
        )

    def was_begun(self, name: str) -> bool:
        """Return whether any job has started writing the named output."""
        fs, marker_path = self._locate(self.path(f"{_INTERNAL_DIR}/{name}"))
        return fs.exists(marker_path)

    def is_complete(self, name: str) -> bool:
        """Return whether the named output exists and has a ``_SUCCESS`` marker."""
        fs, marker_path = self._locate(self.path(f"{name}/{_SUCCESS_MARKER}"))
        return fs.exists(marker_path)

    def completed_backwards(self) -> Iterator[str]:
        """Yield the names of completed outputs in descending order, checking each one lazily."""
        fs, glob_path = self._locate(f"{escape_glob(self.root)}/*")
        for status in reversed(fs.globStatus(glob_path) or ()):
            if self.is_complete(name := status.getPath().getName()):
                yield name

    def completed(self) -> list[str]:
        """Return the sorted names of all completed outputs."""
        return sorted(self.completed_backwards())

    def _locate(self, *paths: str) -> tuple[JavaObject, ...]:
        """Return the Hadoop ``FileSystem`` for the paths, followed by a Hadoop ``Path`` for each."""
        hadoop_paths = [
            *map(getattr(self.spark._jvm, "org.apache.hadoop.fs.Path"), paths)
        ]
        return (
            hadoop_paths[0].getFileSystem(self.spark._jsc.hadoopConfiguration()),
            *hadoop_paths,
        )

    def _writer(self, name: str, df: DataFrame) -> DataFrameWriter:
        """Create the output's ownership marker and return its writer. Raise if the path exists without a marker."""
        fs, output_path, marker_path = self._locate(
            self.path(name), self.path(f"{_INTERNAL_DIR}/{name}")
        )
        exists = fs.exists(output_path)
        if exists and not fs.exists(marker_path):
            raise FileExistsError(
                f"{self.path(name)} was not written by tillwise; choose another output folder."
            )
        fs.mkdirs(marker_path)
        logger.info("Writing %s", self.path(name))
        return (
            df.write.mode("overwrite" if exists else "errorifexists")
            .option("partitionOverwriteMode", "static")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        )
