"""Execution helpers that bound memory and scratch disk usage when rows contain full documents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import get_parallelism, stage

BATCH_BYTES = 2 << 20
SMALL_FILE_BYTES = 128 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES``, unless the session already configures a batch size.

    Each task holds several arrays with one entry per word, so Spark's default batch size is far too large.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def materialize(df: DataFrame) -> DataFrame:
    """Stage a DataFrame as a table in the shared folder, and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return stage(df)
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def sort_by_file_order(df: DataFrame) -> DataFrame:
    """Sort a Parquet table by file name and row index, as Spark reads files in size order. No-op for other inputs."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.orderBy(metadata.file_name, metadata.row_index)
    except AnalysisException:
        return df


def repartition_small_file(df: DataFrame) -> DataFrame:
    """Repartition a table stored as one small file, which is likely one row group and would use a single core."""
    file_sizes = df.select(df.metadataColumn("_metadata").file_size)
    first_row = file_sizes.first() if len(df.inputFiles()) == 1 else None
    return (
        df.repartition(get_parallelism(df))
        if first_row and first_row[0] <= SMALL_FILE_BYTES
        else df
    )
