"""Spark session setup and execution utilities shared by all jobs.

Intermediate results are stored in the shared directory set by ``spark.checkpoint.dir``, never on an
executor, so losing an executor recomputes at most the tasks since the last checkpoint.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ROWS = 500_000

_folder_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Options not set here come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The full job has more stages than the default codegen cache can hold.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # The JVM does not JIT-compile longer methods, such as those for many centroids; Spark can split them.
            "spark.sql.codegen.hugeMethodLimit": "8000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not checkpoint_dir and not re.fullmatch(
                r"local(-cluster)?(\[.*\])?", sc.master
            ):
                raise ValueError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
                )
            sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillwise-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def escape_glob(path: str) -> str:
    """Escape a path so that it is matched literally in a Hadoop glob pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch Parquet table.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics, which helps iterative self-joins.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame only if its partitions would use at most half of the cores."""
    n_cores = get_parallelism(df)
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def can_broadcast(n_rows: int) -> bool:
    """Return whether a narrow DataFrame with ``n_rows`` rows is small enough to broadcast."""
    return n_rows <= BROADCAST_ROWS


def with_join_hint(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join for a narrow DataFrame of at most ``n_rows`` rows, or a sort-merge join if too large.

    Spark's size estimates are unreliable after a checkpoint or an explode. In a sort-merge
    join, adaptive query execution handles skewed keys.
    """
    return df.hint("broadcast" if can_broadcast(n_rows) else "merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows of a materialized DataFrame and apply ``with_join_hint``."""
    return with_join_hint(df, df.count())


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}.")
    return rows


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
