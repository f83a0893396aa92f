"""Run streaming queries with shared trigger, checkpoint and state store configuration."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwise.sinks.folder import OutputFolder

# Duplicates and late data can arrive at any time, so state never expires. RocksDB keeps it off-heap.
# State store settings already configured on the session take precedence.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_conf_lock = threading.Lock()


@contextmanager
def _use_state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults to the session. A query copies them when it starts."""
    with _conf_lock:
        unset_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_CONF[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamRunner:
    """Runs one streaming job, storing its tables and its ``progress`` checkpoint under ``out``.

    Without an ``interval`` the job processes all available data and stops; with one, such as
    ``"1 minute"``, it runs until stopped. In both cases the next run resumes from the checkpoint.
    """

    out: OutputFolder
    interval: str | None = None

    def run(self, writer: DataStreamWriter) -> None:
        """Start the streaming query and block until it terminates."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with _use_state_store_conf(self.out.spark):
            query = (
                writer.option("checkpointLocation", self.out.path("progress"))
                .trigger(**trigger)
                .start()
            )
        query.awaitTermination()

    def run_batches(
        self,
        stream: DataFrame,
        output_mode: str,
        handler: Callable[[DataFrame, int], object],
    ) -> None:
        """Pass each micro-batch and its batch ID to ``handler``, which must consume the batch and be idempotent."""
        self.run(stream.writeStream.outputMode(output_mode).foreachBatch(handler))
