"""Exactly-once micro-batch writes to versioned tables."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtledger.operators.lineage import temporary_stages
from courtledger.sources.tables import VersionedTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch whose ``receipt`` is an idempotency marker, committed to a table atomically with its rows.

    The stream id and batch numbering are stable for the lifetime of the checkpoint.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        return {f"stream_{self.stream_id}": self.number}

    def is_in(self, table: VersionedTable) -> bool:
        """Return whether this batch was already committed to the table before the stream stopped."""
        return all(
            table.properties.get(key, -1) >= batch_id
            for key, batch_id in self.receipt.items()
        )


def start_stream(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch, resuming from ``checkpoint``.

    The query stops after processing all available data, unless ``every`` sets a trigger interval such as
    ``"1 minute"``. State is kept off-heap in RocksDB, unless the session configures another state store.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with temporary_stages(batch_df.sparkSession):
            process_batch(MicroBatch(batch_df, stream_id or checkpoint, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    with _STREAM_START_LOCK, _use_rocksdb_state_store(stream_df.sparkSession):
        return writer.start(outputMode=output_mode, checkpointLocation=checkpoint)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily default the state store to RocksDB. Only needed at query start, when the session config is copied."""
    configured_provider = spark.conf.get(_STATE_STORE_SETTING, None)
    spark.conf.set(_STATE_STORE_SETTING, configured_provider or _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        if configured_provider is None:
            spark.conf.unset(_STATE_STORE_SETTING)
