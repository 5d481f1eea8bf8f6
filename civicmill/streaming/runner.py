"""Write a stream to a table store, committing each micro-batch exactly once."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from civicmill.session import default_settings
from civicmill.sources.store import TableStore

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State never expires here, so keep it on disk with bounded memory usage and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# With this format, a join uses one RocksDB instance per partition instead of four. No other provider supports it.
_JOIN_STATE_FORMAT_CONF = {"spark.sql.streaming.join.stateFormatVersion": "3"}
# A feeder-driven source checks only one file per trigger, so frequent triggers are cheap. The feeder controls the rate.
_FEEDER_TRIGGER = {"processingTime": "250 milliseconds"}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    By default, the stream processes all available files and stops, and the next run resumes from there. With
    ``poll_seconds``, it polls for new files until stopped. Each file is read once, so it should be moved into place
    atomically. If raw files are written in place, ``settle_seconds`` defers recently modified ones to a later poll.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None
    settle_seconds: int = 0


class BatchFeeder(Protocol):
    """Supplies input, one batch at a time, to a source that does no discovery of its own."""

    def poll(self) -> int:
        """Discover new input and release its first batch to the source."""

    def release(self) -> bool:
        """Release the next pending batch. Return False if there is none."""


def write_stream_to_store(
    stream: DataFrame,
    store: TableStore,
    transform_batch: Callable[[DataFrame, TableStore], Mapping[str, DataFrame]],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
    feeder: BatchFeeder | None = None,
) -> None:
    """Commit one load per micro-batch. ``transform_batch(batch, store)`` returns the rows to append to each table.

    Batch n maps to load n + 1. After a restart, Spark may replay the last batch: an uncommitted load is
    rewritten from the same stored state, and a committed one is skipped.
    A ``feeder`` is polled at startup, then at the configured interval once all its pending batches are committed.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        batch_store = TableStore(batch.sparkSession, store.folder)
        if not batch_store.has_load(batch_id) or batch_store.has_load(batch_id + 2):
            raise RuntimeError(
                f"the tables in {store.folder} do not belong to the stream's checkpoint"
            )
        if batch_store.has_load(batch_id + 1):
            # Spark commits its own state only if the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
        else:
            batch_store.commit(batch_id + 1, **transform_batch(batch, batch_store))

    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    if feeder:
        feeder.poll()
        trigger = _FEEDER_TRIGGER
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    query = _start(
        stream.sparkSession,
        writer.option("checkpointLocation", store.stream_checkpoint),
    )
    try:
        if feeder:
            _feed_batches(query, feeder, trigger_config.poll_seconds)
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _feed_batches(
    query: StreamingQuery, feeder: BatchFeeder, poll_seconds: int | None
) -> None:
    while True:
        query.processAllAvailable()
        if query.isActive and feeder.release():
            continue
        if not poll_seconds or query.awaitTermination(poll_seconds):
            return
        feeder.poll()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the RocksDB state store, unless the session or an existing checkpoint overrides it.

    A query copies the session config at startup, so these settings only need to be applied temporarily.
    """
    with default_settings(spark, _ROCKSDB_STATE_CONF):
        uses_rocksdb = (
            spark.conf.get(_STATE_STORE_PROVIDER_KEY)
            == _ROCKSDB_STATE_CONF[_STATE_STORE_PROVIDER_KEY]
        )
        with default_settings(spark, _JOIN_STATE_FORMAT_CONF if uses_rocksdb else {}):
            return writer.start()
