"""Streaming source for a folder of raw files.

Spark's file source skips empty files and names starting with '_' or '.', and tracks every file name on the driver.
This source tracks names in a persistent log instead. Each poll lists the folder once, anti-joins the listing against
the log on the executors, and appends the new names as segments. Segment numbers are the stream's offsets, so a
replayed batch contains exactly the same files, regardless of what has arrived since.
"""

import datetime as dt
from collections import deque
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.joins import anti_join
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.folders import (
    LISTING_SCHEMA,
    add_file_metadata,
    list_file_names,
    read_listed,
)
from civicmill.sources.scratch import scratch_folder
from civicmill.sources.sinks import sink_table, write_with_metrics
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, get_raw_folder, stream_table
from civicmill.streaming.runner import TriggerConfig, write_stream_to_store
from civicmill.streaming.segments import SegmentLog


class ArrivalLog:
    """Logs each file that arrives in ``folder`` (non-recursive) exactly once under ``log_folder``.

    Segments are committed atomically. If a poll is interrupted between segments, the next poll finds the remaining
    files. If two pollers discover the same files, the second to commit fails instead of logging duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        log_folder: str,
        pacing: TriggerConfig = TriggerConfig(),
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._pacing = pacing
        self._log = SegmentLog(spark, log_folder, LISTING_SCHEMA)
        self._scratch = scratch_folder(spark, "arrivals")
        self._waiting: deque[tuple[int, list[str]]] = deque()

    def logged(self) -> DataFrame:
        """Return each file's ``path``, ``modified_at`` and ``size`` as of the time it was logged."""
        return self._log.rows()

    def poll(self) -> int:
        """Discover new files and return their count. Size and modification time are fetched only for new files.

        The first batch is logged immediately. The rest are queued for :meth:`release`.
        """
        listing = list_file_names(self._spark, self._folder, scratch=self._scratch)
        last_segment = self._log.last()
        new_files, n_files = self._stored(
            "names", anti_join(listing, self._log.rows(last_segment), ["path"])
        )
        if n_files:
            new_files, n_files = self._stored(
                "files", self._settled(add_file_metadata(new_files, self._folder))
            )
        segments = (
            self._log.write(new_files, self._pacing.files_per_batch) if n_files else []
        )
        self._waiting = deque(enumerate(segments, last_segment + 1))
        self.release()
        return n_files

    def release(self) -> bool:
        """Log the next batch queued by the last poll. Return False if the queue is empty."""
        if not self._waiting:
            return False
        segment_no, files = self._waiting.popleft()
        self._log.append(files, segment_no)
        return True

    def stream(self) -> DataFrame:
        """Stream the logged files with their ``content``, or an ``error`` for files that cannot be opened."""
        return read_listed(self._log.stream(), self._folder)

    def _settled(self, files: DataFrame) -> DataFrame:
        if not self._pacing.settle_seconds:
            return files
        cutoff = dt.datetime.now(dt.UTC) - dt.timedelta(
            seconds=self._pacing.settle_seconds
        )
        return files.filter(
            f"modified_at IS NULL OR modified_at <= TIMESTAMP_NTZ'{cutoff:%Y-%m-%d %H:%M:%S}'"
        )

    def _stored(self, name: str, files: DataFrame) -> tuple[DataFrame, int]:
        staged, metrics = write_with_metrics(
            files, lambda df: sink_table(df, f"{self._scratch}/{name}"), n=F.count("*")
        )
        return staged, metrics["n"]


def stream_files_to_store(
    data: Inputs,
    table: str,
    store: TableStore,
    transform_batch: Callable[[DataFrame, TableStore], Mapping[str, DataFrame]],
    pacing: TriggerConfig,
) -> None:
    """Stream a file collection into a store, using an arrival log for raw folders and a file stream for tables."""
    spark = store.spark
    log_folder = f"{store.folder}/arrival_log"
    if folder := get_raw_folder(data, table):
        if store.has_load(1) and not SharedPath(spark, log_folder).exists():
            raise ValueError(
                f"{store.folder} was filled without a log of arrivals; its files would be taken in again"
            )
        arrival_log = ArrivalLog(spark, folder, log_folder, pacing)
        write_stream_to_store(
            arrival_log.stream().drop("error"),
            store,
            transform_batch,
            pacing,
            feeder=arrival_log,
        )
    else:
        write_stream_to_store(
            stream_table(spark, data, table, pacing.files_per_batch),
            store,
            transform_batch,
            pacing,
        )
