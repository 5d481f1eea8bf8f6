"""A segmented log of Parquet files, and a streaming source that uses segment numbers as offsets.

Spark's file source lists all files on every trigger and tracks every name. This source avoids listing. It finds the
end of the log by probing for the next segment number, and each batch opens only the files its segments reference, so
the cost per trigger stays constant as the log grows.
"""

import itertools
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from civicmill.sources.filesystem import (
    SharedPath,
    open_location,
    resolve_task_location,
)

_MERGE_FACTOR = 16


class SegmentLog:
    """Single-writer, append-only log under ``folder``, with a fixed ``schema`` and segments numbered from 1.

    Data files are written first, then committed by a small manifest, ``entries/1/<n>``. Every 16 segments are also
    compacted into one table with the manifest ``entries/16/<n>``, every 16 of those are compacted again, and so on.
    A full scan therefore opens at most 15 tables per compaction level.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        SharedPath(spark, folder).make_folder()
        self._spark = spark
        self._folder = resolve_task_location(spark, folder)
        self._schema = schema

    def last(self) -> int:
        """Return the last segment number, or 0 if the log is empty."""
        return _find_last_number(lambda segment_no: self._entry(1, segment_no).exists())

    def write(self, df: DataFrame, max_rows: int | None = None) -> list[list[str]]:
        """Write ``df`` as uncommitted data files. Return each segment's files, to pass to :meth:`append` in order."""
        table_path = f"rows/{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", max_rows or 0).parquet(
            f"{self._folder}/{table_path}"
        )
        names = SharedPath(self._spark, f"{self._folder}/{table_path}").child_names()
        files = [
            f"{table_path}/{name}" for name in sorted(names) if name.startswith("part-")
        ]
        return [[file] for file in files] if max_rows else [files]

    def append(self, files: Sequence[str], segment_no: int) -> None:
        """Commit ``files`` as segment ``segment_no``, which must be next in sequence. Fails if it already exists."""
        self._entry(1, segment_no).create_whole("\n".join(files))
        for span in _spans_ending_at(segment_no)[1:]:
            [compacted_files] = self.write(
                self._read(segment_no - span, segment_no).hint("rebalance")
            )
            self._entry(span, segment_no).create_whole("\n".join(compacted_files))

    def rows(self, end_offset: int | None = None) -> DataFrame:
        """Read all segments, or only those up to and including ``end_offset``."""
        return self._read(0, self.last() if end_offset is None else end_offset)

    def stream(self) -> DataFrame:
        """Stream the rows of each segment as it is committed."""
        self._spark.dataSource.register(_SegmentSource)
        return self._spark.readStream.load(
            format=_SegmentSource.name(), schema=self._schema, folder=self._folder
        )

    def _read(self, start_offset: int, end_offset: int) -> DataFrame:
        """Read from the highest compaction level available, using lower levels where a compaction was interrupted."""
        files = []
        while end_offset > start_offset:
            span = max(
                span
                for span in _spans_ending_at(end_offset)
                if self._entry(span, end_offset).exists()
            )
            files += self._entry(span, end_offset).read_text().splitlines()
            end_offset -= span
        return self._spark.read.schema(self._schema).parquet(
            *[f"{self._folder}/{file}" for file in files]
        )

    def _entry(self, span: int, segment_no: int) -> SharedPath:
        return SharedPath(self._spark, _entry_path(self._folder, span, segment_no))


class _SegmentSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "civicmill_segments"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _SegmentReader(self.options["folder"], schema.names)


class _SegmentReader(DataSourceStreamReader):
    def __init__(self, location: str, columns: list[str]) -> None:
        self._filesystem, self._root = open_location(location)
        self._columns, self._last = columns, 0

    def initialOffset(self) -> dict:
        return {"segment": 0}

    def latestOffset(self) -> dict:
        self._last = _find_last_number(self._has_segment, self._last)
        return {"segment": self._last}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = []
        for segment_no in range(start["segment"] + 1, end["segment"] + 1):
            with self._filesystem.open_input_stream(
                _entry_path(self._root, 1, segment_no)
            ) as manifest:
                files += manifest.readall().decode().splitlines()
        return [InputPartition(file) for file in files]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        with self._filesystem.open_input_file(
            f"{self._root}/{partition.value}"
        ) as file:
            yield from pq.ParquetFile(file).iter_batches(columns=self._columns)

    def _has_segment(self, segment_no: int) -> bool:
        return (
            self._filesystem.get_file_info(_entry_path(self._root, 1, segment_no)).type
            == fs.FileType.File
        )


def _entry_path(folder: str, span: int, segment_no: int) -> str:
    return f"{folder}/entries/{span}/{segment_no}"


def _spans_ending_at(segment_no: int) -> list[int]:
    """Return the size, in segments, of each table that ends at ``segment_no``."""
    powers = (_MERGE_FACTOR**level for level in itertools.count())
    return list(itertools.takewhile(lambda span: segment_no % span == 0, powers))


def _find_last_number(exists: Callable[[int], bool], last_known: int = 0) -> int:
    """Find the last number in a contiguous sequence using exponential search followed by binary search."""
    step = 1
    while exists(last_known + step):
        last_known, step = last_known + step, 2 * step
    while step := step // 2:
        last_known += step * exists(last_known + step)
    return last_known
