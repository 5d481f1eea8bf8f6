"""Write named files from the executors directly to shared storage.

Both writers return a manifest of ``file_name``, ``n_bytes`` and ``error``, so one failed file does not block the
others. An existing file is overwritten only once its replacement is fully written (see ``attempts``), which makes
interruptions, task retries, speculative execution and reruns safe. Other files in the directory are never deleted; the
manifest identifies those that belong to this run.

Writes are lazy and happen whenever the manifest is evaluated, so materialize it before reading it more than once.
"""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from civicmill.operators.extraction import slice_batches
from civicmill.session import limit_python_batches
from civicmill.sources.attempts import TaskAttempt
from civicmill.sources.filesystem import (
    open_location,
    read_range,
    resolve_task_location,
)
from civicmill.sources.scratch import materialize, scratch_folder

_MANIFEST_ARROW_TYPE = pa.struct(
    {"file_name": pa.string(), "n_bytes": pa.int64(), "error": pa.string()}
)
_MANIFEST_DDL = "file_name string, n_bytes bigint, error string"
_PIECES_DDL = "name string, line_no bigint, part string, start bigint, end bigint"
_FILES_PER_COMMIT = 1000


def write_documents(
    df: DataFrame,
    folder: str,
    name: str,
    body: str,
    serializer: Callable[[Any], bytes] = str.encode,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Serialize each row's ``body`` column to a file under ``folder``, named by its ``name`` column.

    The ``carry`` columns are passed through as the first columns of the manifest. A null body is reported as a
    row-level error. If rows share a file name, the file holds the complete content of exactly one of them.
    """
    location = resolve_task_location(df.sparkSession, folder)
    schema = StructType.fromDDL(_MANIFEST_DDL)

    def serialize_body(value: Any) -> Iterator[bytes]:
        if value is None:
            raise ValueError("the document has no body")
        yield serializer(value)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with TaskAttempt(location) as attempt:
            for batch in slice_batches(batches):
                for file_name, value in zip(
                    batch[name].to_pylist(), batch[body].to_pylist()
                ):
                    attempt.stage(file_name, serialize_body(value))
                manifest_arrays = pa.array(
                    attempt.commit(), _MANIFEST_ARROW_TYPE
                ).flatten()
                yield pa.record_batch(
                    [*batch.select(carry).columns, *manifest_arrays],
                    names=[*carry, *schema.names],
                )

    limit_python_batches(df.sparkSession)
    projected_df = df.select(*dict.fromkeys([name, body, *carry]))
    return projected_df.mapInArrow(
        write_partition, StructType([*(df.schema[column] for column in carry), *schema])
    )


def write_line_files(
    df: DataFrame, folder: str, name: str, order_by: str, line_col: str
) -> DataFrame:
    """Write one UTF-8 file per ``name`` under ``folder``, with lines sorted by the numeric ``order_by`` column.

    Sorting and encoding run in parallel, with each task writing its range of lines to a scratch file. The task that
    writes an output file only concatenates those byte ranges.
    """
    spark = df.sparkSession
    location, scratch_dir = (
        resolve_task_location(spark, path)
        for path in (folder, scratch_folder(spark, "lines"))
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), part = open_location(scratch_dir), uuid.uuid4().hex
        filesystem.create_dir(root)
        with filesystem.open_output_stream(f"{root}/{part}") as stream:
            for batch in batches:
                chunks = []
                for file_name, rows in itertools.groupby(
                    _iter_rows([batch]), itemgetter(0)
                ):
                    (_, line_nos, lines), start = zip(*rows), stream.tell()
                    end = start + stream.write(
                        "".join(f"{text}\n" for text in lines).encode()
                    )
                    chunks.append(
                        {
                            "name": file_name,
                            "line_no": line_nos[0],
                            "part": part,
                            "start": start,
                            "end": end,
                        }
                    )
                yield pa.RecordBatch.from_pylist(chunks)

    def read_chunks(chunks: Iterable[tuple]) -> Iterator[bytes]:
        filesystem, root = open_location(scratch_dir)
        for *_, part, start, end in chunks:
            yield from read_range(filesystem, f"{root}/{part}", start, end)

    def concat_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with TaskAttempt(location) as attempt:
            for n_files, (file_name, chunks) in enumerate(
                itertools.groupby(_iter_rows(batches), itemgetter(0)), start=1
            ):
                attempt.stage(file_name, read_chunks(chunks))
                if n_files % _FILES_PER_COMMIT == 0:
                    yield pa.RecordBatch.from_struct_array(
                        pa.array(attempt.commit(), _MANIFEST_ARROW_TYPE)
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(attempt.commit(), _MANIFEST_ARROW_TYPE)
            )

    # Materialize first: the sort samples its input, and the lines may be expensive to recompute.
    sorted_df = materialize(df.select(name, order_by, line_col)).orderBy(name, order_by)
    chunks = (
        sorted_df.mapInArrow(encode_partition, _PIECES_DDL)
        .repartition("name")
        .sortWithinPartitions("name", "line_no")
    )
    return chunks.mapInArrow(concat_chunks, _MANIFEST_DDL)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
