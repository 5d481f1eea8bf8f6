"""Partitioned CSV output, written by tasks directly to a mounted file system.

On such file systems, Hadoop adds a checksum file for every part file and, without its native library, spawns a process
per file and directory to set permissions. With many small partitions, this overhead dominates the write time.
"""

import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.columns import quoted
from civicmill.operators.extraction import slice_batches
from civicmill.session import limit_python_batches
from civicmill.sources.attempts import TaskAttempt

# Match Spark's naming rules for partition directories.
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_DEFAULT_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned_csv(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    options: Mapping[str, object],
) -> None:
    """Write CSV part files with headers under ``location``, matching the output of Spark's CSV writer.

    ``df`` must be sorted by ``partition_by``. Each part file is committed only once fully written, and task retries
    reuse the same file names.
    """
    data_cols = [name for name in df.columns if name not in partition_by]

    def encode_record(fields: list[Column]) -> Column:
        text = F.to_csv(
            F.struct(*fields), {name: str(value) for name, value in options.items()}
        )
        return F.concat(text, F.lit("\n")).cast("binary")

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        partition_id = TaskContext.get().partitionId()
        with TaskAttempt(location) as attempt:
            for index, (key, group) in enumerate(
                itertools.groupby(rows, itemgetter(slice(1, None)))
            ):
                name = "/".join(
                    [
                        *map(_partition_folder_name, partition_by, key),
                        f"part-{partition_id:05}-{index}.csv",
                    ]
                )
                attempt.stage(
                    name, itertools.chain([header], map(itemgetter(0), group))
                )
                if error := attempt.commit()[0].get("error"):
                    raise OSError(f"could not write {location}/{name}: {error}")
        yield from ()

    spark = df.sparkSession
    header = (
        spark.sql("VALUES (0)")
        .select(encode_record([F.lit(name) for name in data_cols]))
        .collect()[0][0]
    )
    key_cols = [
        F.nullif(F.make_valid_utf8(F.col(quoted(name)).cast("string")), F.lit(""))
        for name in partition_by
    ]
    limit_python_batches(spark)
    records = df.select(
        encode_record([F.col(quoted(name)) for name in data_cols]).alias("record"),
        *key_cols,
    )
    records.mapInArrow(write_parts, "id bigint").collect()


def _partition_folder_name(column: str, value: str | None) -> str:
    def escape(text: str) -> str:
        return _ESCAPE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)

    return f"{escape(column)}={_DEFAULT_PARTITION_NAME if value is None else escape(value)}"
