"""Distributed writing and verification of single-file CSV exports."""

import contextlib
import functools
import itertools
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.columns import quoted
from civicmill.functions.delimited import BYTE_ORDER_MARK, to_csv_record
from civicmill.operators.partitioning import RowNumbering, sort_by
from civicmill.session import run_concurrently
from civicmill.sources.filesystem import (
    SharedPath,
    open_location,
    read_range,
    resolve_task_location,
)
from civicmill.sources.scratch import scratch_folder
from civicmill.sources.sinks import write_with_metrics

_RANGE_BYTES = 64 << 20
# The CRC-32 polynomial and the polynomials 1 and x^8, in reflected form (lowest power in the highest bit).
_POLYNOMIAL = 0xEDB88320
_ONE = 1 << 31
_ONE_BYTE_ON = 1 << 23


def write_single_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str],
    headers: Mapping[str, str] | None = None,
    for_spreadsheets: bool = False,
    row_numbering: RowNumbering | None = None,
) -> int:
    """Write ``df`` to a single UTF-8 CSV file at ``path``, with a header even if empty, and return the row count.

    ``headers`` selects and renames columns. Rows are sorted by ``order_by`` and then by their CSV text, so the output
    is deterministic. Nulls are written as empty fields, booleans as True and False, and quoting is minimal.
    ``for_spreadsheets`` adds a byte-order mark and uses CRLF. An existing file is only replaced by a complete one.

    Unless ``order_by`` starts with a known ``row_numbering``, the sort first samples the last stage of ``df``, so
    materialize ``df`` if that stage is expensive. Rows with equal ``order_by`` values are written by one task, so the
    sort key should be unique, or nearly so, to avoid skew.
    """
    spark = df.sparkSession
    headers = headers or {name: name for name in df.columns}
    target = resolve_task_location(spark, path)
    scratch = resolve_task_location(spark, scratch_folder(spark, "csv"))
    bom, line_sep = (BYTE_ORDER_MARK, "\r\n") if for_spreadsheets else ("", "\n")

    def format_field(name: str) -> Column:
        text = F.col(quoted(name)).cast("string")
        return (
            F.initcap(text)
            if df.schema[name].dataType.typeName() == "boolean"
            else text
        )

    def write_parts(lines: DataFrame, folder: str) -> list[str]:
        lines.write.option("maxRecordsPerFile", 0).text(
            folder, compression="none", lineSep=line_sep
        )
        names = [
            name
            for name in SharedPath(spark, folder).child_names()
            if name.startswith("part-")
        ]
        return [
            f"{folder}/{name}"
            for name in sorted(names, key=lambda name: int(name.split("-")[1]))
        ]

    header = spark.range(1, numPartitions=1).select(
        F.concat(F.lit(bom), to_csv_record(F.lit(list(headers.values()))))
    )
    # Quote a record with a single empty field; otherwise it would be a blank line, which readers skip.
    line = F.regexp_replace(
        to_csv_record(F.array(*map(format_field, headers))), r"\A\z", '""'
    )
    # Serialize records after the shuffle so that the sort's sampling pass does not serialize them a second time.
    sort_keys = [quoted(name) for name in order_by]
    records = sort_by(df, sort_keys, row_numbering).select(
        F.struct(*sort_keys).alias("key"), line.alias("line")
    )
    lines = records.sortWithinPartitions("key", "line").select("line")
    header_parts, (record_parts, metrics) = run_concurrently(
        spark,
        lambda: write_parts(header, f"{scratch}/header"),
        lambda: write_with_metrics(
            lines,
            functools.partial(write_parts, folder=f"{scratch}/records"),
            rows=F.count("*"),
        ),
    )
    concatenate_files(
        spark,
        [*header_parts, *record_parts],
        target,
        side_by_side=target.startswith("file:"),
    )
    return metrics["rows"]


def concatenate_files(
    spark: SparkSession, parts: Sequence[str], target: str, side_by_side: bool
) -> None:
    """Concatenate the files at the qualified paths ``parts`` into a hidden temporary file and rename it to ``target``.

    On a mounted file system, ``side_by_side`` lets one task per part write in parallel, each at its part's offset;
    task retries are idempotent. Other storage only supports sequential writes, so a single task copies all parts.
    """
    folder, _, name = target.rpartition("/")
    temp_location = f"{folder}/.{name}.unfinished-{uuid.uuid4().hex}"
    sizes = [SharedPath(spark, part).size() for part in parts]
    offsets = list(itertools.accumulate(sizes, initial=0))

    def copy_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = open_location(temp_location)
        with (
            open(path, "r+b")
            if side_by_side
            else filesystem.open_output_stream(path, compression=None)
        ) as file:
            for part_index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                if side_by_side:
                    file.seek(offsets[part_index])
                file.writelines(
                    read_range(*open_location(parts[part_index]), 0, sizes[part_index])
                )
        yield from ()

    filesystem, path = open_location(temp_location)
    SharedPath(spark, folder).make_folder()
    filesystem.open_output_stream(path, compression=None).close()
    try:
        spark.range(
            len(parts), numPartitions=len(parts) if side_by_side else 1
        ).mapInArrow(copy_parts, "id bigint").collect()
        filesystem.move(path, open_location(target)[1])
    except BaseException:
        with contextlib.suppress(OSError):
            filesystem.delete_file(path)
        raise


def describe_csv_files(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> list[dict]:
    """Scan :func:`write_single_csv` files and return each ``file_name``, ``n_records``, ``n_bytes`` and ``crc32``.

    Each task summarizes one byte range. Quotes are balanced in these files, so a line feed ends a record if an even
    number of quotes precede it. A task does not know its starting quote parity, so it counts line feeds for both cases.
    """
    location = resolve_task_location(spark, folder)
    sizes = {name: SharedPath(spark, f"{folder}/{name}").size() for name in names}
    ranges = [
        (name, offset, min(offset + _RANGE_BYTES, size))
        for name, size in sizes.items()
        for offset in range(0, size, _RANGE_BYTES)
    ]

    def summarize_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)
        for range_index in (
            index for batch in batches for index in batch["id"].to_pylist()
        ):
            name, start, end = ranges[range_index]
            crc, n_quotes, line_feed_counts = 0, 0, [0, 0]
            for chunk in read_range(filesystem, f"{root}/{name}", start, end):
                crc = zlib.crc32(chunk, crc)
                segments = chunk.split(b'"')
                for parity in (0, 1):
                    line_feed_counts[(n_quotes + parity) % 2] += b"".join(
                        segments[parity::2]
                    ).count(b"\n")
                n_quotes += len(segments) - 1
            summary = {
                "id": range_index,
                "crc": _shift_crc32(crc, sizes[name] - end),
                "quotes": n_quotes,
                "ends": line_feed_counts,
            }
            yield pa.RecordBatch.from_pylist([summary])

    range_indices = spark.range(len(ranges), numPartitions=max(len(ranges), 1))
    summaries = range_indices.mapInArrow(
        summarize_ranges, "id bigint, crc bigint, quotes bigint, ends array<bigint>"
    ).collect()
    file_stats = {
        name: {"file_name": name, "n_records": -1, "n_bytes": sizes[name], "crc32": 0}
        for name in names
    }
    quote_counts = dict.fromkeys(names, 0)
    for (name, *_), summary in zip(ranges, sorted(summaries), strict=True):
        file_stats[name]["n_records"] += summary.ends[quote_counts[name] % 2]
        file_stats[name]["crc32"] ^= summary.crc
        quote_counts[name] += summary.quotes
    return list(file_stats.values())


def _shift_crc32(crc: int, n_bytes: int) -> int:
    """Return a range's XOR contribution to the file's CRC-32, given its ``crc`` and the ``n_bytes`` that follow it."""

    def multiply_polynomials(left: int, right: int) -> int:
        product = 0
        for power in range(32):
            product ^= right if left & (_ONE >> power) else 0
            right = right >> 1 ^ (_POLYNOMIAL if right & 1 else 0)
        return product

    squares = itertools.accumulate(
        range(n_bytes.bit_length()),
        lambda acc, _: multiply_polynomials(acc, acc),
        initial=_ONE_BYTE_ON,
    )
    return functools.reduce(
        multiply_polynomials,
        (square for bit, square in enumerate(squares) if n_bytes >> bit & 1),
        crc,
    )
