"""Distributed listing and reading of raw files.

Spark's built-in file sources hold the entire listing on the driver, and skip empty files and names that start with '_'
or '.'. Here a listing is a table. Listing a single folder cannot be parallelized, so one task streams its names. They
are then repartitioned to look up sizes and modification times, and repartitioned again, based on size, for reading.
"""

import fnmatch
import io
import itertools
import math
import os
import posixpath
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.extraction import SLICE_BYTES, describe_failure
from civicmill.operators.sets import union_batches
from civicmill.sources.attempts import ATTEMPT_FOLDER_PATTERN
from civicmill.sources.filesystem import (
    SharedPath,
    open_location,
    is_safe_relative_path,
    resolve_task_location,
)
from civicmill.sources.scratch import materialize, scratch_folder
from civicmill.sources.sinks import sink_table, write_with_metrics

LISTING_SCHEMA = "path string, modified_at timestamp_ntz, size bigint"

_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_at": pa.timestamp("us"), "size": pa.int64()}
)
_ENTRIES_ARROW_SCHEMA = _LISTING_ARROW_SCHEMA.append(pa.field("is_folder", pa.bool_()))
_FILES_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "content": pa.binary(),
        "modified_at": pa.timestamp("us"),
        "error": pa.string(),
    }
)
_BLOCKS_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "content": pa.binary()}
)
_NAMES_PER_BATCH = 10_000
_NAMES_PER_TASK = 20_000
# Estimated cost of opening a file, as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 256 << 10
_BYTES_PER_TASK = 64 << 20
_BLOCKS_PER_RANGE = 64


def list_files(
    spark: SparkSession, path: str, glob: str = "*", recursive: bool = False
) -> DataFrame:
    """Return a materialized listing (relative ``path``, ``modified_at``, ``size``) of a file or a folder's files."""
    return materialize(
        add_file_metadata(list_file_names(spark, path, glob, recursive), path)
    )


def list_file_names(
    spark: SparkSession,
    path: str,
    glob: str = "*",
    recursive: bool = False,
    scratch: str | None = None,
) -> DataFrame:
    """Like :func:`list_files`, but ``size`` and ``modified_at`` are null unless the storage listing includes them.

    Folders are traversed breadth-first, in batches of bounded size. Unreadable subfolders and symlinks to an ancestor
    folder are each returned as a row. Callers that list repeatedly should pass a dedicated ``scratch`` folder, where
    each listing overwrites the previous one.
    """
    location, single_file_name = _resolve_folder_and_name(spark, path)

    def should_include(entry: dict) -> bool:
        name = posixpath.basename(entry["path"])
        return (
            not ATTEMPT_FOLDER_PATTERN.fullmatch(name)
            if entry["is_folder"]
            else fnmatch.fnmatchcase(name, glob)
        )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)
        children = (
            entry
            for folder in _iter_rows(batches)
            for entry in iter_folder_entries(filesystem, root, folder["path"])
        )
        entries = (
            [{"path": single_file_name, "is_folder": False}]
            if single_file_name
            else children
        )
        return _iter_record_batches(
            filter(should_include, entries), _ENTRIES_ARROW_SCHEMA
        )

    scratch, files_by_level = scratch or scratch_folder(spark, "listing"), []
    folders = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    while True:
        level_entries, metrics = write_with_metrics(
            folders.mapInArrow(list_folders, f"{LISTING_SCHEMA}, is_folder boolean"),
            lambda entries: sink_table(
                entries, f"{scratch}/level-{len(files_by_level)}"
            ),
            folders=F.count_if("is_folder"),
        )
        files_by_level.append(level_entries.filter("NOT is_folder").drop("is_folder"))
        if not (recursive and metrics["folders"]):
            return union_batches(*files_by_level)
        folders = level_entries.filter("is_folder").repartition(
            min(metrics["folders"], spark.sparkContext.defaultParallelism)
        )


def list_named_files(names: DataFrame, path: str, name_col: str = "path") -> DataFrame:
    """Like :func:`list_files` for the distinct relative ``names``, without listing the folder.

    ``size`` and ``modified_at`` are null if the file is missing or its path escapes the folder. Null names are dropped.
    """
    null_metadata = {
        "modified_at": F.lit(None).cast("timestamp_ntz"),
        "size": F.lit(None).cast("bigint"),
    }
    distinct_paths = materialize(
        names.select(F.col(name_col).alias("path")).dropna().distinct()
    )
    return materialize(
        add_file_metadata(distinct_paths.withColumns(null_metadata), path)
    )


def add_file_metadata(names: DataFrame, path: str) -> DataFrame:
    """Fill in the metadata that :func:`list_file_names` left null. It stays null for anything but a regular file."""
    location, _ = _resolve_folder_and_name(names.sparkSession, path)

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)

        def stat_file(file: dict) -> dict:
            if not is_safe_relative_path(file["path"]):
                return file
            try:
                file_info = filesystem.get_file_info(f"{root}/{file['path']}")
            except OSError:
                return file
            return file | {"modified_at": file_info.mtime, "size": file_info.size}

        return _iter_record_batches(
            (
                stat_file(file) if file["size"] is None else file
                for file in _iter_rows(batches)
            ),
            _LISTING_ARROW_SCHEMA,
        )

    n_partitions = max(math.ceil(names.count() / _NAMES_PER_TASK), 1)
    return names.repartition(n_partitions, "path").mapInArrow(
        stat_files, LISTING_SCHEMA
    )


def read_listed(listing: DataFrame, path: str) -> DataFrame:
    """Return the ``content`` or read ``error`` of each listed file under ``path``. ``listing`` may be streaming."""
    spark = listing.sparkSession
    location, _ = _resolve_folder_and_name(spark, path)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)

        def read_file(file: dict) -> dict:
            try:
                if file["size"] is None:
                    raise OSError(
                        "it has vanished, or is a broken link or no regular file"
                    )
                with filesystem.open_input_stream(
                    f"{root}/{file['path']}", compression=None
                ) as stream:
                    return file | {"content": stream.readall()}
            except OSError as error:
                return file | {"error": describe_failure(error)}

        return _iter_record_batches(
            map(read_file, _iter_rows(batches)), _FILES_ARROW_SCHEMA
        )

    if listing.isStreaming:
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        n_partitions = math.ceil(
            (
                listing.agg(
                    F.sum(F.zeroifnull("size") + _FILE_OPEN_COST_BYTES)
                ).first()[0]
                or 1
            )
            / _BYTES_PER_TASK
        )
    repartitioned = listing.select(*_LISTING_ARROW_SCHEMA.names).repartition(
        n_partitions, "path"
    )
    return repartitioned.mapInArrow(
        read_files,
        "path string, content binary, modified_at timestamp_ntz, error string",
    )


def read_line_blocks(listing: DataFrame, path: str, block_bytes: int) -> DataFrame:
    """Read the listed files in line-aligned blocks, returning ``path``, ``start`` and ``content``.

    Files are split into byte ranges that are read in parallel. Each line belongs to the range in which it starts.
    """
    location, _ = _resolve_folder_and_name(listing.sparkSession, path)
    range_bytes = block_bytes * _BLOCKS_PER_RANGE

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)

        def iter_blocks(file_range: dict) -> Iterator[dict]:
            end = file_range["start"] + range_bytes
            with io.BufferedReader(
                filesystem.open_input_file(f"{root}/{file_range['path']}"),
                4 * block_bytes,
            ) as source:
                if file_range["start"]:
                    source.seek(file_range["start"] - 1)
                    source.readline(range_bytes + 1)
                while (start := source.tell()) < end:
                    if not (
                        content := source.read(min(block_bytes, end - start) - 1)
                        + source.readline()
                    ):
                        return
                    yield file_range | {"start": start, "content": content}

        return _iter_record_batches(
            itertools.chain.from_iterable(map(iter_blocks, _iter_rows(batches))),
            _BLOCKS_ARROW_SCHEMA,
        )

    start_offsets_expr = f"explode(sequence(0L, size - 1, {range_bytes}L)) AS start"
    ranges = listing.filter("size > 0").selectExpr("path", start_offsets_expr)
    repartitioned = ranges.repartition(
        max(math.ceil(ranges.count() / 2), 1), "path", "start"
    )
    return repartitioned.mapInArrow(
        read_ranges, "path string, start bigint, content binary"
    )


def iter_folder_entries(
    filesystem: fs.FileSystem, root: str, folder: str
) -> Iterator[dict]:
    """Yield the entries of a folder under ``root``. Mounted folders are scanned lazily, without a stat call per file.

    If a subfolder is missing or access is denied, it is yielded as a file entry that cannot be opened.
    Any other error propagates so that Spark retries the task.
    """
    try:
        yield from _iter_storage_entries(filesystem, root, folder)
    except (FileNotFoundError, NotADirectoryError, PermissionError):
        if not folder:
            raise
        yield {"path": folder, "is_folder": False}


def _iter_storage_entries(
    filesystem: fs.FileSystem, root: str, folder: str
) -> Iterator[dict]:
    folder_path = posixpath.join(root, folder) or "/"
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder_path) as entries:
            for entry in entries:
                name = os.fsencode(entry.name).decode(errors="replace")
                is_folder = (
                    _is_acyclic_folder_link(entry.path, root, folder)
                    if entry.is_symlink()
                    else entry.is_dir()
                )
                yield {"path": posixpath.join(folder, name), "is_folder": is_folder}
    else:
        for entry in filesystem.get_file_info(fs.FileSelector(folder_path.rstrip("/"))):
            path = posixpath.join(folder, entry.base_name)
            is_folder = entry.type == fs.FileType.Directory
            yield {
                "path": path,
                "modified_at": entry.mtime,
                "size": entry.size,
                "is_folder": is_folder,
            }


def _is_acyclic_folder_link(link: str, root: str, folder: str) -> bool:
    """Return whether ``link`` targets a folder that is not, and does not contain, one traversed to reach the link."""
    target = Path(os.path.realpath(link))
    ancestors = itertools.accumulate(folder.split("/"), os.path.join, initial=root)
    return os.path.isdir(link) and not any(
        Path(os.path.realpath(ancestor)).is_relative_to(target)
        for ancestor in ancestors
    )


def _resolve_folder_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the qualified base folder for relative paths, and the file name if ``path`` is a file."""
    if not SharedPath(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    location = resolve_task_location(spark, path)
    return (
        location.rpartition("/")[::2]
        if SharedPath(spark, path).is_file()
        else (location.rstrip("/"), "")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield batches limited by row count and to ``SLICE_BYTES`` of ``content``. An oversized row gets its own batch."""
    batch, n_bytes = [], 0
    for row in rows:
        size = len(row.get("content", b""))
        if batch and n_bytes + size > SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
        batch.append(row)
        n_bytes += size
        if n_bytes >= SLICE_BYTES or len(batch) >= _NAMES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
