"""Writers for tables and CSV exports. Each writes a folder of part files, overwriting any previous output."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.columns import position_in_partition, quoted
from civicmill.functions.delimited import BYTE_ORDER_MARK, to_csv_record
from civicmill.operators.joins import anti_join
from civicmill.operators.partitioning import sort_by
from civicmill.session import run_concurrently
from civicmill.sources.csv_folders import write_partitioned_csv
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.versions import VersionConflictError, get_table_versions

T = TypeVar("T")

# Override Spark's defaults to follow RFC 4180: no trimming, no backslash escapes and no '""' for empty strings.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_with_metrics(
    df: DataFrame, write: Callable[[DataFrame], T], **metrics: Column
) -> tuple[T, dict]:
    """Return the result of ``write(df)`` and aggregate metrics observed during the write, avoiding a second pass."""
    observation = Observation()
    result = write(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()])
    )
    return result, observation.get


def sink_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_csv(df: DataFrame, path: str, folder_by: Sequence[str] = ()) -> None:
    """Write ``df`` as UTF-8 CSV with a header, preserving row order and partitioning by ``folder_by``."""
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **CSV_OPTIONS
    )
    writer.partitionBy(*folder_by).csv(path)


def write_indexed_csv(
    df: DataFrame, path: str, index_col: str, folder_by: Sequence[str] = ()
) -> None:
    """Write CSV sorted by the row numbers in ``index_col``, which becomes the first column and has an empty header."""
    data_cols = [quoted(name) for name in df.columns if name != index_col]
    sorted_df = sort_by(df, [*folder_by, index_col]).select(
        F.col(index_col).alias(""), *data_cols
    )
    location = SharedPath(df.sparkSession, path).qualified()
    if not (folder_by and location.startswith("file:")):
        sink_csv(sorted_df, path, folder_by)
        return
    # Clear the previous export with an empty write. Defer the _SUCCESS marker until all part files are written.
    no_marker_options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    sorted_df.limit(0).write.mode("overwrite").options(**no_marker_options).partitionBy(
        *folder_by
    ).csv(path)
    write_partitioned_csv(sorted_df, location, folder_by, CSV_OPTIONS)
    SharedPath(df.sparkSession, f"{path}/_SUCCESS").write_text("")


def write_empty_csv_partitions(
    expected: DataFrame, written: DataFrame, path: str, header: Sequence[str]
) -> None:
    """Write a header-only CSV file for each ``expected`` partition that has no rows in ``written``."""
    partition_cols = expected.columns
    header_cols = [F.lit(name).alias(f"_{index}") for index, name in enumerate(header)]
    writer = (
        anti_join(expected.distinct(), written, partition_cols)
        .select(*partition_cols, *header_cols)
        .write.mode("append")
    )
    writer.options(**CSV_OPTIONS | {"header": False}).partitionBy(*partition_cols).csv(
        path
    )


def write_csv_with_bom(df: DataFrame, path: str) -> None:
    """Write spreadsheet-compatible CSV: UTF-8 with a byte-order mark and CRLF record terminators.

    Every part file starts with the header, and an empty table produces a header-only file. Records are
    serialized manually because Spark's CSV writer would also convert line feeds inside fields to CRLF.
    """
    header = F.concat(F.lit(BYTE_ORDER_MARK), to_csv_record(F.lit(df.columns)))
    record = to_csv_record(
        F.array(*[F.col(quoted(name)).cast("string") for name in df.columns])
    )
    lines = df.select(
        F.concat_ws("\r\n", F.when(position_in_partition() == 0, header), record)
    )

    def write_lines(lines_df: DataFrame) -> None:
        lines_df.write.mode("overwrite").option("maxRecordsPerFile", 0).text(
            path, lineSep="\r\n"
        )

    _, metrics = write_with_metrics(lines, write_lines, rows=F.count("*"))
    if not metrics["rows"]:
        write_lines(df.sparkSession.range(1, numPartitions=1).select(header))

    # The text writer's file extension is not configurable, and spreadsheets use it to detect the format.
    def rename_to_csv(part: str) -> None:
        SharedPath(df.sparkSession, f"{path}/{part}.txt").rename(f"{path}/{part}.csv")

    parts = [
        name.removesuffix(".txt")
        for name in SharedPath(df.sparkSession, path).child_names()
        if name.endswith(".txt")
    ]
    run_concurrently(df.sparkSession, *[partial(rename_to_csv, part) for part in parts])


def rewrite_table(
    spark: SparkSession,
    path: str,
    transform: Callable[[DataFrame], DataFrame],
    retries: int = 0,
) -> int:
    """Publish a transformed copy of the Parquet table at ``path`` as its current version; return the version number.

    Existing data files are never renamed, modified or deleted, so interruptions and concurrent reads are safe.
    Read the table with ``scan_parquet``: readers that are not version-aware keep seeing the first version.
    A partitioned table stays partitioned by the partition columns that ``transform`` retains.

    If another writer publishes first, ``transform`` is reapplied to that writer's version up to ``retries`` times,
    after which ``VersionConflictError`` is raised. Neither change overwrites the other.
    """
    versions = get_table_versions(spark, path)
    base_version = versions.latest()
    location = versions.location(base_version)
    try:
        write = partial(
            _write_partitioned_parquet,
            transform(spark.read.parquet(location)),
            get_partition_columns(spark, location),
        )
        return versions.publish(write, after=base_version)
    except VersionConflictError:
        if retries < 1:
            raise
    return rewrite_table(spark, path, transform, retries - 1)


def get_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer a table's partition columns, outermost first, from a single branch of its folder tree."""
    table = SharedPath(spark, path)
    first_child = next(
        (
            name
            for name in table.children()
            if "=" in name or not name.startswith(("_", "."))
        ),
        "",
    )
    if (
        "=" not in first_child
        or table.is_file()
        or SharedPath(spark, f"{path}/{first_child}").is_file()
    ):
        return []
    return [
        unquote(first_child.partition("=")[0]),
        *get_partition_columns(spark, f"{path}/{first_child}"),
    ]


def _write_partitioned_parquet(
    df: DataFrame, columns: Sequence[str], path: str
) -> None:
    # At least one non-partition column is required, and an empty partitioned write leaves no file to hold the schema.
    folder_by = [name for name in columns if name in df.columns][: len(df.columns) - 1]
    df.write.partitionBy(*folder_by).parquet(path)
    if folder_by and not get_partition_columns(df.sparkSession, path):
        df.limit(0).write.mode("append").parquet(path)
