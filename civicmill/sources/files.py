"""Readers for Parquet, CSV, flat XML records and directories of raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmill.operators.csv_blocks import BLOCK_SIZE, split_records
from civicmill.sources.filesystem import SharedPath, resolve_task_location
from civicmill.sources.folders import (
    list_files,
    list_named_files,
    read_line_blocks,
    read_listed,
)
from civicmill.sources.versions import get_table_versions

_CSV_OPTIONS = {"header": "true", "escape": '"'}
_ONE_TASK_BYTES = 128 << 20


def scan_parquet(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory using its embedded schema.

    For a versioned table, read ``version``, defaulting to the current one.
    """
    return spark.read.parquet(get_table_versions(spark, path).location(version))


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV with a header, allowing multiline quoted fields. Only empty fields are null; 'NA' stays a string.

    Directories are read with one task per part file. A single large ``.csv`` file is delegated to
    :func:`scan_large_csv`, unless its storage is only accessible to Spark's built-in readers.
    """
    if _should_split_csv(spark, path):
        return scan_large_csv(spark, path, schema).select("record.*")
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, inferSchema=schema is None, multiLine=True
    )


def scan_large_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    glob: str = "*.csv",
    block_bytes: int = BLOCK_SIZE,
) -> DataFrame:
    """Read a UTF-8 CSV file, or a directory of files with the same schema, splitting each file across tasks.

    Spark's built-in reader cannot split multiline CSV. Each row holds the source ``path``, a 1-based ``row_no`` within
    that file, and the parsed columns in a ``record`` struct. Raises ``ValueError`` on an unterminated quoted field.
    """
    listing = list_files(
        spark, path, "*" if SharedPath(spark, path).is_file() else glob
    )
    chunks = split_records(read_line_blocks(listing, path, block_bytes))
    if malformed_file := chunks.filter("NOT closed").select("path").first():
        raise ValueError(f"a quoted field of {malformed_file.path} is never closed")
    raw_df = chunks.select(
        "path", "first_no", F.posexplode("records").alias("place", "text")
    )
    raw_df = raw_df.select(
        "path", (F.col("first_no") + F.col("place")).alias("row_no"), "text"
    )
    header = raw_df.filter("row_no = 0").orderBy("path").limit(1)
    records = raw_df.filter("row_no > 0")
    schema = schema or _infer_csv_schema(header.union(records).select("text"))
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    record = F.from_csv("text", ddl, _CSV_OPTIONS) if ddl else F.struct()
    return records.select("path", "row_no", record.alias("record"))


def scan_xml_records(
    spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read XML files as one row per ``row_tag`` element, with child elements as columns."""
    return spark.read.xml(path, rowTag=row_tag, schema=schema)


def scan_files(
    spark: SparkSession, path: str, glob: str = "*", recursive: bool = False
) -> DataFrame:
    """Read a file, or the files in a directory, as rows of ``path`` (relative), ``content`` and ``modified_at``.

    Empty and hidden files are included. ``content`` is null for files that cannot be opened.
    """
    return read_listed(list_files(spark, path, glob, recursive), path).drop("error")


def scan_named_files(names: DataFrame, path: str, name_col: str = "path") -> DataFrame:
    """Read the files under ``path`` referenced by ``names``, such as a bucket inventory or a column of attachments.

    The directory is never listed, so parallelism is not limited by its size or the storage type. Returns one row per
    distinct non-null name, with ``path``, ``content``, ``modified_at`` and any ``error`` from opening the file.
    Paths that escape the directory are never opened.
    """
    return read_listed(list_named_files(names, path, name_col), path)


def _should_split_csv(spark: SparkSession, path: str) -> bool:
    source = SharedPath(spark, path)
    if not (
        path.endswith(".csv") and source.is_file() and source.size() > _ONE_TASK_BYTES
    ):
        return False
    try:
        resolve_task_location(spark, path)
    except OSError:
        return False
    return True


def _infer_csv_schema(texts: DataFrame) -> StructType:
    """Infer the schema from a header and all records with Spark's JVM CSV reader, as PySpark's requires an RDD."""
    spark = texts.sparkSession
    java_dataset = getattr(texts._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    )
    return DataFrame(
        spark.read.options(inferSchema=True, **_CSV_OPTIONS)._jreader.csv(java_dataset),
        spark,
    ).schema
