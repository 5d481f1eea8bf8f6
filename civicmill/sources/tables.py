"""Input table schemas, location resolution, and batch and streaming readers.

Every job takes its inputs as ``data``, which is either a folder containing ``<table>.parquet`` for each
table, or a mapping from table name to a DataFrame or a location. For file collections, a mapped
location is read as raw files unless it is a ``.parquet`` table or a path inside one.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from civicmill.functions.columns import quoted
from civicmill.sources.files import scan_files, scan_parquet
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.folders import list_files
from civicmill.sources.moderation_schema import COLUMN_ALIASES, MODERATION_COLUMNS
from civicmill.sources.versions import get_table_versions

Inputs = str | Mapping[str, str | DataFrame]

TABLES = {
    "moderation": MODERATION_COLUMNS,
    "debate_files": {
        "path": "string",
        "content": "binary",
        "modified_at": "timestamp_ntz",
    },
    "member_feeds": {
        "feed_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "profile_pages": {"url": "string", "fetched_at": "timestamp_ntz", "html": "string"},
    "search_responses": {
        "run": "string",
        "page": "int",
        "status": "int",
        "body": "string",
        "search_query": "string",
        "fetched_at": "timestamp_ntz",
    },
    "listing_pages": {
        "run": "string",
        "page": "int",
        "url": "string",
        "html": "string",
        "fetched_at": "timestamp_ntz",
    },
    "feedback_pages": {
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
    "download_polls": {
        "feedback_url": "string",
        "clicked_at": "timestamp_ntz",
        "poll": "int",
        "file_names": "array<string>",
    },
    "attachment_files": {
        "path": "string",
        "content": "binary",
        "modified_at": "timestamp_ntz",
    },
    "response_sheets": {
        "path": "string",
        "content": "string",
        "modified_at": "timestamp_ntz",
    },
}

# Select expressions that map each collection's raw files to its table schema.
_CONTENT_AS_TEXT_SQL = "make_valid_utf8(cast(content AS string))"
_RAW_FILE_COLUMNS = {
    "debate_files": ["path", "content", "modified_at"],
    "attachment_files": ["path", "content", "modified_at"],
    "response_sheets": ["path", f"{_CONTENT_AS_TEXT_SQL} AS content", "modified_at"],
    "member_feeds": [
        "xxhash64(path, modified_at) AS feed_id",
        "modified_at AS fetched_at",
        f"{_CONTENT_AS_TEXT_SQL} AS body",
    ],
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def table_schema(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{quoted(column)} {data_type}" for column, data_type in TABLES[name].items()
    )


def read_table(spark: SparkSession, data: Inputs, name: str) -> DataFrame:
    """Read an input table without enforcing its declared schema."""
    source = _resolve_source(data, name)
    if isinstance(source, DataFrame):
        return source
    if _is_raw_location(source, name):
        return raw_files_to_table(scan_files(spark, source, recursive=True), name)
    return scan_parquet(spark, source)


def raw_files_to_table(files: DataFrame, name: str) -> DataFrame:
    """Convert raw files to the table schema of their collection."""
    return files.selectExpr(*_RAW_FILE_COLUMNS[name])


def has_input(data: Inputs, name: str) -> bool:
    """Return whether ``data`` specifies a source for the table."""
    return not isinstance(data, Mapping) or name in data


def fingerprint(spark: SparkSession, data: Inputs, name: str) -> str:
    """Fingerprint an input for change detection, using its file paths, sizes and mtimes, or a DataFrame's rows."""
    source = _resolve_source(data, name)
    if isinstance(source, DataFrame):
        df = source.select(
            *[
                quoted(column)
                for column in source.columns
                if column in TABLES.get(name, [column])
            ]
        )
    elif _is_raw_location(source, name):
        df = list_files(spark, source, recursive=True)
    else:
        files = spark.read.load(
            get_table_versions(spark, source).location(),
            "binaryFile",
            recursiveFileLookup=True,
        )
        df = files.drop("content")
    count, checksum = df.agg(
        F.count("*"), F.expr("sum(cast(xxhash64(*) AS decimal(28)))")
    ).first()
    return f"{count}:{checksum or 0}"


def get_raw_folder(data: Inputs, name: str) -> str | None:
    """Return the location of a collection's raw files, or None if the collection is provided as a table."""
    source = _resolve_source(data, name)
    return (
        source if isinstance(source, str) and _is_raw_location(source, name) else None
    )


def read_moderation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the moderation facts, normalizing column names and casting timestamps in date columns to dates."""
    facts = read_table(spark, data, "moderation")
    normalized_names = [
        COLUMN_ALIASES.get(name.lower(), name.lower()) for name in facts.columns
    ]
    if normalized_names != facts.columns:
        facts = facts.toDF(*normalized_names)
    date_casts = {
        name: F.col(name).cast("date")
        for name, data_type in facts.dtypes
        if MODERATION_COLUMNS.get(name) == "date" and data_type.startswith("timestamp")
    }
    return facts.withColumns(date_casts) if date_casts else facts


def stream_table(
    spark: SparkSession, data: Inputs, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of an input table using its declared schema.

    Rewritten tables are rejected, because new files would belong to a version that batch jobs no longer read.
    """
    source = _resolve_source(data, name)
    if isinstance(source, DataFrame):
        return source
    if get_table_versions(spark, source).location() != source:
        raise ValueError(
            f"{source} has been rewritten, and a stream can only follow a table that grows by files"
        )
    if SharedPath(spark, source).is_file():
        # The file stream source rejects a single-file path, but accepts a glob matching only that file.
        folder, separator, file_name = source.rpartition("/")
        source = f"{folder}{separator}{{{file_name}}}"
    return (
        stream_reader(spark, files_per_batch).schema(table_schema(name)).parquet(source)
    )


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a :class:`SchemaError` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"the input lacks these columns: {', '.join(missing)}")


def require_types(df: DataFrame, expected: Mapping[str, str]) -> None:
    """Raise a :class:`SchemaError` if any expected column is missing from ``df`` or has the wrong type."""
    require_columns(df, expected)
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise SchemaError(
            f"the input has columns of the wrong type: {'; '.join(mismatches)}"
        )


def _resolve_source(data: Inputs, name: str) -> str | DataFrame:
    if not isinstance(data, Mapping):
        return f"{data}/{name}.parquet"
    if name not in data:
        raise ValueError(f"no location was given for the table {name}")
    return (
        data[name] if isinstance(data[name], DataFrame) else str(data[name]).rstrip("/")
    )


def _is_raw_location(location: str, name: str) -> bool:
    return name in _RAW_FILE_COLUMNS and ".parquet/" not in f"{location}/"
