"""Read supplied CSV response sheets with differing schemas into one table, and write them back with updates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.delimited import (
    to_csv_record,
    csv_records,
    has_balanced_quotes,
)
from civicmill.operators.csv_blocks import BLOCK_SIZE, split_into_blocks, split_records
from civicmill.operators.extraction import quarantine_failures
from civicmill.operators.joins import lookup
from civicmill.operators.partitioning import repartition_if_small
from civicmill.operators.projections import with_evaluated
from civicmill.sources.documents import write_line_files
from civicmill.sources.folders import list_files, read_line_blocks, read_listed
from civicmill.sources.scratch import materialize
from civicmill.sources.tables import (
    Inputs,
    raw_files_to_table,
    get_raw_folder,
    read_table,
)

ROW_KEY = ["path", "row_no"]
REQUIRED_COLUMNS = ["name", "feedback_url"]
SHEET_COLUMNS = [
    "name",
    "country",
    "feedback_url",
    "page",
    "feedback_reference",
    "user_type",
    "feedback_text",
    "pdf_downloaded",
    "pdf_filename",
]

_ONE_TASK_BYTES = 4 << 20


def read_sheets(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the input sheets into the format returned by :func:`parse_sheet_records`.

    Large sheets are parsed across multiple tasks. Large raw files are also read in parallel.
    """
    if folder := get_raw_folder(data, "response_sheets"):
        sheets = list_files(spark, folder, recursive=True)
        is_large = F.zeroifnull("size") > _ONE_TASK_BYTES
        records = parse_sheet_records(
            raw_files_to_table(
                read_listed(sheets.filter(~is_large), folder), "response_sheets"
            )
        )
    else:
        sheets = read_table(spark, data, "response_sheets")
        is_large = F.zeroifnull(F.octet_length("content")) > _ONE_TASK_BYTES
        records = parse_sheet_records(sheets.filter(~is_large))
    if (large_sheets := sheets.filter(is_large)).isEmpty():
        return records
    blocks = (
        read_line_blocks(large_sheets, folder, BLOCK_SIZE)
        if folder
        else split_into_blocks(large_sheets, BLOCK_SIZE)
    )
    return records.unionByName(parse_block_records(blocks))


def parse_sheet_records(sheets: DataFrame) -> DataFrame:
    """Parse each sheet into one row per record, with its ``fields`` and the sheet's ``header``.

    The header is also returned as row 0. A rejected sheet yields a single row with an ``error`` and a null ``row_no``.
    """
    content = F.col("content")
    parsed = with_evaluated(
        repartition_if_small(sheets.select("path", "content")),
        "records",
        csv_records(content),
    )
    header = F.get("records", 0)
    error = _rejection_reason(has_balanced_quotes(content), header, _max_field_count())
    return _explode_records(
        parsed.withColumns({"header": header, "error": error, "first_no": F.lit(0)})
    )


def parse_block_records(blocks: DataFrame) -> DataFrame:
    """Parse sheets that are split into blocks of lines, returning the same rows as :func:`parse_sheet_records`."""
    chunks = split_records(blocks, csv_records)
    header = F.min_by(
        F.get("records", 0), F.when(F.col("n_records") > 0, F.col("first_no"))
    )
    error = _rejection_reason(F.bool_and("closed"), header, F.max(_max_field_count()))
    validation_results = materialize(
        chunks.groupBy("path").agg(header.alias("header"), error.alias("error"))
    )
    chunks = lookup(
        chunks.filter("n_records > 0"),
        validation_results.filter("error IS NULL"),
        ["path"],
        "inner",
    )
    return _explode_records(
        chunks.unionByName(
            validation_results.dropna(subset="error"), allowMissingColumns=True
        )
    )


def get_field(name: str) -> Column:
    """Return the first field with the header ``name``, or null for empty or missing fields and for the header row."""
    value = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
    return F.when(F.col("row_no") > 0, F.nullif(value, F.lit("")))


def with_fields(records: DataFrame, *names: str) -> DataFrame:
    """Add the named fields as string columns."""
    return records.withColumns({name: get_field(name) for name in names})


def select_data_rows(records: DataFrame) -> DataFrame:
    """Return the records of valid sheets, excluding header rows."""
    return records.filter("row_no > 0")


def to_typed_rows(records: DataFrame) -> DataFrame:
    """Return the known columns of all sheets as one typed table. Values that cannot be cast become null."""
    rows = with_fields(select_data_rows(records), *SHEET_COLUMNS).select(
        *ROW_KEY, *SHEET_COLUMNS
    )
    return rows.withColumns(
        {
            "page": F.regexp_extract("page", r"\A[0-9]{1,9}\z", 0).try_cast("int"),
            "pdf_downloaded": F.regexp_extract(
                "pdf_downloaded", r"(?i)\A(true|false)\z", 0
            ).try_cast("boolean"),
        }
    )


def quarantine_rejected_sheets(records: DataFrame) -> DataFrame:
    """Return quarantine rows for sheets that failed file-level validation."""
    return quarantine_failures(
        records,
        "response_sheets",
        F.col("path"),
        F.when(F.col("error").isNotNull(), "rejected"),
    )


def rewrite_sheets(
    records: DataFrame, folder: str, values: Mapping[str, Column]
) -> DataFrame:
    """Write each valid sheet to ``folder`` under its original name, replacing or appending the columns in ``values``.

    Other columns and the record order are preserved. Returns the manifest of written files.
    Records are encoded in parallel, then concatenated by a single task because each sheet is one file.
    """
    header = F.concat("header", F.array_except(F.lit(list(values)), "header"))

    def resolve_field(name: Column, index: Column) -> Column:
        value = F.get("fields", index)
        for column, replacement in values.items():
            value = F.when(name == column, replacement).otherwise(value)
        return value

    fields = F.when(F.col("row_no") == 0, header).otherwise(
        F.transform(header, resolve_field)
    )
    lines = records.dropna(subset="row_no").select(
        *ROW_KEY, to_csv_record(fields).alias("line")
    )
    return write_line_files(lines, folder, "path", "row_no", "line")


def _max_field_count() -> Column:
    return F.array_max(F.transform("records", lambda fields: F.size(fields)))


def _rejection_reason(
    quotes_balanced: Column, header: Column, max_fields: Column
) -> Column:
    missing_columns = F.array_except(F.lit(REQUIRED_COLUMNS), header)
    return (
        F.when(~quotes_balanced, "a quoted field is never closed")
        .when(header.isNull(), "the sheet has no header")
        .when(
            F.size(missing_columns) > 0,
            F.concat(
                F.lit("the header lacks "), F.array_join(missing_columns, " and ")
            ),
        )
        .when(max_fields > F.size(header), "a record has more fields than the header")
    )


def _explode_records(chunks: DataFrame) -> DataFrame:
    valid_records = F.posexplode_outer(
        F.when(F.col("error").isNull(), F.col("records"))
    ).alias("place", "fields")
    rows = chunks.select("path", "header", "error", "first_no", valid_records)
    return rows.selectExpr(
        "path", "header", "error", "int(first_no + place) AS row_no", "fields"
    )
