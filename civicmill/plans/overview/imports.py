"""Ingest folders of raw files into a single table, which is far cheaper to read than many small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.extraction import quarantine_failures
from civicmill.operators.joins import lookup
from civicmill.operators.sets import union_batches
from civicmill.plans.outputs import JobOutput
from civicmill.sources.folders import list_files, read_listed
from civicmill.sources.scratch import materialize
from civicmill.sources.tables import Inputs, get_raw_folder, read_table

# Maps each input table to its ``folder`` partition value.
FOLDERS = {"debate_files": "debates", "attachment_files": "attachments"}


def import_files(spark: SparkSession, data: Inputs, output: JobOutput) -> DataFrame:
    """Write each file with its size and checksum to a table partitioned by ``folder``; report unreadable files."""
    readable_batches, quarantine_batches = [], []
    for table, folder in FOLDERS.items():
        if location := get_raw_folder(data, table):
            files = materialize(
                read_listed(list_files(spark, location, recursive=True), location)
            )
        else:
            files = read_table(spark, data, table).withColumn(
                "error", F.lit("the table holds no content")
            )
        reason = F.when(F.col("content").isNull(), "unreadable")
        quarantine_batches.append(
            quarantine_failures(files, table, F.col("path"), reason)
        )
        readable_files = files.dropna(subset="content")
        readable_batches.append(
            readable_files.select(
                "path", "content", "modified_at", F.lit(folder).alias("folder")
            )
        )

    metadata_cols = {
        "n_bytes": F.length("content").cast("bigint"),
        "sha256": F.sha2("content", 256),
    }
    files = union_batches(*readable_batches).withColumns(metadata_cols)
    path = output.path("files.parquet")
    files.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("folder").parquet(path)
    output.report_skipped(union_batches(*quarantine_batches))
    return spark.read.schema(files.schema).parquet(path)


def build_file_inventory(stored_files: DataFrame) -> DataFrame:
    """List stored files, setting each duplicate's ``copy_of`` to the earliest identical file in the same folder."""
    files = stored_files.select("folder", "path", "modified_at", "n_bytes", "sha256")
    earliest_path = F.min(F.struct("modified_at", "path")).path.alias("copy_of")
    originals = (
        files.filter("n_bytes > 0").groupBy("folder", "sha256").agg(earliest_path)
    )
    return lookup(files, originals, ["folder", "sha256"]).withColumn(
        "copy_of", F.nullif("copy_of", "path")
    )
