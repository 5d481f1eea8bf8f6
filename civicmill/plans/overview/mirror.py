"""Incrementally mirror the file collections, tracking added, modified and deleted files."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.aggregates import latest_per_key
from civicmill.operators.extraction import quarantine_failures
from civicmill.operators.joins import semi_join, lookup
from civicmill.operators.sets import union_batches
from civicmill.plans.overview.imports import FOLDERS
from civicmill.session import run_concurrently
from civicmill.sources.folders import list_files, read_listed
from civicmill.sources.scratch import materialize
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, get_raw_folder, read_table

_FILES_SCHEMA = """
    folder string, path string, change string, modified_at timestamp_ntz, n_bytes bigint, sha256 string, content binary
"""
_CHANGE_TYPE_SQL = """
    CASE WHEN is_listed IS NULL THEN 'vanished' WHEN size IS NULL THEN 'unreadable' WHEN n_bytes IS NULL THEN 'new'
        WHEN size <> n_bytes OR NOT modified_at <=> stored_at THEN 'replaced' END AS change
"""


class FileMirror:
    """Append-only store of all file versions, committed atomically in numbered loads."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._store = TableStore(spark, folder)

    def sync(self, data: Inputs, before: dt.date | None = None) -> DataFrame:
        """Commit any changes and return quarantine rows for unreadable files.

        Changes are detected by path, size and modification time; only new and replaced files are read. Files modified
        on or after ``before`` are deferred. An unreadable file keeps its stored version and is retried on the next sync.
        """
        changes = run_concurrently(
            self._spark,
            *[partial(self._changes, data, table, before) for table in FOLDERS],
        )
        metadata_cols = {
            "n_bytes": F.length("content").cast("bigint"),
            "sha256": F.sha2("content", 256),
        }
        valid_changes = union_batches(*changes).filter("error IS NULL").drop("error")
        if not (self._store.last_load() and valid_changes.isEmpty()):
            self._store.commit(files=valid_changes.withColumns(metadata_cols))
        path = F.col("path")
        reason = F.when(F.isnotnull("error"), "unreadable")
        return union_batches(
            *(
                quarantine_failures(df, table, path, reason)
                for table, df in zip(FOLDERS, changes)
            )
        )

    def history(self) -> DataFrame:
        """Return each file ``change`` with its ``load_no``. Deletions have a null timestamp, size and checksum."""
        return self._store.rows("files", _FILES_SCHEMA).drop("content")

    def files(self, table: str, load_no: int | None = None) -> DataFrame:
        """Return a snapshot of ``table`` in its input schema as of ``load_no`` (default: the latest load)."""
        versions = self._store.rows("files", _FILES_SCHEMA).filter(
            F.col("folder") == FOLDERS[table]
        )
        snapshot = semi_join(
            versions, self._present(table, load_no), ["path", "load_no"]
        )
        return snapshot.select("path", "content", "modified_at")

    def _present(self, table: str, load_no: int | None = None) -> DataFrame:
        history = self.history().filter(F.col("folder") == FOLDERS[table])
        history = (
            history if load_no is None else history.filter(F.col("load_no") <= load_no)
        )
        return latest_per_key(history, ["path"], ["load_no"]).filter(
            "change <> 'vanished'"
        )

    def _changes(self, data: Inputs, table: str, before: dt.date | None) -> DataFrame:
        if location := get_raw_folder(data, table):
            files = list_files(self._spark, location, recursive=True)
        else:
            files = read_table(self._spark, data, table).withColumn(
                "size", F.length("content")
            )
        source_files = files.select(
            "path", "modified_at", "size", F.lit(True).alias("is_listed")
        )
        stored_files = self._present(table).selectExpr(
            "path", "modified_at AS stored_at", "n_bytes"
        )
        changes = source_files.join(stored_files, "path", "full").selectExpr(
            "path", "modified_at", "size", _CHANGE_TYPE_SQL
        )
        changes = materialize(changes.dropna(subset="change"))

        pending = changes.filter("change IN ('new', 'replaced')")
        pending = pending.filter(F.col("modified_at") < before) if before else pending
        contents = (
            materialize(read_listed(pending, location))
            if location
            else files.select("path", "modified_at", "content")
        )
        upserts = lookup(contents, pending.select("path", "change"), ["path"], "inner")
        error = F.when(
            F.col("change") == "unreadable", "it has no content, or is no regular file"
        ).alias("error")
        deleted_or_unreadable = changes.filter(
            "change IN ('vanished', 'unreadable')"
        ).select("path", "change", error)
        return upserts.unionByName(
            deleted_or_unreadable, allowMissingColumns=True
        ).withColumn("folder", F.lit(FOLDERS[table]))
