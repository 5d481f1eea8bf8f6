"""A content-addressed store of attachment texts, keyed by the SHA-256 of each file's bytes.

Extraction is the most expensive step of the consultation jobs, and the same position paper is often attached many
times. The store deduplicates by content, so identical files are extracted once across all file names and runs.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.joins import semi_join, anti_join, lookup
from civicmill.plans.consultations.attachments import (
    Readers,
    extract_document_text,
    quarantine_unreadable_files,
)
from civicmill.session import run_concurrently
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.folders import list_files, read_listed
from civicmill.sources.scratch import materialize_measured
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, has_input, get_raw_folder, read_table

_TEXTS_SCHEMA = "sha256 string, path string, status string, n_pages int, text string, method string, error string"
_PATHS_SCHEMA = "path string, sha256 string"
_FILE_OPEN_ERROR = "the file could not be opened"


class LoadResult(NamedTuple):
    """The ``path`` and ``sha256`` of each file in a load (null digest if it failed to open), plus load metrics."""

    digests: DataFrame
    figures: dict[str, int | None]


class TextStore:
    """Stores one row per content digest in ``texts`` and the last known digest of each file path in ``paths``.

    Both tables are appended to in one atomic commit, so an interrupted load has no effect and retries are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._store = TableStore(spark, folder)

    def load(
        self, data: Inputs, readers: Readers = (), before: dt.date | None = None
    ) -> LoadResult:
        """Extract text from attachments not yet in the store, optionally only those modified ``before`` a date.

        Every file is hashed, so replacements are detected regardless of size or modification time. New content is
        identified by digest alone, and only one file per new digest is read again. A load with no changes is not
        assigned a load number. Unreadable content is recorded as such and is not retried.
        """
        if self.is_streamed():
            raise ValueError(
                f"{self._store.folder} is kept by a stream, which must stay its only writer"
            )
        spark = self._spark
        folder = get_raw_folder(data, "attachment_files")
        files = (
            list_files(spark, folder, recursive=True)
            if folder
            else read_table(spark, data, "attachment_files")
        )
        files = files.filter(F.col("modified_at") < before) if before else files

        def read_and_hash(df: DataFrame) -> DataFrame:
            return (read_listed(df, folder) if folder else df).withColumn(
                "sha256", F.sha2("content", 256)
            )

        digests, file_metrics = materialize_measured(
            read_and_hash(files).select("path", "sha256"),
            files=F.count("*"),
            unopened=F.count_if(F.isnull("sha256")),
        )
        valid_digests = digests.dropna(subset="sha256")
        stored_digests = self._texts().select("sha256", "load_no")
        (contents, content_metrics), (changed_paths, path_metrics) = run_concurrently(
            spark,
            lambda: materialize_measured(
                lookup(
                    valid_digests.groupBy("sha256").agg(F.min("path").alias("path")),
                    stored_digests,
                    ["sha256"],
                ),
                extracted=F.count_if(F.isnull("load_no")),
                already_stored=F.count("load_no"),
            ),
            lambda: materialize_measured(
                anti_join(valid_digests, self.paths(), valid_digests.columns),
                paths=F.count("*"),
            ),
        )
        load_no = None
        if (
            content_metrics["extracted"]
            or path_metrics["paths"]
            or not self._store.last_load()
        ):
            new_contents = contents.filter("load_no IS NULL")
            texts = extract_document_text(
                read_and_hash(semi_join(files, new_contents, ["path"])),
                readers,
                keep=["sha256", "path"],
            )
            # A file replaced between the two reads is deferred to the next load.
            texts = (
                semi_join(texts, new_contents, ["sha256", "path"]) if folder else texts
            )
            load_no = self._store.commit(texts=texts, paths=changed_paths)
        return LoadResult(
            digests, {"load_no": load_no, **file_metrics, **content_metrics}
        )

    def additions(
        self, files: DataFrame, readers: Readers = ()
    ) -> dict[str, DataFrame]:
        """Return the rows to append to each table and to the ``quarantine`` for a micro-batch of ``files``.

        Each file is read from its source once. Only the digests and errors of the stored texts are scanned, and they
        are filtered to the batch before any shuffle.
        """
        staged = self._store.stage(
            files.select("path", "content", F.sha2("content", 256).alias("sha256"))
        )
        digests = staged.select("path", "sha256")
        contents = (
            digests.dropna(subset="sha256")
            .groupBy("sha256")
            .agg(F.min("path").alias("path"))
        )
        existing = semi_join(
            self._texts().select("sha256", "status", "error"), contents, ["sha256"]
        )
        existing = self._store.stage(existing, "known")
        new_files = semi_join(
            staged, anti_join(contents, existing, ["sha256"]), ["sha256", "path"]
        )
        texts = extract_document_text(
            new_files, readers, keep=["sha256", "path"]
        ).dropDuplicates(["sha256"])
        texts = self._store.stage(texts, "extracted")
        file_statuses = lookup(
            digests,
            existing.union(texts.select(existing.columns)),
            ["sha256"],
            salt_nulls_by=["path"],
        )
        quarantine = quarantine_unreadable_files(
            file_statuses.fillna({"status": "unreadable", "error": _FILE_OPEN_ERROR})
        )
        return {"texts": texts, "paths": digests, "quarantine": quarantine}

    def is_streamed(self) -> bool:
        """Return whether a stream writes to this store. Each micro-batch is a load, so it must be the only writer."""
        return SharedPath(self._spark, self._store.stream_checkpoint).exists()

    def paths(self) -> DataFrame:
        """Return the latest ``sha256`` for every ``path`` loaded so far."""
        return self._store.current("paths", ["path"], _PATHS_SCHEMA)

    def texts_of(self, digests: DataFrame) -> DataFrame:
        """Look up the stored ``extract_document_text`` result for each ``path`` by its ``sha256``."""
        texts = lookup(
            digests,
            self._texts().drop("path", "load_no"),
            ["sha256"],
            salt_nulls_by=["path"],
        )
        error = F.when(F.isnull("status"), _FILE_OPEN_ERROR).otherwise(F.col("error"))
        return (
            texts.withColumn("error", error)
            .fillna({"status": "unreadable", "text": ""})
            .drop("sha256")
        )

    def contents(self) -> DataFrame:
        """Return each digest with its text, the load that added it, its ``n_files`` and their minimum ``path``.

        A digest whose files have all been replaced is retained, with 0 files and its original source path.
        """
        path_stats = (
            self.paths()
            .groupBy("sha256")
            .agg(F.min("path").alias("smallest"), F.count("*").alias("n_files"))
        )
        file_columns = {
            "path": F.coalesce("smallest", "path"),
            "n_files": F.zeroifnull("n_files"),
        }
        contents = lookup(self._texts(), path_stats, ["sha256"]).withColumns(
            file_columns
        )
        return contents.select(
            "sha256", "load_no", "path", "n_files", "status", "n_pages", "text"
        )

    def _texts(self) -> DataFrame:
        return self._store.rows("texts", _TEXTS_SCHEMA)


def read_texts(
    spark: SparkSession,
    data: Inputs,
    readers: Readers = (),
    text_store: str | None = None,
) -> DataFrame:
    """Return the text of every attachment, either extracted directly or read from ``text_store`` after updating it.

    With a store, the attachments input is optional; if omitted, the texts are returned as of the last load. It must
    be omitted if a stream writes to the store.
    """
    if not text_store:
        return extract_document_text(
            read_table(spark, data, "attachment_files"), readers
        )
    store = TextStore(spark, text_store)
    return store.texts_of(
        store.load(data, readers).digests
        if has_input(data, "attachment_files")
        else store.paths()
    )
