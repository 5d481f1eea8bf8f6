"""Assign URNs to speeches, export the corpus, and load new files into a stored corpus incrementally."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.pdf_pages import lay_out_pages, render_pdf
from civicmill.functions.text import strip
from civicmill.operators.joins import lookup
from civicmill.operators.sequences import number_rows
from civicmill.plans.debates.records import decode_payloads, extract_interventions
from civicmill.plans.outputs import JobOutput
from civicmill.sources.documents import write_documents
from civicmill.sources.scratch import materialize
from civicmill.sources.single_files import write_single_csv
from civicmill.sources.sinks import write_csv_with_bom
from civicmill.sources.store import TableStore

# Maps corpus columns to their headers in the CSV export.
CSV_HEADERS = {
    "urn": "URN",
    "ep_agenda_item": "ep_agenda_item",
    "debate_date": "debate_date",
    "pp": "PP",
    "lg": "LG",
    "mepid": "MEPID",
    "first_name": "First_Name",
    "last_name": "Last_Name",
    "speaker_type": "SPEAKER_TYPE",
    "text": "Text",
}
NO_TEXT = "[No text content]"


@dataclass(frozen=True)
class UrnNumbering:
    """Settings for URNs of the form ``deb-<domain>-<date_label>-<n>``, where n increments from ``start``.

    The date label identifies the corpus and is not a debate date.
    """

    domain: str = "AI"
    date_label: str = "260612"
    start: int = 1


def make_urn(number: Column, numbering: UrnNumbering) -> Column:
    return F.concat(F.lit(f"deb-{numbering.domain}-{numbering.date_label}-"), number)


def number_speeches(speeches: DataFrame, numbering: UrnNumbering) -> DataFrame:
    """Add a sequential ``number`` and a ``urn`` to materialized speeches, ordered by path and position in the file.

    Only the per-file counts are sorted. Each number is the file's cumulative offset plus the speech's position.
    """
    speech_counts = speeches.groupBy("path").agg(F.count("*").alias("size"))
    offsets = materialize(
        number_rows(
            speech_counts, ["path"], "number", numbering.start - 1, size="size"
        ).drop("size")
    )
    numbered = lookup(speeches, offsets, ["path"]).withColumn(
        "number", F.col("number") + F.col("speech_no")
    )
    return numbered.withColumn("urn", make_urn(F.col("number"), numbering))


def compose_documents(corpus: DataFrame) -> DataFrame:
    """Return the ``urn``, ``heading`` and ``body`` of each speech's document, omitting empty heading lines."""
    heading_fields = {
        "Agenda Item": F.col("ep_agenda_item"),
        "Debate Date": F.col("debate_date"),
        "Domain": F.split_part("urn", F.lit("-"), F.lit(2)),
        "Speaker": strip(F.concat_ws(" ", "first_name", "last_name")),
    }
    lines = [
        F.concat(F.lit(f"{label}: "), F.nullif(value, F.lit("")))
        for label, value in heading_fields.items()
    ]
    body = F.coalesce(F.nullif("text", F.lit("")), F.lit(NO_TEXT))
    return corpus.select(
        "urn", F.concat_ws("\n", *lines).alias("heading"), body.alias("body")
    )


def export_csv(
    corpus: DataFrame, output: JobOutput, file_name: str | None = None
) -> None:
    """Write the corpus as spreadsheet-compatible CSV sorted by ``number``, to the ``speeches`` folder or one file."""
    if file_name:
        write_single_csv(
            corpus,
            output.path(file_name),
            ["number"],
            CSV_HEADERS,
            for_spreadsheets=True,
        )
    else:
        write_csv_with_bom(
            corpus.orderBy("number").select(*CSV_HEADERS).toDF(*CSV_HEADERS.values()),
            output.path("speeches"),
        )


def export_texts(
    corpus: DataFrame, output: JobOutput, folder: str, with_documents: bool = False
) -> DataFrame:
    """Write ``<urn>.txt`` for each speech to ``folder``. Store and return a manifest of file sizes and errors."""
    documents = compose_documents(corpus).select(
        "urn",
        F.concat("urn", F.lit(".txt")).alias("file_name"),
        F.concat_ws("\n\n", "heading", "body").alias("document"),
    )
    passthrough_columns = ["urn", "document"] if with_documents else ["urn"]
    manifest = write_documents(
        documents, folder, "file_name", "document", carry=passthrough_columns
    )
    return output.store_manifest(
        manifest.withColumn("folder", F.lit(folder)), "documents"
    )


def export_pdfs(corpus: DataFrame, output: JobOutput, folder: str) -> DataFrame:
    """Write ``<urn>.pdf`` for each speech to ``folder``. Store and return a manifest of page counts, sizes and errors."""
    documents = lay_out_pages(compose_documents(corpus), "heading", "body", "layout")
    documents = documents.withColumns(
        {"file_name": F.concat("urn", F.lit(".pdf")), "n_pages": F.size("layout.pages")}
    )
    manifest = write_documents(
        documents, folder, "file_name", "layout", render_pdf, carry=["urn", "n_pages"]
    )
    return output.store_manifest(manifest.withColumn("folder", F.lit(folder)), "pdfs")


def append_new_files(
    store: TableStore, files: DataFrame, numbering: UrnNumbering
) -> None:
    """Append the speeches from unprocessed files, continuing from the highest number in the store.

    The speeches and the processed-file log are committed atomically, so an interruption causes no gaps or duplicates.
    """
    new_files = store.unseen(files, "files", "path")
    if new_files is None:
        return
    max_number = store.rows("speeches", "number bigint").agg(F.max("number")).first()[0]
    if max_number is not None:
        numbering = replace(numbering, start=max_number + 1)
    decoded = materialize(decode_payloads(new_files))
    store.commit(
        speeches=number_speeches(extract_interventions(decoded), numbering),
        files=decoded.select("path", "status", "error"),
    )
