"""Build the ten-column response corpus as a single lazy plan and export it."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.partitioning import sort_by
from civicmill.plans.consultations import attachments, details, downloads, listings
from civicmill.plans.consultations.details import DETAIL_FIELDS
from civicmill.plans.consultations.listings import LINK_COLUMNS, LINK_KEY
from civicmill.sources.sinks import write_empty_csv_partitions, sink_csv
from civicmill.sources.tables import Inputs, read_table

RESPONSE_COLUMNS = [*LINK_COLUMNS, *DETAIL_FIELDS]

_EXPORT_COLUMNS = [
    "name",
    "country",
    "feedback_url",
    "page",
    *DETAIL_FIELDS,
    "pdf_downloaded",
    "pdf_filename",
    "pdf_text",
]


def read_links(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the response links from the listing pages."""
    return listings.extract_feedback_links(read_table(spark, data, "listing_pages"))


def read_responses(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read the listed responses and join the details from their pages."""
    pages = details.extract_feedback_details(read_table(spark, data, "feedback_pages"))
    return details.enrich_feedback(read_links(spark, data), pages)


def read_corpus(
    spark: SparkSession,
    data: Inputs,
    links: DataFrame,
    reduce_text: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Enrich ``links`` with response details, download status and attachment text.

    Pass ``reduce_text`` when only a value derived from each text is needed. It is applied to the full
    text before the joins, so they carry the derived value instead of the text.
    """
    pages = details.extract_feedback_details(read_table(spark, data, "feedback_pages"))
    texts = attachments.extract_document_text(
        read_table(spark, data, "attachment_files")
    )
    responses = details.enrich_feedback(
        links, pages.withColumn("feedback_text", reduce_text("feedback_text"))
    )
    responses = downloads.with_download_status(
        responses, read_table(spark, data, "download_polls")
    )
    return attachments.attach_files(
        responses,
        texts.withColumn("text", reduce_text("text")),
        ["run", "feedback_url"],
    )


def get_export_columns(responses: DataFrame) -> list[str]:
    """Return the CSV export columns that are present in ``responses``."""
    return [name for name in _EXPORT_COLUMNS if name in responses.columns]


def export_runs(responses: DataFrame, pages: DataFrame, folder: str) -> None:
    """Write one CSV partition per run in ``pages``, in listing order, including runs with no responses.

    A large run is split across consecutive part files.
    """
    columns = get_export_columns(responses)
    sink_csv(
        sort_by(responses, LINK_KEY).select("run", *columns), folder, folder_by=["run"]
    )
    write_empty_csv_partitions(pages.select("run"), responses, folder, columns)
