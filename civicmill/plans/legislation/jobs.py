"""Entry points for ``search_responses``. ``namespace`` is the XML namespace of the service's results."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicmill.plans.legislation import amendments, documents, search
from civicmill.plans.legislation.search import NOTICE_FIELDS, RESULT_NAMESPACE
from civicmill.plans.outputs import JobOutput
from civicmill.session import run_concurrently
from civicmill.sources.sinks import sink_table
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, read_table


def search_page_audit(
    spark: SparkSession, data: Inputs, namespace: str = RESULT_NAMESPACE
) -> DataFrame:
    """Classify each stored page as used, failed, malformed, or at or after the end of its run."""
    pages = search.read_pages(spark, data, namespace, with_notices=False)
    return pages.select("run", "page", "outcome", "results")


def legislation_catalogue(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    namespace: str = RESULT_NAMESPACE,
) -> DataFrame:
    """Export each run's documents as CSV in result order, and report row counts and skipped pages."""
    output = JobOutput(spark, output_dir, "legislation_catalogue")
    pages = search.read_numbered_pages(spark, data, namespace)
    catalogue = search.build_indexed_catalogue(pages).select(
        "run", "row_index", "page", *NOTICE_FIELDS
    )
    stored = sink_table(catalogue, output.path("catalogue"))
    run_concurrently(
        spark,
        lambda: search.export_runs(stored, pages, output.path("runs")),
        lambda: output.report_skipped(search.quarantine_skipped_pages(pages)),
        lambda: output.report_counts(stored),
    )
    return stored


def legislation_upsert(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    namespace: str = RESULT_NAMESPACE,
    loads_until: Sequence[dt.date | None] = (dt.date(2026, 4, 1), None),
) -> DataFrame:
    """Upsert new runs into a stored table holding the latest record per document, and return that table.

    Each entry of ``loads_until`` is the cutoff date for one incremental load. Runs started before that
    date are loaded in full; None loads all runs.
    """
    store = TableStore(spark, JobOutput(spark, output_dir, "legislation_store").folder)
    responses = read_table(spark, data, "search_responses")
    for cutoff in loads_until:
        documents.merge_runs(
            store,
            (
                search.filter_runs_started_before(responses, cutoff)
                if cutoff
                else responses
            ),
            namespace,
        )
    return documents.read_documents(store)


def legislation_by_institution_year(
    spark: SparkSession, data: Inputs, namespace: str = RESULT_NAMESPACE
) -> DataFrame:
    """Count each institution's regulations, directives, decisions and other documents by year."""
    return documents.counts_by_institution_year(
        documents.get_latest_documents(_read_notices(spark, data, namespace))
    )


def legislation_run_changes(
    spark: SparkSession, data: Inputs, namespace: str = RESULT_NAMESPACE
) -> DataFrame:
    """Compare each run with the previous one of the same search, document by document."""
    return documents.diff_consecutive_runs(search.read_pages(spark, data, namespace))


def amendment_depth(
    spark: SparkSession, data: Inputs, namespace: str = RESULT_NAMESPACE
) -> DataFrame:
    """Compute each act's distance in the amendment graph to the nearest base act (one that amends nothing)."""
    return amendments.compute_amendment_depths(
        amendments.extract_amendment_links(_read_notices(spark, data, namespace))
    )


def legislation_families(
    spark: SparkSession, data: Inputs, namespace: str = RESULT_NAMESPACE
) -> DataFrame:
    """Group acts into families, the connected components of the amendment graph."""
    return amendments.find_act_families(
        amendments.extract_amendment_links(_read_notices(spark, data, namespace))
    )


def legislation_status(
    spark: SparkSession, data: Inputs, namespace: str = RESULT_NAMESPACE
) -> DataFrame:
    """Classify each catalogued act as repealed, amended or unchanged, to identify outdated acts."""
    return amendments.compute_act_statuses(_read_notices(spark, data, namespace))


def _read_notices(spark: SparkSession, data: Inputs, namespace: str) -> DataFrame:
    return search.catalogue(search.read_pages(spark, data, namespace))
