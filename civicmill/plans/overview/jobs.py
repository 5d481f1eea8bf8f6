"""Entry points for jobs that read multiple corpora. Independent steps within a job run concurrently."""

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.text import words
from civicmill.operators.aggregates import coverage_summary
from civicmill.operators.paging import is_past_end, select_result_pages, with_end_page
from civicmill.operators.sets import union_batches
from civicmill.operators.similarity import find_similar_texts
from civicmill.operators.snapshots import (
    get_load_status,
    quarantine_unloaded_pages,
    quarantine_unusable_pages,
)
from civicmill.plans.consultations import (
    attachments,
    corpus,
    details,
    listings,
    sheets,
    terms,
)
from civicmill.plans.consultations.text_store import read_texts
from civicmill.plans.debates import records
from civicmill.plans.debates.corpus import UrnNumbering, number_speeches
from civicmill.plans.legislation import documents, search
from civicmill.plans.legislation.search import RESULT_NAMESPACE
from civicmill.plans.members import contacts, lists
from civicmill.plans.members.contacts import PROFILE_BASE_URL
from civicmill.plans.outputs import JobOutput
from civicmill.plans.overview import (
    backlog,
    imports,
    mentions,
    mirror,
    release,
    research,
    runs,
)
from civicmill.plans.overview.release import ReleaseFiles
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize
from civicmill.sources.sinks import sink_table
from civicmill.sources.tables import Inputs, read_table
from civicmill.sources.versions import VersionLog


def extraction_quarantine(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    namespace: str = RESULT_NAMESPACE,
) -> DataFrame:
    """Write all unusable files and pages, with their failure reasons, to a single quarantine table."""

    def read_input(name: str) -> DataFrame:
        return read_table(spark, data, name)

    quarantined = run_concurrently(
        spark,
        lambda: records.quarantine_skipped_files(
            records.read_files(spark, data, with_text=False)
        ),
        lambda: search.quarantine_skipped_pages(
            search.read_pages(spark, data, namespace, with_notices=False)
        ),
        lambda: lists.quarantine_skipped_lists(
            lists.parse_lists(read_input("member_feeds"))
        ),
        lambda: listings.quarantine_failed_listings(read_input("listing_pages")),
        lambda: quarantine_unloaded_pages(
            get_load_status(read_input("feedback_pages")), "feedback_pages"
        ),
        lambda: quarantine_unloaded_pages(
            get_load_status(read_input("profile_pages")), "profile_pages"
        ),
        lambda: sheets.quarantine_rejected_sheets(sheets.read_sheets(spark, data)),
        lambda: attachments.quarantine_unreadable_files(
            attachments.extract_document_text(read_input("attachment_files"))
        ),
    )
    return sink_table(
        union_batches(*quarantined),
        JobOutput(spark, output_dir, "extraction_quarantine").path("inputs"),
    )


def corpus_coverage(
    spark: SparkSession,
    data: Inputs,
    namespace: str = RESULT_NAMESPACE,
    base_url: str = PROFILE_BASE_URL,
) -> DataFrame:
    """Count rows with present and missing values for the main fields of each corpus."""

    def compute_member_coverage() -> DataFrame:
        members = contacts.with_profile_urls(lists.read_members(spark, data), base_url)
        emails = contacts.extract_contact_email(
            read_table(spark, data, "profile_pages")
        )
        return coverage_summary(
            contacts.enrich_contacts(members, emails),
            {"email": F.col("email").isNotNull()},
        )

    def compute_response_coverage() -> DataFrame:
        links = corpus.read_links(spark, data)
        responses = corpus.read_corpus(
            spark,
            data,
            links,
            reduce_text=lambda text: F.when(F.col(text) != "", "present"),
        )
        conditions = {
            "feedback_text": F.col("feedback_text") == "present",
            "pdf_downloaded": F.col("pdf_downloaded"),
            "pdf_text": F.col("pdf_text") == "present",
        }
        return coverage_summary(responses, conditions)

    def compute_notice_coverage() -> DataFrame:
        catalogue = search.catalogue(search.read_pages(spark, data, namespace))
        return coverage_summary(catalogue, {"celex": F.col("celex") != ""})

    def compute_speech_coverage() -> DataFrame:
        return coverage_summary(
            records.read_speeches(spark, data), {"speech_text": F.col("text") != ""}
        )

    return union_batches(
        *run_concurrently(
            spark,
            compute_member_coverage,
            compute_response_coverage,
            compute_notice_coverage,
            compute_speech_coverage,
        )
    )


def crawl_backlog(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    namespace: str = RESULT_NAMESPACE,
    base_url: str = PROFILE_BASE_URL,
) -> DataFrame:
    """Write the backlog of pages and attachments for the collectors to fetch. This job does not fetch them."""
    listing_pages, search_pages = run_concurrently(
        spark,
        lambda: materialize(
            listings.parse_listings(read_table(spark, data, "listing_pages"))
        ),
        lambda: search.read_pages(spark, data, namespace, with_notices=False),
    )
    links = listings.explode_links(
        select_result_pages(listing_pages, listings.is_last_listing_page())
    )
    members = contacts.with_profile_urls(
        lists.read_members(spark, data).select("member_id", "full_name").distinct(),
        base_url,
    )
    response_pages = read_table(spark, data, "feedback_pages")
    polls = read_table(spark, data, "download_polls")
    targets = {
        "listing": backlog.find_unfinished_crawls(listing_pages),
        "search": search.quarantine_skipped_pages(search_pages).select(
            F.col("item").alias("target")
        ),
        "feedback": backlog.find_unfetched_pages(
            links.select("feedback_url"), response_pages
        ),
        "attachment": backlog.find_undownloaded_attachments(
            details.extract_feedback_details(response_pages), polls
        ),
        "profile": backlog.find_unfetched_pages(
            members.select("profile_url"), read_table(spark, data, "profile_pages")
        ),
    }
    all_targets = union_batches(
        *[
            df.select(F.lit(kind).alias("kind"), "target")
            for kind, df in targets.items()
        ]
    )
    return sink_table(
        all_targets, JobOutput(spark, output_dir, "crawl_backlog").path("targets")
    )


def act_mentions(
    spark: SparkSession, data: Inputs, namespace: str = RESULT_NAMESPACE
) -> DataFrame:
    """Count the speeches and consultation responses that cite each legal act."""
    responses, acts = run_concurrently(
        spark,
        lambda: corpus.read_corpus(
            spark, data, corpus.read_links(spark, data), mentions.celex_numbers
        ),
        lambda: documents.get_latest_documents(
            search.catalogue(search.read_pages(spark, data, namespace))
        ),
    )
    return mentions.count_mentions(records.read_speeches(spark, data), responses, acts)


def policy_corpus(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    namespace: str = RESULT_NAMESPACE,
    numbering: UrnNumbering = UrnNumbering(),
    text_store: str | None = None,
) -> DataFrame:
    """Write speeches, responses, attachments and act titles to a single table; report skipped inputs."""
    output = JobOutput(spark, output_dir, "policy_corpus")

    def read_input(name: str) -> DataFrame:
        return read_table(spark, data, name)

    debates, member_lists, search_pages, listing_pages, response_pages, texts = (
        run_concurrently(
            spark,
            lambda: materialize(records.read_files(spark, data)),
            lambda: materialize(lists.parse_lists(read_input("member_feeds"))),
            lambda: search.read_pages(spark, data, namespace),
            lambda: materialize(listings.parse_listings(read_input("listing_pages"))),
            lambda: materialize(
                details.parse_response_pages(read_input("feedback_pages"))
            ),
            lambda: materialize(read_texts(spark, data, text_store=text_store)),
        )
    )
    speeches = number_speeches(records.extract_interventions(debates), numbering)
    links = listings.explode_links(
        select_result_pages(listing_pages, listings.is_last_listing_page())
    )
    items = union_batches(
        research.build_speech_items(speeches, lists.explode_members(member_lists)),
        research.build_response_items(
            links, response_pages, read_input("download_polls"), texts
        ),
        research.build_act_items(
            documents.get_latest_documents(search.catalogue(search_pages))
        ),
    )
    quarantined = union_batches(
        records.quarantine_skipped_files(debates),
        lists.quarantine_skipped_lists(member_lists),
        search.quarantine_skipped_pages(search_pages),
        listings.quarantine_failed_listings(read_input("listing_pages")),
        listings.quarantine_unparsed_listings(listing_pages),
        quarantine_unusable_pages(response_pages, "feedback_pages"),
        attachments.quarantine_unreadable_files(texts),
    )
    return run_concurrently(
        spark,
        lambda: research.write_items(items, output),
        lambda: output.report_skipped(quarantined),
    )[0]


def research_data_release(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    files: ReleaseFiles = ReleaseFiles(),
    namespace: str = RESULT_NAMESPACE,
    base_url: str = PROFILE_BASE_URL,
    numbering: UrnNumbering = UrnNumbering(),
    text_store: str | None = None,
) -> DataFrame:
    """Publish debates, legislation, members and responses as one CSV file each; return the release manifest.

    Each release is written to its own folder and becomes current only once complete. The highest-numbered file
    in ``current`` points to the current release. An interrupted run leaves the previous release current.
    """
    output = JobOutput(spark, output_dir, "research_data_release")
    corpus_builders = {
        files.debates_file: lambda: release.debates(spark, data, numbering),
        files.legislation_file: lambda: release.legislation(spark, data, namespace),
        files.members_file: lambda: release.members(spark, data, base_url),
        files.responses_file: lambda: release.responses(spark, data, text_store),
    }

    def write(folder: str) -> None:
        output.report_skipped(
            release.write_release(spark, corpus_builders, folder),
            f"{posixpath.basename(folder)}/skipped",
        )

    releases = VersionLog(spark, output.folder)
    return release.read_manifest(spark, releases.location(releases.publish(write)))


def raw_folder_import(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Ingest all debate files and attachments into one table; return an inventory that flags duplicates.

    Other jobs can use ``files.parquet/folder=debates`` or ``.../folder=attachments`` as their input path.
    """
    return imports.build_file_inventory(
        imports.import_files(
            spark, data, JobOutput(spark, output_dir, "raw_folder_import")
        )
    )


def raw_folder_sync(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    loads_until: Sequence[dt.date | None] = (dt.date(2026, 3, 1), None),
) -> DataFrame:
    """Incrementally sync debate files and attachments to a mirror; return its full change history.

    Each entry in ``loads_until`` runs one load of the files modified before that date (None means no cutoff).
    """
    output = JobOutput(spark, output_dir, "raw_folder_sync")
    file_mirror = mirror.FileMirror(spark, output.path("store"))
    for cutoff_date in loads_until:
        output.report_skipped(file_mirror.sync(data, cutoff_date))
    return file_mirror.history()


def collection_run_reconciliation(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    namespace: str = RESULT_NAMESPACE,
) -> DataFrame:
    """Export searches and crawls as CSV and reconcile row counts; return each run's records, hits and lost pages."""
    output = JobOutput(spark, output_dir, "collection_runs")

    def reconcile_searches() -> tuple[DataFrame, DataFrame]:
        pages = search.read_numbered_pages(spark, data, namespace)
        folder = output.path("searches")
        catalogue = materialize(search.build_indexed_catalogue(pages))
        search.export_runs(catalogue, pages, folder)
        summaries = materialize(runs.summarize_search_runs(pages, catalogue))
        return summaries, runs.find_export_count_mismatches(
            summaries, folder, ["", *search.CSV_HEADERS]
        )

    def reconcile_crawls() -> tuple[DataFrame, DataFrame]:
        pages = materialize(
            listings.parse_listings(read_table(spark, data, "listing_pages"))
        )
        pages = with_end_page(pages, listings.is_last_listing_page())
        folder = output.path("consultations")
        feedback_details = details.extract_feedback_details(
            read_table(spark, data, "feedback_pages")
        )
        responses = materialize(
            details.enrich_feedback(
                listings.explode_links(pages.filter(~is_past_end())), feedback_details
            )
        )
        corpus.export_runs(responses, pages, folder)
        summaries = materialize(runs.summarize_crawl_runs(pages, responses))
        return summaries, runs.find_export_count_mismatches(
            summaries, folder, corpus.get_export_columns(responses)
        )

    summaries, mismatches = zip(
        *run_concurrently(spark, reconcile_searches, reconcile_crawls)
    )
    output.report_skipped(union_batches(*mismatches), "miscounted")
    return union_batches(*summaries)


def consultation_debate_links(
    spark: SparkSession, data: Inputs, k: int = 5, min_share: float = 0.9
) -> DataFrame:
    """Find the top ``k`` debates for each consultation by text similarity to its responses and attachments.

    The returned scores are exact and guaranteed to sum to at least ``min_share`` of the true top-``k`` total.
    """
    response_keys = (
        corpus.read_links(spark, data).select(*terms.RESPONSE_KEY).distinct()
    )
    responses = (
        corpus.read_corpus(spark, data, response_keys)
        .select("run", terms.response_words())
        .toDF("name", "words")
    )
    speeches = (
        records.read_speeches(spark, data)
        .select("path", words("text"))
        .toDF("name", "words")
    )
    return find_similar_texts(responses, speeches, k, min_share).toDF(
        "run", "sort_order", "path", "similarity"
    )
