"""Research data release: the four corpora as single CSV files plus a manifest, published atomically."""

import dataclasses
import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.paging import select_result_pages
from civicmill.operators.partitioning import RowNumbering
from civicmill.operators.sets import union_batches
from civicmill.operators.snapshots import quarantine_unusable_pages
from civicmill.plans.consultations import attachments, details, downloads, listings
from civicmill.plans.consultations.text_store import read_texts
from civicmill.plans.debates import records
from civicmill.plans.debates.corpus import CSV_HEADERS, UrnNumbering, number_speeches
from civicmill.plans.legislation import search
from civicmill.plans.members import contacts, lists
from civicmill.session import run_concurrently
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.scratch import materialize, materialize_measured
from civicmill.sources.single_files import describe_csv_files, write_single_csv
from civicmill.sources.tables import Inputs, read_table

MANIFEST = "manifest.json"

_MANIFEST_SCHEMA = "file_name string, n_records bigint, n_bytes bigint, crc32 bigint"


@dataclasses.dataclass(frozen=True)
class ReleaseFiles:
    """Output file names for the four corpora in a release."""

    debates_file: str = "ep_debate_data.csv"
    legislation_file: str = "eurlex_metadata.csv"
    members_file: str = "meps.csv"
    responses_file: str = "consultation_responses.csv"

    def __post_init__(self) -> None:
        names = dataclasses.astuple(self)
        if len({*names, MANIFEST}) <= len(names) or any(
            "/" in name or not name.strip(".") for name in names
        ):
            raise ValueError(
                f"the files of a release need four different plain names, other than {MANIFEST}"
            )


class CorpusExport(NamedTuple):
    """Export specification for one corpus: rows, sort keys, quarantined inputs and CSV format options.

    Sorting evaluates the final stage of ``rows`` twice. If that stage is only a join, recomputing it is cheaper than
    materializing the rows and scanning them twice. Sorting by a known row numbering (``numbers``) avoids the second
    evaluation.
    """

    rows: DataFrame
    order_by: Sequence[str]
    skipped: DataFrame
    headers: Mapping[str, str] | None = None
    for_spreadsheets: bool = False
    numbers: RowNumbering | None = None


def debates(spark: SparkSession, data: Inputs, numbering: UrnNumbering) -> CorpusExport:
    n_speeches = F.zeroifnull(F.sum(F.array_size("speeches")))
    decoded_df, metrics = materialize_measured(
        records.read_files(spark, data), speeches=n_speeches
    )
    speeches = number_speeches(records.extract_interventions(decoded_df), numbering)
    row_numbering = RowNumbering(
        range(numbering.start, numbering.start + metrics["speeches"]), decoded_df
    )
    skipped = records.quarantine_skipped_files(decoded_df)
    return CorpusExport(
        speeches,
        ["number"],
        skipped,
        CSV_HEADERS,
        for_spreadsheets=True,
        numbers=row_numbering,
    )


def legislation(spark: SparkSession, data: Inputs, namespace: str) -> CorpusExport:
    pages = search.read_numbered_pages(spark, data, namespace)
    export_df = search.build_indexed_catalogue(pages).select(
        "run", "row_index", "page", *search.NOTICE_FIELDS
    )
    return CorpusExport(
        export_df, ["run", "row_index"], search.quarantine_skipped_pages(pages)
    )


def members(spark: SparkSession, data: Inputs, base_url: str) -> CorpusExport:
    feeds, profiles = contacts.parse_lists_and_profiles(spark, data)
    members_df = contacts.with_profile_urls(lists.explode_members(feeds), base_url)
    contacts_df = contacts.enrich_contacts(
        members_df, contacts.decode_contact_emails(profiles)
    )
    export_df = contacts_df.select(
        *lists.MEMBER_KEY, *lists.LIST_FIELDS, "url_name", "email"
    )
    skipped = union_batches(
        lists.quarantine_skipped_lists(feeds),
        quarantine_unusable_pages(profiles, "profile_pages"),
    )
    return CorpusExport(export_df, lists.MEMBER_KEY, skipped)


def responses(
    spark: SparkSession, data: Inputs, text_store: str | None
) -> CorpusExport:
    raw_listing_pages = read_table(spark, data, "listing_pages")
    listing_pages, feedback_pages, texts = run_concurrently(
        spark,
        lambda: materialize(listings.parse_listings(raw_listing_pages)),
        lambda: materialize(
            details.parse_response_pages(read_table(spark, data, "feedback_pages"))
        ),
        lambda: materialize(read_texts(spark, data, text_store=text_store)),
    )
    links = listings.explode_links(
        select_result_pages(listing_pages, listings.is_last_listing_page())
    )
    responses_df = details.enrich_feedback(
        links, details.select_details(feedback_pages)
    )
    responses_df = downloads.with_download_status(
        responses_df, read_table(spark, data, "download_polls")
    )
    skipped = union_batches(
        listings.quarantine_failed_listings(listing_pages),
        listings.quarantine_unparsed_listings(listing_pages),
        quarantine_unusable_pages(feedback_pages, "feedback_pages"),
        attachments.quarantine_unreadable_files(texts),
    )
    return CorpusExport(
        attachments.attach_files(responses_df, texts, listings.LINK_KEY),
        listings.LINK_KEY,
        skipped,
    )


def write_release(
    spark: SparkSession, corpora: Mapping[str, Callable[[], CorpusExport]], folder: str
) -> DataFrame:
    """Build and write the corpora concurrently, write the manifest, and return the quarantined inputs.

    ``corpora`` is keyed by output file name. The manifest is computed by reading the files back, and each file's
    record count must match the row count of its corpus.
    """

    def write_corpus(name: str) -> tuple[int, DataFrame]:
        corpus = corpora[name]()
        n_sorted = write_single_csv(
            corpus.rows,
            f"{folder}/{name}",
            corpus.order_by,
            corpus.headers,
            corpus.for_spreadsheets,
            corpus.numbers,
        )
        return (
            len(corpus.numbers.values) if corpus.numbers else n_sorted
        ), corpus.skipped

    row_counts, skipped_dfs = zip(
        *run_concurrently(spark, *[partial(write_corpus, name) for name in corpora])
    )
    manifest = describe_csv_files(spark, folder, list(corpora))
    for entry, expected_count in zip(manifest, row_counts):
        if entry["n_records"] != expected_count:
            raise OSError(
                f"{entry['file_name']} holds {entry['n_records']} of {expected_count} records"
            )
    SharedPath(spark, f"{folder}/{MANIFEST}").write_text(
        json.dumps(manifest, indent=2) + "\n"
    )
    return union_batches(*skipped_dfs)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the release in ``folder``."""
    return spark.read.json(f"{folder}/{MANIFEST}", _MANIFEST_SCHEMA, multiLine=True)


def find_corrupt_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of files in a release (or a copy) that are missing or do not match the manifest."""
    manifest = {
        entry.file_name: entry.asDict()
        for entry in read_manifest(spark, folder).collect()
    }
    existing_files = [
        name for name in manifest if SharedPath(spark, f"{folder}/{name}").exists()
    ]
    actual_entries = describe_csv_files(spark, folder, existing_files)
    return [name for name, entry in manifest.items() if entry not in actual_entries]
