"""Job entry points for ``member_feeds`` (a table or a directory of XML lists) and ``profile_pages``."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.aggregates import latest_per_key
from civicmill.plans.members import contacts, gaps, history, lists
from civicmill.plans.members.contacts import PROFILE_BASE_URL
from civicmill.plans.members.lists import LIST_FIELDS, MEMBER_KEY
from civicmill.plans.outputs import JobOutput
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize
from civicmill.sources.single_files import write_single_csv
from civicmill.sources.sinks import sink_csv, sink_table
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, read_table


def member_records(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per listed member, flattening extra fields into columns, and report unreadable lists."""
    output = JobOutput(spark, output_dir, "member_records")
    parsed = materialize(lists.parse_lists(read_table(spark, data, "member_feeds")))
    members, _ = run_concurrently(
        spark,
        lambda: sink_table(
            lists.flatten_further_fields(lists.explode_members(parsed)),
            output.path("members"),
        ),
        lambda: output.report_skipped(lists.quarantine_skipped_lists(parsed)),
    )
    return members.select(*MEMBER_KEY, "fetched_at", *LIST_FIELDS)


def member_profile_urls(
    spark: SparkSession, data: Inputs, base_url: str = PROFILE_BASE_URL
) -> DataFrame:
    """Derive each listed member's profile URL from their name."""
    members = lists.read_members(spark, data)
    return contacts.with_profile_urls(members, base_url).select(
        *MEMBER_KEY, "full_name", "url_name", "profile_url"
    )


def member_directory(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    base_url: str = PROFILE_BASE_URL,
    csv_file: str | None = None,
) -> DataFrame:
    """Enrich listed members with the office email from their profile page, export to CSV and report email coverage.

    Writes a directory of part files, or a single file in the job's output directory if ``csv_file`` is set.
    """
    output = JobOutput(spark, output_dir, "member_directory")
    feeds, profiles = contacts.parse_lists_and_profiles(spark, data)
    members = contacts.with_profile_urls(lists.explode_members(feeds), base_url)
    directory = materialize(
        contacts.enrich_contacts(
            members, contacts.decode_contact_emails(profiles)
        ).drop("profile_url")
    )

    def export_csv() -> None:
        headers = {
            **LIST_FIELDS,
            "listed_id": LIST_FIELDS["member_id"],
            "url_name": "urlName",
        }
        export_df = lists.flatten_further_fields(
            directory.drop("member_id").withColumnsRenamed(headers)
        )
        if csv_file:
            write_single_csv(export_df, output.path(csv_file), MEMBER_KEY)
        else:
            sink_csv(export_df, output.path("members"))

    run_concurrently(
        spark,
        export_csv,
        lambda: output.report_skipped(
            contacts.quarantine_unreadable_inputs(feeds, profiles)
        ),
        lambda: output.report_counts(directory, with_email=F.col("email").isNotNull()),
    )
    return directory.select(*MEMBER_KEY, *LIST_FIELDS, "url_name", "email")


def member_email_gaps(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    base_url: str = PROFILE_BASE_URL,
) -> DataFrame:
    """Return listed members with no office email, with the reason and any alternative profile URL."""
    feeds, profiles = contacts.parse_lists_and_profiles(spark, data)
    JobOutput(spark, output_dir, "member_email_gaps").report_skipped(
        contacts.quarantine_unreadable_inputs(feeds, profiles)
    )
    members = contacts.with_profile_urls(lists.explode_members(feeds), base_url)
    return gaps.diagnose_missing_emails(
        members, profiles, read_table(spark, data, "profile_pages"), base_url
    )


def member_history(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    loads_until: Sequence[dt.date | None] = (dt.date(2025, 1, 1), None),
) -> DataFrame:
    """Merge new member lists into the history table of names, countries, groups and parties, and return it.

    Each cutoff in ``loads_until`` runs one load of the lists fetched before that date. None loads all lists.
    """
    store = TableStore(spark, JobOutput(spark, output_dir, "member_history").folder)
    feeds = read_table(spark, data, "member_feeds")
    for cutoff in loads_until:
        history.merge_lists(
            store, feeds.filter(F.col("fetched_at") < cutoff) if cutoff else feeds
        )
    return history.read_history(store)


def member_contact_list(
    spark: SparkSession, data: Inputs, base_url: str = PROFILE_BASE_URL
) -> DataFrame:
    """Build a mailing list from the latest record for each member, enriched with their office email."""
    members_with_id = (
        lists.read_members(spark, data)
        .dropna(subset="member_id")
        .drop("further_fields")
    )
    latest_members = contacts.with_profile_urls(
        latest_per_key(members_with_id, ["member_id"], ["fetched_at", *MEMBER_KEY]),
        base_url,
    )
    directory = contacts.enrich_contacts(
        latest_members,
        contacts.extract_contact_email(read_table(spark, data, "profile_pages")),
    )
    return directory.select(
        *LIST_FIELDS, F.col("fetched_at").alias("listed_at"), "profile_url", "email"
    )


def member_group_switches(spark: SparkSession, data: Inputs) -> DataFrame:
    """Count member switches between each pair of political groups."""
    return history.count_group_switches(
        history.build_member_versions(materialize(lists.read_members(spark, data)))
    )
