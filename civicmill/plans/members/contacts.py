"""Build member profile URLs and extract office email addresses from the profile pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.markup import html_elements
from civicmill.functions.names import name_slug, profile_url
from civicmill.operators.extraction import parse_failures
from civicmill.operators.joins import lookup
from civicmill.operators.projections import with_evaluated
from civicmill.operators.snapshots import parse_current_pages
from civicmill.plans.members.lists import (
    MEMBER_KEY,
    parse_lists,
    quarantine_skipped_lists,
)
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize
from civicmill.sources.tables import Inputs, read_table

PROFILE_BASE_URL = "https://parliament.example/meps/en"


def with_profile_urls(
    members: DataFrame, base_url: str = PROFILE_BASE_URL
) -> DataFrame:
    """Add each member's ``url_name`` and ``profile_url``."""
    with_slug = with_evaluated(members, "url_name", name_slug("full_name"))
    return with_slug.withColumn(
        "profile_url", profile_url(base_url, "member_id", "url_name")
    )


def parse_profiles(snapshots: DataFrame) -> DataFrame:
    """Parse each ``url``'s current page into an email ``has_link`` flag and a mailto ``href``, or an ``error``."""
    return parse_current_pages(
        snapshots, _parse_profile_page, "href string, has_link boolean"
    )


def parse_lists_and_profiles(spark: SparkSession, data: Inputs) -> list[DataFrame]:
    """Parse and materialize the input member lists and profile pages concurrently."""
    return run_concurrently(
        spark,
        lambda: materialize(parse_lists(read_table(spark, data, "member_feeds"))),
        lambda: materialize(parse_profiles(read_table(spark, data, "profile_pages"))),
    )


def quarantine_unreadable_inputs(feeds: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return quarantine rows for unreadable lists and for profile pages that loaded but could not be parsed."""
    return quarantine_skipped_lists(feeds).unionByName(
        parse_failures(profiles, "profile_pages", F.col("url"))
    )


def decode_contact_emails(profiles: DataFrame) -> DataFrame:
    """Return the ``profile_url`` and ``email`` (null if missing) of each parsed page."""
    return profiles.select(
        F.col("url").alias("profile_url"),
        F.replace("href", F.lit("mailto:")).alias("email"),
    )


def extract_contact_email(snapshots: DataFrame) -> DataFrame:
    """Return one row per ``profile_url`` with the ``email`` on its current page (null if missing)."""
    return decode_contact_emails(parse_profiles(snapshots))


def enrich_contacts(members: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``email`` with a left join on ``profile_url``, keeping members that have no profile page."""
    return lookup(members, contacts, ["profile_url"], salt_nulls_by=MEMBER_KEY)


def _parse_profile_page(_url: str, page: str) -> dict:
    links = (
        element.attributes() for element in html_elements(page) if element.tag == "a"
    )
    hrefs = [
        link.get("href", "")
        for link in links
        if "link_email" in link.get("class", "").split()
    ]
    return {
        "href": next((href for href in hrefs if href.startswith("mailto:")), None),
        "has_link": bool(hrefs),
    }
