"""Diagnose missing office email addresses to show which need a refetch and which need a manual lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import lookup
from civicmill.operators.ranking import top_k_per_group
from civicmill.plans.members.lists import MEMBER_KEY


def diagnose_missing_emails(
    members: DataFrame, profiles: DataFrame, snapshots: DataFrame, base_url: str
) -> DataFrame:
    """Return the ``members`` whose ``profile_url`` has no email address in the parsed ``profiles``.

    ``reason`` is the first step that failed: building the URL ('no_id', 'no_url_name'), fetching the page
    ('not_fetched', 'load_failed') or extracting the link ('unusable_link', 'no_link'). ``last_fetched_at``
    includes failed fetches. ``other_url`` is the latest successfully loaded URL with the same member ID
    but a different name slug, for example after a name change.
    """
    last_fetches = snapshots.groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    pages = lookup(
        profiles.select("url", "loaded", "href", "has_link"), last_fetches, ["url"]
    )
    joined = lookup(
        members,
        pages.withColumnRenamed("url", "profile_url"),
        ["profile_url"],
        salt_nulls_by=MEMBER_KEY,
    )
    joined = lookup(
        joined.filter("href IS NULL"),
        _get_latest_urls(profiles, base_url),
        ["member_id"],
        salt_nulls_by=MEMBER_KEY,
    )
    reason = (
        F.when(F.isnull("member_id"), "no_id")
        .when(F.isnull("profile_url"), "no_url_name")
        .when(F.isnull("loaded"), "not_fetched")
        .when(~F.col("loaded"), "load_failed")
        .when(F.col("has_link"), "unusable_link")
        .otherwise("no_link")
    )
    other_url = F.expr(
        "if(latest_url <=> profile_url, next_url, latest_url) AS other_url"
    )
    return joined.select(
        *MEMBER_KEY,
        "member_id",
        "full_name",
        "profile_url",
        reason.alias("reason"),
        "last_fetched_at",
        other_url
    )


def _get_latest_urls(profiles: DataFrame, base_url: str) -> DataFrame:
    """Return the two most recently loaded URLs per ``member_id``. At most one matches a member's ``profile_url``."""
    prefix = base_url.rstrip("/") + "/"
    raw_id = F.regexp_extract(
        F.substr("url", F.lit(len(prefix) + 1)), r"\A(0|[1-9][0-9]*+)/", 1
    )
    loaded = profiles.filter(F.col("loaded") & F.col("url").startswith(prefix))
    loaded = loaded.select(
        "url", "fetched_at", raw_id.try_cast("bigint").alias("member_id")
    ).dropna(subset="member_id")
    latest = top_k_per_group(
        loaded, ["member_id"], [F.desc("fetched_at"), "url"], 2
    ).groupBy("member_id")
    return latest.agg(
        F.expr("max(if(sort_order = 1, url, NULL)) AS latest_url"),
        F.expr("max(if(sort_order = 2, url, NULL)) AS next_url"),
    )
