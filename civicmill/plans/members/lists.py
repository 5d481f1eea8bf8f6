"""Parse raw XML member lists into one typed row per listed member."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.markup import parse_xml
from civicmill.functions.text import blank_to_null, parse_unsigned_integer
from civicmill.operators.extraction import parse_documents, quarantine_failures
from civicmill.sources.tables import Inputs, read_table

# Maps each typed column to its source tag within a 'mep' element.
LIST_FIELDS = {
    "member_id": "id",
    "full_name": "fullName",
    "country": "country",
    "political_group": "politicalGroup",
    "national_party": "nationalPoliticalGroup",
}
MEMBER_KEY = ["feed_id", "member_no"]
MEMBER_DETAILS = [name for name in LIST_FIELDS if name != "member_id"]

_MEMBERS_TYPE = f"array<struct<{', '.join(f'{name} string' for name in LIST_FIELDS)}, further_fields map<string, string>>>"


def read_members(spark: SparkSession, data: Inputs) -> DataFrame:
    """Read members from ``member_feeds``, skipping unreadable lists."""
    return explode_members(parse_lists(read_table(spark, data, "member_feeds")))


def parse_lists(feeds: DataFrame) -> DataFrame:
    """Parse each list into a row with a ``members`` array, or an ``error`` if the body is missing or malformed."""
    feeds = feeds.withColumn("fetched", F.col("body").isNotNull())
    return parse_documents(
        feeds,
        ["feed_id", "fetched_at", "fetched"],
        ["body"],
        _parse_member_list,
        f"members {_MEMBERS_TYPE}",
    )


def explode_members(parsed: DataFrame) -> DataFrame:
    """Explode each list into one row per member, keeping unmapped child elements in the ``further_fields`` map.

    ``member_id`` is null unless ``listed_id`` is an unsigned integer.
    """
    exploded = parsed.select(
        "feed_id", "fetched_at", F.posexplode("members").alias("place", "member")
    )
    return exploded.select(
        "feed_id",
        (F.col("place") + 1).alias("member_no"),
        "fetched_at",
        parse_unsigned_integer("member.member_id").alias("member_id"),
        blank_to_null("member.member_id").alias("listed_id"),
        *[blank_to_null(f"member.{name}").alias(name) for name in MEMBER_DETAILS],
        F.transform_values(
            "member.further_fields", lambda _, text: blank_to_null(text)
        ).alias("further_fields"),
    )


def flatten_further_fields(members: DataFrame) -> DataFrame:
    """Flatten the ``further_fields`` map into one column per key. Scans ``members`` twice.

    Case-insensitive name collisions are resolved with the first available suffix: ``_2``, ``_3``, ...
    """
    fields = (
        members.select(F.explode(F.map_keys("further_fields"))).distinct().collect()
    )
    used_names = {name.lower() for name in members.columns}
    columns = {}
    for (field,) in sorted(fields):
        candidates = itertools.chain(
            [field], (f"{field}_{suffix}" for suffix in itertools.count(2))
        )
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        columns[name] = F.col("further_fields")[field]
    return members.withColumns(columns).drop("further_fields")


def quarantine_skipped_lists(parsed: DataFrame) -> DataFrame:
    """Return quarantine records for lists that could not be fetched or parsed."""
    reason = F.when(~F.col("fetched"), "failed").when(
        F.col("error").isNotNull(), "malformed"
    )
    return quarantine_failures(parsed, "member_feeds", F.col("feed_id"), reason)


def _parse_member_list(body: str | None) -> dict:
    if body is None:
        return {"error": "the fetch returned no body"}
    members = []
    for member in parse_xml(body).iterfind(".//mep"):
        first_text_by_tag = {child.tag: child.text for child in reversed(member)}
        members.append(
            (
                *[first_text_by_tag.pop(tag, None) for tag in LIST_FIELDS.values()],
                list(first_text_by_tag.items()),
            )
        )
    return {"members": members}
