"""Version history of member details, modelled as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.dates import hours_since_epoch
from civicmill.operators.aggregates import latest_per_key
from civicmill.operators.joins import semi_join, lookup
from civicmill.operators.sequences import with_previous_value, with_preceding_sum
from civicmill.plans.members.lists import (
    MEMBER_DETAILS,
    MEMBER_KEY,
    explode_members,
    parse_lists,
)
from civicmill.sources.scratch import materialize
from civicmill.sources.store import TableStore


def build_member_versions(members: DataFrame) -> DataFrame:
    """Build one version row per sequence of consecutive fetches in which a member's details were unchanged."""
    identified = members.filter(F.col("member_id").isNotNull())
    snapshots = identified.select(
        "member_id",
        "fetched_at",
        *MEMBER_KEY,
        F.struct(*MEMBER_DETAILS).alias("details")
    )
    snapshots = latest_per_key(snapshots, ["member_id", "fetched_at"], MEMBER_KEY)

    window_args = {
        "group": ["member_id"],
        "order_by": ["fetched_at"],
        "block": hours_since_epoch("fetched_at"),
    }
    lagged = with_previous_value(
        snapshots, value=F.col("details"), out="before", **window_args
    )
    changes = materialize(
        lagged.filter("NOT (details <=> before)").select(
            "member_id", "fetched_at", "details"
        )
    )
    versions = with_preceding_sum(
        changes, value=F.lit(1), out="earlier", **window_args
    ).select(
        "member_id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "details.*",
        F.col("fetched_at").alias("valid_from"),
    )
    next_versions = versions.selectExpr(
        "member_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return lookup(versions, next_versions, ["member_id", "version_no"])


def merge_lists(store: TableStore, feeds: DataFrame) -> None:
    """Merge unprocessed member lists into the store and rebuild the history of the affected members.

    All member snapshots are kept in ``sightings``, because a late-arriving list can split a version in two.
    """
    new_feeds = store.unseen(feeds, "lists", "feed_id")
    if new_feeds is None:
        return
    parsed = materialize(parse_lists(new_feeds))
    updates = (
        explode_members(parsed)
        .filter(F.col("member_id").isNotNull())
        .drop("further_fields")
    )
    existing = semi_join(
        store.rows("sightings", updates.schema).drop("load_no"), updates, ["member_id"]
    )
    store.commit(
        lists=parsed.select("feed_id", "error"),
        sightings=updates,
        history=build_member_versions(updates.unionByName(existing)),
    )


def read_history(store: TableStore) -> DataFrame:
    """Read each member's stored versions from the latest load that included that member."""
    versions = store.rows("history")
    latest_loads = versions.groupBy("member_id").agg(F.max("load_no").alias("load_no"))
    return lookup(versions, latest_loads, ["member_id", "load_no"], "left_semi").drop(
        "load_no"
    )


def count_group_switches(versions: DataFrame) -> DataFrame:
    """Count members' direct transitions between political groups, with first and last seen times for each pair."""
    previous = versions.selectExpr(
        "member_id", "version_no + 1 AS version_no", "political_group AS from_group"
    )
    transitions = lookup(
        versions, previous, ["member_id", "version_no"]
    ).withColumnRenamed("political_group", "to_group")
    return (
        transitions.filter("from_group <> to_group")
        .groupBy("from_group", "to_group")
        .agg(
            F.count("*").alias("n_switches"),
            F.count_distinct("member_id").alias("n_members"),
            F.min("valid_from").alias("first_seen"),
            F.max("valid_from").alias("last_seen"),
        )
    )
