"""Streaming jobs that track consultation responses and downloads as pages and folder listings arrive.

Responses use a stream-stream join with one state entry per link and per snapshot. Downloads use a streaming
aggregation with one state entry per attempt. Each batch writes only the affected rows and never reads the output
of earlier batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.aggregates import latest_per_key
from civicmill.operators.paging import find_end_pages
from civicmill.operators.snapshots import deduplicate_within_batches
from civicmill.plans.consultations import details, downloads, listings
from civicmill.plans.consultations.corpus import RESPONSE_COLUMNS
from civicmill.plans.consultations.details import DETAIL_FIELDS
from civicmill.plans.consultations.downloads import ATTEMPT_KEY
from civicmill.plans.consultations.listings import LINK_KEY
from civicmill.plans.outputs import JobOutput
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, stream_table
from civicmill.streaming.run_ends import filter_within_run_ends
from civicmill.streaming.runner import TriggerConfig, write_stream_to_store

_RESPONSES_SCHEMA = """
    run string, page int, link_no int, name string, country string, feedback_url string,
    feedback_reference string, user_type string, feedback_text string, fetched_at timestamp_ntz
"""
_ATTEMPTS_SCHEMA = "feedback_url string, clicked_at timestamp_ntz, outcome string, n_polls int, completed_poll int, file_name string"
# Number of salt buckets that spread links to the same URL across state keys. Existing checkpoints depend on it.
_LANES = 4


def stream_response_enrichment(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the responses table from listing pages and response pages arriving in any order."""
    store = TableStore(
        spark, JobOutput(spark, output_dir, "stream_response_enrichment").folder
    )
    listing_pages, snapshots = (
        stream_table(spark, data, name, trigger_config.files_per_batch)
        for name in ("listing_pages", "feedback_pages")
    )
    write_stream_to_store(
        _join_links_to_snapshots(listing_pages, snapshots),
        store,
        _upsert_responses,
        trigger_config,
    )
    return read_responses(store)


def read_responses(store: TableStore) -> DataFrame:
    """Read the responses as of the last committed batch. Links whose page has not arrived have empty details."""
    latest = latest_per_key(
        store.rows("responses", _RESPONSES_SCHEMA), LINK_KEY, ["fetched_at"]
    )
    return filter_within_run_ends(latest.select(*RESPONSE_COLUMNS), store)


def stream_download_tracking(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a table of each download attempt's status: pending, completed, timed out or missing a baseline."""
    store = TableStore(
        spark, JobOutput(spark, output_dir, "stream_download_tracking").folder
    )
    outcomes = downloads.classify_attempts(
        stream_table(spark, data, "download_polls", trigger_config.files_per_batch)
    )
    write_stream_to_store(
        outcomes,
        store,
        lambda updates, _: {"attempts": updates},
        trigger_config,
        "update",
    )
    return read_attempts(store)


def read_attempts(store: TableStore) -> DataFrame:
    """Read each attempt's outcome as of the last committed batch."""
    return store.current("attempts", ATTEMPT_KEY, _ATTEMPTS_SCHEMA)


def _join_links_to_snapshots(
    listing_pages: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Emit each link on arrival, plus an enriched row per matching snapshot once both sides have arrived."""
    # The outer explode keeps one row for a page with no links, since that page can still end its run.
    pages = listings.parse_each_listing(listing_pages)
    links = listings.explode_links(pages, outer=True, keep=["has_next"])
    salted_links = links.withColumn("lane", F.pmod(F.hash(*LINK_KEY), F.lit(_LANES)))
    page_details = details.select_details(details.parse_each_snapshot(snapshots)).drop(
        "attachment_url"
    )
    salted_details = deduplicate_within_batches(
        page_details, "feedback_url"
    ).withColumn("lane", F.explode(F.lit(list(range(_LANES)))))
    return links.unionByName(
        salted_links.join(salted_details, ["feedback_url", "lane"]).drop("lane"),
        allowMissingColumns=True,
    )


def _upsert_responses(arrived: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    latest = store.stage(latest_per_key(arrived, LINK_KEY, ["fetched_at"]))
    return {
        "responses": latest.dropna(subset="link_no")
        .select(*RESPONSE_COLUMNS, "fetched_at")
        .fillna("", DETAIL_FIELDS),
        "ends": find_end_pages(latest, listings.is_last_listing_page()),
    }
