"""Operators for tables with multiple snapshots per page: ``url``, ``fetched_at`` and ``html`` (null if the fetch failed)."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.aggregates import latest_per_key
from civicmill.operators.extraction import (
    parse_documents,
    parse_failures,
    quarantine_failures,
)
from civicmill.operators.joins import lookup
from civicmill.operators.partitioning import is_small

# At this many snapshots per URL or more, a second scan and a join of the raw pages are cheaper than parsing them all.
_RECRAWL_RATIO_THRESHOLD = 2


def parse_snapshots(
    snapshots: DataFrame, parse: Callable[[str, str], dict], fields: str
) -> DataFrame:
    """Flag whether each snapshot ``loaded`` and, if so, extract ``fields`` with ``parse(url, html)``."""

    def parse_if_loaded(url: str, html: str | None) -> dict:
        return {} if html is None else parse(url, html)

    snapshots = snapshots.withColumn("loaded", F.col("html").isNotNull())
    return parse_documents(
        snapshots,
        ["url", "fetched_at", "loaded"],
        ["url", "html"],
        parse_if_loaded,
        fields,
    )


def select_current_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest parsed snapshot that loaded for each URL, falling back to a failed one if none did."""
    return latest_per_key(parsed, ["url"], ["loaded", "fetched_at"])


def parse_current_pages(
    snapshots: DataFrame, parse: Callable[[str, str], dict], fields: str
) -> DataFrame:
    """Parse raw snapshots and deduplicate them with :func:`select_current_pages`.

    If most pages were fetched once, all snapshots are parsed and no raw HTML is shuffled. For a large table with
    many recrawls per ``url``, superseded snapshots are dropped first. Both paths give the same result.
    """
    if not (snapshots.isStreaming or is_small(snapshots)):
        n_snapshots, n_urls = snapshots.agg(
            F.count("*"), F.approx_count_distinct("url")
        ).first()
        if n_snapshots >= _RECRAWL_RATIO_THRESHOLD * n_urls:
            snapshots = drop_superseded(snapshots)
    return select_current_pages(parse_snapshots(snapshots, parse, fields))


def drop_superseded(snapshots: DataFrame) -> DataFrame:
    """Drop snapshots older than their URL's latest successful fetch. Only key columns are aggregated."""
    latest_fetches = (
        snapshots.dropna(subset="html")
        .groupBy("url")
        .agg(F.max("fetched_at").alias("newest"))
    )
    joined = lookup(
        snapshots.select("url", "fetched_at", "html"), latest_fetches, ["url"]
    )
    return joined.filter("(fetched_at < newest) IS NOT TRUE").drop("newest")


def deduplicate_within_batches(snapshots: DataFrame, key: str) -> DataFrame:
    """Keep only the latest snapshot per ``key`` within each Arrow batch. Requires no shuffle or state."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("fetched_at", "descending")])
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return snapshots.mapInArrow(deduplicate, snapshots.schema)


def get_load_status(snapshots: DataFrame) -> DataFrame:
    """Return one row per URL indicating whether it ever ``loaded``, without parsing any HTML."""
    return snapshots.groupBy("url").agg(
        F.bool_or(F.col("html").isNotNull()).alias("loaded")
    )


def quarantine_unloaded_pages(pages: DataFrame, source_table: str) -> DataFrame:
    """Return quarantine rows for URLs that never loaded."""
    reason = F.when(~F.col("loaded"), "failed")
    return quarantine_failures(
        pages,
        source_table,
        F.col("url"),
        reason,
        F.lit("every load of the page failed"),
    )


def quarantine_unusable_pages(pages: DataFrame, source_table: str) -> DataFrame:
    """Return quarantine rows for pages from :func:`select_current_pages` that never loaded or failed to parse."""
    return quarantine_unloaded_pages(pages, source_table).unionByName(
        parse_failures(pages, source_table, F.col("url"))
    )
