"""Parse stored search pages into catalogue rows. A *run* is one crawl of a search's paginated results."""

import datetime as dt
from collections.abc import Callable
from functools import partial
from xml.etree.ElementTree import Element

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.markup import parse_xml
from civicmill.operators.aggregates import earliest_per_key
from civicmill.operators.extraction import parse_documents, quarantine_failures
from civicmill.operators.joins import lookup
from civicmill.operators.paging import PAGE_KEY, is_past_end, with_end_page
from civicmill.operators.sequences import with_preceding_sum
from civicmill.sources.scratch import materialize
from civicmill.sources.sinks import write_empty_csv_partitions, write_indexed_csv
from civicmill.sources.tables import Inputs, read_table

RESULT_NAMESPACE = "http://lex.example/search"

# XML path of each field, matched at any depth under a NOTICE. The first match is used.
_NOTICE_PATHS = {
    "title": "EXPRESSION_TITLE/VALUE",
    "document_date": "WORK_DATE_DOCUMENT/VALUE",
    "institution": "WORK_CREATED_BY_AGENT/PREFLABEL",
    "cellar_uri": "WORK/URI/VALUE",
    "cellar_id": "WORK/URI/IDENTIFIER",
    "celex": "ID_CELEX/VALUE",
    "celex_number": "CELEX_NUMBER/VALUE",
}
NOTICE_FIELDS = [
    "title",
    "document_date",
    "institution",
    "cellar_uri",
    "cellar_id",
    "celex",
]

# Headers of the notice fields in the CSV export.
CSV_HEADERS = ["Title", "Date", "Institution", "Cellar_URI", "Cellar_ID", "CELEX"]

_NOTICES_TYPE = (
    f"array<struct<{', '.join(f'{name} string' for name in _NOTICE_PATHS)}>>"
)
_PAGE_FIELDS = f"results int, total_hits string, n_notices int, notices {_NOTICES_TYPE}"
_PAGES_PER_BLOCK = 1024


def read_pages(
    spark: SparkSession, data: Inputs, namespace: str, with_notices: bool = True
) -> DataFrame:
    """Read the ``search_responses`` input table and apply :func:`audit_pages`."""
    return audit_pages(
        read_table(spark, data, "search_responses"), namespace, with_notices
    )


def read_numbered_pages(spark: SparkSession, data: Inputs, namespace: str) -> DataFrame:
    """Like :func:`read_pages`, but add ``earlier_rows``, each page's row offset in its run's catalogue."""
    return _deduplicate_and_classify_pages(
        parse_each_page(read_table(spark, data, "search_responses"), namespace),
        _with_row_offsets,
    )


def filter_runs_started_before(responses: DataFrame, day: dt.date) -> DataFrame:
    """Return all stored pages of the runs with at least one page fetched before ``day``."""
    runs = materialize(
        responses.filter(F.col("fetched_at") < day).select("run").distinct()
    )
    return lookup(responses, runs, ["run"], "left_semi")


def parse_each_page(
    responses: DataFrame, namespace: str = RESULT_NAMESPACE, with_notices: bool = True
) -> DataFrame:
    """Parse each stored response into its ``results`` count and ``notices``, or an ``error``."""
    parser = partial(
        _parse_result_page,
        prefix=f"{{{namespace}}}" if namespace else "",
        with_notices=with_notices,
    )
    passthrough_columns = [name for name in responses.columns if name != "body"]
    return parse_documents(
        responses, passthrough_columns, ["status", "body"], parser, _PAGE_FIELDS
    )


def parse_pages(
    responses: DataFrame, namespace: str = RESULT_NAMESPACE, with_notices: bool = True
) -> DataFrame:
    """Like :func:`parse_each_page`, but deduplicate by run and page. ``responses`` may be a streaming DataFrame."""
    return parse_each_page(responses, namespace, with_notices).dropDuplicates(PAGE_KEY)


def is_end_of_search() -> Column:
    """Return a predicate for a parsed page with zero results, which marks the end of its run."""
    return F.col("results") == 0


def page_parse_outcome() -> Column:
    """Return a parsed page's outcome, without checking whether its run ended on an earlier page."""
    return (
        F.when(is_end_of_search(), "end")
        .when(~F.col("status").eqNullSafe(200), "failed")
        .when(F.col("results").isNull(), "malformed")
        .otherwise("used")
    )


def with_outcome(pages: DataFrame) -> DataFrame:
    """Add each parsed page's ``outcome``: 'used', 'end', 'after_end', 'failed' or 'malformed'."""
    outcome = F.when(is_past_end(), "after_end").otherwise(page_parse_outcome())
    return with_end_page(pages, is_end_of_search()).withColumn("outcome", outcome)


def audit_pages(
    responses: DataFrame, namespace: str = RESULT_NAMESPACE, with_notices: bool = True
) -> DataFrame:
    """Parse the stored responses once, deduplicate the pages and add their ``outcome``."""
    if with_notices:
        return _deduplicate_and_classify_pages(
            parse_each_page(responses, namespace), with_outcome
        )
    return with_outcome(
        materialize(parse_pages(responses, namespace, with_notices=False))
    )


def extract_notices(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per notice, keeping the page columns. ``notice_no`` is 1-based within each page."""
    page_columns = [name for name in pages.columns if name != "notices"]
    exploded = pages.select(
        *page_columns, F.posexplode("notices").alias("place", "notice")
    )
    notices = exploded.select(
        *page_columns, (F.col("place") + 1).alias("notice_no"), "notice.*"
    )
    return notices.withColumn(
        "celex", F.coalesce(F.nullif("celex", F.lit("")), "celex_number")
    ).drop("celex_number")


def catalogue(pages: DataFrame) -> DataFrame:
    """Return the notices from audited pages whose outcome is 'used'."""
    return extract_notices(pages.filter("outcome = 'used'"))


def build_indexed_catalogue(numbered_pages: DataFrame) -> DataFrame:
    """Build the :func:`catalogue` from :func:`read_numbered_pages` output, with a 0-based ``row_index`` per run."""
    return catalogue(numbered_pages).withColumn(
        "row_index", F.col("earlier_rows") + F.col("notice_no") - 1
    )


def export_runs(indexed_catalogue: DataFrame, pages: DataFrame, folder: str) -> None:
    """Write :func:`build_indexed_catalogue` output as one CSV partition per run in ``pages``, including empty runs."""
    csv_rows = indexed_catalogue.select("run", "row_index", *NOTICE_FIELDS).toDF(
        "run", "row_index", *CSV_HEADERS
    )
    write_indexed_csv(csv_rows, folder, "row_index", folder_by=["run"])
    write_empty_csv_partitions(
        pages.select("run"), indexed_catalogue, folder, ["", *CSV_HEADERS]
    )


def quarantine_skipped_pages(pages: DataFrame) -> DataFrame:
    """Return quarantine rows for audited pages that failed or were malformed before the end of their run."""
    reason = F.when(F.col("outcome").isin("failed", "malformed"), F.col("outcome"))
    return quarantine_failures(
        pages, "search_responses", F.concat_ws("/", *PAGE_KEY), reason
    )


def _deduplicate_and_classify_pages(
    parsed: DataFrame, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate pages and add the columns that ``classify`` derives from their key, status and counts.

    Notices are materialized by the task that parsed them. Duplicates, end pages and offsets are resolved on a narrow
    projection of page metadata and joined back once on a unique key, so the notices are shuffled at most once.
    """
    materialized = materialize(
        parsed.withColumn("copy_id", F.monotonically_increasing_id())
    )
    metadata_columns = [*PAGE_KEY, "status", "results", "n_notices"]
    classified = classify(
        earliest_per_key(
            materialized.select("copy_id", *metadata_columns), PAGE_KEY, ["copy_id"]
        )
    )
    return lookup(
        materialized,
        materialize(classified.drop(*metadata_columns)),
        ["copy_id"],
        "inner",
    ).drop("copy_id")


def _with_row_offsets(pages: DataFrame) -> DataFrame:
    block = F.floor(F.col("page") / _PAGES_PER_BLOCK)
    n_rows = F.when(F.col("outcome") == "used", F.col("n_notices"))
    return with_preceding_sum(
        with_outcome(pages), ["run"], ["page"], block, n_rows, "earlier_rows"
    )


def _parse_result_page(
    status: int | None, body: str | None, prefix: str, with_notices: bool
) -> dict:
    if status != 200:
        return {
            "error": (
                "the request timed out"
                if status is None
                else f"the service answered with status {status}"
            )
        }
    if body is None:
        return {"error": "the answer has no body"}
    root = parse_xml(body)
    results = [result for result in root.iter(f"{prefix}result") if result is not root]
    if not with_notices:
        return {"results": len(results)}
    contents = (next(result.iter(f"{prefix}content"), None) for result in results)
    notices = (
        next(content.iter(f"{prefix}NOTICE"), None)
        for content in contents
        if content is not None
    )
    paths = [
        [prefix + tag for tag in path.split("/")] for path in _NOTICE_PATHS.values()
    ]
    values = [
        tuple([_first_text(notice, tags) for tags in paths])
        for notice in notices
        if notice is not None
    ]
    total_hits = root.findtext(f".//{prefix}totalhits")
    return {
        "results": len(results),
        "total_hits": total_hits,
        "n_notices": len(values),
        "notices": values,
    }


def _first_text(notice: Element, tags: list[str]) -> str:
    matches = notice.iter(tags[0])
    for tag in tags[1:]:
        matches = [child for parent in matches for child in parent.findall(tag)]
    return (matches[0].text or "") if matches else ""
