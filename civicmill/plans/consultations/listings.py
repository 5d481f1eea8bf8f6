"""Extract response links from the stored listing pages of a crawl (a *run*)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.markup import html_elements, resolve_link
from civicmill.functions.names import split_name_country
from civicmill.operators.extraction import (
    parse_documents,
    parse_failures,
    quarantine_failures,
)
from civicmill.operators.paging import PAGE_KEY, select_result_pages
from civicmill.sources.scratch import materialize

LINK_KEY = [*PAGE_KEY, "link_no"]
LINK_COLUMNS = [*LINK_KEY, "name", "country", "feedback_url"]

# HTML selectors for the consultation portal's listing pages.
_LINK_ATTRIBUTE = "ecllink"
_LINK_CLASS = "ecl-link"
_RESPONSE_HREF_PARTS = ("/info/law/better-regulation/have-your-say/initiatives/", "/F")
_NEXT_LABEL = "Go to next page"
_NEXT_ITEM_CLASS = "ecl-pagination__item--next"


def parse_listings(pages: DataFrame) -> DataFrame:
    """Parse pages with :func:`parse_each_listing` and deduplicate by run and page."""
    return parse_each_listing(pages).dropDuplicates(PAGE_KEY)


def parse_each_listing(pages: DataFrame) -> DataFrame:
    """Parse each stored page into its response ``links`` and its ``loaded`` and ``has_next`` flags."""
    schema = "has_next boolean, links array<struct<label string, feedback_url string>>"
    pages = pages.withColumn("loaded", F.col("html").isNotNull())
    return parse_documents(
        pages, [*PAGE_KEY, "loaded"], ["url", "html"], _parse_listing_page, schema
    )


def is_last_listing_page() -> Column:
    """Return a predicate matching pages with no next-page link, which end their run's pagination.

    ``has_next`` is null for a page that failed to parse, so subsequent pages are still included.
    """
    return F.col("has_next").eqNullSafe(False)


def explode_links(
    parsed: DataFrame, outer: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode pages into one row per response link, with the respondent's name and country and the ``keep`` columns.

    If ``outer`` is set, a page with no links produces one row with null link fields.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    links = parsed.select(*PAGE_KEY, *keep, explode("links").alias("place", "link"))
    name, country = split_name_country(F.col("link.label"))
    return links.select(
        *PAGE_KEY,
        (F.col("place") + 1).alias("link_no"),
        name.alias("name"),
        country.alias("country"),
        "link.feedback_url",
        *keep,
    )


def extract_feedback_links(pages: DataFrame) -> DataFrame:
    """Extract the response links from each run's result pages. Duplicate links are preserved."""
    return explode_links(
        select_result_pages(materialize(parse_listings(pages)), is_last_listing_page())
    )


def quarantine_failed_listings(pages: DataFrame) -> DataFrame:
    """Return quarantine rows for listing pages that failed to load. Pass parsed pages to avoid scanning the HTML."""
    is_loaded = (
        F.col("html").isNotNull() if "html" in pages.columns else F.col("loaded")
    )
    failed = pages.filter(~is_loaded).select(*PAGE_KEY).distinct()
    return quarantine_failures(
        failed,
        "listing_pages",
        F.concat_ws("/", *PAGE_KEY),
        F.lit("failed"),
        F.lit("the page did not load"),
    )


def quarantine_unparsed_listings(parsed: DataFrame) -> DataFrame:
    """Return quarantine rows for listing pages that loaded but could not be parsed."""
    return parse_failures(parsed, "listing_pages", F.concat_ws("/", *PAGE_KEY))


def _parse_listing_page(url: str, page: str | None) -> dict:
    has_next, links = False, []
    for element in html_elements(page or ""):
        if element.tag != "a":
            continue
        attrs = element.attributes()
        href = attrs.get("href", "")
        if (
            _LINK_ATTRIBUTE in attrs
            and _LINK_CLASS in attrs.get("class", "")
            and all(part in href for part in _RESPONSE_HREF_PARTS)
        ):
            links.append((element.visible_text(), resolve_link(url, href)))
        if attrs.get("aria-label") == _NEXT_LABEL:
            has_next |= any(
                _NEXT_ITEM_CLASS in item.css_class() for item in element.ancestors("li")
            )
    return {"has_next": has_next, "links": links}
