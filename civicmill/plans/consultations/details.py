"""Parse details from response pages and join them to the response links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.markup import HtmlElement, html_elements, resolve_link
from civicmill.operators.joins import Lookup, lookup
from civicmill.operators.snapshots import parse_current_pages, parse_snapshots

DETAIL_FIELDS = ["feedback_reference", "user_type", "feedback_text"]
_PAGE_FIELDS = "feedback_reference string, user_type string, feedback_text string, attachment_url string"

# HTML selectors for the consultation portal's response pages.
_FIELD_LABELS = {"feedback_reference": "Feedback reference", "user_type": "User type"}
_QUOTE_CLASS = "ecl-blockquote__body"
_QUOTE_PARAGRAPH_CLASS = "ecl-blockquote__citation"
_DOWNLOAD_ATTRIBUTES = {"eclfiledownload", "download"}
_DOWNLOAD_CLASS = "ecl-file__download"


def parse_each_snapshot(snapshots: DataFrame) -> DataFrame:
    """Parse every snapshot into its response details and a ``loaded`` flag."""
    return parse_snapshots(snapshots, _parse_response_page, _PAGE_FIELDS)


def parse_response_pages(snapshots: DataFrame) -> DataFrame:
    """Return one row per ``url`` with the details from its current page and whether it ever ``loaded``."""
    return parse_current_pages(snapshots, _parse_response_page, _PAGE_FIELDS)


def select_details(parsed: DataFrame) -> DataFrame:
    """Select the details of loaded pages, keyed by ``feedback_url``. Missing details become empty strings."""
    loaded = parsed.filter("loaded").withColumnRenamed("url", "feedback_url")
    return loaded.select(
        "feedback_url", *DETAIL_FIELDS, "attachment_url", "fetched_at"
    ).fillna("", DETAIL_FIELDS)


def extract_feedback_details(snapshots: DataFrame) -> DataFrame:
    """Extract the reference number, user type, text and attachment URL from each response's current page."""
    return select_details(parse_response_pages(snapshots)).drop("fetched_at")


def enrich_feedback(
    links: DataFrame, details: DataFrame, join: Lookup = lookup
) -> DataFrame:
    """Left join the details to the links. Links whose page never loaded get empty details."""
    return join(links, details.drop("fetched_at"), ["feedback_url"]).fillna(
        "", DETAIL_FIELDS
    )


def find_edited_responses(snapshots: DataFrame) -> DataFrame:
    """Find responses whose text differs between the earliest and latest snapshots with non-empty text."""
    texts = parse_each_snapshot(snapshots).filter("feedback_text <> ''")
    versions = texts.groupBy(F.col("url").alias("feedback_url")).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("feedback_text", "fetched_at").alias("first_text"),
        F.max_by("feedback_text", "fetched_at").alias("last_text"),
    )
    return versions.filter("first_text <> last_text")


def _parse_response_page(url: str, page: str) -> dict:
    details = {}
    # For each field, track the parents of matching <dt> labels; the next <dd> under one of them holds the value.
    label_parents = {field: set() for field in _FIELD_LABELS}
    for element in html_elements(page):
        if element.tag == "dt":
            term = element.visible_text()
            for field, label in _FIELD_LABELS.items():
                if label in term:
                    label_parents[field].add(element.parent)
        elif element.tag == "dd":
            for field, parents in label_parents.items():
                if field not in details and element.parent in parents:
                    details[field] = element.visible_text()
        elif (
            element.tag == "span"
            and "feedback_text" not in details
            and _is_in_blockquote(element)
        ):
            details["feedback_text"] = element.visible_text()
        elif element.tag == "a" and "attachment_url" not in details:
            attrs = element.attributes()
            if _DOWNLOAD_ATTRIBUTES <= attrs.keys() and _DOWNLOAD_CLASS in attrs.get(
                "class", ""
            ):
                details["attachment_url"] = (
                    resolve_link(url, attrs["href"]) if "href" in attrs else None
                )
    return details


def _is_in_blockquote(span: HtmlElement) -> bool:
    paragraphs = (
        paragraph
        for paragraph in span.ancestors("p")
        if paragraph.css_class() == _QUOTE_PARAGRAPH_CLASS
    )
    return any(
        block.css_class() == _QUOTE_CLASS
        for paragraph in paragraphs
        for block in paragraph.ancestors("div")
    )
