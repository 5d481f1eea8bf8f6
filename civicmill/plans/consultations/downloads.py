"""Match downloaded files to download attempts using polled listings of the download folder.

An *attempt* is one click on an attachment link. Poll 0 is the baseline listing taken before the click, and
polling continues until the attempt times out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.operators.aggregates import latest_per_key
from civicmill.operators.joins import Lookup, lookup

ATTEMPT_KEY = ["feedback_url", "clicked_at"]
LAST_POLL = 20
PDF_SUFFIX = ".pdf"
UNFINISHED_SUFFIX = ".crdownload"


def detect_new_files(polls: DataFrame) -> DataFrame:
    """Return each completed attempt's first ``poll`` with new PDFs (``file_names``) and no partial downloads.

    A single shuffle collects the distinct listings, at most ``LAST_POLL + 1`` per attempt.
    """
    attempts = polls.groupBy(*ATTEMPT_KEY).agg(
        _collect_eligible_listings().alias("listings")
    )
    return attempts.filter(_has_baseline()).select(
        *ATTEMPT_KEY, F.inline(F.slice(_listings_with_new_pdfs(), 1, 1))
    )


def list_completed_files(polls: DataFrame) -> DataFrame:
    """Return one row per attempt and downloaded PDF."""
    return detect_new_files(polls).select(
        *ATTEMPT_KEY, F.explode("file_names").alias("file_name"), "poll"
    )


def get_latest_downloads(polls: DataFrame) -> DataFrame:
    """Return each response's ``pdf_filename``: the first name in sort order from its latest completed attempt."""
    completed = detect_new_files(polls).select(
        *ATTEMPT_KEY, F.array_min("file_names").alias("pdf_filename")
    )
    return latest_per_key(completed, ["feedback_url"], ["clicked_at"]).drop(
        "clicked_at"
    )


def with_download_status(
    responses: DataFrame, polls: DataFrame, join: Lookup = lookup
) -> DataFrame:
    """Replace ``attachment_url`` with ``pdf_downloaded`` and ``pdf_filename``, ignoring downloads if it is null."""
    joined = join(responses, get_latest_downloads(polls), ["feedback_url"])
    file_name = F.when(F.col("attachment_url").isNotNull(), F.col("pdf_filename"))
    other_cols = [name for name in responses.columns if name != "attachment_url"]
    return joined.select(
        *other_cols,
        file_name.isNotNull().alias("pdf_downloaded"),
        file_name.alias("pdf_filename"),
    )


def classify_attempts(polls: DataFrame) -> DataFrame:
    """Classify each attempt as 'no_baseline', 'completed', 'timed_out' or 'pending'. ``polls`` may be a stream."""
    attempts = polls.groupBy(*ATTEMPT_KEY).agg(
        F.collect_set("poll").alias("polls"),
        _collect_eligible_listings().alias("listings"),
    )
    outcome = (
        F.when(~_has_baseline(), "no_baseline")
        .when(F.col("gain").isNotNull(), "completed")
        .when(F.array_max("polls") >= LAST_POLL, "timed_out")
        .otherwise("pending")
    )
    return attempts.withColumn(
        "gain", F.when(_has_baseline(), F.get(_listings_with_new_pdfs(), 0))
    ).select(
        *ATTEMPT_KEY,
        outcome.alias("outcome"),
        F.size("polls").alias("n_polls"),
        F.col("gain.poll").alias("completed_poll"),
        F.array_min("gain.file_names").alias("file_name"),
    )


def _collect_eligible_listings() -> Column:
    """Aggregate the eligible listings into a sorted array of (``poll``, ``pdfs``) structs.

    Includes the baseline and each poll up to ``LAST_POLL`` that has no partial downloads.
    """
    is_complete = ~F.exists(
        "file_names", lambda name: name.endswith(UNFINISHED_SUFFIX).eqNullSafe(True)
    )
    is_eligible = F.col("file_names").isNotNull() & (
        (F.col("poll") == 0) | (F.col("poll").between(1, LAST_POLL) & is_complete)
    )
    pdfs = F.sort_array(F.filter("file_names", lambda name: name.endswith(PDF_SUFFIX)))
    return F.sort_array(
        F.collect_set(F.when(is_eligible, F.struct("poll", pdfs.alias("pdfs"))))
    )


def _has_baseline() -> Column:
    return F.get("listings", 0).poll.eqNullSafe(0)


def _listings_with_new_pdfs() -> Column:
    """Return the ``poll`` and new ``file_names`` of each listing that has PDFs absent from the baseline."""

    def diff_against_baseline(listing: Column) -> Column:
        new_pdfs = F.array_except(listing.pdfs, F.col("listings")[0].pdfs)
        return F.struct(listing.poll.alias("poll"), new_pdfs.alias("file_names"))

    return F.filter(
        F.transform("listings", diff_against_baseline),
        lambda diff: F.size(diff.file_names) > 0,
    )
