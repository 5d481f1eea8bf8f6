"""Derive the crawl backlog from stored data. Each function returns a DataFrame with a ``target`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import anti_join
from civicmill.plans.consultations import downloads
from civicmill.plans.consultations.listings import is_last_listing_page


def find_unfinished_crawls(parsed_listings: DataFrame) -> DataFrame:
    """Return each unfinished crawl's resume point as 'run/page': the page that failed to load, or the next page."""
    runs = parsed_listings.groupBy("run").agg(
        F.max("page").cast("bigint").alias("last_page"),
        F.min(F.when(is_last_listing_page(), F.struct("page", "loaded"))).alias("end"),
    )
    resume_page = F.when(F.col("end").isNull(), F.col("last_page") + 1).when(
        ~F.col("end.loaded"), F.col("end.page")
    )
    return runs.select(
        F.concat("run", F.lit("/"), resume_page).alias("target")
    ).dropna()


def find_unfetched_pages(urls: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the URLs in the single-column DataFrame ``urls`` that have no successfully loaded snapshot."""
    fetched_urls = snapshots.filter(F.col("html").isNotNull()).select(
        F.col("url").alias("target")
    )
    return anti_join(urls.toDF("target").dropna().distinct(), fetched_urls, ["target"])


def find_undownloaded_attachments(details: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the URLs of responses that link to an attachment with no successful download."""
    with_attachments = details.filter(F.col("attachment_url").isNotNull()).select(
        "feedback_url"
    )
    return anti_join(
        with_attachments, downloads.detect_new_files(polls), ["feedback_url"]
    ).toDF("target")
