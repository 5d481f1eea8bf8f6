"""Operators for stored paginated results: find where each run ends and select its valid pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import lookup

PAGE_KEY = ["run", "page"]


def find_end_pages(pages: DataFrame, stop_condition: Column) -> DataFrame:
    """Return each run's ``end_page``, the first page that meets ``stop_condition``. Runs without one are omitted."""
    return (
        pages.filter(stop_condition).groupBy("run").agg(F.min("page").alias("end_page"))
    )


def with_end_page(pages: DataFrame, stop_condition: Column) -> DataFrame:
    """Add the run's ``end_page``, or null, to every page. ``pages`` is read twice."""
    return lookup(pages, find_end_pages(pages, stop_condition), ["run"])


def is_past_end() -> Column:
    """Return whether a row's ``page`` is after its ``end_page``; false for a run that has not ended."""
    return F.coalesce(F.col("page") > F.col("end_page"), F.lit(False))


def select_result_pages(pages: DataFrame, stop_condition: Column) -> DataFrame:
    """Keep each run's pages up to and including its end page, or all of them if it has none."""
    return with_end_page(pages, stop_condition).filter(~is_past_end()).drop("end_page")
