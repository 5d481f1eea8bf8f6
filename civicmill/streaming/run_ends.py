"""Filtering by a store's ``ends`` table, which records end-of-run pages. Each run ends at its lowest recorded page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import lookup
from civicmill.operators.paging import is_past_end
from civicmill.sources.store import TableStore


def filter_within_run_ends(df: DataFrame, store: TableStore) -> DataFrame:
    """Drop rows whose page is past the stored end page of their run."""
    end_pages = (
        store.rows("ends", "run string, end_page int")
        .groupBy("run")
        .agg(F.min("end_page").alias("end_page"))
    )
    return lookup(df, end_pages, ["run"]).filter(~is_past_end()).drop("end_page")
