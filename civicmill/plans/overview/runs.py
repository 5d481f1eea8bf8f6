"""Reconciliation of collector runs: records collected, pages lost and records exported."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.text import parse_unsigned_integer
from civicmill.operators.extraction import quarantine_failures
from civicmill.operators.joins import lookup
from civicmill.operators.paging import is_past_end
from civicmill.sources.files import scan_csv


def summarize_search_runs(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Summarize each search run from its audited pages. ``announced`` is the first readable page's total hit count."""
    is_readable = F.col("outcome").isin("used", "end")
    return _summarize_runs(
        "search",
        pages,
        is_readable,
        parse_unsigned_integer("total_hits"),
        catalogue,
        "cellar_id",
    )


def summarize_crawl_runs(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize each crawl run from its parsed listing pages, which must include ``end_page``.

    Crawls do not report an expected total, so ``announced`` is null.
    """
    is_readable = F.col("loaded") & ~is_past_end()
    return _summarize_runs(
        "consultation",
        pages,
        is_readable,
        F.lit(None).cast("bigint"),
        responses,
        "feedback_url",
    )


def find_export_count_mismatches(
    summary: DataFrame, folder: str, header: Sequence[str]
) -> DataFrame:
    """Read back the CSV exports in ``folder`` and return quarantine rows for runs whose count is not ``n_records``."""
    schema = ", ".join(
        [*(f"field_{index} string" for index in range(len(header))), "run string"]
    )
    export_counts = (
        scan_csv(summary.sparkSession, folder, schema)
        .fillna("", ["run"])
        .groupBy("run")
        .count()
    )
    joined_df = lookup(summary, export_counts, ["run"]).fillna(0, ["count"])
    reason = F.when(F.col("count") != F.col("n_records"), "miscounted")
    message = F.format_string("the CSV holds %d of %d records", "count", "n_records")
    return quarantine_failures(
        joined_df, "runs", F.concat_ws("/", "kind", "run"), reason, message
    )


def _summarize_runs(
    kind: str,
    pages: DataFrame,
    is_readable: Column,
    expected_total: Column,
    records: DataFrame,
    id_col: str,
) -> DataFrame:
    last_page = F.greatest(F.coalesce(F.max("end_page"), F.max("page")), F.lit(0))
    runs = pages.groupBy("run").agg(
        F.max("end_page").alias("end_page"),
        (last_page - F.count_if(is_readable & (F.col("page") >= 1))).alias(
            "lost_pages"
        ),
        F.min_by(expected_total, F.when(is_readable, F.col("page"))).alias("announced"),
    )
    counts = records.groupBy("run").agg(
        F.count("*").alias("n_records"),
        F.count_distinct(F.nullif(id_col, F.lit(""))).alias("n_distinct"),
    )
    count_cols = ["n_records", "n_distinct"]
    summary = (
        lookup(runs, counts, ["run"])
        .fillna(0, count_cols)
        .withColumn("shortfall", F.expr("announced - n_distinct"))
    )
    return summary.selectExpr(
        f"'{kind}' AS kind",
        "run",
        "end_page",
        "lost_pages",
        *count_cols,
        "announced",
        "shortfall",
    )
