"""Aggregate statistics on consultation respondents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.text import strip
from civicmill.operators.aggregates import earliest_per_key, share_of_total

PRIVATE_USER_TYPE = "Citizen"
ANONYMOUS = "anonymous"

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and is nearly exact at low cardinality.
_SKETCH_BITS = 14


def compute_respondent_mix(responses: DataFrame) -> DataFrame:
    """Count each run's responses by country and by user type, deduplicating to each response's first link."""
    projected = responses.selectExpr(
        "run",
        "feedback_url",
        "page",
        "link_no",
        "country",
        "user_type",
        "feedback_text <> '' AS has_text",
    )
    deduplicated = earliest_per_key(
        projected, ["run", "feedback_url"], ["page", "link_no"]
    )
    labels = deduplicated.unpivot(
        ["run", "has_text"], ["country", "user_type"], "dimension", "label"
    )
    counts = labels.groupBy("run", "dimension", "label").agg(
        F.count("*").alias("n_responses"), F.count_if("has_text").alias("n_with_text")
    )
    shares = share_of_total(counts, "n_responses", "share", within=["run", "dimension"])
    return shares.select(
        "run", "dimension", "label", "n_responses", "share", "n_with_text"
    )


def find_repeat_organisations(
    responses: DataFrame, min_initiatives: int = 2
) -> DataFrame:
    """Find organisations that responded to at least ``min_initiatives`` initiatives, by lowercase name and country."""
    initiative = F.get(
        F.regexp_extract_all("feedback_url", F.lit("/initiatives/([^/]*)/"), 1), 0
    )
    organisations = responses.filter(
        (F.col("name") != "") & ~F.col("user_type").isin("", PRIVATE_USER_TYPE)
    ).select(
        F.lower("name").alias("organisation"),
        "country",
        initiative.alias("initiative"),
        "feedback_url",
        "user_type",
    )
    # A URL has one initiative and one user type, so each distinct row is one response from an organisation.
    totals = (
        organisations.dropna(subset="initiative")
        .distinct()
        .groupBy("organisation", "country")
        .agg(
            F.count_distinct("initiative").alias("n_initiatives"),
            F.count("*").alias("n_responses"),
            F.sort_array(F.collect_set("user_type")).alias("user_types"),
        )
    )
    return totals.filter(F.col("n_initiatives") >= min_initiatives)


def estimate_distinct_respondents(df: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts of named respondents, per ``country`` and overall.

    The overall estimate merges the per-country HyperLogLog sketches, so a name seen in several countries counts once.
    """
    normalised = df.select(
        F.lower(strip("name")).alias("respondent"),
        F.coalesce("country", F.lit("")).alias("country"),
    )
    sketches = (
        normalised.filter(~F.col("respondent").isin("", ANONYMOUS))
        .groupBy("country")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("respondent", _SKETCH_BITS).alias("sketch"),
        )
    )
    overall = sketches.selectExpr(
        "'' AS country",
        "zeroifnull(sum(n_rows)) AS n_rows",
        "hll_union_agg(sketch) AS sketch",
    )
    combined = sketches.withColumn("scope", F.lit("country")).unionByName(
        overall.withColumn("scope", F.lit("all"))
    )
    return combined.select(
        "scope",
        "country",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("approx_respondents"),
    )
