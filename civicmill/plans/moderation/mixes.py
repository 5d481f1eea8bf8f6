"""Moderation aggregates: category and keyword breakdowns by platform, keyword co-occurrence and the totals cube."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.columns import any_flag, string_array
from civicmill.operators.aggregates import (
    flag_totals,
    share_of_total,
    unpivot_totals,
    weighted_count,
)
from civicmill.operators.filters import filter_in
from civicmill.operators.projections import with_evaluated
from civicmill.operators.ranking import top_k_per_group
from civicmill.plans.moderation.facts import (
    ACTIONS,
    DEFAULTS,
    FULLY_AUTOMATED,
    MONTH,
    Settings,
    application_month,
    filter_attributed,
    filter_recent_period,
    filter_series_period,
    filter_removals,
)
from civicmill.sources.moderation_schema import (
    CATEGORY_LABELS,
    CODE_LABELS,
    KEYWORD_LABELS,
    REMOVAL_FLAGS,
)
from civicmill.sources.scratch import materialize

CUBE_DIMENSIONS = ["platform_name", MONTH, "decision_ground", "automated_decision"]


def compute_category_mix(facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each category's share of a platform's recent removals and its lift over the all-platform share."""
    # Add an always-true flag to compute the platform total in the same aggregation.
    removals = filter_recent_period(
        filter_attributed(filter_removals(facts)), settings
    ).withColumn("total", F.lit(True))
    platform_totals = materialize(
        flag_totals(removals, ["total", *CATEGORY_LABELS], "count", ["platform_name"])
    )
    category_totals = unpivot_totals(
        platform_totals, CATEGORY_LABELS, "flag", ACTIONS, ["platform_name", "total"]
    )
    overall_shares = category_totals.groupBy("flag").agg(
        (F.sum(ACTIONS) / F.sum("total")).alias("overall_share")
    )
    share = F.col(ACTIONS) / F.col("total")
    # Safe to broadcast: one row per category.
    joined = category_totals.filter(F.col(ACTIONS) > 0).join(
        F.broadcast(overall_shares), "flag"
    )
    return joined.select(
        "platform_name",
        "flag",
        ACTIONS,
        share.alias("share"),
        (share / F.col("overall_share")).alias("lift"),
    )


def compute_source_outcomes(
    facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute recent decision counts and outcome shares per platform and known source type."""
    outcomes = {
        "removed_share": any_flag(REMOVAL_FLAGS),
        "illegal_share": F.col("decision_ground") == "DECISION_GROUND_ILLEGAL_CONTENT",
        "fully_automated_share": F.col("automated_decision") == FULLY_AUTOMATED,
    }
    shares = [
        (F.sum(F.when(condition, F.col("count")).otherwise(0)) / F.sum("count")).alias(
            name
        )
        for name, condition in outcomes.items()
    ]
    recent_facts = filter_in(
        filter_recent_period(filter_attributed(facts), settings),
        "source_type",
        CODE_LABELS["source_type"],
    )
    totals = recent_facts.groupBy("platform_name", "source_type").agg(
        F.sum("count").alias(ACTIONS), *shares
    )
    return share_of_total(totals, ACTIONS, "platform_share", within=["platform_name"])


def rank_monthly_keywords(
    facts: DataFrame, settings: Settings = DEFAULTS, k: int = 5
) -> DataFrame:
    """Return the top ``k`` keywords by removal count for each platform and month."""
    keys = ["platform_name", MONTH]
    removals = filter_series_period(filter_attributed(filter_removals(facts)), settings)
    totals = flag_totals(
        removals, KEYWORD_LABELS, "count", ["platform_name", application_month()]
    )
    keyword_totals = unpivot_totals(
        totals, KEYWORD_LABELS, "flag", ACTIONS, keys
    ).filter(F.col(ACTIONS) > 0)
    return top_k_per_group(keyword_totals, keys, [F.desc(ACTIONS), "flag"], k).select(
        *keys, "sort_order", "flag", ACTIONS
    )


def compute_keyword_cooccurrence(facts: DataFrame) -> DataFrame:
    """Count removals for each pair of co-occurring keywords and compute the pair's Jaccard similarity.

    The facts are pre-aggregated by keyword combination, encoded as a bitmask.
    Only those combinations are exploded into pairs; the keyword list allows 1,485 distinct pairs.
    """
    flags = sorted(KEYWORD_LABELS)
    bitmask = F.expr(
        " | ".join(f"if({flag}, {1 << bit}L, 0L)" for bit, flag in enumerate(flags))
    ).alias("packed")
    combinations = weighted_count(
        filter_removals(facts).filter(F.col("count") > 0), [bitmask], "count", ACTIONS
    )
    decoded_flags = F.filter(
        string_array(flags), lambda _, bit: F.bit_get("packed", bit) == 1
    )
    exploded = (
        with_evaluated(combinations, "flags", decoded_flags)
        .withColumn("flag_a", F.explode("flags"))
        .withColumn(
            "flag_b", F.explode(F.filter("flags", lambda flag: flag >= F.col("flag_a")))
        )
    )
    totals = materialize(
        weighted_count(exploded, ["flag_a", "flag_b"], ACTIONS, ACTIONS)
    )

    pairs = totals.filter("flag_a < flag_b")
    for join_key in ("flag_a", "flag_b"):
        # Self-pairs hold each keyword's own total. Safe to broadcast: one row per keyword.
        keyword_totals = totals.filter("flag_a = flag_b").select(
            join_key, F.col(ACTIONS).alias(f"{join_key}_total")
        )
        pairs = pairs.join(F.broadcast(keyword_totals), join_key)
    union_count = F.col("flag_a_total") + F.col("flag_b_total") - F.col(ACTIONS)
    return pairs.select(
        "flag_a", "flag_b", ACTIONS, (F.col(ACTIONS) / union_count).alias("overlap")
    )


def compute_cube_totals(facts: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of the cube. ``rollup_mask`` has a bit set for each rolled-up dimension.

    The facts are pre-aggregated at the finest grain, so the cube's 16x row expansion applies only to those totals.
    """
    weight = F.zeroifnull("count")
    measures = {
        "n_rows": F.count("*"),
        ACTIONS: F.sum(weight),
        "removal_actions": F.sum(F.when(any_flag(REMOVAL_FLAGS), weight).otherwise(0)),
    }
    preaggregated = (
        facts.withColumn(MONTH, application_month())
        .groupBy(*CUBE_DIMENSIONS)
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    cube = preaggregated.cube(*CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rollup_mask"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return cube.select("rollup_mask", *CUBE_DIMENSIONS, *measures)
