"""Tests for the physical plan properties that let jobs scale to large and skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from civicmill.catalog import all_jobs
from civicmill.operators.joins import lookup
from civicmill.plans.moderation import reports, validation
from civicmill.sources.moderation_schema import KEYWORD_LABELS
from civicmill.sources.tables import read_moderation
from tests.helpers import get_executed_plan, session_settings

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def keyword_report(facts):
    return reports.by_keyword(
        reports.sum_recent_removals_by_flag(facts, KEYWORD_LABELS)
    )


@pytest.mark.parametrize(
    ("report", "n_columns"),
    [
        (reports.platform_totals, 5),
        (reports.platform_series_wide, 5),
        (reports.by_account_type, 4),
        (keyword_report, 59),
    ],
)
def test_report_uses_single_pruned_scan_with_pushdown_and_no_python_udfs(
    spark, sample_data, report, n_columns
):
    with session_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        plan = get_executed_plan(report(read_moderation(spark, sample_data)))
    (scan,) = re.findall(r"FileScan parquet.*", plan)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(\w+_date,", scan)
    assert scan.partition("ReadSchema: ")[2].count(":") == n_columns
    assert not re.search("Python|Arrow|Join", plan)


def test_validation_codegen_stays_below_jit_method_size_limit(
    spark, sample_data, capsys
):
    rules = list(validation.rule_violations().values())
    read_moderation(spark, sample_data).filter(F.greatest(*rules)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def largest_partition_share(df) -> float:
    sizes = [
        row[1]
        for row in df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("n"))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_against_own_aggregate_uses_skew_join(spark):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    totals = df.groupBy("key").agg(F.count("*").alias("n"))
    with session_settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        assert "skew=true" in get_executed_plan(
            lookup(df, totals, ["key"])
            .groupBy("key")
            .agg(F.sum(F.col("id") * F.col("n")))
        )


def test_salting_distributes_null_keys_across_partitions(spark):
    df = spark.range(20_000).selectExpr("if(id % 5 = 0, id, NULL) AS key", "id")
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id AS n")
    with session_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        assert (
            largest_partition_share(
                lookup(df, lookup_df, ["key"], salt_nulls_by=["id"])
            )
            < 0.15
        )


@pytest.mark.parametrize(
    "name",
    ["moderation_top_values", "group_distinctive_words", "consultation_key_terms"],
)
def test_top_k_applies_partial_limit_before_shuffle(spark, sample_data, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(all_jobs()[name](spark, sample_data)),
    )


@pytest.mark.parametrize(
    ("name", "n_parsers"),
    [
        ("debate_speeches", 1),
        ("feedback_details", 1),
        ("speeches_with_affiliation", 1),
        ("act_mentions", 3),
        ("attachment_reconciliation", 0),
    ],
)
def test_plan_avoids_duplicate_parsing_and_cartesian_joins(
    spark, sample_data, name, n_parsers
):
    plan = get_executed_plan(all_jobs()[name](spark, sample_data))
    assert plan.count("MapInArrow") == n_parsers
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
