"""Tests for moderation job outputs and for the approximate, sampling and ML-based jobs."""

import json
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from civicmill.operators.profiling import profile_table
from civicmill.plans.moderation import jobs, reports
from civicmill.plans.moderation.facts import Settings
from civicmill.plans.moderation.publishing import REPORTS
from civicmill.sources.moderation_schema import CATEGORY_LABELS
from civicmill.sources.tables import SchemaError, read_moderation
from tests.builders import parse_date, moderation_fact
from tests.helpers import (
    read_csv_rows,
    collect_dicts,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_rows import MODERATION, SCAMS, VIOLENCE


@pytest.fixture(scope="module")
def facts(sample_data):
    return pq.read_table(f"{sample_data}/moderation.parquet")


def test_report_suite_writes_sorted_reports_and_overwrites_on_rerun(
    spark, sample_data, odd_data, tmp_path
):
    jobs.moderation_report_suite(spark, sample_data, str(tmp_path))
    row_counts = Counter(
        row.report
        for row in jobs.moderation_report_suite(
            spark, odd_data, str(tmp_path)
        ).collect()
    )
    assert len(row_counts) == 10
    for name, n_rows in row_counts.items():
        csv_rows = read_csv_rows(
            tmp_path / "moderation_reports" / REPORTS[name].csv_name
        )
        assert [int(row["sort_order"]) for row in csv_rows] == list(
            range(1, n_rows + 1)
        )
    wide_rows = read_csv_rows(tmp_path / "moderation_reports/removal_rates_wide")
    assert [row["application_month"] for row in wide_rows] == [
        f"2026-0{month}-01" for month in range(1, 5)
    ]


def test_report_suite_respects_settings_with_partial_month_ranges(spark, sample_data):
    settings = Settings(
        content_since=parse_date("2025-03-17"),
        recent_start=parse_date("2024-02-10"),
        recent_end=parse_date("2024-03-05"),
        series_start=parse_date("2025-01-20"),
        series_end=parse_date("2025-04-11"),
        monthly_users={"Careers": 2_000_000, "Clips": 500_000},
        n_top_keywords=3,
    )
    suite_df = jobs.moderation_report_suite(spark, sample_data, settings=settings)
    assert suite_df.where("report = 'top_keywords'").count() == 3
    assert suite_df.where("report = 'removals_by_month'").count() == 8
    for name in (
        "removals_by_platform",
        "removals_by_month",
        "product_removals_by_month",
        "account_actions_by_type",
    ):
        standalone_df = REPORTS[name].build(
            read_moderation(spark, sample_data), settings
        )
        suite_report_df = suite_df.where(F.col("report") == name)
        assert collect_sorted_tuples(
            suite_report_df.select("sort_order", "moderation_actions")
        ) == collect_sorted_tuples(
            standalone_df.select("sort_order", "moderation_actions")
        )


def test_splitting_counts_across_rows_does_not_change_reports(spark, odd_data):
    source_df = read_moderation(spark, odd_data)
    split_df = source_df.withColumn(
        "count", F.explode(F.expr("array(`count` div 3, `count` - `count` div 3)"))
    ).repartition(5)
    assert collect_sorted_tuples(
        jobs.moderation_report_suite(spark, {"moderation": split_df})
    ) == collect_sorted_tuples(jobs.moderation_report_suite(spark, odd_data))


def test_platform_totals_match_hand_computed_values(spark, odd_data):
    assert [
        tuple(row)
        for row in reports.platform_totals(read_moderation(spark, odd_data)).collect()
    ] == [
        ("Facebook", 6_000_000_000, pytest.approx(6e9 / 259), 1),
        ("TikTok", 16, pytest.approx(16 / 135.9), 2),
        ("Snapchat", 2, pytest.approx(2 / 102), 3),
        ("YouTube", 0, 0, 4),
        ("LinkedIn", None, None, 5),
    ]


def test_schema_mismatch_is_reported_before_writing(spark, odd_data, tmp_path):
    source_df = read_moderation(spark, odd_data)
    with pytest.raises(SchemaError, match="source_type, keyword_nudity"):
        jobs.moderation_report_suite(
            spark,
            {"moderation": source_df.drop("keyword_nudity", "source_type")},
            str(tmp_path),
        )
    with pytest.raises(SchemaError, match="count is string, not bigint"):
        jobs.moderation_validation(
            spark,
            {"moderation": source_df.withColumn("count", F.lit("1"))},
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_union_of_clean_and_quarantined_rows_equals_input(spark, odd_data, tmp_path):
    jobs.moderation_validation(spark, odd_data, str(tmp_path))
    clean_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/moderation_validation/rows/verdict={verdict}")
        for verdict in ("clean", "quarantine")
    )
    assert collect_sorted_tuples(
        clean_df.unionByName(quarantine_df).drop("broken_rules")
    ) == collect_sorted_tuples(read_moderation(spark, odd_data))
    assert quarantine_df.where("platform_name = ''").first().broken_rules == [
        "platform",
        "dates",
        "category",
        "code",
    ]
    summary = json.loads((tmp_path / "moderation_validation/summary.json").read_text())
    assert summary == {
        "total": len(MODERATION),
        "clean": clean_df.count(),
        "quarantined": quarantine_df.count(),
    }


def test_verdict_partitions_use_concurrent_writers_to_avoid_sort(
    spark, odd_data, tmp_path, monkeypatch
):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, path):
        writer_limits.append(int(spark.conf.get(config_key)))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    jobs.moderation_validation(spark, odd_data, str(tmp_path))
    assert (
        min(writer_limits)
        > len(list(tmp_path.glob("moderation_validation/rows/verdict=*")))
        == 2
    )
    assert spark.conf.get(config_key, None) is None


def test_overlapping_loads_store_each_row_exactly_once(
    spark, odd_data, tmp_path, either_size
):
    jobs.moderation_range_reload(spark, odd_data, str(tmp_path))
    source_df = read_moderation(spark, odd_data)
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "moderation_store/facts")).select(
            source_df.columns
        )
    ) == collect_sorted_tuples(source_df)


def test_load_overwrites_only_its_date_range_including_empty_days(
    spark, tmp_path, either_size
):
    initial_data = write_tables(
        tmp_path / "first",
        moderation=[
            moderation_fact(count=1, applied=f"2026-01-0{day}") for day in (1, 2, 3, 4)
        ],
    )
    revised_data = write_tables(
        tmp_path / "revised",
        moderation=[
            moderation_fact(count=5, applied=f"2026-01-0{day}") for day in (1, 3)
        ],
    )
    jobs.moderation_load_days(spark, initial_data, str(tmp_path))
    daily_summary_df = jobs.moderation_load_days(
        spark,
        revised_data,
        str(tmp_path),
        parse_date("2026-01-02"),
        parse_date("2026-01-03"),
    )
    assert collect_sorted_tuples(daily_summary_df) == [
        (parse_date("2026-01-01"), 1, 1, 1),
        (parse_date("2026-01-03"), 2, 1, 5),
        (parse_date("2026-01-04"), 1, 1, 1),
    ]


def test_failed_load_leaves_data_unchanged_and_can_be_retried(spark, tmp_path):
    data = write_tables(
        tmp_path / "data",
        moderation=[
            moderation_fact(applied="2026-01-01"),
            moderation_fact(applied="2026-01-02"),
        ],
    )
    jobs.moderation_load_days(spark, data, str(tmp_path))
    failing_df = read_moderation(spark, data).withColumn(
        "count", F.raise_error("stopped on purpose").cast("bigint")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        jobs.moderation_load_days(
            spark, {"moderation": failing_df}, str(tmp_path), parse_date("2026-01-02")
        )
    assert (
        spark.read.parquet(str(tmp_path / "moderation_store/facts"))
        .where("pull_no = 1")
        .count()
        == 2
    )
    daily_summary_df = jobs.moderation_load_days(
        spark, data, str(tmp_path), parse_date("2026-01-02")
    )
    assert collect_sorted_tuples(daily_summary_df) == [
        (parse_date("2026-01-01"), 1, 1, 1),
        (parse_date("2026-01-02"), 2, 1, 1),
    ]


def test_profile_matches_exact_counts_within_tolerance(spark, any_data, tmp_path):
    table = pq.read_table(f"{any_data}/moderation.parquet")
    profile = jobs.moderation_column_profile(spark, any_data, str(tmp_path)).collect()
    assert [(row.ordinal, row.column_name) for row in profile] == list(
        enumerate(table.column_names, start=1)
    )
    for row in profile:
        distinct_values = set(
            pc.unique(table[row.column_name]).drop_null().cast(pa.string()).to_pylist()
        )
        assert row.error is None and row.null_count == table[row.column_name].null_count
        assert row.approx_distinct == pytest.approx(len(distinct_values), rel=0.03)
        assert (
            len(distinct_values.intersection(row.sample_values))
            == len(row.sample_values)
            == min(len(distinct_values), 5)
        )
    csv_rows = read_csv_rows(tmp_path / "column_profile/profile")
    assert [
        (row["column_name"], json.loads(row["sample_values"])) for row in csv_rows
    ] == [(row.column_name, row.sample_values) for row in profile]


def test_profile_supports_arbitrary_column_names_and_types(spark):
    df = spark.range(50_000).selectExpr(
        "id AS `a.b`",
        "map(1, id) AS `it``s`",
        "binary('x') AS raw",
        "id / 2 AS half",
        "null AS void",
    )
    profile = profile_table(df).collect()
    assert [row.approx_distinct for row in profile] == pytest.approx(
        [50_000, 50_000, 1, 50_000, 0], rel=0.03
    )
    assert [len(row.sample_values) for row in profile] == [5, 5, 1, 5, 0]


def test_profile_reports_unreadable_column_without_failing(spark):
    valid_profile, failed_profile = collect_dicts(
        profile_table(
            spark.range(3).selectExpr("id", "int(raise_error('unreadable')) AS bad")
        )
    )
    assert valid_profile["sample_values"] == ["0", "1", "2"]
    assert "unreadable" in failed_profile.pop("error")
    assert {
        name: value for name, value in failed_profile.items() if value is not None
    } == {"column_name": "bad", "ordinal": 2}


def test_profile_raises_on_unreadable_table(spark, tmp_path):
    spark.range(3).coalesce(1).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    for part in tmp_path.glob("table/part-*"):
        part.write_bytes(bytes(part.stat().st_size))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        profile_table(df)


def test_audit_sample_matches_weighted_distribution_per_platform(
    spark, sample_data, facts
):
    population = facts.filter(
        (pc.field("count") > 0) & pc.field("platform_name").is_valid()
    )
    sample = (
        jobs.moderation_audit_sample(spark, sample_data)
        .withColumnRenamed("row_weight", "count")
        .toArrow()
    )
    columns = [name for name in sample.column_names if name != "draw_no"]
    assert set(zip(*sample.select(columns).to_pydict().values())) <= set(
        zip(*population.select(columns).to_pydict().values())
    )

    population, sample = (
        table.select(columns).to_pandas().fillna({"source_type": "null"})
        for table in (population, sample)
    )
    assert sample.groupby("platform_name").size().to_dict() == dict.fromkeys(
        population.platform_name, 400
    )
    weights = population.groupby(["platform_name", "source_type"])["count"].sum()
    sample_shares = sample.groupby(["platform_name", "source_type"]).size() / 400
    assert (weights / weights.groupby("platform_name").transform("sum")).sub(
        sample_shares, fill_value=0
    ).abs().max() < 0.12


def test_clusters_are_converged_compact_and_deterministic(spark, sample_data, facts):
    facts_pd = facts.filter(pc.field("count") > 0).to_pandas()
    category_totals = (
        facts_pd[list(CATEGORY_LABELS)]
        .eq(True)
        .mul(facts_pd["count"], axis=0)
        .groupby(facts_pd.platform_name)
        .sum()
    )
    profiles = category_totals.div(category_totals.sum(axis=1), axis=0).dropna()
    clusters_pd = (
        jobs.platform_clusters(spark, sample_data)
        .toPandas()
        .set_index("platform_name")
        .loc[profiles.index]
    )

    assert list(clusters_pd.cluster_no.drop_duplicates()) == [1, 2, 3, 4, 5]
    centroids = profiles.groupby(clusters_pd.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert clusters_pd.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (clusters_pd.distance**2).sum() < 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()

    rerun_df = jobs.platform_clusters(
        spark, {"moderation": read_moderation(spark, sample_data).repartition(7)}
    )
    assert (
        dict(rerun_df.select("platform_name", "cluster_no").collect())
        == clusters_pd.cluster_no.to_dict()
    )


def test_cluster_count_is_limited_by_distinct_profiles(spark, empty_data, tmp_path):
    rows = [
        moderation_fact("a", 1, "2026-01-01", SCAMS),
        moderation_fact("b", 2, "2026-01-01", VIOLENCE),
        moderation_fact("c", 3, "2026-01-01", SCAMS),
        moderation_fact("d"),
    ]
    clusters_df = jobs.platform_clusters(spark, write_tables(tmp_path, moderation=rows))
    assert collect_sorted_tuples(clusters_df) == [
        ("a", 1, 1, 0),
        ("b", 2, 2, 0),
        ("c", 3, 1, 0),
    ]
    assert jobs.platform_clusters(spark, empty_data).collect() == []


def test_automation_model_beats_constant_baseline_without_label_leakage(
    spark, sample_data, tmp_path
):
    predictions_df = jobs.automation_model(spark, sample_data, str(tmp_path))
    rows = predictions_df.collect()
    total_log_loss = -sum(
        row.n_fully * math.log(row.probability)
        + (row.n_rows - row.n_fully) * math.log(1 - row.probability)
        for row in rows
    )
    summary = json.loads((tmp_path / "automation_model/summary.json").read_text())
    assert summary["test_loss"] == pytest.approx(
        total_log_loss / sum(row.n_rows for row in rows)
    )
    assert summary["test_loss"] < 0.85 * summary["constant_loss"]

    expected = pytest.approx(
        [row[-1] for row in collect_sorted_tuples(predictions_df)], abs=1e-6
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            jobs.automation_scores(spark, sample_data, str(tmp_path))
        )
    ] == expected
    relabel_condition = "application_date >= '2026-01-01' AND automated_decision = 'AUTOMATED_DECISION_PARTIALLY'"
    relabelled_df = read_moderation(spark, sample_data).withColumn(
        "automated_decision",
        F.expr(
            f"if({relabel_condition}, 'AUTOMATED_DECISION_FULLY', automated_decision)"
        ),
    )
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            jobs.automation_model(spark, {"moderation": relabelled_df})
        )
    ] == expected


def test_automation_model_handles_single_class_or_empty_training_set(spark, odd_data):
    (single_class_prediction,) = jobs.automation_model(spark, odd_data).collect()
    assert 0 < single_class_prediction.probability < 0.5
    assert [
        row.probability
        for row in jobs.automation_model(
            spark, odd_data, test_from=parse_date("2000-01-01")
        ).collect()
    ] == [0.5]
