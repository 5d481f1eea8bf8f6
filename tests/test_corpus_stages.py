"""Tests for bucketing and checkpoint reuse in the consultation corpus stages. All responses are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from civicmill.operators.buckets import BucketSpec
from civicmill.plans.consultations import attachments, jobs, listings, stages
from civicmill.plans.consultations.stages import StagedCorpus
from civicmill.plans.outputs import JobOutput
from civicmill.sources.tables import fingerprint
from tests.brute_force import consultations as expected
from tests.builders import response_page
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    session_settings,
    get_shuffle_row_counts,
    stop,
    write_tables,
)
from tests.odd_rows import EDGE_CASE_TABLES

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_skewed_key_is_salted_across_buckets_and_joins_correctly(spark, tmp_path):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    bucket_dir = str(tmp_path / "it's 100%")
    bucket_spec = BucketSpec.fit(skewed_df, ["key"], 500, bucket_dir)
    bucket_spec.store(bucket_spec.deal(skewed_df, ["id"]), f"{bucket_dir}/rows")
    bucket_spec = BucketSpec.load(spark, bucket_dir)
    with session_settings(spark, NO_BROADCAST):
        lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
        joined = bucket_spec.lookup(
            bucket_spec.scan(spark, f"{bucket_dir}/rows"), lookup_df
        )
        joined = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        sorted(joined["id"]) == list(range(9000))
        and joined["task"].value_counts().max() < 2000
    )
    assert (
        joined["value"].fillna(1) == (-joined["key"]).where(joined["key"] < 5000, 1)
    ).all()
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_downloads_join_does_not_shuffle_response_text(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(stages, "_RESPONSES_PER_BUCKET", 1)
    output = JobOutput(spark, str(tmp_path), "corpus")
    captured_dfs = []
    StagedCorpus(odd_data, output).run("listings", "details")
    monkeypatch.setattr(
        StagedCorpus, "_store", lambda _self, _stage, df: captured_dfs.append(df)
    )
    with session_settings(spark, NO_BROADCAST):
        StagedCorpus(odd_data, output).run("downloads")
        plan = get_executed_plan(captured_dfs[0])
    plan_above_scan = re.match(
        r"(?s)(.*?)FileScan[^\n]*feedback_text[^\n]*Bucketed: true", plan
    )[1]
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    assert_same_rows(
        captured_dfs[0].drop("_lane"), expected.consultation_corpus(odd_data)
    )


def test_text_join_shuffles_only_responses_with_downloaded_pdf(
    spark, sample_data, tmp_path, monkeypatch
):
    output = JobOutput(spark, str(tmp_path), "corpus")
    captured_dfs = []
    StagedCorpus(sample_data, output).run("listings", "details", "downloads")
    monkeypatch.setattr(
        StagedCorpus,
        "_store",
        lambda _self, _stage, df, _skipped: captured_dfs.append(df),
    )
    responses = expected.consultation_corpus(sample_data)
    n_downloaded = sum(row["pdf_downloaded"] for row in responses)
    with session_settings(spark, NO_BROADCAST):
        StagedCorpus(sample_data, output).run("text")
        assert get_shuffle_row_counts(captured_dfs[0], "feedback_text") == [
            n_downloaded
        ] and 2 * n_downloaded < len(responses)
    assert_same_rows(captured_dfs[0], responses)


def test_restart_reruns_from_first_stage_with_changed_input(
    spark, tmp_path, monkeypatch
):
    data = write_tables(tmp_path / "data", **EDGE_CASE_TABLES)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(attachments, "attach_files", stop)
        jobs.consultation_corpus(spark, data, str(tmp_path))
    write_tables(
        tmp_path / "data",
        feedback_pages=[response_page(1, "Withdrawn.", fetched="2026-06-01")],
    )
    with pytest.raises(ValueError, match="needs the stage 'details'"):
        jobs.consultation_corpus(spark, data, str(tmp_path), stage="text")
    monkeypatch.setattr(listings, "parse_listings", stop)
    resumed_df = jobs.consultation_corpus(spark, data, str(tmp_path))
    assert_same_rows(resumed_df, expected.consultation_corpus(data))
    assert resumed_df.where("feedback_text = 'Withdrawn.'").count()


def test_fingerprint_detects_changes_in_raw_files_and_dataframe_rows(spark, tmp_path):
    def fingerprint_dir(content: bytes) -> str:
        (tmp_path / "_hidden.pdf").write_bytes(content)
        return fingerprint(
            spark, {"attachment_files": str(tmp_path)}, "attachment_files"
        )

    def fingerprint_df(df) -> str:
        return fingerprint(
            spark,
            {"feedback_pages": df.selectExpr("string(id) AS url")},
            "feedback_pages",
        )

    assert fingerprint_dir(b"") != fingerprint_dir(b"x")
    assert (
        fingerprint_df(spark.range(9).repartition(3))
        == fingerprint_df(spark.range(9))
        != fingerprint_df(spark.range(1, 10))
    )
