"""Tests for publishing releases of the four corpora."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from civicmill.plans.debates.corpus import CSV_HEADERS, UrnNumbering
from civicmill.plans.overview import jobs, release
from civicmill.plans.overview.release import ReleaseFiles
from civicmill.sources.single_files import write_single_csv
from civicmill.sources.tables import read_table
from civicmill.sources.versions import VersionLog
from tests.brute_force import overview as expected
from tests.helpers import assert_same_rows, read_csv_rows, stop, write_tables
from tests.odd_rows import EDGE_CASE_TABLES


def test_release_is_published_atomically(
    spark, odd_data, empty_data, tmp_path, monkeypatch
):
    def get_release_dir() -> Path:
        return Path(
            VersionLog(spark, str(tmp_path / "research_data_release")).location()
        )

    def read_published_files() -> dict[str, bytes]:
        return {
            path.name: path.read_bytes() for path in get_release_dir().glob("[!.]*.csv")
        }

    reversed_data = write_tables(
        tmp_path / "data",
        **{name: rows[::-1] for name, rows in EDGE_CASE_TABLES.items()}
    )
    manifest = jobs.research_data_release(spark, reversed_data, str(tmp_path))
    assert_same_rows(manifest, expected.research_data_release(odd_data))
    assert read_published_files() == expected.build_release_files(odd_data)
    assert {
        tuple(row.values())[:3] for row in read_csv_rows(get_release_dir() / "skipped")
    } == {
        tuple(row.values())
        for row in expected.extraction_quarantine(odd_data)
        if "response_sheets" not in row.values()
    }

    files = ReleaseFiles("a.csv", "b b.csv", "é 100%.csv", "_d.csv")
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(release, "responses", stop)
        jobs.research_data_release(spark, empty_data, str(tmp_path), files)
    assert read_published_files() == expected.build_release_files(odd_data)

    jobs.research_data_release(spark, empty_data, str(tmp_path), files)
    assert read_published_files() == dict(
        zip(vars(files).values(), expected.build_release_files(empty_data).values())
    )
    (get_release_dir() / "a.csv").write_bytes(
        (get_release_dir() / "a.csv").read_bytes().replace(b"URN", b"URL")
    )
    assert release.find_corrupt_files(spark, str(get_release_dir())) == ["a.csv"]


def test_speech_export_avoids_materializing_text_and_range_partitioning(
    spark, odd_data, tmp_path, monkeypatch
):
    materialized_columns, plans = [], []
    original_parquet = DataFrameWriter.parquet
    original_text = DataFrameWriter.text

    def spy_parquet(writer, path):
        materialized_columns.extend(writer._df.columns)
        original_parquet(writer, path)

    def spy_text(writer, path, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_text(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(DataFrameWriter, "text", spy_text)
    release.write_release(
        spark,
        {"a.csv": lambda: release.debates(spark, odd_data, UrnNumbering())},
        str(tmp_path),
    )
    assert "speeches" in materialized_columns and "text" not in materialized_columns
    assert plans and not any("rangepartitioning" in plan for plan in plans)


def test_known_and_sampled_ranges_give_same_order_for_duplicate_and_null_files(
    spark, odd_data, tmp_path, either_size
):
    files = read_table(spark, odd_data, "debate_files")
    null_path_df = files.selectExpr("string(NULL)", "content", "modified_at")
    null_content_df = files.selectExpr("path", "binary(NULL)", "modified_at")
    data = {
        "debate_files": files.union(files).union(null_path_df).union(null_content_df)
    }
    corpus = release.debates(spark, data, UrnNumbering(start=-3))
    release.write_release(spark, {"known.csv": lambda: corpus}, str(tmp_path))
    assert write_single_csv(
        corpus.rows,
        str(tmp_path / "sampled.csv"),
        ["number"],
        CSV_HEADERS,
        for_spreadsheets=True,
    )
    assert (tmp_path / "known.csv").read_bytes() == (
        tmp_path / "sampled.csv"
    ).read_bytes()


@pytest.mark.parametrize("name", ["meps.csv", "manifest.json", "../a.csv", "..", ""])
def test_rejects_duplicate_or_invalid_file_names(name):
    with pytest.raises(ValueError, match="plain names"):
        ReleaseFiles(debates_file=name)
