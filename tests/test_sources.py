"""Tests for readers, writers and TableStore."""

import os

import pytest
from pyspark.sql import functions as F

from civicmill.sources import documents, files, sinks
from civicmill.sources.documents import write_documents, write_line_files
from civicmill.sources.scratch import checkpoint_root, materialize
from civicmill.sources.store import TableStore
from civicmill.sources.tables import read_moderation, read_table
from tests.builders import parse_date, parse_timestamp
from tests.helpers import read_csv_parts, session_settings, collect_sorted_tuples

EDGE_CASE_ROWS = [(1, ' a "b",\\ \n\nc '), (2, "NA"), (3, None)]


def read_part_bytes(folder) -> list[bytes]:
    return [path.read_bytes() for path in sorted(folder.glob("part-*"))]


def with_failing_column(df):
    return df.withColumn("failure", F.raise_error("stopped on purpose").cast("int"))


def test_csv_round_trips_and_overwrites_existing_output(spark, tmp_path):
    df = spark.createDataFrame(EDGE_CASE_ROWS, "n int, text string")
    for _ in range(2):
        sinks.sink_csv(df, str(tmp_path / "out"))
    assert (
        collect_sorted_tuples(files.scan_csv(spark, str(tmp_path / "out")))
        == EDGE_CASE_ROWS
    )


def test_csv_with_bom_matches_expected_bytes(spark, tmp_path):
    df = spark.createDataFrame(EDGE_CASE_ROWS, "n int, text string").coalesce(1)
    sinks.write_csv_with_bom(df, str(tmp_path / "out"))
    assert read_part_bytes(tmp_path / "out") == [
        b'\xef\xbb\xbfn,text\r\n1," a ""b"",\\ \n\nc "\r\n2,NA\r\n3,\r\n'
    ]
    sinks.write_csv_with_bom(df.filter("n > 9"), str(tmp_path / "out"))
    assert read_part_bytes(tmp_path / "out") == [b"\xef\xbb\xbfn,text\r\n"]


def test_indexed_csv_is_sorted_within_each_partition_directory(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "if(id < 500, 'big', 'small') AS run", "string(id) AS name", "599 - id AS place"
    )
    sinks.write_indexed_csv(
        df.repartition(5), str(tmp_path), "place", folder_by=["run"]
    )
    parts = read_csv_parts(tmp_path / "run=big")
    assert len(parts) > 1 and all(part[0] == ["", "name"] for part in parts)
    assert [int(record[0]) for part in parts for record in part[1:]] == list(
        range(100, 600)
    )


def test_indexed_csv_matches_spark_writer_output_without_checksum_files(
    spark, tmp_path
):
    # Synthetic run names and texts containing characters that are special in paths and CSV.
    runs = [
        None,
        "",
        "a/b=c",
        "..",
        " + ",
        "".join(chr(code) for code in range(1, 128) if not chr(code).isalnum()),
    ]
    texts = [
        None,
        "",
        " padded ",
        "a,b",
        'say "x"',
        "one\ntwo",
        "one\r\ntwo\r",
        "#\\",
        "é😀\t",
        "\0",
        "a,b",
    ]
    rows = [
        (run, index // 2, text, text)
        for run in runs
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "run string, place bigint, first string, last string"
    )

    def read_data_lines(folder):
        parts = [
            (part.parent.name, *part.read_bytes().split(b"\n"))
            for part in folder.glob("*/part-*.csv")
        ]
        assert {part[1] for part in parts} == {b",first,last"}
        return sorted((part[0], line) for part in parts for line in part[2:-1])

    sinks.sink_csv(df.withColumnRenamed("place", ""), str(tmp_path / "spark"), ["run"])
    sinks.write_indexed_csv(
        df.fillna("earlier", ["run"]), str(tmp_path / "out"), "place", ["run"]
    )
    sinks.write_indexed_csv(df, str(tmp_path / "out"), "place", ["run"])
    assert read_data_lines(tmp_path / "out") == read_data_lines(tmp_path / "spark")
    assert (tmp_path / "out/_SUCCESS").exists() and not list(
        tmp_path.glob("out/*/.*.crc")
    )


def test_indexed_csv_write_failure_raises_and_omits_success_marker(spark, tmp_path):
    df = spark.range(1).selectExpr(
        "repeat('x', 300) AS run", "id AS place", "'a' AS name"
    )
    with pytest.raises(Exception, match="could not write"):
        sinks.write_indexed_csv(df, str(tmp_path), "place", ["run"])
    assert not (tmp_path / "_SUCCESS").exists()


def test_xml_records_are_parsed_into_typed_rows(spark, tmp_path):
    (tmp_path / "list.xml").write_text(
        "<all><row><id>7</id><name>A &amp; B</name></row><row><id>8</id></row></all>"
    )
    assert collect_sorted_tuples(
        files.scan_xml_records(spark, str(tmp_path), "row")
    ) == [(7, "A & B"), (8, None)]


def test_file_paths_are_relative_to_input_directory(spark, tmp_path):
    folder = tmp_path / "in put"
    (folder / "old").mkdir(parents=True)
    for name in ("é 100% #.xml", "b.XML", "old/c.xml"):
        (folder / name).write_bytes(b"\xff")
        os.utime(folder / name, (0, 86_400))
    assert collect_sorted_tuples(files.scan_files(spark, str(folder), "*.xml")) == [
        ("é 100% #.xml", b"\xff", parse_timestamp("1970-01-02"))
    ]
    assert collect_sorted_tuples(
        files.scan_files(spark, str(folder / "old/c.xml")).select("path")
    ) == [("c.xml",)]
    sheets_df = read_table(spark, {"response_sheets": str(folder)}, "response_sheets")
    assert collect_sorted_tuples(sheets_df.select("path", "content")) == [
        (name, "\ufffd") for name in ("b.XML", "old/c.xml", "é 100% #.xml")
    ]


def test_read_moderation_accepts_published_column_names(spark):
    published_df = spark.createDataFrame(
        [(True, parse_timestamp("2026-01-01 23:59"))],
        "STATEMENT_CATEGORY_NEGATIVE_EFFECTS_ON_CIVIC_DISCOURSE_OR_ELECTIONS boolean, content_date timestamp_ntz",
    )
    row = read_moderation(spark, {"moderation": published_df}).first()
    assert row.asDict() == {
        "statement_category_negative_effects_on_civic_discourse": True,
        "content_date": parse_date("2026-01-01"),
    }


def test_write_documents_continues_after_failed_write(spark, tmp_path):
    folder = tmp_path / "out"
    (folder / "taken.txt").mkdir(parents=True)
    (folder / "a.txt").write_text("an older and longer version")
    df = spark.createDataFrame(
        [
            (name, "é")
            for name in ("taken.txt", "../outside.txt", "/rooted.txt", "a.txt")
        ],
        "name string, body string",
    )
    manifest = {
        row.file_name: row
        for row in write_documents(
            df.coalesce(1), str(folder), "name", "body"
        ).collect()
    }
    assert [name for name, row in manifest.items() if row.error is None] == ["a.txt"]
    assert (folder / "a.txt").read_text() == "é" and manifest["a.txt"].n_bytes == 2
    assert list(tmp_path.iterdir()) == [folder]


def test_write_line_files_sorts_lines_and_leaves_no_temp_files(spark, tmp_path):
    (tmp_path / "taken/inner").mkdir(parents=True)
    lines = spark.range(25_000).selectExpr(
        "if(id = 0, 'taken', 'sub/long.csv') AS name", "id", "string(id) AS line"
    )
    manifest = collect_sorted_tuples(
        write_line_files(lines.repartition(4), str(tmp_path), "name", "id", "line")
    )
    assert [(name, error is None) for name, _, error in manifest] == [
        ("sub/long.csv", True),
        ("taken", False),
    ]
    assert (tmp_path / "sub/long.csv").read_text() == "".join(
        f"{number}\n" for number in range(1, 25_000)
    )
    assert not list(tmp_path.rglob("_attempt-*"))


def test_large_file_is_encoded_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "scratch_folder", lambda *_: str(tmp_path / "parts"))
    lines = spark.range(9000).selectExpr(
        "'all.csv' AS name", "-id AS place", "string(id) AS line"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_line_files(lines, str(tmp_path), "name", "place", "line").collect()
    assert (tmp_path / "all.csv").read_text().split() == list(
        map(str, reversed(range(9000)))
    )
    assert (
        max(part.stat().st_size for part in tmp_path.glob("parts/*"))
        < (tmp_path / "all.csv").stat().st_size / 4
    )


def test_materialize_writes_to_checkpoint_directory(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())
    assert (spark.conf.get("spark.checkpoint.dir", None) or "").removeprefix(
        "file:"
    ) in folder


def test_failed_commit_is_not_visible_and_can_be_retried(spark, tmp_path):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "key string, value int")

    store = TableStore(spark, str(tmp_path))
    assert store.current("values", ["key"], "key string, value int").collect() == []
    store.commit(values=make_df(("a", 1), ("b", 1)))
    with pytest.raises(Exception, match="stopped on purpose"):
        store.commit(
            values=make_df(("a", -1), ("lost", -1)),
            other=with_failing_column(make_df(("a", 1))),
        )
    assert collect_sorted_tuples(store.current("values", ["key"])) == [
        ("a", 1),
        ("b", 1),
    ]

    assert store.commit(values=make_df(("a", None), ("c", 2))) == 2
    assert collect_sorted_tuples(store.current("values", ["key"])) == [
        ("a", None),
        ("b", 1),
        ("c", 2),
    ]
