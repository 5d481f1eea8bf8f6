"""Tests that splitting a CSV across tasks yields the same records as a whole-file read. All sheets are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from civicmill.functions.delimited import has_balanced_quotes, record_texts
from civicmill.operators.csv_blocks import split_into_blocks, split_records
from civicmill.plans.consultations import jobs, sheets
from civicmill.sources import files
from civicmill.sources.folders import list_files, read_line_blocks
from tests.brute_force import consultations as expected
from tests.builders import stored_file
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_rows import RESPONSE_SHEETS

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "é😀",
    "\ufeff",
    " ",
]


def make_large_csv(
    n_records: int, line_terminator: str, fragments: list[str] = CSV_FRAGMENTS
) -> str:
    rng, buffer = random.Random(1), io.StringIO()
    records = [
        [n, "x" + "".join(rng.choices(fragments, k=rng.choice([0, 5, 200]))), 1.5]
        for n in range(n_records)
    ]
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [["page", "name", "feedback_url"], *records]
    )
    return buffer.getvalue()


def test_split_records_is_independent_of_block_boundaries(spark):
    rng = random.Random(0)
    texts = [
        (str(i), "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(1, 40))))
        for i in range(1500)
    ]
    texts = spark.createDataFrame(texts, "path string, content string")
    blocks = split_into_blocks(texts.filter("path % 2 = 0"), 1).union(
        split_into_blocks(texts.filter("path % 2 = 1"), 7)
    )
    records_by_path = {}
    for chunk in split_records(blocks).orderBy("first_no", "n_records").collect():
        records = records_by_path.setdefault(chunk.path, [] if chunk.closed else None)
        assert chunk.first_no == len(records or [])
        records_by_path[chunk.path] = records + chunk.records if chunk.closed else None
    whole_file_records = F.when(
        has_balanced_quotes(F.col("content")), record_texts(F.col("content"))
    )
    assert records_by_path == dict(texts.select("path", whole_file_records).collect())
    assert 300 < list(records_by_path.values()).count(None) < 1200


def test_line_blocks_span_partitions_and_cover_file_exactly_once(spark, tmp_path):
    content = (make_large_csv(30, "\r\n") + "x" * 2000 + "\n\n\nend").encode()
    (tmp_path / "a.csv").write_bytes(content)
    blocks = read_line_blocks(
        list_files(spark, str(tmp_path)), str(tmp_path), block_bytes=7
    )
    blocks = sorted(blocks.select("start", "content", F.spark_partition_id()).collect())
    assert b"".join(block for _, block, _ in blocks) == content
    assert (
        all(content[start - 1 : start] == b"\n" for start, *_ in blocks[1:])
        and len({row[2] for row in blocks}) > 2
    )


@pytest.mark.parametrize("raw", [False, True])
def test_splitting_large_sheets_preserves_rows_numbering_and_rejections(
    spark, tmp_path, monkeypatch, raw
):
    monkeypatch.setattr(sheets, "_ONE_TASK_BYTES", 18)
    monkeypatch.setattr(sheets, "BLOCK_SIZE", 60)
    sheet_files = [
        *RESPONSE_SHEETS,
        stored_file("big.csv", make_large_csv(300, "\r\n")),
        stored_file("blank.csv", "\n" * 200),
    ]
    sheet_files.append(
        stored_file(
            "late.csv",
            "\r\n" * 100 + make_large_csv(20, "\n") + '"never closed\n' + "line\n" * 50,
        )
    )
    tables = write_tables(tmp_path / "data", response_sheets=sheet_files)
    for sheet in sheet_files:
        (tmp_path / "raw" / sheet["path"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / sheet["path"]).write_bytes(sheet["content"].encode())
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        data = {"response_sheets": str(tmp_path / "raw")} if raw else tables
        actual_df = jobs.response_sheet_rows(spark, data, str(tmp_path))
    assert_same_rows(actual_df, expected.response_sheet_rows(tables))
    assert (
        actual_df.filter("path = 'big.csv'")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 2
    )
    assert sorted(
        (row["item"], row["message"])
        for row in read_csv_rows(tmp_path / "response_sheets/skipped")
    ) == [
        ("blank.csv", "the sheet has no header"),
        ("empty.csv", "the sheet has no header"),
        ("late.csv", "a quoted field is never closed"),
        ("long.csv", "a record has more fields than the header"),
        ("open.csv", "a quoted field is never closed"),
        ("unlinked.csv", "the header lacks feedback_url"),
    ]


def test_split_scan_matches_whole_file_schema_and_rows(spark, tmp_path, monkeypatch):
    path = tmp_path / "a.csv"
    path.write_bytes(
        (
            make_large_csv(200, "\n", ['"', ",", "\n", "é", " ", "\\"])
            + "200,NA,\n201,,2\n"
        ).encode()
    )
    whole_file_df = files.scan_csv(spark, str(path))
    numbered_df = files.scan_large_csv(
        spark, str(path), whole_file_df.schema, block_bytes=50
    )
    assert collect_sorted_tuples(numbered_df.select("row_no", "record.*")) == [
        (row[0] + 1, *row) for row in collect_sorted_tuples(whole_file_df)
    ]
    monkeypatch.setattr(files, "_ONE_TASK_BYTES", 0)
    split_df = files.scan_csv(spark, str(path))
    assert (
        split_df.dtypes
        == whole_file_df.dtypes
        == [("page", "int"), ("name", "string"), ("feedback_url", "double")]
    )
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(whole_file_df)
    path.write_text('a\n"b\n')
    with pytest.raises(ValueError, match="never closed"):
        files.scan_csv(spark, str(path))
