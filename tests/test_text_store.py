"""Tests for the attachment text store. All files are synthetic."""

import json
import uuid

import pytest
from pyspark.errors import StreamingQueryException

from civicmill.functions.pdf_text import read_by_scanning
from civicmill.plans.consultations import jobs
from civicmill.plans.consultations.text_store import TextStore
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.store import TableStore
from civicmill.streaming.attachments import stream_attachment_texts
from tests.brute_force import consultations as expected
from tests.builders import parse_timestamp, simple_pdf, stored_file
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    stop,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_rows import EDGE_CASE_TABLES

ONE = simple_pdf(b"(one) Tj")
TWO = simple_pdf(b"(two) Tj")


def test_load_deduplicates_by_content_and_updates_overwritten_files(spark, tmp_path):
    pdf_dir = tmp_path / "pdfs"
    call_log_dir = tmp_path / "tally"
    store = TextStore(spark, str(tmp_path / "store"))
    pdf_dir.mkdir()
    call_log_dir.mkdir()

    def counting_reader(pdf: bytes) -> list[str]:
        (call_log_dir / uuid.uuid4().hex).touch()
        return read_by_scanning(pdf)

    def write_and_load(**files: bytes) -> tuple:
        for name, content in files.items():
            (pdf_dir / name).write_bytes(content)
        metrics = store.load(
            {"attachment_files": str(pdf_dir)}, {"counting": counting_reader}
        ).figures
        return (
            metrics["load_no"],
            metrics["extracted"],
            metrics["already_stored"],
            len(list(call_log_dir.iterdir())),
        )

    (pdf_dir / "gone").symlink_to(tmp_path / "nowhere")
    assert write_and_load(b=ONE, c=ONE) == (1, 1, 0, 1)
    assert write_and_load() == (None, 0, 1, 1)
    assert write_and_load(a=TWO, b=TWO, c=TWO) == (2, 1, 0, 2)
    assert collect_sorted_tuples(
        store.texts_of(store.paths()).select("path", "text")
    ) == [(name, "two") for name in "abc"]
    contents_df = store.contents().select("text", "load_no", "path", "n_files")
    assert collect_sorted_tuples(contents_df) == [
        ("one", 1, "b", 0),
        ("two", 2, "a", 3),
    ]


def test_rerun_recovers_from_interruption_and_reports_partial_extraction(
    spark, tmp_path, monkeypatch
):
    form_pdf = simple_pdf(b"(Heading) Tj /X1 Do").replace(
        b"startxref", b"9 0 obj << /Subtype /Form >> endobj startxref"
    )
    later_mtime = {"modified_at": parse_timestamp("2026-03-01")}
    files = [stored_file("b", ONE), stored_file("form", form_pdf)]
    files += [stored_file("a", ONE) | later_mtime, stored_file("c", TWO) | later_mtime]
    data = write_tables(tmp_path / "data", attachment_files=files)
    write_text = SharedPath.write_text

    def fail_on_second_commit(path, text):
        (stop if path.qualified().endswith("_finished/2") else write_text)(path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "write_text", fail_on_second_commit)
        jobs.attachment_text_store(spark, data, str(tmp_path))
    assert collect_sorted_tuples(
        jobs.attachment_text_store(spark, data, str(tmp_path)).drop("sha256")
    ) == [
        (1, "a", 2, "ok", 1, "one"),
        (1, "form", 1, "unreadable", None, ""),
        (2, "c", 1, "ok", 1, "two"),
    ]
    loads = json.loads((tmp_path / "attachment_text_store/summary.json").read_text())[
        "loads"
    ]
    assert [(load["extracted"], load["already_stored"]) for load in loads] == [
        (0, 2),
        (1, 2),
        (0, 3),
    ]
    [skipped_row] = read_csv_rows(tmp_path / "attachment_text_store/skipped")
    assert skipped_row["item"] == "form" and "form object" in skipped_row["message"]


def test_consultation_jobs_read_from_text_store(spark, odd_data, tmp_path):
    store_dir = str(tmp_path / "store")
    assert_same_rows(
        jobs.attachment_texts(spark, odd_data, text_store=store_dir),
        expected.attachment_texts(odd_data),
    )
    other_tables = {
        name: f"{odd_data}/{name}.parquet"
        for name in EDGE_CASE_TABLES
        if name != "attachment_files"
    }
    for job in ("consultation_corpus", "consultation_attachment_text"):
        assert_same_rows(
            getattr(jobs, job)(spark, other_tables, text_store=store_dir),
            getattr(expected, job)(odd_data),
        )


def test_stream_extracts_text_for_every_file(spark, any_data):
    assert_same_rows(
        stream_attachment_texts(spark, any_data), expected.attachment_texts(any_data)
    )


def test_stream_deduplicates_recovers_from_failure_and_enforces_single_writer(
    spark, tmp_path, monkeypatch
):
    pdf_dir = tmp_path / "pdfs"
    call_log_dir = tmp_path / "tally"
    store_dir = str(tmp_path / "stream_attachment_texts")
    data = {"attachment_files": str(pdf_dir)}
    write_text = SharedPath.write_text
    pdf_dir.mkdir()
    call_log_dir.mkdir()

    def counting_reader(pdf: bytes) -> list[str]:
        pages = read_by_scanning(pdf)
        (call_log_dir / f"{pages[0]}-{uuid.uuid4().hex}").touch()
        return pages

    def fail_on_second_commit(path, text):
        (stop if path.qualified().endswith("texts/_finished/2") else write_text)(
            path, text
        )

    def write_and_run_stream(**files: bytes):
        for name, content in files.items():
            (pdf_dir / name).write_bytes(content)
        return stream_attachment_texts(
            spark, data, str(tmp_path), readers={"counting": counting_reader}
        )

    (pdf_dir / "gone").symlink_to(tmp_path / "nowhere")
    write_and_run_stream(_a=ONE, b=ONE, empty=b"")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "write_text", fail_on_second_commit)
        write_and_run_stream(c=ONE, d=TWO, void=b"")
    texts = [
        ("_a", "one"),
        ("b", "one"),
        ("c", "one"),
        ("d", "two"),
        ("empty", ""),
        ("gone", ""),
        ("void", ""),
    ]
    assert collect_sorted_tuples(write_and_run_stream().select("path", "text")) == texts
    assert len(list(call_log_dir.glob("one-*"))) == 1
    quarantine_df = (
        TableStore(spark, store_dir).rows("quarantine").select("item", "load_no")
    )
    assert collect_sorted_tuples(quarantine_df) == [
        ("empty", 1),
        ("gone", 1),
        ("void", 2),
    ]
    assert (
        collect_sorted_tuples(
            jobs.attachment_texts(spark, {}, text_store=store_dir).select(
                "path", "text"
            )
        )
        == texts
    )
    with pytest.raises(ValueError, match="kept by a stream"):
        jobs.attachment_texts(spark, data, text_store=store_dir)


def test_stream_rejects_store_written_by_batch_job(spark, empty_data, tmp_path):
    TextStore(spark, str(tmp_path / "stream_attachment_texts")).load(empty_data)
    with pytest.raises(ValueError, match="filled by a batch job"):
        stream_attachment_texts(spark, empty_data, str(tmp_path))
