"""Tests that streaming output is independent of input order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from civicmill.catalog import all_jobs
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.store import TableStore
from civicmill.streaming import consultations, debates, legislation, moderation
from civicmill.streaming.runner import TriggerConfig
from tests.builders import (
    debate_file,
    moderation_fact,
    link,
    listing_page,
    notice,
    response_page,
    search_page,
    speech,
)
from tests.helpers import (
    Inbox,
    assert_same_rows,
    collect_dicts,
    stop,
    collect_sorted_tuples,
)
from tests.odd_rows import EDGE_CASE_TABLES

STREAM_INPUTS = {
    "stream_removals_by_month": ["moderation"],
    "stream_weekly_reporting_delay": ["moderation"],
    "stream_debate_ingest": ["debate_files"],
    "stream_legislation_catalogue": ["search_responses"],
    "stream_response_enrichment": ["listing_pages", "feedback_pages"],
    "stream_download_tracking": ["download_polls"],
}


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_output_is_unaffected_by_input_order_and_restarts(
    spark, odd_data, inbox, tmp_path, monkeypatch, name
):
    job = all_jobs()[name]
    write_marker = SharedPath.write_text
    shuffled_inputs = {
        table: random.Random(4).sample(
            EDGE_CASE_TABLES[table], len(EDGE_CASE_TABLES[table])
        )
        for table in STREAM_INPUTS[name]
    }

    def deliver_and_run(*batch_indices):
        for batch_index in batch_indices:
            for table, rows in shuffled_inputs.items():
                inbox.deliver(table, *rows[batch_index::4])
        return job(
            spark,
            str(inbox.folder),
            str(tmp_path),
            pacing=TriggerConfig(files_per_batch=1),
        )

    def fail_after_commit_marker(path, text):
        write_marker(path, text)
        stop()

    deliver_and_run(0)
    for batch_index, failing_write in ((1, stop), (2, fail_after_commit_marker)):
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            patched.setattr(SharedPath, "write_text", failing_write)
            deliver_and_run(batch_index)
    assert_same_rows(deliver_and_run(3), collect_dicts(job(spark, odd_data)))
    assert TableStore(spark, str(tmp_path / name)).last_load() == 4


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_stream_without_input_files_returns_empty_table(spark, inbox, name):
    assert all_jobs()[name](spark, str(inbox.folder)).collect() == []


def test_only_changed_months_are_written(spark, inbox, tmp_path):
    inbox.deliver(
        "moderation",
        moderation_fact(applied="2026-01-05"),
        moderation_fact(applied="2026-02-05"),
    )
    moderation.stream_removals_by_month(spark, str(inbox.folder), str(tmp_path))
    inbox.deliver(
        "moderation",
        moderation_fact(count=4, applied="2026-01-06", created_at="2026-06-01"),
    )
    report = moderation.stream_removals_by_month(
        spark, str(inbox.folder), str(tmp_path)
    )
    assert [row[2] for row in collect_sorted_tuples(report)] == [5, 1]
    assert (
        spark.read.parquet(
            str(tmp_path / "stream_removals_by_month/totals/load_no=2")
        ).count()
        == 1
    )


def test_raw_debate_files_are_ingested_or_quarantined_once(spark, tmp_path):
    (tmp_path / "xml").mkdir()
    for name, content in (
        ("bad.xml", b"<"),
        ("good.xml", debate_file("", speech("Hello"))["content"]),
    ):
        (tmp_path / "xml" / name).write_bytes(content)
        speeches = debates.stream_debate_ingest(
            spark, {"debate_files": str(tmp_path / "xml")}, str(tmp_path)
        )
    assert collect_sorted_tuples(speeches.select("path", "text")) == [
        ("good.xml", "Hello")
    ]
    quarantine = TableStore(spark, str(tmp_path / "stream_debate_ingest")).rows(
        "quarantine"
    )
    assert collect_sorted_tuples(quarantine.select("item", "reason")) == [
        ("bad.xml", "malformed")
    ]


def test_empty_and_hidden_raw_files_are_processed_once(spark, tmp_path):
    (tmp_path / "xml").mkdir()
    (tmp_path / "xml/empty.xml").touch()
    for name in ("_a.xml", ".b.xml", "c.xml"):
        (tmp_path / "xml" / name).write_bytes(
            debate_file("", speech("Hello"))["content"]
        )
        speeches = debates.stream_debate_ingest(
            spark, {"debate_files": str(tmp_path / "xml")}, str(tmp_path)
        )
    assert collect_sorted_tuples(speeches.select("path")) == [
        (".b.xml",),
        ("_a.xml",),
        ("c.xml",),
    ]
    quarantine = TableStore(spark, str(tmp_path / "stream_debate_ingest")).rows(
        "quarantine"
    )
    assert collect_sorted_tuples(quarantine.select("item", "reason")) == [
        ("empty.xml", "blank")
    ]


@pytest.mark.parametrize("name", list(STREAM_INPUTS)[3:])
def test_batch_does_not_read_previous_batch_output(
    spark, odd_data, inbox, tmp_path, name
):
    def deliver_and_run(batch_index):
        for table in STREAM_INPUTS[name]:
            inbox.deliver(table, *EDGE_CASE_TABLES[table][batch_index::2])
        return all_jobs()[name](spark, str(inbox.folder), str(tmp_path))

    deliver_and_run(0)
    # Temporarily corrupt the first batch's output so the second batch fails if it reads it.
    first_batch_files = {
        path: path.read_bytes() for path in tmp_path.glob(f"{name}/*/load_no=1/part-*")
    }
    for path, content in first_batch_files.items():
        path.write_bytes(bytes(len(content)))
    result = deliver_and_run(1)
    for path, content in first_batch_files.items():
        path.write_bytes(content)
    assert first_batch_files
    assert_same_rows(result, collect_dicts(all_jobs()[name](spark, odd_data)))


def test_stream_resumes_after_compaction(spark, odd_data, inbox, tmp_path):
    for batch_index in range(2):
        TableStore(spark, str(tmp_path / "stream_legislation_catalogue")).compact()
        inbox.deliver(
            "search_responses", *EDGE_CASE_TABLES["search_responses"][batch_index::2]
        )
        catalogue = legislation.stream_legislation_catalogue(
            spark, str(inbox.folder), str(tmp_path)
        )
    assert not any("load_no=1" in path for path in catalogue.inputFiles())
    assert_same_rows(
        catalogue,
        collect_dicts(legislation.stream_legislation_catalogue(spark, odd_data)),
    )


def test_late_arriving_empty_page_retracts_subsequent_pages(spark, inbox, tmp_path):
    def ingest_and_get_ids(*pages):
        inbox.deliver("search_responses", *pages)
        catalogue = legislation.stream_legislation_catalogue(
            spark, str(inbox.folder), str(tmp_path)
        )
        return sorted(row.cellar_id for row in catalogue.collect())

    first_page = search_page("run", 1, notice("a"))
    assert ingest_and_get_ids(
        first_page, search_page("run", 4, notice("b")), search_page("run", 9)
    ) == ["a", "b"]
    assert ingest_and_get_ids(
        first_page, search_page("run", 3), search_page("run", 2, status=503)
    ) == ["a"]
    quarantine = TableStore(spark, str(tmp_path / "stream_legislation_catalogue")).rows(
        "quarantine"
    )
    assert collect_sorted_tuples(quarantine.select("item", "reason", "load_no")) == [
        ("run/2", "failed", 2)
    ]


def test_failed_page_is_reported_until_known_to_be_past_end_of_run(
    spark, inbox, tmp_path
):
    store = TableStore(spark, str(tmp_path / "stream_legislation_catalogue"))

    def ingest_and_get_skipped(*pages):
        inbox.deliver("search_responses", *pages)
        legislation.stream_legislation_catalogue(
            spark, str(inbox.folder), str(tmp_path)
        )
        return sorted(
            row.item for row in legislation.read_skipped_pages(store).collect()
        )

    assert legislation.read_skipped_pages(store).collect() == []
    failed_pages = [
        search_page(run, page, status=503)
        for run, page in (("a/7", 1), ("a/7", 10), ("b", 10))
    ]
    assert ingest_and_get_skipped(*failed_pages) == ["a/7/1", "a/7/10", "b/10"]
    assert ingest_and_get_skipped(search_page("a/7", 2)) == ["a/7/1", "b/10"]


def test_link_is_enriched_on_page_arrival_and_ignores_stale_snapshots(
    spark, inbox, tmp_path
):
    def ingest_and_get_texts(table, row):
        inbox.deliver(table, row)
        responses = consultations.stream_response_enrichment(
            spark, str(inbox.folder), str(tmp_path)
        )
        return [row.feedback_text for row in responses.collect()]

    assert ingest_and_get_texts("listing_pages", listing_page("run", 1, link(1))) == [
        ""
    ]
    assert ingest_and_get_texts(
        "feedback_pages", response_page(1, "second", fetched="2026-02-01")
    ) == ["second"]
    assert ingest_and_get_texts(
        "feedback_pages", response_page(1, "first", fetched="2026-01-01")
    ) == ["second"]
    assert (
        ingest_and_get_texts("listing_pages", listing_page("other", 1, link(1)))
        == ["second"] * 2
    )
    assert (
        ingest_and_get_texts(
            "feedback_pages", response_page(1, "third", fetched="2026-03-01")
        )
        == ["third"] * 2
    )
