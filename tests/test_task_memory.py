"""Tests that tasks process documents in size-bounded batches. All documents are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicmill.operators import partitioning
from civicmill.operators.extraction import SLICE_BYTES, slice_batches, parse_documents
from civicmill.plans.consultations import attachments, details, listings
from civicmill.plans.debates import jobs, records
from civicmill.plans.legislation import search
from civicmill.plans.overview import mentions
from civicmill.session import PYTHON_BATCH_BYTES
from civicmill.sources.documents import write_documents
from civicmill.sources.files import scan_files, scan_large_csv


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session with Spark's default batch sizes and small-table repartitioning disabled."""
    monkeypatch.setattr(partitioning, "_SMALL_BYTES", 0)
    return spark.newSession()


@pytest.fixture
def oversized(session, monkeypatch):
    """Return an accumulator counting ``mapInArrow`` input and output batches that exceed their byte limit."""
    dataframe_cls = type(session.range(0))
    oversized_count = session.sparkContext.accumulator(0)
    map_in_arrow = dataframe_cls.mapInArrow

    def track_sizes(batches, max_bytes):
        for batch in batches:
            oversized_count.add(int(batch.nbytes > 1.2 * max_bytes))
            yield batch

    def tracked_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df,
            lambda it: track_sizes(
                func(track_sizes(it, PYTHON_BATCH_BYTES)), SLICE_BYTES
            ),
            schema,
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", tracked_map_in_arrow)
    return oversized_count


def make_long_texts(session, prefix="", suffix=""):
    """Build one partition of 160 rows, each with a 100,000-character ``text`` wrapped in the given markup."""
    text = F.concat(F.lit(prefix), F.repeat(F.lit("a"), 100_000), F.lit(suffix))
    return session.range(160, numPartitions=1).select("id", text.alias("text"))


def test_slice_batches_preserves_row_order_and_keeps_oversized_row_intact():
    texts = ["a" * 3 * SLICE_BYTES, None, *(str(i) * 20_000 for i in range(100)), ""]
    slices = list(slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert slices[0].num_rows == 1 and all(
        batch.nbytes <= SLICE_BYTES for batch in slices[1:]
    )


def test_documents_are_parsed_in_bounded_batches(session, oversized):
    def parse(doc_id, text):
        return {"copy": f"{doc_id}{text}"}

    parsed_df = parse_documents(
        make_long_texts(session), ["id"], ["id", "text"], parse, "copy string"
    )
    assert parsed_df.filter("copy = concat(id, repeat('a', 100000))").count() == 160
    assert oversized.value == 0


def make_long_debates(session):
    texts_df = make_long_texts(
        session, "<CHAPTER><INTERVENTION><PARA>", "</PARA></INTERVENTION></CHAPTER>"
    )
    return {
        "debate_files": texts_df.selectExpr(
            "concat(id, '.xml') AS path", "binary(text) AS content"
        )
    }


def test_speeches_are_read_in_bounded_batches(session, oversized):
    assert (
        records.read_speeches(session, make_long_debates(session))
        .filter("length(text) = 100000")
        .count()
        == 160
    )
    assert oversized.value == 0


def test_documents_are_written_in_bounded_batches(session, oversized, tmp_path):
    documents_df = make_long_texts(session).selectExpr(
        "concat(id, '.txt') AS name", "text"
    )
    manifest_df = write_documents(
        documents_df, str(tmp_path), "name", "text", carry=["name", "text"]
    )
    assert (
        manifest_df.filter("name = file_name AND n_bytes = length(text)").count() == 160
    )
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [100_000] * 160
    assert oversized.value == 0


def test_speech_lengths_are_computed_in_bounded_batches(session, oversized):
    (stats,) = jobs.approx_speech_length(session, make_long_debates(session)).collect()
    assert (stats.n_speeches, stats.p50_length, oversized.value) == (160, 100_000, 0)


def test_search_pages_are_parsed_in_bounded_batches(session, oversized):
    texts_df = make_long_texts(
        session,
        f'<found xmlns="{search.RESULT_NAMESPACE}"><result>',
        "</result></found>",
    )
    pages_df = search.parse_each_page(
        texts_df.selectExpr("id AS page", "200 AS status", "text AS body")
    )
    assert (pages_df.filter("results = 1").count(), oversized.value) == (160, 0)


def test_listing_pages_are_parsed_in_bounded_batches(session, oversized):
    pages_df = make_long_texts(session, "<p>").selectExpr(
        "'run' AS run", "id AS page", "'' AS url", "text AS html"
    )
    assert (
        listings.parse_each_listing(pages_df).filter("NOT has_next").count(),
        oversized.value,
    ) == (160, 0)


def test_attachments_are_extracted_in_bounded_batches(session, oversized):
    files_df = make_long_texts(session, "%PDF-", "%%EOF").selectExpr(
        "string(id) AS path", "binary(text) AS content"
    )
    texts_df = attachments.extract_document_text(
        files_df, {"plain": lambda content: [content[5:-5].decode()]}
    )
    assert (texts_df.filter("length(text) = 100000").count(), oversized.value) == (
        160,
        0,
    )


def make_long_responses(session, suffix=""):
    quote_prefix = (
        '<div class="ecl-blockquote__body"><p class="ecl-blockquote__citation"><span>'
    )
    pages_df = make_long_texts(session, quote_prefix, f"{suffix}</span></div>")
    return pages_df.selectExpr(
        "string(id) AS url", "timestamp_ntz'2026-01-10' AS fetched_at", "text AS html"
    )


def test_response_pages_are_parsed_in_bounded_batches(session, oversized):
    parsed_df = details.parse_each_snapshot(make_long_responses(session))
    assert (
        parsed_df.filter("length(feedback_text) = 100000").count(),
        oversized.value,
    ) == (160, 0)


def test_citations_at_the_end_of_long_responses_are_found_in_bounded_memory(
    session, oversized
):
    parsed_df = details.parse_each_snapshot(
        make_long_responses(session, " Regulation (EU) 2020/12")
    )
    matched_df = parsed_df.filter(mentions.celex_numbers("feedback_text") == "32020R12")
    assert (matched_df.count(), oversized.value) == (160, 0)


def test_large_csv_is_read_in_bounded_batches(session, oversized, tmp_path):
    text = "a" * 10_000 + "\n" + "b" * 10_000
    (tmp_path / "texts.csv").write_text(
        "id,text\n" + "".join(f'{i},"{text}"\n' for i in range(200))
    )
    rows = (
        scan_large_csv(session, str(tmp_path), "id int, text string")
        .select("row_no", "record.*")
        .collect()
    )
    assert sorted(rows) == [(i + 1, i, text) for i in range(200)]
    assert oversized.value == 0


def test_scan_files_bounds_batch_size_and_keeps_oversized_file_intact(
    session, oversized, tmp_path
):
    sizes = {f"{i}.txt": 700_000 for i in range(6)} | {
        "empty.txt": 0,
        "large.txt": SLICE_BYTES + 1,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"a" * size)
    rows = (
        scan_files(session, str(tmp_path))
        .selectExpr("path", "length(content)")
        .collect()
    )
    assert (sorted(rows), oversized.value) == (sorted(sizes.items()), 0)
