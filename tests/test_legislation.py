"""Tests for legislation job outputs."""

import json

import pytest

from civicmill.plans.legislation import jobs, search
from tests.brute_force import legislation as expected
from tests.brute_force.common import group_rows
from tests.builders import notice, search_page
from tests.helpers import (
    assert_same_rows,
    read_csv_parts,
    read_csv_rows,
    read_rows,
    session_settings,
    get_shuffle_row_counts,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_rows import SEARCH_RESPONSES

HEADERS = {
    "": "row_index",
    "Title": "title",
    "Date": "document_date",
    "Institution": "institution",
    "Cellar_URI": "cellar_uri",
    "Cellar_ID": "cellar_id",
    "CELEX": "celex",
}


def test_catalogue_writes_each_run_in_order_and_overwrites_previous_output(
    spark, sample_data, odd_data, tmp_path, either_size
):
    output_dir = tmp_path / "legislation_catalogue"
    jobs.legislation_catalogue(spark, odd_data, str(tmp_path))
    assert {
        row["item"]: row["reason"] for row in read_csv_rows(output_dir / "skipped")
    } == {"r1/2": "failed", "r1/3": "malformed", "r3/1": "malformed"}

    jobs.legislation_catalogue(spark, sample_data, str(tmp_path))
    notices = expected.legislation_catalogue(sample_data)
    csv_rows_by_run = {
        path.name.removeprefix("run="): [
            list(row.items()) for row in read_csv_rows(path)
        ]
        for path in output_dir.glob("runs/run=*")
    }
    assert csv_rows_by_run == {
        page["run"]: [] for page in read_rows(sample_data, "search_responses")
    } | {
        run: [
            [(header, str(row[name])) for header, name in HEADERS.items()]
            for row in rows
        ]
        for run, rows in group_rows(notices, "run").items()
    }
    assert json.loads((output_dir / "summary.json").read_text()) == {
        "total": len(notices)
    }


def test_empty_run_writes_header_only_csv(spark, tmp_path):
    jobs.legislation_catalogue(
        spark,
        write_tables(tmp_path, search_responses=[search_page("none", 1)]),
        str(tmp_path),
    )
    assert read_csv_parts(tmp_path / "legislation_catalogue/runs/run=none") == [
        [list(HEADERS)]
    ]


def test_xml_namespace_is_configurable(spark, tmp_path):
    page = search_page("run", 1, notice("a"))
    data = write_tables(
        tmp_path,
        search_responses=[
            page | {"body": page["body"].replace("lex.example/search", "other.example")}
        ],
    )
    assert jobs.legislation_catalogue(spark, data).count() == 0
    assert (
        jobs.legislation_catalogue(
            spark, data, namespace="http://other.example"
        ).count()
        == 1
    )


def test_upsert_is_idempotent_and_order_independent(spark, odd_data, tmp_path):
    for batch_no, runs in enumerate([{"r2"}, {"r2", "", "r3"}, {"r1", "a/b=c", ""}]):
        data = write_tables(
            tmp_path / f"data-{batch_no}",
            search_responses=[page for page in SEARCH_RESPONSES if page["run"] in runs],
        )
        documents_df = jobs.legislation_upsert(
            spark, data, str(tmp_path), loads_until=[None]
        )
    assert_same_rows(documents_df, expected.legislation_upsert(odd_data))
    unidentified_df = spark.read.parquet(
        str(tmp_path / "legislation_store/unidentified")
    )
    assert collect_sorted_tuples(
        unidentified_df.select("run", "page", "notice_no")
    ) == [("r1", 1, 2)]


@pytest.mark.parametrize(("broadcast_limit", "n_shuffles"), [("10m", 0), ("-1", 1)])
def test_indexed_catalogue_shuffles_notices_at_most_once(
    spark, sample_data, broadcast_limit, n_shuffles
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        indexed_df = search.build_indexed_catalogue(
            search.read_numbered_pages(spark, sample_data, search.RESULT_NAMESPACE)
        )
        catalogue_df = indexed_df.select(
            "run", "row_index", "page", *search.NOTICE_FIELDS
        )
        assert len(get_shuffle_row_counts(catalogue_df, "notices")) == n_shuffles
        assert_same_rows(catalogue_df, expected.legislation_catalogue(sample_data))


def test_row_index_is_contiguous_across_blocks_with_duplicate_and_failed_pages(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "_PAGES_PER_BLOCK", 2)
    pages = [
        search_page("run", page, notice(f"{page}a"), notice(f"{page}b"))
        for page in (1, 1, 2, 3, 4, 4, 5, 7)
    ]
    pages = [
        page | {"status": 500} if page["page"] in (2, 3) else page for page in pages
    ] + [search_page("run", 6)]
    catalogue_df = jobs.legislation_catalogue(
        spark, write_tables(tmp_path, search_responses=pages)
    )
    assert collect_sorted_tuples(catalogue_df.select("row_index", "page")) == list(
        enumerate([1, 1, 4, 4, 5, 5])
    )
