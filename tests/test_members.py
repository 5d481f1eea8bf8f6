"""Tests for member job outputs. All members are synthetic."""

import json

from civicmill.plans.members import jobs
from tests.brute_force import members as expected
from tests.builders import member, member_feed, parse_timestamp, snapshot
from tests.helpers import (
    assert_same_rows,
    read_csv_rows,
    collect_sorted_tuples,
    write_tables,
)
from tests.odd_rows import MEMBER_FEEDS, PROFILES_URL


def test_directory_export_includes_all_feed_fields(spark, odd_data, tmp_path):
    jobs.member_directory(spark, odd_data, str(tmp_path))
    output_dir = tmp_path / "member_directory"
    members = expected.member_directory(odd_data)
    csv_rows = sorted(
        read_csv_rows(output_dir / "members"),
        key=lambda row: (int(row["feed_id"]), int(row["member_no"])),
    )

    header_to_column = {
        "fullName": "full_name",
        "urlName": "url_name",
        "email": "email",
    }
    assert [[row[header] for header in header_to_column] for row in csv_rows] == [
        [row[name] or "" for name in header_to_column.values()] for row in members
    ]
    assert {row["seat"] for row in csv_rows} == {"", "4"}
    assert {row["email_2"] for row in csv_rows} == {"", "x"}
    assert {
        row["item"]: row["reason"] for row in read_csv_rows(output_dir / "skipped")
    } == {"6": "failed", "7": "malformed"}
    assert json.loads((output_dir / "summary.json").read_text()) == {
        "total": len(members),
        "with_email": 6,
    }


def test_extra_fields_become_columns(spark, tmp_path):
    extra_fields_xml = "".join(f"<f{i}>{i}</f{i}>" for i in range(250))
    feeds = [
        member_feed(
            1,
            "2026-01-01",
            member(1, extra=f"<a.b>1</a.b>{extra_fields_xml}"),
            member(2, extra="<A.B>3</A.B>"),
        )
    ]
    jobs.member_records(
        spark, write_tables(tmp_path, member_feeds=feeds), str(tmp_path)
    )
    members_df = spark.read.parquet(str(tmp_path / "member_records/members"))
    assert collect_sorted_tuples(
        members_df.select("`a.b_2`", "`A.B`", *[f"f{i}" for i in range(250)])
    ) == [
        ("1", None, *map(str, range(250))),
        (None, "3", *[None] * 250),
    ]


def test_directory_export_preserves_raw_ids(spark, tmp_path):
    data = write_tables(
        tmp_path,
        member_feeds=[member_feed(1, "2026-01-01", member("A-17"))],
        profile_pages=[],
    )
    assert jobs.member_directory(spark, data, str(tmp_path)).first().member_id is None
    assert [
        row["id"] for row in read_csv_rows(tmp_path / "member_directory/members")
    ] == ["A-17"]


def test_reads_feeds_from_xml_folder(spark, tmp_path):
    (tmp_path / "list.xml").write_text(
        f"\ufeff<meps>{member(7, 'Éva KOR')}</meps>", encoding="utf-8"
    )
    urls_df = jobs.member_profile_urls(
        spark, {"member_feeds": str(tmp_path)}, base_url="https://other.example"
    )
    assert [row.profile_url for row in urls_df.collect()] == [
        "https://other.example/7/EVA_KOR/home"
    ]


def test_history_is_idempotent_and_order_independent(spark, odd_data, tmp_path):
    for batch_no, feed_indices in enumerate(
        [(4, 0), (3, 1, 4), range(len(MEMBER_FEEDS))]
    ):
        data = write_tables(
            tmp_path / f"data-{batch_no}",
            member_feeds=[MEMBER_FEEDS[i] for i in feed_indices],
        )
        history_df = jobs.member_history(spark, data, str(tmp_path), loads_until=[None])
    assert_same_rows(history_df, expected.member_history(odd_data))


def test_reports_missing_email_reasons_and_malformed_pages(spark, tmp_path):
    def make_page(member_id, html, url_name="ANA_VERD", fetched_at="2026-01-10"):
        return snapshot(f"{PROFILES_URL}/{member_id}/{url_name}/home", html, fetched_at)

    # The numeric character reference is too long to parse as an integer.
    malformed_html = f'<a class="link_email" href="&#{"9" * 5000};">'
    pages = [
        *[
            make_page(3, None),
            make_page(4, "<a class=link_email>"),
            make_page(4, None, fetched_at="2026-02-01"),
        ],
        *[make_page(5, ""), make_page(6, malformed_html)],
        make_page(7, "<a class=link_email href=mailto:a@parliament.example>"),
        *[
            make_page(1, "", "B"),
            make_page(1, "", "A"),
            make_page(1, None, "C", "2026-03-01"),
            make_page("01", "", "D", "2026-03-01"),
        ],
        *[
            make_page(5, "", "OLD", "2025-01-01"),
            make_page(5, "", "OLDER", "2024-01-01"),
            make_page(20, ""),
        ],
    ]
    feed = member_feed(
        1,
        "2026-01-01",
        member("x"),
        member(1, "Ana"),
        *map(member, (2, 3, 4, 5, 5, 6, 7)),
    )
    data = write_tables(tmp_path, member_feeds=[feed], profile_pages=pages * 2)
    gaps_df = jobs.member_email_gaps(spark, data, str(tmp_path)).orderBy("member_no")
    assert [tuple(row)[-3:] for row in gaps_df.collect()] == [
        ("no_id", None, None),
        ("no_url_name", None, f"{PROFILES_URL}/1/A/home"),
        ("not_fetched", None, None),
        ("load_failed", parse_timestamp("2026-01-10"), None),
        ("unusable_link", parse_timestamp("2026-02-01"), None),
        *[("no_link", parse_timestamp("2026-01-10"), f"{PROFILES_URL}/5/OLD/home")] * 2,
        ("no_link", parse_timestamp("2026-01-10"), None),
    ]
    jobs.member_directory(spark, data, str(tmp_path), csv_file="all.csv")
    assert len((tmp_path / "member_directory/all.csv").read_text().splitlines()) == 10
    for job in ("member_email_gaps", "member_directory"):
        [row] = read_csv_rows(tmp_path / job / "skipped")
        assert (row["item"], row["reason"]) == (
            f"{PROFILES_URL}/6/ANA_VERD/home",
            "malformed",
        )
        assert "Error" in row["message"]
