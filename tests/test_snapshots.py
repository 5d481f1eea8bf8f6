"""Tests for selecting the current snapshot of each URL, before or after parsing."""

import datetime as dt
import random

import pytest

from civicmill.operators import partitioning
from civicmill.operators.snapshots import (
    select_current_pages,
    parse_current_pages,
    parse_snapshots,
)
from civicmill.sources.tables import table_schema
from tests.helpers import get_executed_plan, collect_sorted_tuples


@pytest.fixture(autouse=True)
def large_tables(monkeypatch) -> None:
    monkeypatch.setattr(partitioning, "_SMALL_BYTES", 0)


def make_snapshots_df(spark, rows):
    timestamped_rows = [
        (url, day and dt.datetime(2026, 1, day), html) for url, day, html in rows
    ]
    return spark.createDataFrame(timestamped_rows, table_schema("profile_pages"))


def whole_page(_url: str, html: str) -> dict:
    return {"page": html}


def test_parses_only_current_snapshot_per_url(spark):
    rows = [
        (f"u{url}", day, None if day == 9 else f"{url} on {day}")
        for url in range(30)
        for day in range(1, 10)
    ]
    parse_count = spark.sparkContext.accumulator(0)

    def spy_parse(_url: str, html: str) -> dict:
        parse_count.add(1)
        return {"page": html}

    current_df = parse_current_pages(
        make_snapshots_df(spark, rows), spy_parse, "page string"
    )
    assert {row.url: row.page for row in current_df.collect()} == {
        f"u{url}": f"{url} on 8" for url in range(30)
    }
    assert parse_count.value == 30


def test_deduplicating_before_or_after_parsing_gives_same_result(spark):
    rng = random.Random(1)
    urls = [None, "", *map(str, range(40))]
    keys = [
        (url, day)
        for url in urls
        for day in rng.sample([None, *range(1, 9)], rng.randrange(1, 8))
    ]
    rows = [(url, day, rng.choice([None, f"{url} on {day}"])) for url, day in keys]
    snapshots = make_snapshots_df(spark, rows + rows[::3]).selectExpr(
        "*", "1 AS newest"
    )
    current_df = parse_current_pages(snapshots, whole_page, "page string")
    assert "Join" in get_executed_plan(current_df)
    assert collect_sorted_tuples(current_df) == collect_sorted_tuples(
        select_current_pages(parse_snapshots(snapshots, whole_page, "page string"))
    )


def test_skips_join_when_each_url_has_one_snapshot(spark):
    snapshots = make_snapshots_df(spark, [(f"u{url}", 1, "page") for url in range(30)])
    assert "Join" not in get_executed_plan(
        parse_current_pages(snapshots, whole_page, "page string")
    )
