import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicmill.llm import jobs
from civicmill.llm.batches import lengths_to_offsets
from civicmill.llm.periodic_runs import find_periodic_runs, scan_lags, stable_segments
from civicmill.llm.statements import PERIODIC_RUN_REPORT_SQL
from tests.helpers import assert_same_rows, get_executed_plan, collect_dicts
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

PHRASES = st.lists(
    st.tuples(st.lists(st.integers(0, 9), min_size=1, max_size=7), st.integers(1, 5)),
    max_size=6,
)
TEXTS = st.lists(
    PHRASES.map(
        lambda parts: [word for phrase, repeats in parts for word in phrase * repeats]
    ),
    min_size=1,
)


def make_nested_split_words(num_pairs: int) -> list[int]:
    """Return word IDs that force deep recursion: unique words occur only near the ends, and each split exposes another."""
    return [word for i in range(num_pairs) for word in (i + 1, i)]


def split_recursively(
    words: list[int], start: int, end: int, min_words: int
) -> list[tuple[int, int]]:
    if end - start < min_words:
        return []
    counts = Counter(words[start:end])
    for split_pos in (pos for pos in range(start, end) if counts[words[pos]] == 1):
        return split_recursively(
            words, start, split_pos, min_words
        ) + split_recursively(words, split_pos + 1, end, min_words)
    return [(start, end)]


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.integers(2, 14), st.integers(0, 40))
def test_segments_and_runs_match_reference_implementations(texts, min_words, depth):
    texts[0] = (
        [word + 10 for word in make_nested_split_words(depth)] + texts[0] + [depth + 10]
    )
    words = [word for text in texts for word in text]
    word_ids = np.array(words, np.int64)
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    starts, ends = stable_segments(word_ids, offsets, min_words)
    assert list(zip(starts, ends)) == [
        segment
        for span in zip(offsets, offsets[1:])
        for segment in split_recursively(words, *span, min_words)
    ]
    assert list(zip(*scan_lags(word_ids, starts, ends, min_words))) == [
        (offset + start, length, period)
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force.periodic_runs(text, min_words)
    ]


def test_report_matches_brute_force(spark):
    fibonacci = ["a"], ["a", "b"]
    while len(fibonacci[1]) < 600:
        fibonacci = fibonacci[1], fibonacci[1] + fibonacci[0]
    texts = [
        " ".join(fibonacci[1]),
        " ".join("ab"[i.bit_count() % 2] for i in range(2048)),
        "x " * 11,
        "x\t" * 12,
        "Go go " * 6 + "é è " * 13,
        f"{'a b ' * 7}stop {'c d ' * 7}",
        f"{random_text(1, 30)} {(random_text(2, 40) + ' ho' * 13 + chr(10)) * 3} {random_text(3, 9)}\n",
        *(
            " ".join(random.Random(seed).choices("ab", [5, 1], k=300))
            for seed in range(10)
        ),
    ]
    rows = [
        *(row for row in EDGE_CASE_ROWS if len(row[1] or "") < 100_000),
        *enumerate(texts, 100),
    ]
    expected = [
        {"doc_id": doc_id} | brute_force.run_report(brute_force.words(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        jobs.periodic_run_report(spark, {"documents": documents(spark, rows)}), expected
    )


def test_overlapping_runs_and_edge_cases_match_reference_sql(spark):
    texts = [
        None,
        "",
        " ",
        "x " * 11,
        "x " * 12,
        "a b c d e f " * 2,
        "a b c d e f g " * 2,
        "a b c d e " * 2 + "a b",
    ]
    texts += [
        " ".join(random.Random(seed).choices("ab", [5, 1], k=300)) for seed in range(20)
    ]
    docs = documents(spark, list(enumerate(texts)))
    with duckdb.connect() as conn:
        conn.register("documents", docs.toArrow())
        expected = conn.sql(PERIODIC_RUN_REPORT_SQL).to_arrow_table().to_pylist()
    assert max(row["n_runs"] for row in expected) > 10
    assert_same_rows(jobs.periodic_run_report(spark, {"documents": docs}), expected)


def test_collapsing_runs_preserves_whitespace_and_other_columns(spark):
    rows = [
        (1, " Menu:\n" + "Home | News\n" * 5 + "\nBody  text. "),
        (2, None),
        (3, ""),
        (4, " as\t it is "),
    ]
    docs = documents(spark, rows).withColumns(
        {"runs": F.lit("old"), "found": F.lit(1), "row": F.lit(2)}
    )
    result = find_periodic_runs(docs)
    assert result.columns == [
        "doc_id",
        "text",
        "found",
        "row",
        "runs",
        "n_dropped",
        "collapsed",
    ]
    collapsed = dict(result.select("doc_id", "collapsed").collect())
    assert collapsed == dict(rows) | {1: " Menu:\nHome | News\n\nBody  text. "}


def test_scans_very_long_texts_without_truncation(spark):
    period = [f"w{i}" for i in range(40_000)]
    texts = ["la " * 150_000, " ".join(period * 2 + period[:7])]
    texts += [
        " ".join(map(str, make_nested_split_words(50_000))),
        random_text(1, 70_000),
    ]
    result = (
        find_periodic_runs(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .select("runs")
    )
    assert [
        [tuple(run.values()) for run in row["runs"]] for row in collect_dicts(result)
    ] == [[(0, 150_000, 1)], [(0, 80_007, 40_000)], [], []]


def test_plan_has_one_arrow_udf_and_no_shuffle(spark, sample_data):
    plan = get_executed_plan(jobs.periodic_run_report(spark, sample_data))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_empty_input_returns_no_runs_and_invalid_min_words_raises(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        find_periodic_runs(documents(spark, []), min_words=1)
