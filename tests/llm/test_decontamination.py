import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import decontamination, jobs
from civicmill.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from civicmill.llm.statements import BENCHMARK_OVERLAP_SQL
from tests.helpers import assert_same_rows, get_executed_plan, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

# The benchmark data is synthetic.
QUESTION = random_text(20, 25)
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, "two, words"),
    (None, "END"),
    (3, None),
    (4, "?!"),
    (5, "漢字 😀"),
]
QUESTION_HALVES = " ".join(QUESTION.split()[:9]), " ".join(QUESTION.split()[9:18])
ROWS = [
    *EDGE_CASE_ROWS,
    (50, f"é {QUESTION.replace(' ', ', ').title()}! two words"),
    (51, QUESTION_HALVES[0]),
    (52, QUESTION_HALVES[1]),
]


def test_sample_overlap_matches_reference_sql_without_shuffle(spark, sample_data):
    conn = duckdb.connect()
    for table in ("documents", "benchmark"):
        conn.read_parquet(f"{sample_data}/{table}.parquet").create_view(table)
    expected = conn.sql(BENCHMARK_OVERLAP_SQL).to_arrow_table().to_pylist()
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(result_df := jobs.benchmark_overlap(spark, sample_data), expected)
    assert "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 40])
def test_edge_cases_match_brute_force_with_single_or_multiple_broadcasts(
    spark, max_broadcast_bytes
):
    docs_df = (
        documents(spark, ROWS)
        .orderBy("doc_id")
        .withColumns({"n_hit": F.lit("x"), "findings": F.lit(1)})
    )
    result_df = find_contamination(
        docs_df,
        documents(spark, BENCHMARK_ITEMS, "item_id"),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    expected = [
        {"doc_id": doc_id, "findings": 1, **brute_force.overlap(text, BENCHMARK_ITEMS)}
        for doc_id, text in ROWS
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "chain", lambda acc, value: value & np.uint64(1)
    )
    rows = ROWS[-3:] + [(60, random_text(60, 200))]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, BENCHMARK_ITEMS, "item_id")
    )
    expected = [
        {"doc_id": doc_id, **brute_force.overlap(text, BENCHMARK_ITEMS)}
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_removes_contaminated_spans_or_whole_documents(spark):
    rows = [
        (1, f"Ça va: {QUESTION}. Über TWO  words\n"),
        (2, "Clean, it is."),
        (3, None),
        (4, "end"),
    ]
    docs_df = documents(spark, rows).withColumn("spans", F.lit(0))
    benchmark_df = documents(spark, BENCHMARK_ITEMS, "item_id")
    clean_rows = [(2, "Clean, it is.", 0), (3, None, 0)]
    assert collect_sorted_tuples(remove_contaminated_spans(docs_df, benchmark_df)) == [
        (1, "Ça va: . Über \n", 0),
        *clean_rows,
        (4, "", 0),
    ]
    assert collect_sorted_tuples(drop_contaminated(docs_df, benchmark_df)) == clean_rows


def test_handles_empty_documents_or_benchmark(spark):
    assert drop_contaminated(
        documents(spark, ROWS), documents(spark, [], "item_id")
    ).count() == len(ROWS)
    assert (
        find_contamination(
            documents(spark, []), documents(spark, BENCHMARK_ITEMS, "item_id")
        ).collect()
        == []
    )


def test_chunked_benchmark_materializes_only_matches(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    items = [(i, " ".join(QUESTION.split()[3 * i :][:12])) for i in range(5)]
    docs_df = documents(spark, ROWS[-3:] * 2)
    benchmark_df = documents(spark, items, "item_id")
    result_df = find_contamination(docs_df, benchmark_df, max_broadcast_bytes=1)
    expected = [
        {"doc_id": doc_id, **brute_force.overlap(text, items)}
        for doc_id, text in ROWS[-3:] * 2
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)
    assert [(df.columns, df.count()) for df in materialized_dfs] == [
        (["digest", "findings"], 1)
    ] * 4
