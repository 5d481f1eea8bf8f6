import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import jobs, quality_rules
from civicmill.llm.quality_rules import (
    RuleStats,
    apply_rules,
    order_rules,
    plan_cascade,
)
from civicmill.llm.statements import QUALITY_RULE_VERDICTS_SQL
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


def test_sample_matches_reference_sql_and_labels_without_python_udf_or_shuffle(
    spark, sample_data
):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
    result = jobs.quality_rule_verdicts(spark, sample_data)
    assert_same_rows(
        result, conn.sql(QUALITY_RULE_VERDICTS_SQL).to_arrow_table().to_pylist()
    )
    plan = get_executed_plan(result)
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))

    passed_by_doc = {
        row.doc_id: row.kept for row in result.collect() if not row.base_failed
    }
    labels = [
        row
        for row in read_rows(sample_data, "labels")
        if row["doc_id"] in passed_by_doc
    ]
    assert (
        np.mean([passed_by_doc[row["doc_id"]] for row in labels if row["quality"]])
        >= 0.99
    )
    assert (
        np.mean([passed_by_doc[row["doc_id"]] for row in labels if not row["quality"]])
        <= 0.05
    )


def test_computes_edge_case_metrics_and_each_rule_rejects_its_violation(spark):
    cases = {
        "too_short": random_text(1, 49),
        "repeated_phrases": " ".join([random_text(1, 40)] * 2),
        "repeated_lines": "\n".join([random_text(1, 90), *["menu"] * 9]),
        "odd_word_length": " ".join(word * 7 for word in random_text(1, 60).split()),
        "many_symbols": random_text(1, 60).replace(" ", "# "),
        "mostly_capitals": random_text(1, 60).upper(),
        "mostly_digits": " ".join(map(str, range(100, 160))),
        None: random_text(1, 50),
    }
    rows = EDGE_CASE_ROWS + list(enumerate(cases.values(), 100))
    docs = documents(spark, rows).withColumns(
        {"n_words": F.lit("x"), "kept": F.lit("x"), "row": F.lit(1)}
    )
    expected = [
        {"doc_id": doc_id, "row": 1, **brute_force.text_metrics(text)}
        for doc_id, text in rows
    ]
    result = apply_rules(docs, report=list(brute_force.text_metrics("")))
    assert_same_rows(result.select(*expected[0]), expected)
    rule_results = result.filter("doc_id >= 100 OR doc_id = -2").select(
        "doc_id", "rejected_by", "kept"
    )
    assert collect_sorted_tuples(rule_results) == [
        (doc_id, name, not name)
        for doc_id, name in [(-2, "too_short"), *enumerate(cases, 100)]
    ]


def test_orders_rules_by_conditional_rejection_rate_per_cost():
    outcome_counts = {
        frozenset({"cheap", "twin"}): 40,
        frozenset({"costly"}): 45,
        frozenset({"rare"}): 6,
        frozenset(): 9,
    }
    steps = order_rules(
        {"costly": 30.0, "twin": 1.5, "rare": 1.0, "cheap": 1.0}, outcome_counts
    )
    assert [step.rule for step in steps] == ["cheap", "rare", "costly", "twin"]
    assert [step.rejection for step in steps] == pytest.approx([0.4, 0.1, 45 / 54, 0])


def test_orders_equally_selective_rules_by_measured_cost(spark):
    rules = {
        "slow": lambda metrics: (F.sha2(F.repeat(metrics["text"], 100_000), 512) != "")
        & (metrics["n_words"] > 5),
        "fast": lambda metrics: metrics["n_words"] > 5,
    }
    steps = plan_cascade(
        documents(
            spark,
            [(doc_id, random_text(doc_id, doc_id % 10 + 1)) for doc_id in range(20)],
        ),
        rules,
    )
    assert [(step.rule, step.rejection) for step in steps] == [
        ("fast", 0.5),
        ("slow", 0),
    ]


def test_rule_evaluation_short_circuits_on_first_rejection(spark, monkeypatch):
    rules = {
        "fails_on_empty": lambda metrics: 1 / metrics["n_words"] > 0.9,
        "empty": lambda metrics: metrics["text"] == "",
    }
    monkeypatch.setattr(
        quality_rules,
        "plan_cascade",
        lambda *_: [RuleStats("empty", 1, 0.5), RuleStats("fails_on_empty", 1, 0)],
    )
    result = apply_rules(
        documents(spark, [(1, None), (2, "one"), (3, "one two")]), rules
    )
    assert collect_sorted_tuples(result.select("doc_id", "rejected_by")) == [
        (1, "empty"),
        (2, "fails_on_empty"),
        (3, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(documents(spark, [])).collect() == []
