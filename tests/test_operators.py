"""Unit tests for the DataFrame operators on small inputs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civicmill.operators import aggregates, filters, graphs, joins, ranking, sequences
from civicmill.operators.extraction import parse_documents
from civicmill.operators.sampling import sample_by_weight
from civicmill.operators.sets import union_batches
from tests.builders import parse_date
from tests.helpers import session_settings, collect_sorted_tuples


def test_filter_flags_treats_null_as_false(spark):
    flags = spark.createDataFrame(
        [(None, True, True), (None, False, True), (True, True, None)],
        "a boolean, b boolean, c boolean",
    )
    assert collect_sorted_tuples(
        filters.filter_flags(flags, ["a", "b"], all_of=["c"])
    ) == [(None, True, True)]


def test_date_range_includes_start_and_excludes_end(spark):
    dates = spark.createDataFrame(
        [(parse_date("2026-01-01"),), (parse_date("2026-05-01"),), (None,)], "d date"
    )
    assert collect_sorted_tuples(
        filters.filter_date_range(
            dates, "d", parse_date("2026-01-01"), parse_date("2026-05-01")
        )
    ) == [(parse_date("2026-01-01"),)]
    assert filters.filter_date_range(dates, "d", None).count() == 2


def test_classify_uses_first_match_and_recode_preserves_unknown_codes(spark):
    codes = spark.createDataFrame(
        [("b then A",), ("B",), ("c",), (None,)], "code string"
    )
    assert collect_sorted_tuples(
        filters.classify_by_substring(codes, "code", {"a": "1", "B": "2"}, "out")
    ) == [("B", "2"), ("b then A", "1")]
    labelled = filters.recode_labels(codes, "code", {"B": "it's b"}, "out")
    assert collect_sorted_tuples(labelled.select("out")) == [
        ("b then A",),
        ("c",),
        ("it's b",),
        (None,),
    ]


def test_pivot_fills_missing_values_with_zero(spark):
    long_df = spark.createDataFrame(
        [(1, "a.b", 2), (1, "a.b", 3), (2, "c", None)], "month int, name string, n int"
    )
    assert collect_sorted_tuples(
        aggregates.pivot_series(long_df, "month", "name", "n")
    ) == [(1, 5, 0), (2, 0, 0)]
    assert aggregates.pivot_series(
        long_df, "month", "name", "n", ["z", "c"]
    ).columns == ["month", "z", "c"]


def test_latest_and_earliest_per_key_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("k", 1, "old", None), ("k", 2, None, "new")],
        "key string, at int, a string, b string",
    )
    assert collect_sorted_tuples(aggregates.latest_per_key(df, ["key"], ["at"])) == [
        ("k", 2, None, "new")
    ]
    assert collect_sorted_tuples(aggregates.earliest_per_key(df, ["key"], ["at"])) == [
        ("k", 1, "old", None)
    ]


def test_head_and_union(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "n int, name string")
    union_df = union_batches(df, df.select("name", "n"))
    assert collect_sorted_tuples(
        ranking.head_rows(union_df, 3, ["name"], order_by=["n"])
    ) == [("a",), ("a",), ("b",)]


def test_lookup_preserves_left_rows_with_mismatched_key_types(spark):
    left = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key bigint, name string"
    )
    right = spark.createDataFrame([(1, "x"), (None, "y")], "key int, value string")
    expected = [(1, "a", "x"), (1, "b", "x"), (2, "c", None), (None, "d", None)]
    assert collect_sorted_tuples(joins.lookup(left, right, ["key"])) == expected
    assert (
        collect_sorted_tuples(
            joins.lookup(left, right, ["key"], salt_nulls_by=["name"])
        )
        == expected
    )


def test_as_of_join_ignores_future_rows(spark):
    left = spark.createDataFrame(
        [("k", 1), ("k", 2), ("k", 4), ("k", 9), ("k", None), ("other", 9)],
        "key string, at int",
    )
    right = spark.createDataFrame(
        [("k", 2, "first"), ("k", 5, None), ("k", 10, "later")],
        "key string, at int, value string",
    )
    values = [
        row[2]
        for row in collect_sorted_tuples(joins.join_as_of(left, right, ["key"], "at"))
    ]
    assert values == [None, "first", "first", None, None, None]


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    df = (
        spark.range(500)
        .selectExpr("if(id < 300, 'hot', string(id)) AS path", "id")
        .repartition(partitions)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = sequences.number_rows(df, ["path", "id"], "n", start=10).collect()
    assert list(map(tuple, numbered)) == [
        (*row, number) for number, row in enumerate(collect_sorted_tuples(df), start=10)
    ]


def test_running_sum_and_lag_span_block_boundaries(spark):
    positions = sorted(random.Random(1).sample(range(200), 40))
    df = spark.createDataFrame(
        [(group, position) for group in "ab" for position in positions],
        "key string, place int",
    )
    window_args = {
        "group": ["key"],
        "order_by": ["place"],
        "block": F.floor(F.col("place") / 7),
        "value": F.col("place"),
    }
    result = sequences.with_previous_value(
        sequences.with_preceding_sum(df, out="total", **window_args),
        out="before",
        **window_args
    )
    expected = list(
        zip(positions, itertools.accumulate(positions, initial=0), [None, *positions])
    )
    assert collect_sorted_tuples(result) == [
        (group, *row) for group in "ab" for row in expected
    ]


def test_parser_errors_are_captured_per_row(spark):
    df = spark.createDataFrame([("a", "2"), ("b", "x")], "key string, text string")
    valid_row, error_row = collect_sorted_tuples(
        parse_documents(df, ["key"], ["text"], lambda text: {"n": int(text)}, "n int")
    )
    assert valid_row == ("a", 2, None)
    assert error_row[:2] == ("b", None) and error_row[2].startswith("ValueError")


def make_edges_df(spark, edges):
    return spark.createDataFrame(sorted(edges), "source int, target int")


@pytest.mark.parametrize("seed", [1, 2])
def test_graph_algorithms_on_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = {tuple(rng.sample(range(120), 2)) for _ in range(100 * seed)}
    component = {node: node for edge in edges for node in edge}
    nearest_sink = {
        node: (0, node) for node in component.keys() - {source for source, _ in edges}
    }
    for _, (source, target) in itertools.product(component, edges):
        component[source] = component[target] = min(
            component[source], component[target]
        )
        if target in nearest_sink:
            candidate = (nearest_sink[target][0] + 1, nearest_sink[target][1])
            nearest_sink[source] = min(nearest_sink.get(source, candidate), candidate)

    edges_df = make_edges_df(spark, edges)
    assert collect_sorted_tuples(graphs.connected_components(edges_df)) == sorted(
        pair for pair in component.items() if pair[0] != pair[1]
    )
    assert collect_sorted_tuples(graphs.nearest_sinks(edges_df)) == sorted(
        (node, *nearest) for node, nearest in nearest_sink.items() if nearest[0]
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_materialize = graphs.materialize_measured
    monkeypatch.setattr(
        graphs,
        "materialize_measured",
        lambda df, **metrics: iterations.append(1)
        or original_materialize(df, **metrics),
    )
    chain = make_edges_df(spark, [(node + 1, node) for node in range(500)])
    assert collect_sorted_tuples(graphs.nearest_sinks(chain)) == [
        (node, node, 0) for node in range(1, 501)
    ]
    assert collect_sorted_tuples(graphs.connected_components(chain)) == [
        (node, 0) for node in range(1, 501)
    ]
    assert len(iterations) <= 24


def test_deep_dag_bounds_iterations_and_materialized_rows(spark, monkeypatch):
    row_counts = []
    original_materialize = graphs.materialize_measured

    def spy_materialize(df, **metrics):
        materialized_df, observed = original_materialize(
            df, rows=F.count("*"), **metrics
        )
        row_counts.append(observed["rows"])
        return materialized_df, observed

    monkeypatch.setattr(graphs, "materialize_measured", spy_materialize)
    edges_df = make_edges_df(
        spark,
        [
            (node, node + step)
            for node in range(400)
            for step in (1, 2)
            if node + step <= 400
        ],
    )
    assert collect_sorted_tuples(graphs.nearest_sinks(edges_df)) == [
        (node, (401 - node) // 2, 400) for node in range(400)
    ]
    assert len(row_counts) <= 20 and sum(row_counts) <= 16 * 400


def test_weighted_sample_matches_weights_regardless_of_partitioning(spark):
    rows = [
        ("g", "heavy", 6 << 32),
        ("g", "twice", 1 << 32),
        ("g", "twice", 1 << 32),
        ("g", None, 2 << 32),
        ("lone", "only", 1),
    ]
    df = spark.createDataFrame(rows, "key string, name string, weight bigint")
    sample = collect_sorted_tuples(
        sample_by_weight(df, "key", "weight", 3000, seed=7, buckets=2)
    )

    assert sorted(row[:2] for row in sample) == [
        (number, key) for number in range(1, 3001) for key in ("g", "lone")
    ]
    frequencies = {
        name: count / 3000 for name, count in Counter(row[2] for row in sample).items()
    }
    assert frequencies == pytest.approx(
        {"heavy": 0.6, "twice": 0.2, None: 0.2, "only": 1}, abs=0.03
    )
    assert (
        collect_sorted_tuples(
            sample_by_weight(
                df.repartition(3), "key", "weight", 3000, seed=7, buckets=2
            )
        )
        == sample
    )
    assert (
        collect_sorted_tuples(
            sample_by_weight(df, "key", "weight", 3000, seed=8, buckets=2)
        )
        != sample
    )
