import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from civicmill.llm import jobs
from civicmill.llm.sharding import assign_shards, measure_documents, place, write_shards
from tests.helpers import assert_same_rows, read_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text


def assert_contiguous_slots(pdf):
    for _, slots in pdf.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def relative_range(pdf, column):
    totals = pdf.assign(rows=1).groupby("shard")[column].sum()
    return (totals.max() - totals.min()) / totals.mean()


def test_placement_maximizes_dot_product_of_load_and_remaining_capacity():
    remaining_capacity = np.array([[9.0, 1.0], [1.0, 8.0], [5.0, 5.0]])
    assert place(
        np.array([[0.1, 1.0], [1.0, 0.1]]), remaining_capacity, passes=[1]
    ).tolist() == [1, 0]
    assert remaining_capacity == pytest.approx(
        np.array([[8.0, 0.9], [0.9, 7.0], [5.0, 5.0]])
    )


def test_balances_sample_and_colocates_duplicates(spark, sample_data):
    pdf = jobs.balanced_shards(spark, sample_data).toPandas()
    assert sorted(pdf["doc_id"]) == list(range(1000))
    assert set(pdf["shard"]) == set(range(16))
    assert pdf.groupby("text_crc32")["shard"].nunique().max() == 1
    assert (
        relative_range(pdf, "size") < 0.01
        and relative_range(pdf, "n_tokens") < 0.1
        and relative_range(pdf, "rows") < 0.15
    )
    assert_contiguous_slots(pdf)


@pytest.mark.parametrize("hot_rows, hot_shards", [(10_000, 8), (2000, 1)])
def test_balances_anticorrelated_loads_across_lanes_and_splits_only_oversized_groups(
    spark, hot_rows, hot_shards
):
    input_df = spark.range(30_000).selectExpr(
        "id AS doc_id",
        f"greatest(id + 1, {hot_rows}) AS text_hash",
        f"if(id < {hot_rows}, 300, 1 + pmod(hash(id), 1000)) AS size",
        "if(text_hash % 7 = 0, 3000, 1001 - size) AS n_tokens",
    )
    pdf = assign_shards(input_df, 8, lane_groups=5000).toPandas()
    assert (
        relative_range(pdf, "size") < 0.001
        and relative_range(pdf, "n_tokens") < 0.02
        and relative_range(pdf, "rows") < 0.02
    )
    assert pdf[pdf["doc_id"] < hot_rows]["shard"].nunique() == hot_shards
    assert len(pdf) == 30_000
    assert_contiguous_slots(pdf)


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {name: F.lit("own") for name in ("row", "group", "load", "shard")}
    )
    sharded_df = assign_shards(measure_documents(docs), 3)
    assert collect_sorted_tuples(
        sharded_df.select(docs.drop("shard").columns)
    ) == collect_sorted_tuples(docs.drop("shard"))
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_by_shard = [
        pq.read_table(sorted(shard_dir.glob("part-*")))["slot"].to_pylist()
        for shard_dir in tmp_path.glob("*/shard=*")
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(EDGE_CASE_ROWS)


def test_handles_null_loads_null_group_keys_and_empty_input(spark):
    input_df = spark.range(8).selectExpr(
        "id AS doc_id", "int(NULL) AS text_hash", "int(NULL) AS size", "-1 AS n_tokens"
    )
    assert collect_sorted_tuples(
        assign_shards(input_df, 2).groupBy("shard").count()
    ) == [(0, 8)]
    assert collect_sorted_tuples(
        assign_shards(input_df, 2, group_col="doc_id").groupBy("shard").count()
    ) == [(0, 4), (1, 4)]
    assert assign_shards(measure_documents(documents(spark, [])), 4).count() == 0


def test_colocates_heavily_duplicated_short_texts(spark, sample_data):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_data, "documents")]
    rows += list(enumerate(["Page not found"] * 80 + [""] * 500, start=5000))
    pdf = jobs.balanced_shards(spark, {"documents": documents(spark, rows)}).toPandas()
    assert (
        pdf.groupby("text_crc32")["shard"].nunique().max() == 1
        and not pdf["split"].any()
    )
    assert relative_range(pdf, "size") < 0.01


def test_splits_and_flags_oversized_group_with_null_ids(spark):
    rows = [
        *((doc_id, random_text(doc_id, 20)) for doc_id in range(200)),
        *[(None, random_text(0, 30))] * 200,
    ]
    pdf = jobs.balanced_shards(
        spark, {"documents": documents(spark, rows)}, shards=4
    ).toPandas()
    assert (pdf["split"] == pdf["doc_id"].isna()).all() and relative_range(
        pdf, "size"
    ) < 0.02


def test_sizes_checksums_and_assignments_match_reference_implementation(spark):
    rows = [
        *((n, random_text(n % 50, 1 + n % 50) + " é") for n in range(70)),
        (70, None),
        (71, ""),
    ]
    num_shards = 3
    text_counts = Counter((text or "").encode() for _, text in rows)
    texts = sorted(
        text_counts,
        key=lambda text: brute_force.spark_xxhash64(brute_force.spark_xxhash64(text)),
    )
    raw_loads = [
        [text_counts[text] * value for value in (len(text) + 1, len(text.split()), 1)]
        for text in texts
    ]
    loads = [
        [
            value / sum(column) * num_shards
            for value, column in zip(raw_load, zip(*raw_loads))
        ]
        for raw_load in raw_loads
    ]
    shard_by_group = {}
    order = sorted(range(len(texts)), key=lambda group: -sum(loads[group]))

    def score_placement(group: int, shard: int, size_weight: int) -> float:
        assigned_loads = [
            loads[other_group]
            for other_group, assigned_shard in shard_by_group.items()
            if assigned_shard == shard and other_group != group
        ]
        remaining_capacity = [
            1 - sum(load[dimension] for load in assigned_loads)
            for dimension in range(3)
        ]
        return sum(
            weight * load * remaining
            for weight, load, remaining in zip(
                [size_weight, 1, 1], loads[group], remaining_capacity
            )
        )

    for pass_index, size_weight in enumerate([1, 1, 32, 4096]):
        for group in order:
            shard_by_group[group] = max(
                range(num_shards),
                key=lambda shard: score_placement(group, shard, size_weight),
            )
        order = np.random.default_rng(pass_index).permutation(len(texts))
    expected, next_slot = [], Counter()
    for group, doc_id in sorted(
        (texts.index((text or "").encode()), doc_id) for doc_id, text in rows
    ):
        metrics = {
            "size": len(texts[group]) + 1,
            "text_crc32": zlib.crc32(texts[group]),
        }
        expected.append(
            {
                "doc_id": doc_id,
                **metrics,
                "shard": shard_by_group[group],
                "slot": next_slot[shard_by_group[group]],
            }
        )
        next_slot[shard_by_group[group]] += 1
    result = jobs.balanced_shards(
        spark, {"documents": documents(spark, rows)}, num_shards
    )
    assert_same_rows(result.select(*expected[0]), expected)
