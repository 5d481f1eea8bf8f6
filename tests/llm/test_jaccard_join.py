import itertools
import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civicmill.llm import jaccard_join, jobs
from civicmill.llm.jaccard_join import jaccard_groups, compute_text_signatures
from civicmill.llm.shingle_sets import prefix_signatures, build_shingle_sets
from civicmill.llm.statements import (
    SIMILAR_TEXT_GROUPS_SQL,
    SIMILAR_TEXT_LINK_COUNTS_SQL,
)
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    read_rows,
    collect_sorted_tuples,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, VOCABULARY, documents, random_text


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices(
            VOCABULARY[:6], k=rng.randrange(2)
        )
    return " ".join(words)


def compute_signatures(
    texts: list[str], width: int, class_levels: list[int], threshold: Fraction
) -> list[dict]:
    shingle_sets = build_shingle_sets(pa.array(texts), width)
    counts = Counter(shingle_sets.hashes.tolist())
    frequency_levels = np.array(
        [(counts[value] - 1).bit_length() for value in shingle_sets.hashes.tolist()],
        np.uint8,
    )
    size_bounds = [{} for _ in texts]
    for text_index, signature, max_size in zip(
        *prefix_signatures(
            shingle_sets, frequency_levels, np.array(class_levels), threshold
        )
    ):
        size_bounds[text_index][signature] = max_size
    return size_bounds


@settings(max_examples=300, deadline=None)
@given(
    st.integers(0),
    st.integers(1, 90),
    st.integers(1, 3),
    st.integers(20, 100),
    st.lists(st.integers(0, 4), max_size=3),
)
def test_similar_sets_always_share_a_signature_within_size_bounds(
    seed, length, width, percent, class_levels
):
    rng = random.Random(seed)
    texts = [
        apply_random_edits(random_text(seed, length), rng.randrange(8), rng)
        for _ in range(14)
    ]
    size_bounds = compute_signatures(
        texts, width, sorted(class_levels), Fraction(percent, 100)
    )
    shingle_sets = [brute_force.shingles(text, width) for text in texts]
    for (a, bounds_a), (b, bounds_b) in itertools.combinations(
        zip(shingle_sets, size_bounds), 2
    ):
        if a and 100 * len(a & b) >= percent * len(a | b):
            assert any(
                bounds_a[signature] >= len(b) and bounds_b[signature] >= len(a)
                for signature in bounds_a.keys() & bounds_b.keys()
            )


def test_combining_frequent_shingles_reduces_candidate_pairs():
    texts = [
        random_text(seed, 40, [f"w{i}" for i in range(400)]) for seed in range(400)
    ]

    def count_candidate_pairs(class_levels: list[int]) -> int:
        signatures = compute_signatures(texts, 1, class_levels, Fraction(9, 10))
        return sum(
            not a.keys().isdisjoint(b) for a, b in itertools.combinations(signatures, 2)
        )

    assert (
        10 * count_candidate_pairs([1, 2])
        < 3 * count_candidate_pairs([1])
        < count_candidate_pairs([])
    )


def test_long_shingles_from_large_vocabulary_do_not_collide():
    text = " ".join(f"w{i}" for i in range(5000))
    assert build_shingle_sets(
        pa.array([f"{text} {text}", "w1 w2", ""]), 13
    ).sizes.tolist() == [5000, 1, 0]


def test_sample_groups_match_reference_sql(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = conn.sql(SIMILAR_TEXT_GROUPS_SQL).to_arrow_table().to_pylist()
    assert any(row["component_id"] != row["doc_id"] for row in expected)
    assert_same_rows(jobs.similar_text_groups(spark, sample_data), expected)


def test_sample_link_counts_match_reference_sql(spark, sample_data):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = conn.sql(SIMILAR_TEXT_LINK_COUNTS_SQL).to_arrow_table().to_pylist()
    assert any(row["n_links"] > 1 for row in expected)
    link_counts_df = jobs.similar_text_groups(spark, sample_data, count_links=True)
    assert_same_rows(link_counts_df.select("doc_id", "n_links"), expected)


def test_counts_each_link_once_across_buckets_and_tiles(spark):
    rng = random.Random(4)
    texts = [random_text(5, 70), random_text(5, 60), random_text(6, 8)]
    for _ in range(300):
        texts.append(
            apply_random_edits(
                rng.choice(texts[: rng.choice([3, 300])]), rng.randrange(4), rng
            )
        )
    rows = [
        *enumerate([*texts, "two\nwords", "TWO  words", " ", " "], 1000),
        *EDGE_CASE_ROWS,
    ]
    shingle_sets = [brute_force.shingles(text, 3) for _, text in rows]
    expected = [
        (
            {
                "doc_id": doc_id,
                "n_links": sum(
                    10 * len(shingles & other) >= 8 * len(shingles | other)
                    for other in shingle_sets
                )
                - 1,
            }
            if shingles
            else {"doc_id": doc_id, "n_links": 0}
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["copies", "n_links"], F.lit("clash"))
    )
    link_counts_df = jaccard_groups(
        docs_df, 3, 0.8, class_limits=(2, 16), tile_bytes=12_000, count_links=True
    )
    assert_same_rows(link_counts_df.select("doc_id", "n_links"), expected)
    assert (
        jaccard_groups(docs_df.limit(0), count_links=True).select("n_links").collect()
        == []
    )


def test_groups_match_all_pairs_comparison(spark, data_root):
    rng = random.Random(3)
    numbered_words = [f"n{i}" for i in range(200)]
    rows = [
        (100 + row["doc_id"], row["text"])
        for row in read_rows(data_root / "sf0.001", "documents")
    ] + EDGE_CASE_ROWS
    texts = [
        *(" ".join(numbered_words[start : start + 60]) for start in range(0, 60, 3)),
        *(" ".join(numbered_words[150:end]) for end in (159, 161, 162)),
        *(
            apply_random_edits(random_text(9, 120), rng.randrange(6), rng)
            for _ in range(40)
        ),
        *[
            "two\nwords",
            "TWO  words",
            "two",
            "words two",
            "ÉCOLE",
            "école",
            " ",
            random_text(1, 69_000),
        ],
    ]
    rows += list(enumerate(texts, 1000))
    docs_df = documents(spark, rows).withColumns(
        dict.fromkeys(["id", "digest", "node", "n_shingles"], F.lit("clash"))
    )
    assert_same_rows(
        jobs.similar_text_groups(spark, {"documents": docs_df}),
        brute_force.jaccard_groups(rows),
    )


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 80)])
def test_preserves_links_across_tiles_of_skewed_bucket(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_BLOCK_BYTES", 20_000)
    rng = random.Random(width)
    texts = [random_text(5, 70), random_text(5, 60), random_text(6, 8)]
    for _ in range(400):
        texts.append(
            apply_random_edits(
                rng.choice(texts[: rng.choice([3, 400])]), rng.randrange(1, 4), rng
            )
        )
    rows = list(enumerate(texts))
    groups_df = jaccard_groups(
        documents(spark, rows),
        width,
        percent / 100,
        class_limits=(2, 16),
        tile_bytes=12_000,
    )
    assert_same_rows(groups_df, brute_force.jaccard_groups(rows, width, percent))


def test_skips_cross_tile_comparisons_when_already_connected(spark, monkeypatch):
    base_words = random_text(7, 200).split()
    tile_pair_dfs = []
    original_open_tile_pairs = jaccard_join._CandidateVerifier._open_tile_pairs

    def spy_open_tile_pairs(verifier, skewed_buckets):
        tile_pair_dfs.append(original_open_tile_pairs(verifier, skewed_buckets))
        return tile_pair_dfs[-1]

    monkeypatch.setattr(
        jaccard_join._CandidateVerifier, "_open_tile_pairs", spy_open_tile_pairs
    )
    texts = [
        " ".join([*base_words[: i % 200], f"x{i}", *base_words[i % 200 :]])
        for i in range(1500)
    ]
    groups_df = jaccard_groups(
        documents(spark, list(enumerate(texts + texts[:1] * 1500))), tile_bytes=50_000
    )
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 3000)
    ]
    assert tile_pair_dfs[0].count() == 0


def test_shuffles_texts_once_and_omits_signatures_for_unrelated_texts(
    spark, sample_data
):
    texts_df = (
        spark.read.parquet(f"{sample_data}/documents.parquet").select("text").dropna()
    )
    signatures_df = compute_text_signatures(
        texts_df, 1 << 20, 3, Fraction(9, 10), (16,)
    )
    assert "ReusedExchange" in get_executed_plan(signatures_df)
    assert (
        signatures_df.filter("size(signatures) > 0").count() < signatures_df.count() / 4
    )


def test_handles_empty_table_and_empty_or_null_texts(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []
    assert collect_sorted_tuples(
        jaccard_groups(documents(spark, [(1, ""), (2, ""), (3, None)]))
    ) == [(n, 0, n) for n in (1, 2, 3)]
