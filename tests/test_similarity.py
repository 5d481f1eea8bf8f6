"""Tests for top-k similarity search on synthetic texts, including cases where top-weighted terms miss the best match."""

import math
import random
from collections import Counter

import pytest

from civicmill.operators import similarity, tiles
from civicmill.operators.similarity import find_similar_texts
from tests.helpers import stop


def brute_force_top_k(queries: dict, targets: dict, k: int) -> list[tuple]:
    texts = [*queries.values(), *targets.values()]
    doc_freq = Counter(word for text in texts for word in set(text))

    def compute_normalized_tfidf(text):
        weights = {
            word: term_freq * math.log(len(texts) / doc_freq[word])
            for word, term_freq in Counter(text).items()
        }
        return Counter(
            {
                word: weight / math.hypot(*weights.values())
                for word, weight in weights.items()
                if weight
            }
        )

    rows = []
    vectors = {name: compute_normalized_tfidf(text) for name, text in targets.items()}
    for query, text in sorted(queries.items()):
        cosines = {
            name: sum(
                w * vector[word] for word, w in compute_normalized_tfidf(text).items()
            )
            for name, vector in vectors.items()
        }
        top_k = sorted(
            filter(cosines.get, cosines),
            key=lambda name: (-round(cosines[name], 12), name),
        )[:k]
        rows += [
            (query, rank, name, pytest.approx(cosines[name]))
            for rank, name in enumerate(top_k, 1)
        ]
    return rows


def collect_top_k(
    spark, queries: dict, targets: dict, k: int, **options
) -> list[tuple]:
    dfs = [
        spark.createDataFrame(list(texts.items()), "name string, words array<string>")
        for texts in (queries, targets)
    ]
    return sorted(map(tuple, find_similar_texts(*dfs, k, **options).collect()))


def test_finds_best_match_when_duplicates_outrank_it_on_every_term(spark):
    shared_words = list("abcdefghi")
    targets = {
        f"{word}{copy:03}": [word] for word in shared_words for copy in range(130)
    } | {"all": shared_words, "rare": ["z"]}
    queries = {"broad": shared_words, "narrow": ["z"], "unrelated": ["y"]}
    actual = collect_top_k(spark, queries, targets, 5)
    assert actual[0] == ("broad", 1, "all", pytest.approx(1))
    assert actual == brute_force_top_k(queries, targets, 5)


def random_texts() -> list[dict]:
    rng = random.Random(0)
    words = [f"w{rank}" for rank in range(150)]
    zipf_weights = [1 / (rank + 1) for rank in range(150)]
    return [
        {
            f"t{n}": rng.choices(words, zipf_weights, k=rng.randint(1, 25))
            for n in range(size)
        }
        for size in (40, 90)
    ]


@pytest.mark.parametrize(("depth", "deepenings"), [(1, 1), (12, 0)])
def test_result_is_independent_of_search_depth_and_block_size(
    spark, monkeypatch, depth, deepenings
):
    monkeypatch.setattr(similarity, "_TEXTS_PER_BLOCK", 7)
    queries, targets = random_texts()
    actual = collect_top_k(
        spark,
        queries,
        targets,
        3,
        targets_per_word=depth,
        candidates=3,
        deepenings=deepenings,
    )
    assert actual == brute_force_top_k(queries, targets, 3)


def test_approximate_search_meets_min_share_without_all_pairs_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_best_of_all", stop)
    queries, targets = random_texts()
    actual = collect_top_k(
        spark, queries, targets, 3, min_share=0.9, targets_per_word=6, candidates=6
    )
    exact = brute_force_top_k(queries, targets, 3)
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for query in queries:
        total_score = sum(row[3] for row in actual if row[0] == query)
        assert total_score >= 0.9 * sum(
            row[3].expected for row in exact if row[0] == query
        )


def test_long_texts_with_common_words_avoid_row_per_term_product(spark, monkeypatch):
    monkeypatch.setattr(similarity, "_best", stop)
    rng = random.Random(1)
    words = [f"w{rank}" for rank in range(110)]
    queries, targets = (
        {f"t{n}": rng.choices(words, k=200) for n in range(size)} for size in (90, 130)
    )
    assert collect_top_k(
        spark, queries, targets, 5, min_share=0.9
    ) == brute_force_top_k(queries, targets, 5)


def test_tiled_scoring_sums_dense_and_sparse_terms_and_breaks_ties_by_name(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "_FEW_ROWS", 0)
    monkeypatch.setattr(similarity, "_WEIGHTS_PER_BLOCK", 400)
    for name, value in {
        "_DENSE_SHARE": 0.02,
        "_WORDS_AT_ONCE": 3,
        "_PRODUCTS_AT_ONCE": 10,
    }.items():
        monkeypatch.setattr(tiles, name, value)
    queries, targets = random_texts()
    queries |= {"narrow": ["z"], "unrelated": ["y"]}
    targets |= {f"copy{n}": queries["t0"] for n in range(30, 0, -1)} | {"rare": ["z"]}
    assert collect_top_k(spark, queries, targets, 3) == brute_force_top_k(
        queries, targets, 3
    )
