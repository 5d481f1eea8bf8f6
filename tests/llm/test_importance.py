import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import jobs
from civicmill.llm.importance import (
    fit_log_ratios,
    importance_resample,
    kth_largest,
    count_ngrams,
)
from civicmill.llm.labelled import labelled_texts
from tests.helpers import assert_same_rows, read_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, VOCABULARY, documents, random_text


def test_quality_selection_generalizes_to_held_out_labels(spark, sample_data):
    labels_df = spark.read.parquet(f"{sample_data}/labels.parquet")
    inputs = {
        "documents": f"{sample_data}/documents.parquet",
        "labels": labels_df.filter("doc_id % 2 = 0"),
    }
    is_selected = dict(
        jobs.quality_selection(spark, inputs).select("doc_id", "kept").collect()
    )
    held_out_labels = [
        row for row in read_rows(sample_data, "labels") if row["doc_id"] % 2
    ]
    assert (
        np.mean(
            [is_selected[row["doc_id"]] for row in held_out_labels if row["quality"]]
        )
        >= 0.98
    )
    assert (
        np.mean(
            [
                is_selected[row["doc_id"]]
                for row in held_out_labels
                if not row["quality"]
            ]
        )
        <= 0.1
    )


@pytest.mark.parametrize("ending", ["", " copy{}"], ids=["exact", "near"])
def test_selection_is_unchanged_when_a_third_of_corpus_is_unlabelled_duplicates(
    spark, sample_data, ending
):
    def run_selection(rows):
        inputs = {
            "documents": documents(spark, rows),
            "labels": f"{sample_data}/labels.parquet",
        }
        return dict(
            jobs.quality_selection(spark, inputs).select("doc_id", "kept").collect()
        )

    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_data, "documents")}
    quality = {
        row["doc_id"]: bool(row["quality"]) for row in read_rows(sample_data, "labels")
    }
    high_quality_id, low_quality_id = (
        min(
            doc_id
            for doc_id in quality
            if quality[doc_id] == label and len(texts[doc_id]) > 1000
        )
        for label in (1, 0)
    )
    duplicates = dict(
        enumerate(
            [high_quality_id] * (len(texts) // 2) + [low_quality_id] * 100,
            start=max(texts) + 1,
        )
    )
    before = run_selection([*texts.items()])
    after = run_selection(
        [
            *texts.items(),
            *(
                (doc_id, texts[source_id] + ending.format(doc_id))
                for doc_id, source_id in duplicates.items()
            ),
        ]
    )
    assert after == before | {
        doc_id: quality[source_id] for doc_id, source_id in duplicates.items()
    }


def test_raw_and_target_models_are_normalized_over_all_ngrams(spark):
    raw_df = documents(spark, EDGE_CASE_ROWS)
    target_df = documents(spark, EDGE_CASE_ROWS[:8])
    pattern = rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+"
    token_counts = [
        len(re.findall(pattern, (text or "").encode())) for _, text in EDGE_CASE_ROWS
    ]
    ngram_counts = count_ngrams(raw_df)
    assert ngram_counts.sum() == sum(2 * count - 1 for count in token_counts if count)
    assert (
        (ngram_counts + 1)
        / (ngram_counts + 1).sum()
        * np.exp(fit_log_ratios(raw_df, target_df))
    ).sum() == pytest.approx(1)


def test_samples_documents_in_proportion_to_weight(spark):
    raw_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'sun', 'rain') AS text"
    )
    target_df = spark.range(40_000).selectExpr("if(id % 4 = 0, 'rain', 'sun') AS text")
    sampled_df = importance_resample(raw_df, target_df, k=2000).filter("kept")
    rain_row, sun_row = (
        sampled_df.groupBy("text", "log_weight").count().orderBy("text").collect()
    )
    assert math.exp(sun_row.log_weight - rain_row.log_weight) == pytest.approx(
        3, rel=0.01
    )
    assert rain_row["count"] + sun_row["count"] == 2000
    assert sun_row["count"] / 2000 == pytest.approx(0.75, abs=0.035)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, [(i, random_text(i, 20)) for i in range(100)])

    def sample_doc_ids(df, seed):
        return collect_sorted_tuples(
            importance_resample(df, df, k=30, seed=seed).filter("kept").select("doc_id")
        )

    assert (
        sample_doc_ids(docs_df.repartition(7), 1)
        == sample_doc_ids(docs_df, 1)
        != sample_doc_ids(docs_df, 2)
    )


@pytest.mark.parametrize("k", [0, 1, 3, 150, 304, 305])
def test_kth_largest_is_exact_with_outliers_and_ties(spark, k):
    values = [
        -1e12,
        1e9,
        1e9,
        1e-300,
        *(math.sin(i) for i in range(200)),
        *[0.25] * 100,
    ]
    expected = [math.inf, *sorted(values, reverse=True), -math.inf][k]
    assert (
        kth_largest(
            spark.range(1).select(F.explode(F.lit(values)).alias("key")), "key", k
        )
        == expected
    )


@pytest.mark.parametrize("discount_copies", [False, True])
def test_empty_target_keeps_all_edge_case_rows(spark, discount_copies):
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"kept": F.lit("no"), "log_weight": F.lit("x"), "n": F.lit(7)}
    )
    result_df = importance_resample(
        docs_df, documents(spark, []), discount_copies=discount_copies
    )
    assert collect_sorted_tuples(result_df.select("kept", "log_weight", "n")) == [
        (True, 0.0, 7)
    ] * len(EDGE_CASE_ROWS)


def test_keeps_tied_duplicate_rows_and_handles_empty_input(spark):
    docs_df = documents(spark, [(1, "same")] * 3)
    assert importance_resample(docs_df, docs_df, k=1).filter("kept").count() == 3
    assert importance_resample(documents(spark, []), docs_df, k=5).count() == 0


def test_labelled_sample_respects_max_rows_and_uses_only_matching_documents(spark):
    docs_df = documents(spark, [(None, "no id"), *((i, str(i)) for i in range(50))])
    labels_df = spark.range(5000).selectExpr(
        "nullif(id, 1) AS doc_id", "if(id = 2, NULL, 1) AS good"
    )
    assert labelled_texts(docs_df, labels_df, "good", max_rows=20).count() == 20
    assert (
        labelled_texts(
            docs_df, labels_df.union(labels_df), "good", max_rows=100
        ).count()
        == 48
    )


def ngram_buckets(text: str | None, n_buckets: int) -> list[int]:
    hashes, last_word = [], None
    for word, punctuation in re.findall(
        rb"([A-Za-z0-9\x80-\xff]+)|([^A-Za-z0-9\x80-\xff\s]+)", (text or "").encode()
    ):
        hashes.append(
            0xD1770D1770D1770D
            if word == last_word
            else brute_force.word_hash(word or punctuation)
        )
        last_word = word or last_word
    return [
        (value >> 32) * n_buckets >> 32
        for value in [*hashes, *map(brute_force.chained, hashes, hashes[1:])]
    ]


def test_weights_sampling_keys_and_selection_match_reference_implementation(spark):
    n_buckets, k = 300, 40
    raw_rows = [*EDGE_CASE_ROWS, *((100 + i, random_text(i, 4)) for i in range(150))]
    target_rows = [
        (0, random_text(7, 2000, VOCABULARY[:50])),
        (1, None),
        (2, ""),
        (3, "it's it's, it's"),
    ]
    raw_counts, target_counts = (
        Counter(bucket for _, text in rows for bucket in ngram_buckets(text, n_buckets))
        for rows in (raw_rows, target_rows)
    )
    raw_probs = [
        (raw_counts[bucket] + 1) / (raw_counts.total() + n_buckets)
        for bucket in range(n_buckets)
    ]
    scale = target_counts.total()
    for _ in range(20):
        means_and_residuals = [
            (scale * prob, target_counts[bucket] - scale * prob)
            for bucket, prob in enumerate(raw_probs)
        ]
        smoothed = [
            mean + (residual - 9 * mean / residual if residual**2 > 9 * mean else 0)
            for mean, residual in means_and_residuals
        ]
        scale *= target_counts.total() / sum(smoothed)
    log_ratios = [
        math.log(count / sum(smoothed) / prob)
        for count, prob in zip(smoothed, raw_probs)
    ]

    expected = []
    for doc_id, text in raw_rows:
        row_hash = (
            brute_force.spark_xxhash64(
                bytes(4), doc_id, None if text is None else text.encode()
            )
            % 2**64
        )
        log_weight = float(
            sum(log_ratios[bucket] for bucket in ngram_buckets(text, n_buckets))
        )
        sampling_key = log_weight - math.log(
            -math.log(((row_hash >> 12) + 0.5) / 2**52)
        )
        expected.append(
            {
                "doc_id": doc_id,
                "text": text,
                "log_weight": log_weight,
                "sampling_key": sampling_key,
            }
        )
    thresholds = {
        name: sorted(row[name] for row in expected)[-k]
        for name in ("sampling_key", "log_weight")
    }
    expected = [
        row | {"kept": row["sampling_key"] >= thresholds["sampling_key"]}
        for row in expected
    ]
    assert (
        sum(
            row["kept"] and row["log_weight"] < thresholds["log_weight"]
            for row in expected
        )
        > 5
    )
    assert_same_rows(
        importance_resample(
            documents(spark, raw_rows),
            documents(spark, target_rows),
            k,
            buckets=n_buckets,
        ),
        expected,
    )
