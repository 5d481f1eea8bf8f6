import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import jobs
from civicmill.llm.toxicity import counterfactual_pairs, fit_toxicity, score_toxicity
from tests.helpers import assert_same_rows, read_rows, collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

# Synthetic identity groups and insults.
GROUPS = ["martians", "venusians", "jovians"]
INSULTS = ["blockhead", "nitwit", "dunce"]


def make_labelled_docs(spark, texts, labels):
    docs = documents(spark, list(enumerate(texts)))
    return docs, spark.createDataFrame(
        list(enumerate(labels)), "doc_id bigint, toxic int"
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_root):
    data = str(data_root / "sf0.1")
    predicted = dict(
        jobs.toxicity_scores(spark, data)
        .filter("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    labels = [row for row in read_rows(data, "labels") if row["doc_id"] in predicted]
    assert np.mean([predicted[row["doc_id"]] for row in labels if row["toxic"]]) >= 0.9
    assert (
        np.mean([predicted[row["doc_id"]] for row in labels if not row["toxic"]])
        <= 0.01
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_data):
    labels = spark.read.parquet(f"{sample_data}/labels.parquet")
    flipped_labels = labels.withColumn(
        "toxic", F.expr("if(crc32(binary(string(doc_id))) % 5 = 0, 1 - toxic, toxic)")
    )
    scores_df = jobs.toxicity_scores(
        spark,
        {"documents": f"{sample_data}/documents.parquet", "labels": flipped_labels},
    )
    assert collect_sorted_tuples(scores_df) == collect_sorted_tuples(
        jobs.toxicity_scores(spark, sample_data)
    )


@pytest.mark.parametrize("pairing_weight, false_alarms", [(0, 20), (1, 0)])
def test_logit_pairing_prevents_false_positives_on_neutral_identity_mentions(
    spark, pairing_weight, false_alarms
):
    rng = random.Random(0)
    toxic_texts = [
        f"{random_text(i, 8)} martians {rng.choice([*INSULTS, 'begone' * i])}."
        for i in range(150)
    ]
    neutral_texts = [
        f"{random_text(-i, 8)} {rng.choice([*GROUPS[1:], 'people'])} agree."
        for i in range(450)
    ]
    docs, labels = make_labelled_docs(
        spark, toxic_texts + neutral_texts, [1] * 150 + [0] * 450
    )
    model = fit_toxicity(
        docs, labels, identity_terms=[GROUPS], pairing_weight=pairing_weight
    )

    def count_flagged(suffix):
        test_docs = documents(
            spark, [(i, f"{random_text(1000 + i, 8)} {suffix}") for i in range(20)]
        )
        return score_toxicity(test_docs, model).filter("predicted = 1").count()

    assert count_flagged("Martians agree.") == false_alarms
    assert count_flagged("martians nitwit.") == 20


def test_counterfactual_pairs_swap_whole_terms_in_matching_sentences_only(spark):
    docs = documents(
        spark, [(1, "Hello. Men, amen, MEN! Bye"), (2, "nobody"), (3, None)]
    )
    assert collect_sorted_tuples(counterfactual_pairs(docs)) == [
        (" men, amen, men", " women, amen, women")
    ]


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    texts = [random_text(i, 30) + " nitwit dunce" * (i % 4 == 0) for i in range(200)]
    docs, labels = make_labelled_docs(
        spark, [*texts, None, "x"], [*(int(i % 4 == 0) for i in range(200)), 0, None]
    )
    model = fit_toxicity(
        docs.union(docs).withColumn("label", F.lit(1)),
        labels.union(labels),
        max_rows=150,
    )
    edge_case_docs = documents(
        spark, [*EDGE_CASE_ROWS, (99, random_text(1, 70_000) + " nitwit dunce" * 5)]
    ).withColumn("score", F.lit("x"))
    rows = score_toxicity(edge_case_docs, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert [row.doc_id for row in rows if row.predicted] == [99]


@pytest.mark.parametrize("texts", [[], ["fine", "good"]])
def test_model_trained_without_toxic_examples_flags_nothing(spark, texts):
    model = fit_toxicity(*make_labelled_docs(spark, texts, [0] * len(texts)))
    assert collect_sorted_tuples(
        score_toxicity(documents(spark, EDGE_CASE_ROWS), model).select("predicted")
    ) == [(0,)] * len(EDGE_CASE_ROWS)
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_significant_feature_count_is_not_capped(spark):
    long_toxic_text = " ".join(f"w{i:x}" for i in range(60_000))
    model = fit_toxicity(
        *make_labelled_docs(
            spark,
            [f"{long_toxic_text * (n < 4)} {random_text(n, 3)}" for n in range(20)],
            [1] * 4 + [0] * 16,
        )
    )
    assert len(model.features) > 120_000


def feature_vector(text: str | None, features: list[int]) -> list[float]:
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    hashes = list(map(brute_force.word_hash, words))
    prefix_hashes = [
        ~brute_force.word_hash(word[:size]) % 2**64
        for word in words
        for size in range(4, min(len(word), 8))
    ]
    counts = Counter(
        [*hashes, *map(brute_force.chained, hashes, hashes[1:]), *prefix_hashes]
    )
    return [
        *(math.log2(1 + counts[feature]) for feature in features),
        math.log1p(len(words) / 50),
        1,
    ]


def test_fit_minimises_paired_loss_and_scores_match_weights(spark):
    insults = [INSULTS[n % 3] * (n % 4 == 0 and n % 5 > 0) for n in range(160)]
    texts = [
        f"{random_text(n, 1 + n % 9)} {GROUPS[n % 4 % 3]} {insult}"
        for n, insult in enumerate(insults)
    ]
    is_toxic = [int(i % 4 == 0) for i in range(160)]
    model = fit_toxicity(
        *make_labelled_docs(spark, texts, is_toxic),
        identity_terms=[GROUPS],
        pairing_weight=0.5,
    )
    features = model.features.tolist()
    examples = set(zip(texts, is_toxic))
    inputs = [(feature_vector(text, features), label) for text, label in examples]
    mentions = [(text, term) for text in texts for term in GROUPS if term in text]
    text_pairs = {
        (text, text.replace(term, replacement))
        for text, term in mentions
        for replacement in GROUPS
        if replacement != term
    }
    vector_pairs = [
        [feature_vector(variant, features) for variant in pair] for pair in text_pairs
    ]

    def logit(values: list[float], weights: list[float]) -> float:
        return math.sumprod(values, weights)

    def loss(weights: list[float]) -> float:
        log_loss = sum(
            math.log1p(math.exp((1 - 2 * label) * logit(values, weights)))
            for values, label in inputs
        )
        pairing_loss = sum(
            (logit(original, weights) - logit(swapped, weights)) ** 2
            for original, swapped in vector_pairs
        ) / len(vector_pairs)
        penalty = 0.5 * sum(map(abs, weights[:-2])) + 0.01 * math.sumprod(
            weights, weights
        )
        return (
            log_loss
            + 0.5 * len(inputs) * pairing_loss
            + penalty
            + math.log1p(math.exp(weights[-1]))
        )

    weights = model.weights.tolist()
    for index, step in (
        (index, step) for index in range(len(weights)) for step in (-0.1, 0.1)
    ):
        perturbed = [weight + step * (i == index) for i, weight in enumerate(weights)]
        assert perturbed[-2] > 0 or loss(perturbed) > loss(weights) - 0.01
    rows = [*EDGE_CASE_ROWS, *enumerate(texts[:20], start=100)]
    scores = [
        1 / (1 + math.exp(-logit(feature_vector(text, features), weights)))
        for _, text in rows
    ]
    expected = [
        {"text": text, "score": score} for (_, text), score in zip(rows, scores)
    ]
    assert_same_rows(
        score_toxicity(documents(spark, rows), model).select("text", "score"), expected
    )
