"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often names a group, so a naive classifier learns that the name itself is toxic and flags neutral
mentions. To reduce this bias, each labelled sentence with an identity term is paired with copies that use
other terms from the same category, and training penalises the difference between the two logits.

The model is a logistic regression on the log counts of words, word stems and bigrams, and on log length.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import (
    ALPHANUMERIC,
    HashSet,
    Texts,
    bigrams,
    lengths_to_offsets,
    iter_text_slices,
)
from civicmill.llm.labelled import bounded_sample, labelled_texts
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize, materialize_measured

# Identity terms grouped by category. Terms in the same tuple are substituted for each other.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    (
        "white",
        "black",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "polish",
        "turkish",
        "nigerian",
    ),
    ("man", "woman"),
    ("men", "women"),
    ("male", "female", "nonbinary"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "disabled", "blind", "deaf"),
)

MAX_TRAINING_ROWS = 30_000

_STEM_BYTES = (4, 5, 6, 7)
_SCREENING_BYTES = 1 << 20
_MIN_TOXIC_TEXTS = 3
_MIN_RATE_RATIO = 3
# Critical value of the G-test at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_SHORT_TEXT_WORDS = 50
_LASSO, _RIDGE = 0.5, 0.02
_STEPS, _STEP_SIZE, _MOMENTUM = 300, 0.2, 0.9


class ToxicityModel(NamedTuple):
    """Sorted feature hashes and their weights. Two extra trailing weights are for log length and the intercept."""

    features: np.ndarray
    weights: np.ndarray


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, errors: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], n_columns)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add a document-level ``score`` (0 to 1) and ``predicted`` (1 at or above ``threshold``), without a shuffle.

    A text with no words is scored on the intercept alone.
    """
    weights = model.weights
    score_udf = _make_matrix_udf(
        model.features,
        lambda matrix: pa.array(_sigmoid(matrix.times(weights))),
        "double",
    )
    return docs.withColumn("score", score_udf(text_col)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on the documents that ``labels`` marks as 1 (toxic) or 0 (clean).

    ``max_rows`` caps both the sample of labelled documents and the sample of counterfactual pairs. Spark tests
    every feature in the sample for association with the label. The model uses all significant features, and only
    their counts are collected to the driver. The loss is the mean log loss plus ``pairing_weight`` times the mean
    squared logit difference of the pairs.

    Null labels are ignored and examples are deduplicated. If there are no toxic examples, or no examples at all,
    the model scores every text below 0.5.
    """
    examples, class_counts = materialize_measured(
        labelled_texts(docs, labels, label_col, max_rows, id_col, text_col).distinct(),
        toxic=F.count_if(F.col("label") > 0),
        clean=F.count_if(F.col("label") <= 0),
    )
    features, pairs = run_concurrently(
        docs.sparkSession,
        lambda: _select_significant_features(
            examples, class_counts["toxic"], class_counts["clean"]
        ),
        lambda: materialize(counterfactual_pairs(examples, identity_terms)),
    )
    vectorize_udf = _make_matrix_udf(
        features, _matrix_to_arrow, "array<struct<column: int, value: float>>"
    )

    def collect_sample(df: DataFrame, *columns: Column | str) -> pa.Table:
        vectors = df.select(F.xxhash64(*df.columns).alias("key"), *columns)
        return bounded_sample(vectors, "key", max_rows).toArrow()

    labelled, paired = run_concurrently(
        docs.sparkSession,
        lambda: collect_sample(examples, "label", vectorize_udf("text").alias("text")),
        lambda: collect_sample(
            pairs, *[vectorize_udf(name).alias(name) for name in pairs.columns]
        ),
    )
    matrices = map(
        _matrix_from_arrow, [labelled["text"], paired["sentence"], paired["swapped"]]
    )
    weights = _fit_weights(
        labelled["label"].to_numpy() > 0, *matrices, pairing_weight, len(features) + 2
    )
    return ToxicityModel(features, weights)


def counterfactual_pairs(
    texts: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    text_col: str = "text",
) -> DataFrame:
    """Pair each distinct ``sentence`` that has an identity term with a ``swapped`` copy per other term in its group.

    Sentences are lower-cased, and the terms must be plain lower-case words.
    """
    terms_pattern = (
        r"(?U)\b("
        + "|".join(re.escape(term) for group in identity_terms for term in group)
        + r")\b"
    )
    term = F.col("term")
    groups = F.split(F.lit(";".join(",".join(group) for group in identity_terms)), ";")
    matching_groups = F.filter(
        F.transform(groups, lambda x: F.split(x, ",")),
        lambda x: F.array_contains(x, term),
    )
    sentences = texts.select(
        F.explode(F.split(F.lower(text_col), r"[.!?\n]")).alias("sentence")
    )
    mentions = sentences.withColumn(
        "term", F.explode(F.regexp_extract_all("sentence", F.lit(terms_pattern)))
    ).distinct()
    substitutions = mentions.withColumn(
        "peer", F.explode(F.array_remove(F.flatten(matching_groups), term))
    )
    mention_pattern = F.concat(F.lit(r"(?U)\b\Q"), term, F.lit(r"\E\b"))
    return substitutions.select(
        "sentence",
        F.regexp_replace("sentence", mention_pattern, F.col("peer")).alias("swapped"),
    )


def _extract_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and text index of every word, stem and bigram, and the word count of each text."""
    texts = texts.lower()
    words = texts.words(ALPHANUMERIC)
    hashes = texts.hashes(words.starts, words.ends)
    text_idx = words.owners()
    feature_groups = [(hashes, text_idx), bigrams(hashes, text_idx)]
    for stem_length in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.ends - words.starts > stem_length)
        starts = words.starts[long_word_idx]
        feature_groups.append(
            (~texts.hashes(starts, starts + stem_length), text_idx[long_word_idx])
        )
    return *map(np.concatenate, zip(*feature_groups)), words.counts()


def _select_significant_features(
    examples: DataFrame, n_toxic: int, n_clean: int
) -> np.ndarray:
    """Return the sorted hashes of features that are significantly more frequent in toxic texts than in clean ones."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["label"].to_numpy() > 0
            for texts in iter_text_slices(batch["text"], _SCREENING_BYTES):
                hashes, text_idx, _ = _extract_features(texts)
                features, feature_idx = np.unique(hashes, return_inverse=True)
                feature_idx, text_idx = np.divmod(
                    np.unique_counts(feature_idx * texts.size + text_idx).values,
                    texts.size,
                )
                toxic_mask, is_toxic = is_toxic[text_idx], is_toxic[texts.size :]
                counts = [
                    np.bincount(feature_idx[mask], minlength=len(features))
                    for mask in (toxic_mask, ~toxic_mask)
                ]
                yield pa.record_batch(
                    [features.view(np.int64), *counts],
                    names=["feature", "toxic", "clean"],
                )

    def entropy(*counts: Column) -> Column:
        return sum(
            F.when(count > 0, -count * F.log(count / sum(counts))).otherwise(0)
            for count in counts
        )

    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    conditional_entropy = entropy(toxic_count, clean_count) + entropy(
        n_toxic - toxic_count, n_clean - clean_count
    )
    selected_features = (
        examples.mapInArrow(
            count_features, "feature bigint, toxic bigint, clean bigint"
        )
        .groupBy("feature")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(clean_count).alias("clean"))
        .filter(
            (toxic_count >= _MIN_TOXIC_TEXTS)
            & (toxic_count * n_clean >= _MIN_RATE_RATIO * clean_count * n_toxic)
        )
        .filter(
            2 * (entropy(F.lit(n_toxic), F.lit(n_clean)) - conditional_entropy)
            >= _SIGNIFICANCE_THRESHOLD
        )
        .select("feature")
    )
    return np.sort(selected_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _make_matrix_udf(
    features: np.ndarray,
    transform: Callable[[_SparseMatrix], pa.Array],
    result_type: str,
) -> Callable[[str], Column]:
    """Create an Arrow UDF that builds a feature matrix from a text column and applies ``transform`` to it."""

    def build_matrix(texts: Texts, vocabulary: HashSet) -> _SparseMatrix:
        hashes, text_idx, word_counts = _extract_features(texts)
        found, feature_idx = vocabulary.find(hashes)
        width = len(features) + 2
        row_ends = np.arange(1, texts.size + 1) * width
        flat_idx, counts = np.unique_counts(
            np.concatenate(
                [text_idx[found] * width + feature_idx, row_ends - 2, row_ends - 1]
            )
        )
        rows, columns = np.divmod(flat_idx, width)
        values = np.log2(1 + counts)
        values[columns == width - 2] = np.log1p(word_counts / _SHORT_TEXT_WORDS)
        return _SparseMatrix(rows, columns, values, texts.size)

    def transform_batch(column: pa.Array) -> pa.Array:
        vocabulary = HashSet(features)
        return pa.concat_arrays(
            [
                transform(build_matrix(texts, vocabulary))
                for texts in iter_text_slices(column)
            ]
        )

    return F.arrow_udf(transform_batch, result_type)


def _matrix_to_arrow(matrix: _SparseMatrix) -> pa.Array:
    entries = [matrix.columns.astype(np.int32), matrix.values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(entries, ["column", "value"])
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(matrix.rows)), entries
    )


def _matrix_from_arrow(lists: pa.ChunkedArray) -> _SparseMatrix:
    lists = lists.combine_chunks()
    columns, values = (field.to_numpy() for field in lists.flatten().flatten())
    return _SparseMatrix(
        lists.value_parent_indices().to_numpy(), columns, values, len(lists)
    )


def _fit_weights(
    is_toxic: np.ndarray,
    texts: _SparseMatrix,
    sentences: _SparseMatrix,
    swapped: _SparseMatrix,
    pairing_weight: float,
    n_weights: int,
) -> np.ndarray:
    """Minimise the loss with an elastic net penalty, using proximal gradient descent with per-weight step sizes."""
    weights, first_moment, second_moment = np.zeros((3, n_weights))
    l1_penalty = np.append(np.full(n_weights - 2, _LASSO), [0, 0])
    pairing_scale = 2 * pairing_weight * texts.n_rows / max(sentences.n_rows, 1)
    for step in range(_STEPS):
        logit_diffs = sentences.times(weights) - swapped.times(weights)
        gradient = _RIDGE * weights + texts.transposed_times(
            _sigmoid(texts.times(weights)) - is_toxic, n_weights
        )
        gradient += pairing_scale * (
            sentences.transposed_times(logit_diffs, n_weights)
            - swapped.transposed_times(logit_diffs, n_weights)
        )
        # Add one clean pseudo-observation, which determines the intercept when there are no examples.
        gradient[-1] += _sigmoid(weights[-1])
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = _MOMENTUM * second_moment + (1 - _MOMENTUM) * gradient**2
        learning_rate = (
            _STEP_SIZE * (1 - step / _STEPS) / (np.sqrt(second_moment) + 1e-3)
        )
        weights = weights - learning_rate * first_moment
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - learning_rate * l1_penalty, 0
        )
        # The length weight may offset isolated toxic words in a long text, but must never raise its score.
        weights[-2] = min(weights[-2], 0)
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
