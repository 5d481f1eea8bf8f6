"""Select documents that resemble a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora each get a generative model: a distribution over hashed unigrams and bigrams. A document's
importance weight is the ratio of its probabilities under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import (
    ALPHANUMERIC,
    WORDS_AND_PUNCTUATION,
    Texts,
    bigrams,
    hash_to_bucket,
    make_text_udf,
    iter_text_slices,
)
from civicmill.llm.copy_discount import (
    NO_DISCOUNT,
    DuplicateDiscount,
    fit_duplicate_discount,
)
from civicmill.sources.scratch import materialize_measured

BUCKETS = 10_000

# Sentinel hash for a word that repeats the previous word, so repetition maps to the same feature for every word.
_REPEATED_TOKEN_HASH = np.uint64(0xD1770D1770D1770D)
_FIXED_POINT_SCALE = 1 << 24
_CHANCE_DEVIATIONS = 3
_SMOOTHING_STEPS = 20
_SELECTION_BINS = 4096


def importance_resample(
    docs: DataFrame,
    target: DataFrame,
    k: int | None = None,
    min_log_weight: float = -10.0,
    buckets: int = BUCKETS,
    seed: int = 0,
    discount_copies: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``log_weight`` (natural log), ``sampling_key`` (with Gumbel noise) and ``kept`` (key is in the top ``k``).

    Both models count every n-gram in their table's ``text_col``. By default, ``k`` is the number of documents
    with a log weight of at least ``min_log_weight``. The sample is then as large as the part of the corpus
    that is plausible under the target model, so the operator acts as a quality filter.

    The noise is derived from a hash of seed, id and text, so sampling is deterministic across retries and reruns.
    Rows with the same id and text share a key, and all rows tied with the k-th are kept. A text without n-grams has
    log weight 0, as does every text if the target has no n-grams. No text is shuffled.

    Duplicates that make up a share s of the corpus and are absent from the target lower their own log weight by about
    s * ``buckets``, regardless of quality. Set ``discount_copies`` if the corpus has not been deduplicated: both models
    then cap each group of exact or near-duplicates at 1 / ``buckets`` of the corpus or one text, whichever is larger.
    """
    discount = (
        fit_duplicate_discount(docs, 1 / buckets, text_col)
        if discount_copies
        else NO_DISCOUNT
    )
    log_ratios = fit_log_ratios(docs, target, buckets, text_col, discount)
    weighted_docs = docs.withColumn("log_weight", log_weight(text_col, log_ratios))
    noise = _gumbel_noise(F.xxhash64(F.lit(seed), id_col, text_col))
    keyed_docs = weighted_docs.withColumn("sampling_key", F.col("log_weight") + noise)
    sampling_keys, metrics = materialize_measured(
        keyed_docs.select("sampling_key", "log_weight"),
        plausible=F.count_if(F.col("log_weight") >= min_log_weight),
    )
    threshold = kth_largest(
        sampling_keys, "sampling_key", metrics["plausible"] if k is None else k
    )
    return keyed_docs.withColumn("kept", F.col("sampling_key") >= threshold)


def fit_log_ratios(
    raw: DataFrame,
    target: DataFrame,
    buckets: int = BUCKETS,
    text_col: str = "text",
    discount: DuplicateDiscount = NO_DISCOUNT,
) -> np.ndarray:
    """Return the log ratio of target model probability to raw model probability for each bucket.

    The raw model uses add-one smoothing. The target model is shrunk towards a multiple of the raw model and
    deviates from it only where the difference in counts exceeds sampling noise. Otherwise a small target would
    overfit and penalize every text outside it.
    """
    raw_counts, target_counts = (
        count_ngrams(corpus, buckets, text_col, discount) for corpus in (raw, target)
    )
    if not target_counts.any():
        return np.zeros(buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + buckets)
    expected = raw_model * target_counts.sum()
    for _ in range(_SMOOTHING_STEPS):
        residual = target_counts - expected
        noise_threshold = _CHANCE_DEVIATIONS**2 * expected
        smoothed = expected + residual * (
            1 - noise_threshold / np.maximum(residual**2, noise_threshold)
        )
        expected *= target_counts.sum() / smoothed.sum()
    return np.log(smoothed / smoothed.sum() / raw_model)


def count_ngrams(
    docs: DataFrame,
    buckets: int = BUCKETS,
    text_col: str = "text",
    discount: DuplicateDiscount = NO_DISCOUNT,
) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, weighting each text by ``discount``.

    Each task emits one partial count per bucket. Weights are rounded up to fixed-point integers, so the sums are
    exact regardless of order.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in iter_text_slices(batch.column(0)):
                ngrams, text_indices = hashed_ngrams(texts, buckets)
                np.add.at(
                    counts,
                    ngrams,
                    np.ceil(discount.weigh(texts) * _FIXED_POINT_SCALE).astype(
                        np.int64
                    )[text_indices],
                )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = docs.select(text_col).mapInArrow(
        count_partition, "bucket bigint, n bigint"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.expr("double(sum(cast(n AS decimal(28)))) AS n"))
        .toArrow()
    )
    counts = np.zeros(buckets)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy() / _FIXED_POINT_SCALE
    return counts


def log_weight(text: Column | str, log_ratios: np.ndarray) -> Column:
    """Return the text's log importance weight: the sum of the log ratios of its n-grams."""

    def sum_log_ratios(texts: Texts) -> pa.Array:
        ngrams, text_indices = hashed_ngrams(texts, len(log_ratios))
        return pa.array(
            np.bincount(text_indices, log_ratios[ngrams], texts.size), pa.float64()
        )

    return make_text_udf(sum_log_ratios, "double")(text)


def hashed_ngrams(texts: Texts, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and text index of every unigram and bigram. Tokens are case-sensitive words and punctuation runs."""
    tokens = texts.words(WORDS_AND_PUNCTUATION)
    hashes = texts.hashes(tokens.starts, tokens.ends)
    text_indices = tokens.owners()
    word_indices = np.flatnonzero(
        np.frombuffer(ALPHANUMERIC, bool)[
            np.frombuffer(texts.data, np.uint8)[tokens.starts]
        ]
    )
    is_repeat = (np.diff(hashes[word_indices]) == 0) & (
        np.diff(text_indices[word_indices]) == 0
    )
    hashes[word_indices[1:][is_repeat]] = _REPEATED_TOKEN_HASH
    bigram_hashes, bigram_text_indices = bigrams(hashes, text_indices)
    return hash_to_bucket(
        np.concatenate([hashes, bigram_hashes]), buckets
    ), np.concatenate([text_indices, bigram_text_indices])


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest of a column's finite values: inf if ``k`` is 0, -inf if it exceeds the row count.

    Each pass builds an equal-width histogram of the remaining range and narrows it to the bin containing the result,
    which avoids a global sort. ``df`` is scanned repeatedly, so it should be materialized.
    """
    value = F.col(column)
    agg_exprs = (
        F.count("*").alias("rows"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    row_count, low, high = df.agg(*agg_exprs).first()
    if not 0 < k <= row_count:
        return float("-inf" if k > 0 else "inf")
    while low < high:
        bins = df.filter(value.between(low, high)).groupBy(
            F.floor((value - low) / (high - low) * _SELECTION_BINS)
        )
        for _, row_count, low, high in sorted(
            bins.agg(*agg_exprs).collect(), reverse=True
        ):
            if k <= row_count:
                break
            k -= row_count
    return low


def _gumbel_noise(hash_value: Column) -> Column:
    uniform = (F.shiftrightunsigned(hash_value, 12) + 0.5) / 2.0**52
    return -F.log(-F.log(uniform))
