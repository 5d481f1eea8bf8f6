"""Multilingual topic modelling using spherical k-means on TF-IDF vectors.

Vectors and centroids are DataFrames with one row per word, and each iteration consists of joins and aggregations.
This uses every text and the full vocabulary at any scale, without collecting to the driver. Texts are bucketed into
blocks once and their words are never reshuffled: joins and aggregations shuffle one row per text, or one row per
distinct word in a block.

Languages share no vocabulary, so clustering all texts together would only separate them by language. Languages are
therefore detected first, and topics are fitted per language.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.operators.buckets import BLOCK_COL, BlockBucketSpec, in_blocks
from civicmill.operators.joins import semi_join, lookup
from civicmill.operators.ranking import top_k_per_group
from civicmill.operators.sequences import number_rows
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize, materialize_measured

MAX_ITERATIONS = 8

_VOTING_ROUNDS = 2
_WEIGHTS_PER_BUCKET = 4_000_000
# Stop fitting when at most this fraction of texts is reassigned, or when reassignments stop decreasing.
_CONVERGENCE_THRESHOLD = 0.02


class FitSummary(NamedTuple):
    """Iteration count, fraction of texts reassigned in the last iteration, and whether the fit converged."""

    iterations: int
    moved_share: float
    settled: bool


class _Vectors(NamedTuple):
    """Bucketing spec and functions that join a DataFrame to the TF-IDF weights, by text or by language and word."""

    blocks: BlockBucketSpec
    with_texts: Callable[[DataFrame], DataFrame]
    with_words: Callable[[DataFrame], DataFrame]


def find_topics(
    texts: DataFrame,
    key: Sequence[str],
    k: int,
    seed: int,
    within: Sequence[str] = (),
    n_words: int = 10,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[DataFrame, DataFrame, FitSummary]:
    """Cluster texts by their ``words`` into up to ``k`` topics per language; return texts, topics and a fit summary.

    Each topic has a ``topic_no``, a ``language`` (labelled with a very common word), and its top ``topic_words``
    with their ``word_weights``. In the returned texts, ``words`` is replaced by the first three of these columns
    for the dominant topic, that topic's ``topic_share``, and ``topic_mix``, a map from topic number to share.
    These columns are null only for texts with no words.

    Texts are mean-centred per ``within`` group, so that topics capture the variation inside each group.
    """
    if max_iterations < 1:
        raise ValueError("the fit needs at least one iteration")
    n_weights = F.zeroifnull(F.sum(F.array_size(F.array_distinct("words"))))
    texts, metrics = materialize_measured(
        texts.withColumn("text_id", F.xxhash64(*key)), weights=n_weights
    )
    with in_blocks(
        texts.sparkSession, "text_id", metrics["weights"], _WEIGHTS_PER_BUCKET
    ) as blocks:
        bucketed = blocks.deal(
            texts.select(
                "text_id", F.xxhash64(F.lit(0), *within).alias("group"), "words"
            )
        )
        tokens = bucketed.select(
            "text_id", "group", F.explode("words").alias("word"), BLOCK_COL
        )
        counts = blocks.store(
            tokens.groupBy(*tokens.columns).agg(F.count("*").alias("uses"))
        )
        languages = detect_languages(counts, blocks)
        weights = blocks.store(_build_unit_vectors(counts, languages, blocks))
        vectors, members, fit = _fit_topics(weights, blocks, k, seed, max_iterations)
        top_words = materialize(_get_top_words(vectors, members, k, n_words))

    by_size = languages.groupBy("language").agg(
        (-F.count("*")).alias("rank"), F.lit(k).alias("k")
    )
    offsets = number_rows(by_size, ["rank", "language"], "first_no", size="k").select(
        "language", "first_no"
    )
    topic_no = (F.col("first_no") + F.col("topic")).cast("int").alias("topic_no")
    topics = lookup(top_words, offsets, ["language"])
    topics = materialize(
        topics.select(topic_no, "language", "topic", "topic_words", "word_weights")
    )
    assignments = lookup(members, topics, ["language", "topic"]).withColumn(
        "topic_mix", _topic_mix()
    )
    share = F.array_max(F.map_values("topic_mix")).alias("topic_share")
    assignments = assignments.select(
        "text_id", "language", "topic_no", share, "topic_words", "topic_mix"
    )
    return (
        lookup(texts.drop("words"), assignments, ["text_id"]).drop("text_id"),
        topics.drop("topic"),
        fit,
    )


def detect_languages(counts: DataFrame, blocks: BlockBucketSpec) -> DataFrame:
    """Detect the ``language`` of each ``text_id`` from its distinct words stored in ``blocks``, without word lists.

    Uses label propagation: each text is first labelled with its word of highest document frequency. Each word then
    takes the most common label among its texts, and each text the most common label among its words, which makes
    the result robust to quotations and shared names.
    """

    def get_most_common_label(votes: DataFrame, key_col: str) -> DataFrame:
        vote_counts = votes.groupBy(key_col, "language").count()
        return vote_counts.groupBy(key_col).agg(
            F.max(F.struct("count", "language")).language.alias("language")
        )

    join_by_word = blocks.repeated_lookup(counts, ["word"])
    labels = join_by_word(counts.groupBy("word").count())
    labels = labels.groupBy("text_id").agg(
        F.max(F.struct("count", "word")).word.alias("language")
    )
    for _ in range(_VOTING_ROUNDS):
        word_labels = get_most_common_label(blocks.lookup(counts, labels), "word")
        labels = materialize(
            get_most_common_label(join_by_word(word_labels), "text_id")
        )
    return labels


def _build_unit_vectors(
    counts: DataFrame, languages: DataFrame, blocks: BlockBucketSpec
) -> DataFrame:
    """Compute the L2-normalised TF-IDF ``weight`` of each word in each text.

    Words that occur in all of a language's texts, or in very few, are down-weighted.
    """
    counts = blocks.lookup(counts, languages)
    block_doc_freq = materialize(
        counts.groupBy("language", "word", BLOCK_COL).agg(F.count("*").alias("texts"))
    )
    doc_freq = block_doc_freq.groupBy("language", "word").agg(
        F.sum("texts").alias("texts")
    )
    doc_freq = lookup(doc_freq, languages.groupBy("language").count(), ["language"])
    idf = doc_freq.selectExpr(
        "language", "word", "ln((count + 1) / texts) * texts / (texts + 4) AS telling"
    )
    idf = lookup(block_doc_freq.drop("texts"), idf, ["language", "word"])
    weighted = blocks.join(counts, idf, ["word", "language"])
    weighted = weighted.withColumn("weight", F.expr("(1 + ln(uses)) * telling"))
    norm = F.sqrt(
        F.sum(F.col("weight") ** 2).over(Window.partitionBy("text_id", BLOCK_COL))
    )
    return weighted.select(
        "text_id",
        "language",
        "group",
        "word",
        (F.col("weight") / norm).alias("weight"),
        BLOCK_COL,
    )


def _fit_topics(
    weights: DataFrame, blocks: BlockBucketSpec, k: int, seed: int, max_iterations: int
) -> tuple[_Vectors, DataFrame, FitSummary]:
    """Run k-means; return the vectors, each text's ``topic`` and ``closeness`` to all topics, and a fit summary."""
    # Texts with the same highest-weighted word start in the same topic.
    initial_topic = F.pmod(
        F.xxhash64(F.lit(seed), F.max(F.struct(F.round("weight", 9), "word")).word), k
    ).cast("int")
    initial_members = weights.groupBy("text_id", "language", "group").agg(
        initial_topic.alias("topic")
    )
    (members, initial_metrics), join_by_word = run_concurrently(
        weights.sparkSession,
        lambda: materialize_measured(initial_members, texts=F.count("*")),
        lambda: blocks.repeated_lookup(weights.drop("group"), ["word", "language"]),
    )
    vectors = _Vectors(
        blocks, partial(blocks.lookup, weights.drop("group")), join_by_word
    )
    prev_moved_count = initial_metrics["texts"] + 1
    for iteration in range(1, max_iterations + 1):
        reassigned = _reassign_topics(vectors, members, k)
        members, metrics = materialize_measured(
            reassigned.drop("closeness"), moved=F.count_if("moved")
        )
        moved_share = metrics["moved"] / max(initial_metrics["texts"], 1)
        fit = FitSummary(
            iteration, moved_share, settled=moved_share <= _CONVERGENCE_THRESHOLD
        )
        if fit.settled or metrics["moved"] >= prev_moved_count:
            break
        prev_moved_count = metrics["moved"]
    return vectors, materialize(reassigned), fit


def _centroids(
    vectors: _Vectors, members: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``members`` with mean-centred topic memberships, and the membership-weighted sums of word weights."""
    one_hot_cols = {
        name: (F.col("topic") == topic).cast("double")
        for topic, name in enumerate(_columns(k))
    }
    members = _centre_by_group(
        members.select("text_id", "language", "group", "topic").withColumns(
            one_hot_cols
        ),
        k,
    )
    weighted = vectors.with_texts(members.select("text_id", *_columns(k)))
    return members, weighted.groupBy("language", "word").agg(
        *_build_topic_columns("sum(weight * {})", k)
    )


def _reassign_topics(vectors: _Vectors, members: DataFrame, k: int) -> DataFrame:
    """Assign each text to the nearest topic centroid, excluding the text's own contribution to that centroid."""
    members, centroids = _centroids(vectors, members, k)
    centroids = materialize(centroids)
    norms = centroids.groupBy("language").agg(
        F.struct(*_build_topic_columns("sqrt(sum({0} * {0})) + 1e-9", k)).alias(
            "length"
        )
    )
    dot_products = vectors.with_words(centroids).groupBy("text_id", BLOCK_COL)
    dot_products = dot_products.agg(
        F.struct(*_build_topic_columns("sum(weight * {})", k)).alias("product")
    )
    scores = lookup(
        vectors.blocks.lookup(dot_products, members), materialize(norms), ["language"]
    )
    scores = scores.select(
        "text_id",
        "language",
        "group",
        "topic",
        *_build_topic_columns("(product.{0} - {0}) / length.{0}", k),
    )
    # Round so that ties do not depend on floating-point summation order.
    scores = _centre_by_group(materialize(scores), k).withColumn(
        "closeness", F.array(*_build_topic_columns("round({}, 9)", k))
    )
    nearest_topic = (F.array_position("closeness", F.array_max("closeness")) - 1).cast(
        "int"
    )
    return scores.withColumns(
        {"moved": nearest_topic != F.col("topic"), "topic": nearest_topic}
    ).drop(*_columns(k))


def _centre_by_group(rows: DataFrame, k: int) -> DataFrame:
    """Subtract the group mean from each topic column, with shrinkage so that very small groups are not zeroed out."""
    means = rows.groupBy("language", "group").agg(
        F.struct(*_build_topic_columns("sum({}) / (count(*) + 1)", k)).alias("mean")
    )
    other_cols = rows.drop(*_columns(k)).columns
    return lookup(rows, means, ["language", "group"]).select(
        *other_cols, *_build_topic_columns("{0} - mean.{0}", k)
    )


def _get_top_words(
    vectors: _Vectors, members: DataFrame, k: int, n_words: int
) -> DataFrame:
    """Return the highest-weighted words of each non-empty topic.

    Single-letter tokens, such as those left by splitting on an apostrophe, rank last.
    """
    weights = F.posexplode(F.array(*_build_topic_columns("round({}, 9)", k))).alias(
        "topic", "weight"
    )
    weights = _centroids(vectors, members, k)[1].select("language", "word", weights)
    weights = semi_join(weights, members, ["language", "topic"])
    order_by = [F.col("weight") <= 0, F.length("word") == 1, F.desc("weight"), "word"]
    top_words = top_k_per_group(weights, ["language", "topic"], order_by, n_words)
    top_words = top_words.filter("weight > 0 OR sort_order = 1").groupBy(
        "language", "topic"
    )
    word_lists = top_words.agg(
        F.sort_array(F.collect_list(F.struct("sort_order", "word", "weight"))).alias(
            "leading"
        )
    )
    return word_lists.selectExpr(
        "language",
        "topic",
        "leading.word AS topic_words",
        "leading.weight AS word_weights",
    )


def _topic_mix() -> Column:
    """Build a map from topic number to share, proportional to the squares of the positive ``closeness`` values."""
    main_topic = F.col("topic")
    # The dominant topic always gets a non-zero share, even if the text is not similar to any topic.
    weights = F.transform(
        "closeness",
        lambda score, topic: F.greatest(
            score, F.when(topic == main_topic, 1e-9), F.lit(0)
        )
        ** 2,
    )
    topic_numbers = F.transform(
        "closeness", lambda _, topic: F.col("topic_no") + topic - main_topic
    )
    total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
    mix = F.map_filter(
        F.map_from_arrays(topic_numbers, weights), lambda _, weight: weight > 0
    )
    return F.transform_values(mix, lambda _, weight: weight / total)


def _columns(k: int) -> list[str]:
    return [f"topic_{topic}" for topic in range(k)]


def _build_topic_columns(sql_template: str, k: int) -> list[Column]:
    """Apply the SQL template to each topic column, aliasing the result to that column's name."""
    return [F.expr(f"{sql_template.format(name)} AS {name}") for name in _columns(k)]
