"""Text analysis of speeches: policy terms in context, distinctive words per group and frequent phrases."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.text import words
from civicmill.operators.joins import lookup
from civicmill.operators.ranking import top_k_per_group
from civicmill.sources.scratch import materialize, materialize_measured

POLICY_TERMS = (
    "artificial intelligence",
    "machine learning",
    "content moderation",
    "biometric",
    "liability",
)

# Pre-merge sketches in batches of this many partitions, so no single task merges all sketches for a language.
_SKETCHES_PER_MERGE = 256


def with_term_matches(
    speeches: DataFrame, terms: Sequence[str], context_words: int = 5
) -> DataFrame:
    """Add ``matches``: the hit count, first position and context of each term found in a speech as whole words."""
    search_terms = F.array(
        *[
            F.struct(F.lit(term).alias("term"), words(F.lit(term)).alias("words"))
            for term in dict.fromkeys(terms)
        ]
    )
    padded_text = F.col("_spaced")

    def join_padded(tokens: Column | str) -> Column:
        return F.concat(F.lit(" "), F.array_join(tokens, " "), F.lit(" "))

    def build_match_struct(match: Column) -> Column:
        first_position = (
            F.size(
                F.split(
                    F.left(
                        padded_text, F.position(join_padded(match.words), padded_text)
                    ),
                    " ",
                )
            )
            - 1
        )
        context_start = F.greatest(first_position - context_words, F.lit(1))
        context_length = (
            first_position - context_start + F.size(match.words) + context_words
        )
        # Tokens contain only letters, so they need no regex escaping. The lookahead allows overlapping matches.
        pattern = F.concat(F.lit(" (?="), F.array_join(match.words, " "), F.lit(" )"))
        return F.struct(
            match.term.alias("term"),
            F.regexp_count(padded_text, pattern).alias("hits"),
            first_position.alias("first_word"),
            F.array_join(F.slice("_words", context_start, context_length), " ").alias(
                "context"
            ),
        )

    matches = F.filter(
        search_terms,
        lambda term: (F.size(term.words) > 0)
        & padded_text.contains(join_padded(term.words)),
    )
    tokenized = speeches.withColumn("_words", words("text")).withColumn(
        "_spaced", join_padded("_words")
    )
    return tokenized.withColumn(
        "matches", F.transform(matches, build_match_struct)
    ).drop("_words", "_spaced")


def find_distinctive_words(
    speeches: DataFrame, language: str = "EN", min_uses: int = 5, k: int = 20
) -> DataFrame:
    """Return each group's top ``k`` words by smoothed frequency relative to all other groups."""
    filtered = speeches.filter((F.col("lg") == language) & (F.col("pp") != ""))
    occurrences = filtered.select("pp", F.explode(words("text")).alias("word"))
    counts = materialize(
        occurrences.groupBy("pp", "word").agg(F.count("*").alias("uses"))
    )
    vocabulary, corpus_stats = materialize_measured(
        counts.groupBy("word").agg(F.sum("uses").alias("all_uses")),
        words=F.count("*"),
        uses=F.zeroifnull(F.sum("all_uses")),
    )

    candidates = lookup(counts.filter(F.col("uses") >= min_uses), vocabulary, ["word"])
    candidates = candidates.withColumn("other_uses", F.col("all_uses") - F.col("uses"))
    group_smoothed = F.col("uses") + 1
    other_smoothed = F.col("other_uses") + 1
    top_words = top_k_per_group(
        candidates, ["pp"], [(group_smoothed / other_smoothed).desc(), "word"], k
    )

    with_totals = lookup(
        top_words, counts.groupBy("pp").agg(F.sum("uses").alias("group_uses")), ["pp"]
    )
    group_rate = group_smoothed / (F.col("group_uses") + corpus_stats["words"])
    other_rate = other_smoothed / (
        F.lit(corpus_stats["uses"] + corpus_stats["words"]) - F.col("group_uses")
    )
    return with_totals.select(
        "pp",
        "sort_order",
        "word",
        "uses",
        "other_uses",
        (group_rate / other_rate).alias("ratio"),
    )


def find_frequent_phrases(
    speeches: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find the bigrams that make up at least ``min_share`` of a language's bigrams, in one pass and fixed memory.

    Only frequent-items sketches are shuffled, never the phrases. A sketch that tracks m items
    overestimates by at most 3.5 / m of all occurrences and never underestimates, so no frequent
    phrase is missed and none is reported whose true share is below ``min_share - max_error``.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must lie between 0 and min_share")
    sketch_size = math.ceil(3.5 / max_error)
    # Upper bound on the number of phrases with a true share of at least min_share - max_error.
    max_phrases = min(math.ceil(1 / (min_share - max_error)), sketch_size)

    tokenized = speeches.select("lg", words("text").alias("first"))
    bigrams = tokenized.selectExpr(
        "lg",
        "inline(arrays_zip(first, slice(first, 2, size(first)))) AS (first, second)",
    )
    phrases = bigrams.dropna(subset="second").selectExpr(
        "lg",
        "concat(first, ' ', second) AS phrase",
        f"spark_partition_id() div {_SKETCHES_PER_MERGE} AS tasks",
    )
    partial_sketches = phrases.groupBy("lg", "tasks").agg(
        F.count("*").alias("total_phrases"),
        F.expr(f"approx_top_k_accumulate(phrase, {sketch_size}) AS sketch"),
    )
    merged_sketches = partial_sketches.groupBy("lg").agg(
        F.sum("total_phrases").alias("total_phrases"),
        F.expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
    )
    estimates = merged_sketches.selectExpr(
        "lg",
        f"inline(approx_top_k_estimate(sketch, {max_phrases})) AS (phrase, approx_uses)",
        "total_phrases",
    )
    return estimates.filter(F.col("approx_uses") / F.col("total_phrases") >= min_share)
