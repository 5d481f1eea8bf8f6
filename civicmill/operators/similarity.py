"""Top-k TF-IDF cosine similarity search between two text corpora."""

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import semi_join, anti_join, lookup
from civicmill.operators.ranking import top_k_per_group
from civicmill.operators.sets import union_batches
from civicmill.operators.tiles import top_k_per_tile, pack_blocks
from civicmill.sources.scratch import materialize, materialize_measured

logger = logging.getLogger("civicmill")

_TEXTS_PER_BLOCK = 2048
_WEIGHTS_PER_BLOCK = 500_000
# One joined row costs as much as many pairs in a tile, and a candidate search may resolve no queries. It therefore
# runs only if it joins at most one row per _PAIRS_PER_ROW pairs, or a negligible number of rows.
_PAIRS_PER_ROW, _FEW_ROWS = 32, 1_000_000
_DEEPER, _WIDER = 8, 2
# Well above any floating-point error, so a potential tie is never pruned.
_MARGIN = 1e-6


class _CorpusSize(NamedTuple):
    """The number of texts in a corpus and their total number of non-zero weights."""

    texts: int
    weights: int


def find_similar_texts(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    min_share: float = 1.0,
    targets_per_word: int = 128,
    candidates: int = 60,
    deepenings: int = 2,
) -> DataFrame:
    """Return the top ``k`` ``target`` texts per ``query`` by positive TF-IDF cosine similarity, breaking ties by name.

    Both inputs have ``name`` and ``words`` columns; rows with the same name form one text. In the first pass, each
    query word retrieves its ``targets_per_word`` highest-weighted targets (its champion list), and the top
    ``candidates`` by partial score are scored in full. A query is resolved once an upper bound on all other targets
    guarantees that its similarities sum to at least ``min_share`` of the optimum. Unresolved queries are retried with
    longer lists up to ``deepenings`` times, then fall back to a brute-force comparison with every target. If a pass
    would cost more than it can save, as with long texts that share most of their words, the fallback runs immediately.

    Each ``similarity`` is exact. With a ``min_share`` of 1, so is the top ``k``, and the size parameters affect only cost.
    """
    texts = queries.withColumn("is_query", F.lit(True)).unionByName(
        targets.withColumn("is_query", F.lit(False))
    )
    vectors = _build_tfidf_vectors(texts, ["is_query", "name"])
    query_vectors = vectors.filter("is_query").selectExpr(
        "name AS query", "word", "weight AS query_weight"
    )
    target_vectors = vectors.filter("NOT is_query").selectExpr(
        "name AS target", "word", "weight"
    )
    query_size = _get_corpus_size(query_vectors, "query")
    target_size = _get_corpus_size(target_vectors, "target")
    resolved_matches = []
    pending_vectors = query_vectors
    for attempt in range(deepenings + 1):
        depth = max(targets_per_word, k) * _DEEPER**attempt
        n_candidates = max(candidates, k) * _WIDER**attempt
        n_scoring_rows = (
            query_size.texts
            * target_size.weights
            * n_candidates
            / max(target_size.texts, n_candidates)
        )
        n_join_rows = (
            _count_candidate_rows(pending_vectors, target_vectors, depth)
            + n_scoring_rows
        )
        if n_join_rows > max(
            query_size.texts * target_size.texts / _PAIRS_PER_ROW, _FEW_ROWS
        ):
            break
        matches, bounds = _search_candidates(
            pending_vectors, target_vectors, k, depth, n_candidates
        )
        unresolved, metrics = materialize_measured(
            _find_unresolved_queries(matches, bounds, k, min_share),
            queries=F.count("*"),
        )
        logger.info(
            "lists of %d texts a word leave %d queries unproven",
            depth,
            metrics["queries"],
        )
        if not metrics["queries"]:
            return union_batches(*resolved_matches, matches)
        resolved_matches.append(anti_join(matches, unresolved, ["query"]))
        pending_vectors = semi_join(query_vectors, unresolved, ["query"])
        query_size = _get_corpus_size(pending_vectors, "query")
    return union_batches(
        *resolved_matches,
        _best_of_all(pending_vectors, query_size, target_vectors, target_size, k),
    )


def _get_corpus_size(weights: DataFrame, name: str) -> _CorpusSize:
    return _CorpusSize(*weights.agg(F.count_distinct(name), F.count("*")).first())


def _count_candidate_rows(
    query_vectors: DataFrame, target_vectors: DataFrame, depth: int
) -> int:
    """Count the rows produced by joining every query word to its top ``depth`` targets."""
    list_sizes = target_vectors.groupBy("word").agg(
        F.least(F.count("*"), F.lit(depth)).alias("listed")
    )
    return (
        query_vectors.groupBy("word")
        .count()
        .join(list_sizes, "word")
        .agg(F.expr("zeroifnull(sum(count * listed))"))
        .first()[0]
    )


def _search_candidates(
    query_vectors: DataFrame,
    target_vectors: DataFrame,
    k: int,
    depth: int,
    n_candidates: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each query's top ``k`` candidates and an upper ``bound`` on the similarity of any non-candidate.

    A non-candidate's partial score is at most that of the best rejected target, and its weight is at most the cutoff
    of each champion list that omits it. A query with no truncated lists has exact partial scores and gets no bound.
    """
    # Keep one extra entry per list as an upper bound on all truncated entries.
    top_postings = materialize(
        top_k_per_group(
            target_vectors,
            ["word"],
            [F.round("weight", 12).desc(), "target"],
            depth + 1,
        )
    )
    champion_lists = top_postings.filter(f"sort_order <= {depth}").drop("sort_order")
    partial_scores = materialize(
        _best(query_vectors.join(champion_lists, "word"), n_candidates + 1)
    )
    candidate_pairs = partial_scores.filter(f"sort_order <= {n_candidates}").select(
        "query", "target"
    )
    matches = materialize(
        _best(
            lookup(
                target_vectors.join(candidate_pairs, "target"),
                query_vectors,
                ["query", "word"],
                "inner",
            ),
            k,
        )
    )

    cutoffs = lookup(
        query_vectors,
        top_postings.filter(f"sort_order > {depth}").select("word", "weight"),
        ["word"],
        "inner",
    )
    residual_bounds = cutoffs.groupBy("query").agg(
        F.expr("sum(query_weight * weight) AS unseen")
    )
    bounds = lookup(
        residual_bounds,
        partial_scores.filter(f"sort_order > {n_candidates}").select(
            "query", "similarity"
        ),
        ["query"],
    )
    return matches, bounds.selectExpr(
        "query", f"zeroifnull(similarity) + unseen + {_MARGIN} AS bound"
    )


def _best(weight_pairs: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` targets per query by dot product."""
    return _rank_matches(
        weight_pairs.groupBy("query", "target").agg(
            F.expr("sum(query_weight * weight) AS similarity")
        ),
        n,
    )


def _rank_matches(scores: DataFrame, n: int) -> DataFrame:
    # Round so that identical texts tie regardless of floating-point summation order.
    ranked = top_k_per_group(
        scores, ["query"], [F.round("similarity", 12).desc(), "target"], n
    )
    return ranked.select("query", "sort_order", "target", "similarity")


def _find_unresolved_queries(
    found: DataFrame, bounds: DataFrame, k: int, min_share: float
) -> DataFrame:
    """Return each ``query`` in ``bounds`` with too few matches or a total score below ``min_share`` of its upper bound."""
    query_stats = (
        bounds.join(found, "query", "left")
        .groupBy("query")
        .agg(
            F.count("target").alias("n"),
            F.sum("similarity").alias("reached"),
            F.expr("sum(greatest(bound - similarity, 0)) AS gain"),
        )
    )
    return query_stats.filter(
        f"n < {k} OR gain * {min_share}D > reached * {1 - min_share}D"
    ).select("query")


def _best_of_all(
    query_vectors: DataFrame,
    query_size: _CorpusSize,
    target_vectors: DataFrame,
    target_size: _CorpusSize,
    k: int,
) -> DataFrame:
    """Return the top ``k`` targets per query by brute-force search.

    Each pair of query and target blocks is scored and ranked within a single task. Unlike a join on word,
    this shuffles no partial products and spreads high-frequency words across all tasks, avoiding skew.
    """

    def build_blocks(weights: DataFrame, size: _CorpusSize) -> DataFrame:
        n_blocks = math.ceil(
            max(size.texts / _TEXTS_PER_BLOCK, size.weights / _WEIGHTS_PER_BLOCK, 1)
        )
        return pack_blocks(weights.toDF("name", "word", "weight"), n_blocks)

    query_blocks = build_blocks(
        query_vectors.select("query", "word", "query_weight"), query_size
    )
    return _rank_matches(
        top_k_per_tile(
            query_blocks,
            build_blocks(
                target_vectors.select("target", "word", "weight"), target_size
            ),
            k,
        ),
        k,
    )


def _build_tfidf_vectors(texts: DataFrame, key: list[str]) -> DataFrame:
    """Return one row per positive TF-IDF ``weight``: term count * ln(texts / document frequency), L2-normalized."""
    term_counts = materialize(
        texts.select(*key, F.explode("words").alias("word"))
        .groupBy(*key, "word")
        .count()
    )
    idf = F.log(term_counts.select(*key).distinct().count() / F.count("*")).alias(
        "rarity"
    )
    idf_by_word = materialize(term_counts.groupBy("word").agg(idf).filter("rarity > 0"))
    weights = lookup(term_counts, idf_by_word, ["word"], "inner").selectExpr(
        *key, "word", "count * rarity AS weight"
    )
    norms = materialize(
        weights.groupBy(*key).agg(F.expr("sqrt(sum(weight * weight)) AS length"))
    )
    return materialize(
        lookup(weights, norms, key).selectExpr(
            *key, "word", "weight / length AS weight"
        )
    )
