"""Tokenize responses and extract the key terms of each consultation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.text import words
from civicmill.operators.joins import lookup
from civicmill.operators.ranking import top_k_per_group
from civicmill.sources.scratch import materialize_measured

RESPONSE_KEY = ["run", "feedback_url"]


def deduplicate_responses(links: DataFrame) -> DataFrame:
    """Return one row per run and response, flagging exactly one row per response as its ``first_listing``."""
    first_runs = links.groupBy("feedback_url").agg(F.min("run").alias("first_run"))
    responses = lookup(
        links.select(*RESPONSE_KEY).distinct(), first_runs, ["feedback_url"]
    )
    return responses.selectExpr(*RESPONSE_KEY, "run = first_run AS first_listing")


def response_words() -> Column:
    """Tokenize the response text followed by its attachment text."""
    return words(F.concat_ws(" ", "feedback_text", "pdf_text"))


def extract_key_terms(responses: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per run by TF-IDF score. Expects a corpus built on :func:`deduplicate_responses`."""
    # In a response's sorted tokens, a token that differs from its predecessor is a distinct term, and one with no
    # predecessor starts the response. This lets one aggregation compute term frequencies and document counts.
    tokenized = responses.select(
        "run", "first_listing", F.sort_array(response_words()).alias("words")
    )
    pairs_expr = "inline(arrays_zip(words, array_prepend(words, ''))) AS (word, before)"
    occurrences = tokenized.selectExpr("run", "first_listing", pairs_expr).dropna(
        subset="word"
    )
    counts = occurrences.groupBy("run", "word").agg(
        F.expr("count(*) AS uses"),
        F.expr("count_if(first_listing AND word <> before) AS responses"),
        F.expr("count_if(first_listing AND before = '') AS first_words"),
    )
    counts, corpus_metrics = materialize_measured(
        counts, responses=F.zeroifnull(F.sum("first_words"))
    )

    doc_frequencies = counts.groupBy("word").agg(
        F.sum("responses").alias("n_responses")
    )
    tf_idf = F.col("uses") * F.log(corpus_metrics["responses"] / F.col("n_responses"))
    scored = lookup(counts, doc_frequencies, ["word"]).withColumn("score", tf_idf)
    top_terms = top_k_per_group(scored, ["run"], [F.desc("score"), "word"], k)
    return top_terms.select("run", "sort_order", "word", "uses", "n_responses", "score")
