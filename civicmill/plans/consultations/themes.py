"""Identify the themes in each consultation's responses using topic modelling.

Most consultations have too few responses to fit a model on, so themes are fitted per language across
all consultations. This also keeps theme numbers consistent between consultations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.aggregates import share_of_total
from civicmill.operators.joins import lookup
from civicmill.operators.topics import MAX_ITERATIONS, FitSummary, find_topics
from civicmill.plans.consultations.terms import RESPONSE_KEY, response_words
from civicmill.sources.scratch import materialize


def assign_themes(
    responses: DataFrame,
    n_themes: int = 20,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> tuple[DataFrame, FitSummary]:
    """Return each response with its ``language``, ``theme_no`` and ``theme_words``, along with the fit summary.

    These columns are null for responses with no words. Vocabulary shared within a consultation reflects its subject
    and is factored out, so the themes capture the concerns that distinguish its responses.
    """
    tokenized = materialize(
        responses.select(
            *RESPONSE_KEY, "user_type", "first_listing", response_words().alias("words")
        )
    )
    assignments, _, fit_summary = find_topics(
        tokenized.filter("first_listing"),
        ["feedback_url"],
        n_themes,
        seed,
        within=["run"],
        max_iterations=max_iterations,
    )
    assignments = assignments.selectExpr(
        "feedback_url", "language", "topic_no AS theme_no", "topic_words AS theme_words"
    )
    return (
        lookup(
            tokenized.select(*RESPONSE_KEY, "user_type"), assignments, ["feedback_url"]
        ),
        fit_summary,
    )


def themes_by_user_type(assignments: DataFrame) -> DataFrame:
    """Count responses per run, theme and user type, with each count's share of the theme and of the user type."""
    grouped = assignments.groupBy(
        "run", "language", "theme_no", "theme_words", "user_type"
    )
    counts = grouped.agg(F.count("*").alias("n_responses"))
    counts = share_of_total(
        counts, "n_responses", "share_of_theme", within=["run", "theme_no"]
    )
    return share_of_total(
        counts, "n_responses", "share_of_user_type", within=["run", "user_type"]
    )
