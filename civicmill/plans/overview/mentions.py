"""Count citations of legal acts in speeches and consultation responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.citations import extract_cited_acts
from civicmill.functions.text import tokens
from civicmill.operators.aggregates import earliest_per_key


def celex_numbers(text: str) -> Column:
    """Return the CELEX numbers of the acts cited in column ``text`` as a space-separated string."""
    return F.array_join(extract_cited_acts(text), " ")


def count_mentions(
    speeches: DataFrame, responses: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count the speeches and distinct responses citing each act, adding its title if it is in the catalogue.

    The text columns of ``responses`` must already be transformed with :func:`celex_numbers`.
    """
    speech_citations = speeches.select(
        F.explode(extract_cited_acts("text")).alias("celex")
    )
    response_citations = responses.select(
        "feedback_url",
        F.explode(tokens(F.concat_ws(" ", "feedback_text", "pdf_text"))).alias("celex"),
    )
    speech_counts = speech_citations.groupBy("celex").agg(
        F.count("*").alias("n_speeches")
    )
    response_counts = response_citations.groupBy("celex").agg(
        F.count_distinct("feedback_url").alias("n_responses")
    )
    titles = earliest_per_key(documents, ["celex"], ["cellar_id"]).select(
        "celex", "title"
    )
    return (
        speech_counts.join(response_counts, "celex", "full")
        .fillna(0)
        .join(titles, "celex", "left")
    )
