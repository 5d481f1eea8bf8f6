"""Unified corpus of speeches, consultation responses, attachments and legal act titles with a common schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.dates import parse_iso_date
from civicmill.functions.text import count_words, strip
from civicmill.operators.aggregates import earliest_per_key
from civicmill.operators.joins import lookup
from civicmill.plans.consultations import attachments, details, downloads
from civicmill.plans.consultations.listings import LINK_KEY
from civicmill.plans.debates import speakers
from civicmill.plans.outputs import JobOutput
from civicmill.sources.sinks import sink_table, write_with_metrics

SOURCES = ("speech", "response", "attachment", "act")

_METADATA_COLUMNS = ("item", "context", "author", "author_type", "country")


def build_speech_items(speeches: DataFrame, members: DataFrame) -> DataFrame:
    """Build corpus items from numbered speeches, with each speaker's listed country as of the debate date."""
    affiliations = speakers.with_affiliation(speeches, members).select(
        "urn", "country", "debate_day"
    )
    enriched_df = lookup(speeches, affiliations, ["urn"])
    metadata_cols = [
        "urn",
        "ep_agenda_item",
        strip(F.concat_ws(" ", "first_name", "last_name")),
        "pp",
        "country",
    ]
    return _items(enriched_df, metadata_cols, F.col("debate_day"), speech="text")


def build_response_items(
    links: DataFrame, pages: DataFrame, polls: DataFrame, texts: DataFrame
) -> DataFrame:
    """Build response and attachment items, deduplicating on ``feedback_url`` and keeping the first listing."""
    responses = details.enrich_feedback(
        earliest_per_key(links, ["feedback_url"], LINK_KEY),
        details.select_details(pages),
    )
    responses = attachments.attach_files(
        downloads.with_download_status(responses, polls), texts, LINK_KEY
    )
    metadata_cols = ["feedback_url", "run", "name", "user_type", "country"]
    return _items(
        responses,
        metadata_cols,
        F.lit(None),
        response="feedback_text",
        attachment="pdf_text",
    )


def build_act_items(documents: DataFrame) -> DataFrame:
    """Build a corpus item from the current title of each legal document."""
    metadata_cols = ["cellar_id", "celex", "institution", F.lit(""), F.lit("")]
    return _items(
        documents, metadata_cols, parse_iso_date("document_date"), act="title"
    )


def write_items(items: DataFrame, output: JobOutput) -> DataFrame:
    """Write the items with non-blank text, and report per-source counts of items with and without text."""
    has_text = (strip("text") != "").eqNullSafe(True)
    metric_exprs = {
        f"{source}_{outcome}": F.count_if((F.col("source") == source) & condition)
        for source in SOURCES
        for outcome, condition in (("with_text", has_text), ("without_text", ~has_text))
    }

    def write_non_blank(df: DataFrame) -> DataFrame:
        output_df = df.filter(has_text).withColumn(
            "n_words", count_words("text").cast("bigint")
        )
        return sink_table(output_df, output.path("items"))

    written_df, metrics = write_with_metrics(items, write_non_blank, **metric_exprs)
    output.report(metrics)
    return written_df


def _items(
    df: DataFrame, metadata_cols: list[Column | str], date_col: Column, **text_cols: str
) -> DataFrame:
    """Unpivot to one item per row and source. ``text_cols`` maps each source to its text column."""
    metadata = [
        F.nullif(column, F.lit("")).alias(name)
        for name, column in zip(_METADATA_COLUMNS, metadata_cols)
    ]
    unpivot = F.explode(
        F.map_from_arrays(F.lit(list(text_cols)), F.array(*text_cols.values()))
    ).alias("source", "text")
    items = df.select(unpivot, *metadata, date_col.cast("date").alias("document_day"))
    return items.select("source", *_METADATA_COLUMNS, "document_day", "text")
