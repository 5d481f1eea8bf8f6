"""Entry points for the consultation tables. ``attachment_files`` and ``response_sheets`` may be raw folders.

Jobs that take a ``text_store`` run incrementally: they extract only attachments missing from that folder and add them.
"""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.joins import lookup
from civicmill.operators.sets import union_batches
from civicmill.operators.topics import MAX_ITERATIONS
from civicmill.plans.consultations import (
    attachments,
    corpus,
    details,
    downloads,
    respondents,
    sheets,
    terms,
    themes,
    user_types,
)
from civicmill.plans.consultations.sheets import ROW_KEY
from civicmill.plans.consultations.stages import StagedCorpus
from civicmill.plans.consultations.text_store import TextStore, read_texts
from civicmill.plans.outputs import JobOutput
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize, materialize_measured
from civicmill.sources.sinks import sink_table
from civicmill.sources.tables import Inputs, read_table


def feedback_links(spark: SparkSession, data: Inputs) -> DataFrame:
    """List the respondent, country and URL of every response on each crawl's listing pages."""
    return corpus.read_links(spark, data)


def feedback_details(spark: SparkSession, data: Inputs) -> DataFrame:
    """Extract the reference number, user type, text and attachment URL from each response's latest loaded page."""
    return details.extract_feedback_details(read_table(spark, data, "feedback_pages"))


def feedback_edits(spark: SparkSession, data: Inputs) -> DataFrame:
    """Find responses whose text changed between snapshots, since quotations from them may be out of date."""
    return details.find_edited_responses(read_table(spark, data, "feedback_pages"))


def completed_downloads(spark: SparkSession, data: Inputs) -> DataFrame:
    """Identify the PDFs downloaded by each click on an attachment link, using the folder listings."""
    return downloads.list_completed_files(read_table(spark, data, "download_polls"))


def attachment_texts(
    spark: SparkSession,
    data: Inputs,
    readers: Sequence[str] = (),
    text_store: str | None = None,
) -> DataFrame:
    """Extract the text of every attachment, trying the readers in order."""
    return read_texts(spark, data, readers, text_store).select(
        "path", "status", "n_pages", "text"
    )


def attachment_text_store(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    readers: Sequence[str] = (),
    text_store: str | None = None,
    loads_until: Sequence[dt.date | None] = (dt.date(2026, 3, 1), None, None),
) -> DataFrame:
    """Incrementally load new attachment texts into the store; return one row per distinct file content.

    Each entry in ``loads_until`` runs one load of the files that landed before that date (None loads all files).
    The store is located at ``text_store``, defaulting to the job's output folder.
    """
    output = JobOutput(spark, output_dir, "attachment_text_store")
    store = TextStore(spark, text_store or output.path("store"))
    loads = [store.load(data, readers, cutoff_date) for cutoff_date in loads_until]
    output.report({"loads": [load.figures for load in loads]})
    output.report_skipped(
        attachments.quarantine_unreadable_files(
            store.texts_of(loads[-1].digests if loads else store.paths())
        )
    )
    return store.contents()


def consultation_responses(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Store the listed responses, add the details from their pages, and write each crawl as CSV."""
    output = JobOutput(spark, output_dir, "consultation_responses")
    pipeline = StagedCorpus(data, output)
    pipeline.run("listings", "details")
    responses = pipeline.table("details").select(*corpus.RESPONSE_COLUMNS)
    corpus.export_runs(
        responses, read_table(spark, data, "listing_pages"), output.path("runs")
    )
    return responses


def consultation_corpus(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    stage: str | None = None,
    readers: Sequence[str] = (),
    text_store: str | None = None,
) -> DataFrame:
    """Build the full corpus of responses and attachment text, resuming an interrupted run.

    If a completed stage's input has changed, that stage and all downstream stages are rerun.
    If ``stage`` is given (listings, details, downloads, text or export), run only that stage and return its table.
    """
    pipeline = StagedCorpus(
        data, JobOutput(spark, output_dir, "consultation_corpus"), readers, text_store
    )
    if stage:
        pipeline.run(stage)
    else:
        pipeline.run_remaining()
    return pipeline.table(stage or "export")


def response_sheet_rows(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write the records from all sheets to one typed table and report rejected sheets."""
    output = JobOutput(spark, output_dir, "response_sheets")
    records = materialize(sheets.read_sheets(spark, data))
    stored, _ = run_concurrently(
        spark,
        lambda: sink_table(sheets.to_typed_rows(records), output.path("rows")),
        lambda: output.report_skipped(sheets.quarantine_rejected_sheets(records)),
    )
    return stored


def consultation_attachment_status(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Write working copies of the sheets with each response's PDF download status and file name."""
    output = JobOutput(spark, output_dir, "attachment_status")
    records = sheets.with_fields(
        sheets.read_sheets(spark, data), "name", "feedback_url"
    )
    pages = feedback_details(spark, data).select("feedback_url", "attachment_url")
    with_file = downloads.with_download_status(
        pages, read_table(spark, data, "download_polls")
    ).filter("pdf_downloaded")
    updated = lookup(records, with_file, ["feedback_url"], salt_nulls_by=ROW_KEY)
    updated = materialize(updated.fillna(False, ["pdf_downloaded"]))
    is_downloaded = F.col("pdf_downloaded")
    _publish_sheets(
        updated,
        output,
        values={
            "pdf_downloaded": F.when(is_downloaded, "True").otherwise("False"),
            "pdf_filename": F.col("pdf_filename"),
        },
        counts={"downloaded": is_downloaded, "missing": ~is_downloaded},
        skipped=sheets.quarantine_rejected_sheets(updated),
    )
    return sheets.select_data_rows(updated).select(
        *ROW_KEY, "name", "feedback_url", "pdf_downloaded", "pdf_filename"
    )


def consultation_attachment_text(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    readers: Sequence[str] = (),
    text_store: str | None = None,
) -> DataFrame:
    """Write working copies of the sheets with the text of the PDF referenced by each record."""
    output = JobOutput(spark, output_dir, "attachment_text")
    texts = materialize(read_texts(spark, data, readers, text_store))
    records = sheets.with_fields(
        sheets.read_sheets(spark, data), "name", "pdf_filename"
    )
    updated = materialize(attachments.attach_files(records, texts, ROW_KEY))
    _publish_sheets(
        updated,
        output,
        values={"pdf_text": F.col("pdf_text")},
        counts={
            "with_text": F.col("pdf_text") != "",
            "without_text": F.col("pdf_text") == "",
        },
        skipped=union_batches(
            sheets.quarantine_rejected_sheets(updated),
            attachments.quarantine_unreadable_files(texts),
        ),
    )
    return sheets.select_data_rows(updated).select(
        *ROW_KEY, "name", "pdf_filename", "pdf_text"
    )


def attachment_reconciliation(spark: SparkSession, data: Inputs) -> DataFrame:
    """Reconcile the attachment folder with the downloads and sheets to find missing, unfinished and orphan files."""
    sheet_references = sheets.to_typed_rows(sheets.read_sheets(spark, data))
    sheet_references = sheet_references.selectExpr(
        "pdf_filename AS file_name", "feedback_url"
    )
    references = union_batches(
        sheet_references,
        completed_downloads(spark, data).select("file_name", "feedback_url"),
    )
    return attachments.reconcile_attachments(
        read_table(spark, data, "attachment_files"), references
    )


def consultation_respondent_mix(spark: SparkSession, data: Inputs) -> DataFrame:
    """Break down each consultation's responses by country and by user type."""
    return respondents.compute_respondent_mix(corpus.read_responses(spark, data))


def repeat_respondents(
    spark: SparkSession, data: Inputs, min_initiatives: int = 2
) -> DataFrame:
    """List the organisations that responded to at least ``min_initiatives`` initiatives."""
    return respondents.find_repeat_organisations(
        corpus.read_responses(spark, data), min_initiatives
    )


def approx_respondent_reach(spark: SparkSession, data: Inputs) -> DataFrame:
    """Estimate the distinct respondent count across crawls and sheets, per country and overall."""
    sources = (
        feedback_links(spark, data),
        sheets.to_typed_rows(sheets.read_sheets(spark, data)),
    )
    return respondents.estimate_distinct_respondents(
        union_batches(*[df.select("name", "country") for df in sources])
    )


def consultation_key_terms(spark: SparkSession, data: Inputs, k: int = 10) -> DataFrame:
    """Extract the most characteristic terms from each consultation's responses and attachments."""
    return terms.extract_key_terms(_read_distinct_corpus(spark, data), k)


def consultation_themes(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    n_themes: int = 20,
    seed: int = 42,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster each consultation's responses into themes, store them, and return the theme breakdown by user type."""
    output = JobOutput(spark, output_dir, "consultation_themes")
    assignments, fit = themes.assign_themes(
        _read_distinct_corpus(spark, data), n_themes, seed, max_iterations
    )
    output.report(fit._asdict())
    return themes.themes_by_user_type(sink_table(assignments, output.path("responses")))


def respondent_type_model(
    spark: SparkSession, data: Inputs, output_dir: str | None = None
) -> DataFrame:
    """Train a user type classifier on response text, save it, and return a prediction for each response with text."""
    output = JobOutput(spark, output_dir, "respondent_type_model")
    texts = user_types.assign_train_test_split(feedback_details(spark, data))
    texts, metrics = materialize_measured(
        texts, training_rows=F.count_if(F.col("subset") == "train")
    )
    model = (
        user_types.fit_classifier(texts.filter("subset = 'train'"))
        if metrics["training_rows"]
        else None
    )
    predictions = user_types.predict_user_types(model, texts).drop("feedback_text")
    if model is not None:
        accuracy, _ = run_concurrently(
            spark,
            lambda: user_types.evaluate_accuracy(model, predictions),
            lambda: model.write().overwrite().save(output.path("model")),
        )
        metrics |= accuracy
    output.report(metrics)
    return predictions


def respondent_type_predictions(
    spark: SparkSession, data: Inputs, output_dir: str
) -> DataFrame:
    """Predict user types with the model that ``respondent_type_model`` saved in the output folder."""
    model = PipelineModel.load(
        JobOutput(spark, output_dir, "respondent_type_model").path("model")
    )
    texts = user_types.assign_train_test_split(feedback_details(spark, data))
    return user_types.predict_user_types(model, texts).drop("feedback_text")


def _read_distinct_corpus(spark: SparkSession, data: Inputs) -> DataFrame:
    return corpus.read_corpus(
        spark, data, terms.deduplicate_responses(corpus.read_links(spark, data))
    )


def _publish_sheets(
    records: DataFrame,
    output: JobOutput,
    values: Mapping[str, Column],
    counts: Mapping[str, Column],
    skipped: DataFrame,
) -> None:
    run_concurrently(
        output.spark,
        lambda: output.store_manifest(
            sheets.rewrite_sheets(records, output.path("sheets"), values), "sheets"
        ),
        lambda: output.report_counts(sheets.select_data_rows(records), **counts),
        lambda: output.report_skipped(skipped),
    )
