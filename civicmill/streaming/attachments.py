"""Streaming text extraction for attachments. Identical content is extracted only once across all batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from civicmill.plans.consultations.text_store import TextStore
from civicmill.plans.outputs import JobOutput
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs
from civicmill.streaming.arrivals import stream_files_to_store
from civicmill.streaming.runner import TriggerConfig


def stream_attachment_texts(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
    readers: Sequence[str] = (),
) -> DataFrame:
    """Ingest new attachments into a text store, quarantine unreadable ones, and return each file's text.

    The output folder can be used as the ``text_store`` of consultation jobs whose inputs omit the attachments.
    """
    store = TableStore(
        spark, JobOutput(spark, output_dir, "stream_attachment_texts").folder
    )
    text_store = TextStore(spark, store.folder)
    if store.has_load(1) and not text_store.is_streamed():
        raise ValueError(
            f"{store.folder} was filled by a batch job, whose loads would pass for the stream's own"
        )

    def extract_texts(
        files: DataFrame, batch_store: TableStore
    ) -> dict[str, DataFrame]:
        return TextStore(batch_store.spark, batch_store.folder).additions(
            files, readers
        )

    stream_files_to_store(
        data, "attachment_files", store, extract_texts, trigger_config
    )
    return text_store.texts_of(text_store.paths()).select(
        "path", "status", "n_pages", "text"
    )
