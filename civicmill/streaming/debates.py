"""Streaming extraction of speeches from debate files. Files are independent, so the stream is stateless."""

from pyspark.sql import DataFrame, SparkSession

from civicmill.plans.debates import records
from civicmill.plans.outputs import JobOutput
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs
from civicmill.streaming.arrivals import stream_files_to_store
from civicmill.streaming.runner import TriggerConfig

_SPEECHES_SCHEMA = """
    path string, speech_no int, ep_agenda_item string, debate_date string, pp string, lg string, mepid string,
    first_name string, last_name string, speaker_type string, text string, modified_at timestamp_ntz
"""


def stream_debate_ingest(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append speeches from new files to a stored table, quarantine invalid files, and return the table.

    In a raw folder, each file name is processed exactly once, including empty and hidden files.
    """
    store = TableStore(
        spark, JobOutput(spark, output_dir, "stream_debate_ingest").folder
    )
    stream_files_to_store(data, "debate_files", store, _ingest_files, trigger_config)
    return read_speeches(store)


def read_speeches(store: TableStore) -> DataFrame:
    """Read all speeches ingested so far."""
    return store.rows("speeches", _SPEECHES_SCHEMA).drop("load_no")


def _ingest_files(files: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    decoded = store.stage(records.decode_payloads(files))
    return {
        "speeches": records.extract_interventions(decoded),
        "quarantine": records.quarantine_skipped_files(decoded),
    }
