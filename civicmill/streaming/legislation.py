"""Streaming build of the legislation catalogue from search pages that may be duplicated or out of order.

Pages are deduplicated in Spark's state store, so a batch never reads the output of earlier batches. Each batch appends
its ``notices``, end-of-run pages (``ends``) and invalid pages (``quarantine``). A late-arriving empty page excludes
the pages after it by lowering the run's end page, so no notices need to be rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.operators.paging import PAGE_KEY, find_end_pages
from civicmill.plans.legislation import search
from civicmill.plans.legislation.search import NOTICE_FIELDS, RESULT_NAMESPACE
from civicmill.plans.outputs import JobOutput
from civicmill.sources.store import TableStore
from civicmill.sources.tables import Inputs, stream_table
from civicmill.streaming.run_ends import filter_within_run_ends
from civicmill.streaming.runner import TriggerConfig, write_stream_to_store

_NOTICES_SCHEMA = "run string, page int, notice_no int, " + ", ".join(
    f"{name} string" for name in NOTICE_FIELDS
)
_QUARANTINE_SCHEMA = "source_table string, item string, reason string, message string"
_RUN_AND_PAGE_PATTERN = r"(?s)\A(.*)/(-?\d+)\z"


def stream_legislation_catalogue(
    spark: SparkSession,
    data: Inputs,
    output_dir: str | None = None,
    namespace: str = RESULT_NAMESPACE,
    trigger_config: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest new search pages into the stored catalogue, quarantine invalid ones, and return the catalogue."""
    store = TableStore(
        spark, JobOutput(spark, output_dir, "stream_legislation_catalogue").folder
    )
    responses = stream_table(
        spark, data, "search_responses", trigger_config.files_per_batch
    )
    write_stream_to_store(
        search.parse_pages(responses, namespace), store, _ingest_pages, trigger_config
    )
    return read_catalogue(store)


def read_catalogue(store: TableStore) -> DataFrame:
    """Read the catalogue as of the last committed batch. Safe to call while the stream is running."""
    return filter_within_run_ends(
        store.rows("notices", _NOTICES_SCHEMA).drop("load_no"), store
    )


def read_skipped_pages(store: TableStore) -> DataFrame:
    """Read the failed and malformed pages that are missing from the catalogue and should be refetched.

    ``quarantine`` logs every invalid page on arrival. Pages found to be past the end of their run are excluded here.
    """
    run, page = (
        F.regexp_extract("item", _RUN_AND_PAGE_PATTERN, group) for group in (1, 2)
    )
    quarantined = store.rows("quarantine", _QUARANTINE_SCHEMA).withColumns(
        {"run": run, "page": page.try_cast("int")}
    )
    return filter_within_run_ends(quarantined, store).drop(*PAGE_KEY, "load_no")


def _ingest_pages(new_pages: DataFrame, store: TableStore) -> dict[str, DataFrame]:
    pages = store.stage(new_pages.withColumn("outcome", search.page_parse_outcome()))
    return {
        "notices": search.catalogue(pages).select(
            *PAGE_KEY, "notice_no", *NOTICE_FIELDS
        ),
        "ends": find_end_pages(pages, search.is_end_of_search()),
        "quarantine": search.quarantine_skipped_pages(pages),
    }
