"""Legal documents across search runs: latest records, yearly counts and diffs between runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.functions.citations import ACT_TYPE_CODES
from civicmill.functions.dates import hours_since_epoch, parse_iso_date
from civicmill.operators.aggregates import earliest_per_key
from civicmill.operators.joins import lookup
from civicmill.operators.sequences import with_previous_value
from civicmill.plans.legislation.search import NOTICE_FIELDS, audit_pages, catalogue
from civicmill.sources.scratch import materialize
from civicmill.sources.store import TableStore

DOCUMENT_FIELDS = [name for name in NOTICE_FIELDS if name != "cellar_id"]
DOCUMENT_COLUMNS = ["cellar_id", *DOCUMENT_FIELDS, "first_seen", "last_seen", "n_runs"]


def get_latest_documents(notices: DataFrame) -> DataFrame:
    """Return the latest record per ``cellar_id`` by ``sighting``, with first and last seen times and a run count."""
    observations = notices.filter("cellar_id <> ''").withColumn(
        "sighting", F.struct("fetched_at", "run", "page", "notice_no")
    )
    return _aggregate_latest_by_document(
        observations, first_seen=F.min("fetched_at"), n_runs=F.count_distinct("run")
    )


def merge_runs(store: TableStore, responses: DataFrame, namespace: str) -> None:
    """Upsert documents from the runs not yet merged into the store. ``responses`` must contain whole runs.

    Each stored document keeps the ``sighting`` sort key of its values, so the result is independent
    of merge order. Notices without a ``cellar_id`` are written to the ``unidentified`` table.
    """
    new_responses = store.unseen(responses, "runs", "run")
    if new_responses is None:
        return
    pages = audit_pages(new_responses, namespace)
    notices = catalogue(pages)
    updates = get_latest_documents(notices)
    existing = store.current(
        "documents", ["cellar_id"], updates.schema, among=notices.select("cellar_id")
    )
    store.commit(
        documents=_aggregate_latest_by_document(
            updates.unionByName(existing),
            first_seen=F.min("first_seen"),
            n_runs=F.sum("n_runs"),
        ),
        unidentified=notices.filter("cellar_id = ''").select(
            "run", "page", "notice_no", *DOCUMENT_FIELDS
        ),
        runs=pages.select("run").distinct(),
    )


def read_documents(store: TableStore) -> DataFrame:
    """Read the current record of every merged document."""
    return store.current("documents", ["cellar_id"]).select(*DOCUMENT_COLUMNS)


def counts_by_institution_year(documents: DataFrame) -> DataFrame:
    """Count documents per institution and year, broken down by the act type in their CELEX number."""
    type_code = F.substring("celex", 6, 1)
    type_counts = [
        F.count_if(type_code == code).alias(f"n_{name.lower()}s")
        for name, code in ACT_TYPE_CODES.items()
    ]
    return documents.groupBy(
        "institution", F.year(parse_iso_date("document_date")).alias("document_year")
    ).agg(
        F.count("*").alias("n_documents"),
        *type_counts,
        F.count_if(~type_code.isin(*ACT_TYPE_CODES.values())).alias("n_other"),
    )


def diff_consecutive_runs(pages: DataFrame) -> DataFrame:
    """Return the documents added, removed or changed in each run since the previous run of the same search."""
    runs = earliest_per_key(
        pages.select("run", "page", "search_query", "fetched_at"), ["run"], ["page"]
    )
    lagged_runs = with_previous_value(
        runs,
        ["search_query"],
        ["fetched_at", "run"],
        hours_since_epoch("fetched_at"),
        F.col("run"),
        "previous_run",
    )
    run_pairs = materialize(
        lagged_runs.select("run", "search_query", "previous_run").dropna(
            subset="previous_run"
        )
    )

    # Each notice is compared at most twice: as the new side for its own run and as the old side for the next run.
    notices = catalogue(pages).filter("cellar_id <> ''")
    notice_struct = F.struct(
        "page", "notice_no", F.struct(*DOCUMENT_FIELDS).alias("values")
    )
    new_side = lookup(
        notices.select("run", "cellar_id", notice_struct.alias("new")),
        run_pairs,
        ["run"],
        "inner",
    )
    old_side = notices.select(
        F.col("run").alias("previous_run"), "cellar_id", notice_struct.alias("old")
    )
    old_side = lookup(old_side, run_pairs, ["previous_run"], "inner")

    key_columns = ["run", "cellar_id", "search_query", "previous_run"]
    grouped = new_side.unionByName(old_side, allowMissingColumns=True).groupBy(
        *key_columns
    )
    compared = grouped.agg(
        F.min("old")["values"].alias("old"), F.min("new")["values"].alias("new")
    )
    return compared.filter("NOT (old <=> new)").selectExpr(
        *key_columns,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        "old.title AS old_title",
        "new.title AS new_title",
    )


def _aggregate_latest_by_document(
    observations: DataFrame, **aggregates: Column
) -> DataFrame:
    latest = F.max(F.struct("sighting", *DOCUMENT_FIELDS)).alias("latest")
    merged = observations.groupBy("cellar_id").agg(
        latest, *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return merged.select(
        "cellar_id",
        "latest.*",
        F.col("latest.sighting.fetched_at").alias("last_seen"),
        *aggregates,
    )
