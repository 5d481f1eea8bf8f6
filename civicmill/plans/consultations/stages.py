"""Build the response corpus in stages, persisting a table after each stage."""

import functools
import itertools
import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.buckets import SALT_COL, BucketSpec
from civicmill.operators.paging import select_result_pages
from civicmill.operators.snapshots import quarantine_unusable_pages
from civicmill.plans.consultations import attachments, details, downloads, listings
from civicmill.plans.consultations.corpus import export_runs
from civicmill.plans.consultations.listings import LINK_KEY
from civicmill.plans.consultations.text_store import read_texts
from civicmill.plans.outputs import JobOutput
from civicmill.session import run_concurrently
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.scratch import materialize
from civicmill.sources.sinks import sink_table
from civicmill.sources.tables import Inputs, fingerprint, has_input, read_table

STAGES = ("listings", "details", "downloads", "text", "export")

_STAGE_INPUTS = dict(
    zip(
        STAGES,
        ("listing_pages", "feedback_pages", "download_polls", "attachment_files"),
    )
)
# Stage tables that the next stage joins on the response URL.
_BUCKETED_STAGES = ("listings", "details")
_RESPONSES_PER_BUCKET = 50_000


class StagedCorpus:
    """Builds the corpus by running :data:`STAGES`, each of which reads the table written by the previous stage.

    The early tables are bucketed by ``feedback_url``. Details and downloads are shuffled into the same buckets, so the
    links are shuffled once for both joins and the second join does not shuffle the response text. Only responses with
    an attachment are shuffled for the join with the extracted text.

    The ``progress`` file records each finished stage with a fingerprint of its input. Starting a stage invalidates it
    and all downstream stages, so a partially written or stale table is never treated as finished. A stage is also
    invalidated when its input changes. An input omitted from a later run is assumed to be unchanged.
    """

    def __init__(
        self,
        data: Inputs,
        output: JobOutput,
        readers: Sequence[str] = (),
        text_store: str | None = None,
    ) -> None:
        self.spark = output.spark
        self.data = data
        self.output = output
        self.readers = readers
        self.text_store = text_store
        self._progress = SharedPath(self.spark, output.path("progress"))
        self._tables: dict[str, DataFrame] = {}
        self._fingerprint = functools.cache(self._take_fingerprint)

    def finished_stages(self) -> dict[str, str | None]:
        """Return the finished stages and their fingerprints, stopping at the first stage that must be rerun."""
        try:
            recorded = (
                json.loads(self._progress.read_text())
                if self._progress.exists()
                else {}
            )
        except json.JSONDecodeError:
            recorded = {}
        unchanged = itertools.takewhile(
            lambda stage: self._fingerprint(stage) in (None, recorded[stage]), recorded
        )
        return {stage: recorded[stage] for stage in unchanged}

    def run_remaining(self) -> None:
        """Resume after the last finished stage, or rerun from the start if all stages have finished."""
        self.run(*STAGES[len(self.finished_stages()) :] or STAGES)

    def run(self, *stages: str) -> None:
        """Run consecutive stages. Their inputs are independent, so they are parsed concurrently."""
        if unknown := set(stages).difference(STAGES):
            raise ValueError(
                f"unknown stage {unknown.pop()!r}; the stages are {', '.join(STAGES)}"
            )
        upstream_stages = STAGES[: STAGES.index(stages[0])]
        finished = dict(
            itertools.islice(self.finished_stages().items(), len(upstream_stages))
        )
        if unfinished := upstream_stages[len(finished) :]:
            raise ValueError(
                f"{stages[0]!r} needs the stage {unfinished[0]!r} to have finished on the present input"
            )
        self._progress.write_text(json.dumps(finished))
        handlers = (
            self._find_links,
            self._add_details,
            self._add_downloads,
            self._add_text,
            lambda _: self._export(),
        )
        for stage, parsed in zip(
            stages,
            run_concurrently(
                self.spark, *[partial(self._parse, stage) for stage in stages]
            ),
        ):
            handlers[STAGES.index(stage)](parsed)
            finished[stage] = self._fingerprint(stage)
            self._progress.write_text(json.dumps(finished))

    def table(self, stage: str) -> DataFrame:
        """Return the output table of a finished stage."""
        return self._stored("text" if stage == "export" else stage).drop(SALT_COL)

    def _take_fingerprint(self, stage: str) -> str | None:
        if stage not in _STAGE_INPUTS or not has_input(self.data, _STAGE_INPUTS[stage]):
            return None
        settings = self.readers if stage == "text" else ()
        return " ".join(
            [fingerprint(self.spark, self.data, _STAGE_INPUTS[stage]), *settings]
        )

    def _parse(self, stage: str) -> DataFrame | None:
        """Read and parse a stage's input from the crawled pages and files."""
        # Cache the fingerprint first so that the next run detects any change made during the read.
        self._fingerprint(stage)
        match stage:
            case "listings":
                return materialize(listings.parse_listings(self._input(stage)))
            case "details":
                return materialize(details.parse_response_pages(self._input(stage)))
            case "downloads":
                return self._input(stage)
            case "text":
                return materialize(
                    read_texts(self.spark, self.data, self.readers, self.text_store)
                )
        return None

    def _find_links(self, pages: DataFrame) -> None:
        links = listings.explode_links(
            select_result_pages(pages, listings.is_last_listing_page())
        )
        bucket_spec = BucketSpec.fit(
            links, ["feedback_url"], _RESPONSES_PER_BUCKET, self._path("buckets")
        )
        skipped = listings.quarantine_failed_listings(
            self._input("listings")
        ).unionByName(listings.quarantine_unparsed_listings(pages))
        self._store(
            "listings",
            bucket_spec.deal(links, LINK_KEY),
            skipped,
            crawls=pages.select("run").distinct(),
        )

    def _add_details(self, pages: DataFrame) -> None:
        response_details = details.select_details(pages)
        responses = details.enrich_feedback(
            self._stored("listings"), response_details, self._buckets().lookup
        )
        self._store(
            "details", responses, quarantine_unusable_pages(pages, "feedback_pages")
        )

    def _add_downloads(self, polls: DataFrame) -> None:
        self._store(
            "downloads",
            downloads.with_download_status(
                self._stored("details"), polls, self._buckets().lookup
            ),
        )

    def _add_text(self, texts: DataFrame) -> None:
        responses = attachments.attach_files_to_stored(self.table("downloads"), texts)
        self._store("text", responses, attachments.quarantine_unreadable_files(texts))

    def _export(self) -> None:
        corpus = self.table("text")
        run_concurrently(
            self.spark,
            lambda: export_runs(
                corpus, self._stored("crawls"), self.output.path("runs")
            ),
            lambda: self.output.report_counts(
                corpus,
                downloaded=F.col("pdf_downloaded"),
                with_text=F.col("pdf_text") != "",
            ),
        )

    def _input(self, stage: str) -> DataFrame:
        return read_table(self.spark, self.data, _STAGE_INPUTS[stage])

    def _path(self, name: str) -> str:
        return self.output.path(f"stages/{name}")

    def _buckets(self) -> BucketSpec:
        return BucketSpec.load(self.spark, self._path("buckets"))

    def _stored(self, name: str) -> DataFrame:
        if name not in self._tables:
            scan = (
                partial(self._buckets().scan, self.spark)
                if name in _BUCKETED_STAGES
                else self.spark.read.parquet
            )
            self._tables[name] = scan(self._path(name))
        return self._tables[name]

    def _store(
        self,
        stage: str,
        table: DataFrame,
        skipped: DataFrame | None = None,
        **extra_tables: DataFrame,
    ) -> None:
        tables = {stage: table, **extra_tables}
        actions = [
            partial(
                self._buckets().store if name in _BUCKETED_STAGES else sink_table,
                df,
                self._path(name),
            )
            for name, df in tables.items()
        ]
        if skipped is not None:
            actions.append(
                lambda: self.output.report_skipped(skipped, f"skipped/{stage}")
            )
        self._tables.update(zip(tables, run_concurrently(self.spark, *actions)))
