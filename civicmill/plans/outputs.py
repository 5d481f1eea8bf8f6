"""Manage job output paths and report metrics and skipped inputs."""

import json
import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.sources.filesystem import SharedPath
from civicmill.sources.scratch import resolve_output_folder
from civicmill.sources.sinks import sink_csv, sink_table, write_with_metrics

logger = logging.getLogger("civicmill")


class JobOutput:
    """A job's subfolder ``name`` within the output folder. The job only overwrites data inside this subfolder."""

    def __init__(self, spark: SparkSession, output_dir: str | None, name: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{name}"
        logger.info("%s is written to %s", name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def new_folder(self, name: str) -> str:
        """Return the next path in the sequence ``<name>-1``, ``<name>-2``, ... after the highest existing suffix."""
        suffixes = (
            child.removeprefix(f"{name}-")
            for child in SharedPath(self.spark, self.folder).child_names()
        )
        return self.path(
            f"{name}-{max(map(int, filter(str.isdecimal, suffixes)), default=0) + 1}"
        )

    def report(self, metrics: Mapping[str, object]) -> None:
        """Log the job's key figures and keep them in ``summary.json``."""
        SharedPath(self.spark, self.path("summary.json")).write_text(
            json.dumps(metrics, indent=2) + "\n"
        )
        logger.info(
            "%s: %s",
            self.name,
            ", ".join(f"{name} {value}" for name, value in metrics.items()),
        )

    def report_counts(self, df: DataFrame, **conditions: Column) -> None:
        """Report the ``total`` row count of ``df`` and the number of rows matching each named condition."""
        counts = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        self.report(df.agg(F.count("*").alias("total"), *counts).first().asDict())

    def store_manifest(self, manifest: DataFrame, folder: str) -> DataFrame:
        """Write a document folder's manifest, which triggers the document writes, and warn if any failed."""
        path = self.path(f"{folder}_manifest")
        stored, metrics = write_with_metrics(
            manifest, partial(sink_table, path=path), failed=F.count("error")
        )
        if metrics["failed"]:
            logger.warning(
                "%s: %d files could not be written; see %s",
                self.name,
                metrics["failed"],
                path,
            )
        return stored

    def report_skipped(self, quarantined: DataFrame, name: str = "skipped") -> None:
        """Write quarantined inputs and their failure reasons as CSV."""
        _, metrics = write_with_metrics(
            quarantined, partial(sink_csv, path=self.path(name)), skipped=F.count("*")
        )
        if metrics["skipped"]:
            logger.warning(
                "%s: %d inputs could not be used; see %s",
                self.name,
                metrics["skipped"],
                self.path(name),
            )
