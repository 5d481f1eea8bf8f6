"""Append-only Parquet tables partitioned by load number, for incremental and streaming jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from civicmill.operators.aggregates import latest_per_key
from civicmill.operators.joins import semi_join, anti_join, lookup
from civicmill.session import run_concurrently
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.scratch import materialize_measured
from civicmill.sources.sinks import sink_table


class TableStore:
    """A folder of tables, each laid out as ``<table>/load_no=<n>``, that supports one writer at a time.

    A load writes only its new or changed rows, to any number of tables, and then writes a commit
    marker to ``_finished``. Readers ignore loads after the latest marker, so the tables are always
    consistent with each other, and an interrupted load is invisible until a retry overwrites it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.stream_checkpoint = f"{folder}/_stream"

    def last_load(self) -> int:
        """Return the latest committed load number, or 0 for an empty store."""
        return self._last_marker("_finished")

    def has_load(self, load_no: int) -> bool:
        """Return whether a load is committed, without listing the other loads."""
        return (
            load_no == 0
            or SharedPath(self.spark, f"{self.folder}/_finished/{load_no}").exists()
        )

    def commit(self, load_no: int | None = None, /, **tables: DataFrame) -> int:
        """Append rows to the named tables as the next load and return its number. Pass ``load_no`` if it is known."""
        load_no = load_no or self.last_load() + 1

        def write_table(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(
                f"{self.folder}/{name}/load_no={load_no}"
            )

        run_concurrently(self.spark, *[partial(write_table, name) for name in tables])
        SharedPath(self.spark, f"{self.folder}/_finished/{load_no}").write_text("")
        return load_no

    def stage(self, df: DataFrame, name: str = "staged") -> DataFrame:
        """Materialize an input shared by several tables of the next load, in a staging folder reused across loads."""
        return sink_table(df, f"{self.folder}/{name}")

    def rows(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Return all committed rows of a table, each with its ``load_no``.

        ``schema`` is only required if the store may still be empty.
        """
        last_load = self.last_load()
        reader = self.spark.read
        if schema is not None:
            fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            schema = StructType([*fields, StructField("load_no", IntegerType())])
            if not last_load:
                return self.spark.createDataFrame([], schema).limit(0)
            reader = reader.schema(schema)
        return self._read(reader, table, last_load)

    def compact(self) -> None:
        """Compact each table's committed loads into a rebalanced copy that readers use instead of those loads.

        All rows are preserved, with their ``load_no``. The copy has its own folder and commit marker, so compaction
        can run while a batch or streaming job is loading, and an incomplete copy is never read.
        """
        last_load = self.last_load()
        if last_load <= self._last_marker("_compacted"):
            return
        for table in filter(
            self._loads, SharedPath(self.spark, self.folder).child_names()
        ):
            df = self._read(
                self.spark.read.option("mergeSchema", True), table, last_load
            )
            sink_table(
                df.hint("rebalance"), f"{self.folder}/compacted/{last_load}/{table}"
            )
        SharedPath(self.spark, f"{self.folder}/_compacted/{last_load}").write_text("")

    def current(
        self,
        table: str,
        key_cols: Sequence[str],
        schema: StructType | str | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table with upsert semantics, returning the most recently loaded row for each key.

        If ``among`` is given, only matching keys are merged. Its columns must be some or all of ``key_cols``.
        """
        df = self.rows(table, schema)
        if among is not None:
            df = semi_join(df, among, among.columns)
        return latest_per_key(df, key_cols, ["load_no"]).drop("load_no")

    def unseen(self, inputs: DataFrame, table: str, key_col: str) -> DataFrame | None:
        """Return the input rows whose key is not yet in ``table``, or None if no new load is needed.

        New keys are identified using only the key column. If there are few of them, Spark broadcasts
        them, so the input payloads are not shuffled regardless of the table's size.
        """
        if not self.last_load():
            return inputs
        keys = inputs.select(key_col)
        new_keys, metrics = materialize_measured(
            anti_join(keys.distinct(), self.rows(table, keys.schema), [key_col]),
            keys=F.count("*"),
        )
        return (
            lookup(inputs, new_keys, [key_col], "left_semi")
            if metrics["keys"]
            else None
        )

    def _read(self, reader: DataFrameReader, table: str, last_load: int) -> DataFrame:
        """Read the table's latest compacted copy, if any, plus subsequent loads up to ``last_load``."""
        last_compacted_load = self._last_marker("_compacted")
        folder = f"{self.folder}/{table}"
        compacted_path = f"{self.folder}/compacted/{last_compacted_load}/{table}"
        if not (
            last_compacted_load and SharedPath(self.spark, compacted_path).exists()
        ):
            return reader.parquet(folder).filter(F.col("load_no") <= last_load)
        df = reader.parquet(compacted_path).filter(F.col("load_no") <= last_load)
        if uncompacted_paths := [
            f"{folder}/load_no={load_no}"
            for load_no in self._loads(table)
            if last_compacted_load < load_no <= last_load
        ]:
            df = df.unionByName(
                reader.option("basePath", folder).parquet(*uncompacted_paths),
                allowMissingColumns=True,
            )
        return df

    def _loads(self, table: str) -> list[int]:
        names = SharedPath(self.spark, f"{self.folder}/{table}").child_names()
        return [
            int(name.removeprefix("load_no="))
            for name in names
            if name.startswith("load_no=")
        ]

    def _last_marker(self, marker_folder: str) -> int:
        markers = SharedPath(self.spark, f"{self.folder}/{marker_folder}").child_names()
        return max((int(name) for name in markers if name.isdigit()), default=0)
