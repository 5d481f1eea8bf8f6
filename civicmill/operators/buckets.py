"""Tables bucketed by a key, so that lookups on that key do not shuffle them.

Each bucket is read by a single task, which adaptive query execution cannot split. Hot keys that exceed the target
bucket size are therefore *salted*, and a lookup replicates the right-side row for each salt value of its key.
"""

import contextlib
import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmill.functions.columns import quoted
from civicmill.operators.joins import lookup
from civicmill.session import default_settings
from civicmill.sources.filesystem import SharedPath
from civicmill.sources.scratch import materialize, scratch_folder
from civicmill.sources.sinks import sink_table

SALT_COL = "_lane"
BLOCK_COL = "_block"

# Spark's bucket limit. There are always fewer hot keys than this, which bounds the size of their broadcast.
_MAX_BUCKETS = 100_000
_MIN_BUCKET_ROWS = 2000
# Allow joins to use bucketing on a subset of the join keys, and a shuffled hash join when runtime statistics are small.
_BLOCK_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``count`` buckets by ``keys``. ``crowded`` holds the number of salt values per hot key, if any."""

    keys: Sequence[str]
    count: int
    crowded: DataFrame | None

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], bucket_rows: int, folder: str
    ) -> Self:
        """Plan buckets of about ``bucket_rows`` rows and save the layout in ``folder``. Small tables get up to one per core."""
        spark = df.sparkSession
        key_counts = df.groupBy(*keys).count()
        total_rows, max_key_rows = key_counts.agg(
            F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
        ).first()
        bucket_rows = max(bucket_rows, math.ceil(total_rows / _MAX_BUCKETS))
        min_buckets = min(
            spark.sparkContext.defaultParallelism, total_rows // _MIN_BUCKET_ROWS
        )
        n_buckets = max(math.ceil(total_rows / bucket_rows), min_buckets)
        if max_key_rows > bucket_rows:
            salt_count = (
                F.ceil(F.col("count") / bucket_rows).cast("int").alias("_lanes")
            )
            sink_table(
                key_counts.filter(F.col("count") > bucket_rows).select(
                    *keys, salt_count
                ),
                f"{folder}/crowded",
            )
        layout = {
            "keys": list(keys),
            "count": max(n_buckets, 1),
            "crowded": max_key_rows > bucket_rows,
        }
        SharedPath(spark, f"{folder}/layout.json").write_text(json.dumps(layout))
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        layout = json.loads(SharedPath(spark, f"{folder}/layout.json").read_text())
        hot_keys = (
            spark.read.parquet(f"{folder}/crowded") if layout["crowded"] else None
        )
        return cls(layout["keys"], layout["count"], hot_keys)

    def deal(self, df: DataFrame, salt_by: Sequence[str]) -> DataFrame:
        """Add ``SALT_COL`` and repartition into buckets. The ``salt_by`` columns should vary within each key."""
        salt = F.pmod(F.xxhash64(*salt_by), "_lanes").cast("int")
        return (
            self._with_lanes(df)
            .withColumn(SALT_COL, salt)
            .drop("_lanes")
            .repartition(self.count, *self.keys, SALT_COL)
        )

    def lookup(
        self, bucketed: DataFrame, right: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Left join ``right``, which must have at most one row per key. Only ``right`` is shuffled."""
        if list(keys or self.keys) != list(self.keys):
            raise ValueError(f"the buckets are of {', '.join(self.keys)}")
        replicated = (
            self._with_lanes(right)
            .withColumn(SALT_COL, F.expr("explode(sequence(0, _lanes - 1))"))
            .drop("_lanes")
        )
        joined = bucketed.join(replicated, [*self.keys, SALT_COL], "left")
        return joined.select(
            *map(quoted, dict.fromkeys([*bucketed.columns, *right.columns]))
        )

    def store(self, bucketed: DataFrame, path: str) -> DataFrame:
        """Write the output of :meth:`deal` or :meth:`lookup` as a bucketed Parquet table and return a scan of it."""
        spark = bucketed.sparkSession
        with _temporary_table(spark) as table_name:
            writer = bucketed.write.bucketBy(self.count, *self.keys, SALT_COL)
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=SharedPath(spark, path).qualified(),
            )
            return spark.table(table_name)

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a table written by :meth:`store` in any session, restoring its bucketing metadata."""
        location = (
            SharedPath(spark, path)
            .qualified()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({spark.read.parquet(path).schema.toDDL()}) USING parquet
                CLUSTERED BY ({", ".join([*self.keys, SALT_COL])}) INTO {self.count} BUCKETS LOCATION '{location}'"""
            )
            return spark.table(table_name)

    def _with_lanes(self, df: DataFrame) -> DataFrame:
        if self.crowded is None:
            return df.withColumn("_lanes", F.lit(1))
        joined = df.join(F.broadcast(self.crowded), list(self.keys), "left")
        return joined.select(
            *map(quoted, df.columns), F.coalesce("_lanes", F.lit(1)).alias("_lanes")
        )


@dataclass(frozen=True)
class BlockBucketSpec:
    """A layout where each bucket holds one block of ``key`` values, identified by ``BLOCK_COL``. Assumes no hot keys.

    Lookups on other columns also avoid shuffling the table: each block receives one lookup row per distinct value
    it contains. Aggregations and windows by the key and ``BLOCK_COL`` then need no shuffle.
    """

    key: str
    count: int
    names: Sequence[int]

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COL`` and repartition by it."""
        return self._with_block(df).repartition(self.count, BLOCK_COL)

    def store(self, bucketed: DataFrame) -> DataFrame:
        """Write rows still partitioned by :meth:`deal` as a bucketed scratch table and return a scan of it."""
        spark = bucketed.sparkSession
        with _temporary_table(spark) as table_name:
            bucketed.write.bucketBy(self.count, BLOCK_COL).saveAsTable(
                table_name, "parquet", path=scratch_folder(spark, "blocks")
            )
            return spark.table(table_name)

    def lookup(self, bucketed: DataFrame, right: DataFrame) -> DataFrame:
        """Left join ``right`` on the key. Only ``right`` is shuffled."""
        return self.join(bucketed, self._with_block(right), [self.key])

    def join(
        self, bucketed: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Left join on ``keys`` and ``BLOCK_COL``, which ``right`` must already contain."""
        # Without the explicit repartition, Spark may shuffle the bucketed side to match the right side's partitioning.
        return bucketed.join(
            right.repartition(self.count, BLOCK_COL), [*keys, BLOCK_COL], "left"
        )

    def repeated_lookup(
        self, bucketed: DataFrame, keys: Sequence[str]
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that joins a DataFrame to the stored ``bucketed`` table on other ``keys``, for use in loops."""
        block_keys = materialize(bucketed.select(*keys, BLOCK_COL).distinct())
        return lambda right: self.join(bucketed, lookup(block_keys, right, keys), keys)

    def _with_block(self, df: DataFrame) -> DataFrame:
        block_ids = ", ".join(map(str, self.names))
        return df.withColumn(
            BLOCK_COL,
            F.expr(
                f"array({block_ids})[int(pmod(xxhash64({self.key}), {len(self.names)}))]"
            ),
        )


@contextlib.contextmanager
def in_blocks(
    spark: SparkSession, key: str, n_rows: int, block_rows: int
) -> Iterator[BlockBucketSpec]:
    """Yield a spec for blocks of about ``block_rows`` rows, or one per core. Lookups in this context do not shuffle them."""
    min_buckets = min(spark.sparkContext.defaultParallelism, n_rows // _MIN_BUCKET_ROWS)
    n_buckets = min(max(math.ceil(n_rows / block_rows), min_buckets, 1), _MAX_BUCKETS)
    # Consecutive IDs would collide in some buckets and leave others empty, so use the lowest ID that hashes to each.
    candidate_ids = spark.range(20 * n_buckets, numPartitions=1).selectExpr(
        "int(id) AS name"
    )
    block_ids = candidate_ids.groupBy(F.pmod(F.hash("name"), F.lit(n_buckets))).min(
        "name"
    )
    with default_settings(spark, _BLOCK_JOIN_CONF):
        yield BlockBucketSpec(
            key, n_buckets, sorted(block_id for _, block_id in block_ids.collect())
        )


@contextlib.contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. The table is external, so scans remain valid after the drop.
    """
    table_name = f"civicmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
