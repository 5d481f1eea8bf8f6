"""Partitioning for workloads whose cost is not driven by input size, such as parsing documents or writing many files.

Spark sizes partitions by bytes, so it would run such work on a small table in only one or two tasks.
These operators spread a small table across all cores and let Spark partition large tables.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Thresholds in estimated bytes: the size limit for a small table, and the minimum input worth launching a task for.
# A small table fits in one task on any cluster, which bounds the cost of both the extra shuffle and a hot key.
_SMALL_BYTES = 256 << 20
_MIN_TASK_BYTES = 32 << 10


class RowNumbering(NamedTuple):
    """A table's row number range (``values``) and a materialized ``source`` used to estimate its size."""

    values: range
    source: DataFrame


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across the available cores. Large tables are not shuffled."""
    n_partitions = _get_small_table_partition_count(df)
    return df.repartition(n_partitions) if n_partitions and n_partitions > 1 else df


def cluster_by(df: DataFrame, key: str) -> DataFrame:
    """Co-locate rows with the same key. In large tables, skewed keys are split across partitions."""
    n_partitions = _get_small_table_partition_count(df, min_task_bytes=1)
    return (
        df.repartition(n_partitions, key) if n_partitions else df.hint("rebalance", key)
    )


def sort_by(
    df: DataFrame, keys: Sequence[str], numbers: RowNumbering | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by ``keys``.

    Spark reruns the last stage of ``df`` to sample the range boundaries. If the first key holds known row
    ``numbers``, the boundaries are derived from them instead and ``df`` is computed only once.
    """
    if numbers:
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = (
            _get_small_table_partition_count(numbers.source, min_task_bytes=1)
            or shuffle_partitions
        )
        rows_per_partition = len(numbers.values) // n_partitions + 1
        partition_id = F.floor(
            (F.col(keys[0]) - numbers.values.start) / rows_per_partition
        ).cast("int")
        return df.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            *keys
        )
    n_partitions = _get_small_table_partition_count(df, min_task_bytes=1)
    return (
        df.repartitionByRange(n_partitions, *keys).sortWithinPartitions(*keys)
        if n_partitions
        else df.orderBy(*keys)
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the table is too small to justify scanning it to choose a better plan."""
    return _get_small_table_partition_count(df) is not None


def _get_small_table_partition_count(
    df: DataFrame, min_task_bytes: int = _MIN_TASK_BYTES
) -> int | None:
    if df.isStreaming:
        return None
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return (
        min(n_cores, max(size_bytes // min_task_bytes, 1))
        if size_bytes < _SMALL_BYTES
        else None
    )
