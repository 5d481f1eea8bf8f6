"""Row numbers, running totals and lagged values without moving a whole table or group to a single partition.

Rows are split into consecutive blocks. A window function runs within each block, and only one summary
row per block is needed to propagate the result across blocks.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from civicmill.functions.columns import position_in_partition, string_array
from civicmill.sources.scratch import checkpoint


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    out: str,
    start: int = 1,
    size: str | None = None,
) -> DataFrame:
    """Sort ``df`` by ``order_by`` and assign consecutive row numbers.

    If a ``size`` column is given, each row reserves that many numbers and is assigned the first. The sort
    samples its input first, so pass a materialized table rather than an expensive computation.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_block": F.spark_partition_id(), "_place": position_in_partition()}
        )
    )
    # Collects only one value per sorted partition, regardless of table size.
    block_sizes = dict(
        sorted_df.groupBy("_block").agg(F.sum(size) if size else F.count("*")).collect()
    )
    if size:
        sorted_df = sorted_df.withColumn(
            "_place",
            _sum_preceding(size, Window.partitionBy("_block").orderBy("_place")),
        )
    offsets = itertools.accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=start,
    )
    block_offset = string_array(map(str, offsets)).cast("array<bigint>")[
        F.col("_block")
    ]
    return sorted_df.withColumn(out, block_offset + F.col("_place")).drop(
        "_block", "_place"
    )


def with_preceding_sum(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add the running total of ``value`` within each group, excluding the current row (0 for the first row).

    ``block`` must be non-decreasing when sorted by ``order_by``. ``df`` is scanned twice.
    """
    block_rows = df.withColumn("_block", block)
    block_totals = block_rows.groupBy(*group, "_block").agg(
        F.sum(value).alias("_total")
    )
    group_window = Window.partitionBy(*group).orderBy("_block")
    block_offsets = block_totals.select(
        *group, "_block", _sum_preceding("_total", group_window).alias("_carried")
    )
    block_window = Window.partitionBy(*group, "_block").orderBy(*order_by)
    joined = block_rows.join(block_offsets, [*group, "_block"])
    return joined.withColumn(
        out, F.col("_carried") + _sum_preceding(value, block_window)
    ).drop("_block", "_carried")


def with_previous_value(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add the previous row's ``value`` within each group (null for the first row).

    ``value`` must be non-null, and ``block`` non-decreasing when sorted by ``order_by``. ``df`` is scanned twice.
    """
    block_rows = df.withColumn("_block", block)
    last_values = block_rows.groupBy(*group, "_block").agg(
        F.max_by(value, F.struct(*order_by)).alias("_tail")
    )
    group_window = Window.partitionBy(*group).orderBy("_block")
    previous_block_values = last_values.select(
        *group, "_block", F.lag("_tail").over(group_window).alias("_carried")
    )
    block_window = Window.partitionBy(*group, "_block").orderBy(*order_by)
    joined = block_rows.join(previous_block_values, [*group, "_block"])
    return joined.withColumn(
        out, F.coalesce(F.lag(value).over(block_window), "_carried")
    ).drop("_block", "_carried")


def _sum_preceding(value: Column | str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
