"""Lookup joins that handle skew from a hot key, or null keys, on the left side.

Adaptive query execution splits a skewed join partition only if both sides come directly from a
shuffle and nothing downstream relies on the join's partitioning. This fails when a side is aggregated
by the join key just before or after the join. These joins therefore also match on a hash
of the key, which forces a separate shuffle and provides a cheap leading sort key for long URLs.

No broadcast hints are applied: Spark broadcasts a side only after checking its size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.columns import quoted

# Signature of :func:`lookup` and alternative lookup join implementations.
Lookup = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Join the non-key columns of ``right``, which must have at most one row per key, onto ``left``.

    Null keys never match, so those rows can go to any partition. If they are common, set ``salt_nulls_by``
    to columns that distinguish the rows of ``left`` to distribute them evenly.
    """
    # Equal values have the same hash only if their types match.
    left_types = dict(left.dtypes)
    right_keys = [f"_right_{key}" for key in keys]
    key_exprs = [f"cast({key} AS {left_types[key]}) AS _right_{key}" for key in keys]
    right = right.selectExpr(
        *key_exprs, *[quoted(name) for name in right.columns if name not in keys]
    )

    left_hash = f"xxhash64({', '.join(keys)})"
    if salt_nulls_by:
        left_hash = f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, xxhash64({', '.join(salt_nulls_by)}), {left_hash})"
    conditions = [
        f"{left_hash} = xxhash64({', '.join(right_keys)})",
        *[f"{key} = _right_{key}" for key in keys],
    ]
    return left.join(right, F.expr(" AND ".join(conditions)), how).drop(*right_keys)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key occurs in ``right``."""
    return lookup(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return lookup(left, right.select(*keys).distinct(), keys, "left_anti")


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key, at or before its own ``order_col`` value.

    ``right`` must be unique by key and ``order_col``. Only the distinct ``order_col`` values of each key are
    sorted, so with dates, the work per key is bounded by the number of days rather than the row count.
    """
    join_keys = [*keys, order_col]
    value_cols = [name for name in right.columns if name not in join_keys]
    versions = right.dropna(subset=join_keys).select(
        *join_keys, F.struct(*value_cols).alias("_row"), F.lit(False).alias("_asked")
    )
    probes = (
        left.select(*join_keys).dropna().distinct().withColumn("_asked", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = versions.unionByName(probes, allowMissingColumns=True)
    forward_filled = timeline.withColumn(
        "_row", F.last("_row", ignorenulls=True).over(running_window)
    ).filter("_asked")
    return lookup(left, forward_filled.select(*join_keys, "_row.*"), join_keys)


def with_rate_per_million(
    df: DataFrame,
    population: Mapping[str, int],
    key_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` per million of the key's population, or null for an unknown key.

    ``population`` is a small config mapping, so it is applied as a map literal instead of a join.
    """
    population_map = F.map_from_arrays(
        F.lit(list(population)), F.lit([float(size) for size in population.values()])
    )
    return df.withColumn(
        output_col,
        F.try_divide(F.col(value_col), population_map[F.col(key_col)]) * 1_000_000,
    )
