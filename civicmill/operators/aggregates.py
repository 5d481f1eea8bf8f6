"""Weighted totals, reshaping and deduplication. Partial aggregation before the shuffle avoids skew from hot keys."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.columns import quoted, string_array


def weighted_count(
    df: DataFrame, keys: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Sum ``weight_col`` per group. Null weights are ignored, and an all-null group sums to null."""
    return df.groupBy(*keys).agg(F.sum(weight_col).alias(output_col))


def monthly_totals(
    df: DataFrame,
    date_col: str,
    month_col: str,
    keys: Sequence[Column | str],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Sum ``weight_col`` by ``keys`` and the calendar month of ``date_col``. Months with no data are omitted."""
    return weighted_count(
        df, [F.trunc(date_col, "month").alias(month_col), *keys], weight_col, output_col
    )


def flag_totals(
    df: DataFrame,
    flags: Iterable[str],
    weight_col: str,
    keys: Sequence[Column | str] = (),
) -> DataFrame:
    """Sum ``weight_col`` over the rows where each flag is true, in a single pass, with one column per flag.

    A row contributes its full weight to every flag that is true, and 0 to the others.
    """
    totals = [
        F.expr(f"sum(if({flag}, {quoted(weight_col)}, 0)) AS {flag}")
        for flag in map(quoted, flags)
    ]
    return df.groupBy(*keys).agg(*totals)


def unpivot_totals(
    df: DataFrame,
    columns: Iterable[str],
    name_col: str,
    value_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns of totals into rows, keeping zeros and nulls."""
    columns = list(columns)
    totals = F.expr(f"array({', '.join(map(quoted, columns))})")
    exploded = df.select(*keys, F.posexplode(totals).alias("_place", value_col))
    return exploded.select(
        *keys, string_array(columns)[F.col("_place")].alias(name_col), value_col
    )


def pivot_series(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    value_col: str,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot on ``pivot_col`` and sum ``value_col``, filling nulls with 0.

    Passing ``values`` fixes the output schema and avoids an extra pass to find the distinct pivot values.
    """
    pivoted = (
        df.groupBy(index_col).pivot(pivot_col, values and list(values)).sum(value_col)
    )
    return pivoted.select(
        index_col,
        *[F.zeroifnull(quoted(name)).alias(name) for name in pivoted.columns[1:]],
    )


def share_of_total(
    df: DataFrame,
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
    scale: float = 1.0,
) -> DataFrame:
    """Add each row's share of its group total, or null if the total is 0. Intended for small report tables."""
    total = F.sum(value_col).over(Window.partitionBy(*within))
    return df.withColumn(output_col, F.try_divide(F.col(value_col) * scale, total))


def coverage_summary(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Return one row per named check, with the total, passing and failing row counts."""
    counts = df.agg(
        F.count("*").alias("total"),
        *[F.count_if(check).alias(name) for name, check in checks.items()],
    )
    unpivoted = unpivot_totals(counts, checks, "measure", "present", keys=["total"])
    return unpivoted.selectExpr(
        "measure", "total", "present", "total - present AS missing"
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``."""
    return _deduplicate_by_key(df, keys, "max_by", order_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts first by ``order_by``."""
    return _deduplicate_by_key(df, keys, "min_by", order_by)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_by: Sequence[str]
) -> DataFrame:
    # Use one aggregate per column so that unused columns are pruned before the shuffle.
    sort_key = f"struct({', '.join(order_by)})"
    agg_exprs = [
        F.expr(f"{agg_func}({quoted(name)}, {sort_key}) AS {quoted(name)}")
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*map(quoted, df.columns))
