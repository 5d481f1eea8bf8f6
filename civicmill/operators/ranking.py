"""Sorted reports and top-k selections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmill.functions.columns import quoted, string_array
from civicmill.operators.aggregates import weighted_count

Order = Sequence[Column | str]


def sort_report(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort a report and add a 1-based ``sort_order`` column.

    All rows move to a single partition, so use this only for reports bounded by a code list or a
    calendar. For full tables, use :func:`civicmill.operators.sequences.number_rows`.
    """
    numbered = df.withColumn(
        "sort_order", F.row_number().over(Window.orderBy(*order_by))
    )
    return numbered.orderBy("sort_order")


def head_rows(
    df: DataFrame,
    n: int,
    columns: Sequence[Column | str] = ("*",),
    order_by: Order = (),
) -> DataFrame:
    """Select ``columns`` from the first ``n`` rows. The result is nondeterministic without ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n).select(*columns)


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their rank in ``sort_order``. Ties beyond the limit are dropped."""
    return sort_report(head_rows(df, k, order_by=order_by), order_by)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their rank in ``sort_order``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("sort_order", row_number).filter(F.col("sort_order") <= k)


def top_values(
    df: DataFrame, columns: Sequence[str], weight_col: str, out: str, k: int = 20
) -> DataFrame:
    """Return each column's top ``k`` values by total weight, as strings, in a single scan. Null counts as a value."""
    values = F.array(*[F.col(quoted(name)).cast("string") for name in columns])
    unpivoted = df.select(
        F.posexplode(values).alias("place", "column_value"),
        F.col(weight_col).alias("weight"),
    )
    totals = weighted_count(unpivoted, ["place", "column_value"], "weight", out)
    ranked = top_k_per_group(
        totals, ["place"], [F.desc_nulls_last(out), F.asc_nulls_last("column_value")], k
    )
    return ranked.select(
        string_array(columns)[F.col("place")].alias("column_name"),
        "sort_order",
        "column_value",
        out,
    )
