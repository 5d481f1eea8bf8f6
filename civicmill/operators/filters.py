"""Row filtering and labelling. Filters reference columns directly to allow predicate pushdown to the Parquet scan."""

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.functions.columns import any_flag, string_array
from civicmill.operators.projections import with_evaluated


def filter_flags(
    df: DataFrame, any_of: Iterable[str], all_of: Iterable[str] = ()
) -> DataFrame:
    """Keep rows where at least one of ``any_of`` and all of ``all_of`` are true. Null flags count as false."""
    condition = any_flag(any_of)
    for flag in all_of:
        condition &= F.col(flag)
    return df.filter(condition)


def filter_date_range(
    df: DataFrame, column: str, start: dt.date | None, end: dt.date | None = None
) -> DataFrame:
    """Keep rows from ``start`` (inclusive) to ``end`` (exclusive). Either may be None; null dates are dropped."""
    date = F.col(column)
    condition = date.isNotNull()
    if start is not None:
        condition &= date >= F.lit(start.isoformat()).cast("date")
    if end is not None:
        condition &= date < F.lit(end.isoformat()).cast("date")
    return df.filter(condition)


def filter_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows where ``column`` exactly matches one of ``values``."""
    return df.filter(F.col(column).isin(*values))


def classify_by_substring(
    df: DataFrame, column: str, rules: Mapping[str, str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the label of the first substring in ``rules`` that ``column`` contains, ignoring case.

    Rows with no match are dropped.
    """
    lowercased = with_evaluated(df, "_lowered", F.lower(column))
    label = F.coalesce(
        *[
            F.when(lowercased["_lowered"].contains(substring.lower()), label)
            for substring, label in rules.items()
        ]
    )
    return (
        lowercased.withColumn(output_col, label)
        .filter(F.col(output_col).isNotNull())
        .drop("_lowered")
    )


def recode_labels(
    df: DataFrame, column: str, labels: Mapping[str, str], output_col: str
) -> DataFrame:
    """Add each code's display label as ``output_col``, falling back to the code itself if it has no label."""
    label_map = F.map_from_arrays(string_array(labels), string_array(labels.values()))
    return df.withColumn(output_col, F.coalesce(label_map[F.col(column)], column))
