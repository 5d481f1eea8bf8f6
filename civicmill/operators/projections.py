"""Projections for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_evaluated(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row, regardless of how it is used downstream.

    During predicate pushdown, Catalyst inlines a regular column's expression everywhere the
    filter references it. It cannot inline the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
