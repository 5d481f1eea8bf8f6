"""Set operations on DataFrames."""

import functools

from pyspark.sql import DataFrame


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, batches)
