"""Pass input columns through an operator without name collisions with its intermediate columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_row(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct and add ``working_cols`` as top-level columns."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in working_cols.items()]
    )


def unwrap_row(df: DataFrame, *output_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``output_cols``, which replace any input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *output_cols
    )
