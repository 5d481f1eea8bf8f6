"""General-purpose column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array(values: Iterable[str]) -> Column:
    """Build a constant, non-empty string array. Unlike ``lit``, this avoids one JVM call per element."""
    return F.split(F.lit("\0".join(values)), "\0")


def position_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the lower 33 bits of its monotonically increasing ID."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def any_flag(flag_cols: Iterable[str]) -> Column:
    """Return whether any of the boolean columns is true, or null if none is true and at least one is null."""
    return F.expr(" OR ".join(map(quoted, flag_cols)))


def count_flags(flag_cols: Iterable[str]) -> Column:
    """Count the boolean columns that are true in each row."""
    return F.expr(" + ".join(f"if({quoted(flag)}, 1, 0)" for flag in flag_cols))
