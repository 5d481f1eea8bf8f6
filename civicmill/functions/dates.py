"""Date parsing and timestamp expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", 0).try_cast("date")


def parse_dotted_date(text: Column | str) -> Column:
    """Parse a date in strict dd.MM.yyyy format, returning null for invalid input."""
    date_text = F.regexp_extract(text, r"\A\d{2}\.\d{2}\.\d{4}\z", 0)
    return parse_iso_date(F.array_join(F.reverse(F.split(date_text, r"\.")), "-"))


def hours_since_epoch(timestamp_col: str) -> Column:
    """Convert a timestamp column to whole hours since 1970-01-01, regardless of the session time zone."""
    return F.unix_date(F.col(timestamp_col).cast("date")).cast("bigint") * 24 + F.hour(
        timestamp_col
    )
