"""Expressions for CSV text stored in a column, where each value may have a different schema.

``from_csv`` requires one schema for all rows and parses a single record, so these expressions split
records and fields with regexes. All quantifiers are possessive to prevent backtracking.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_START = rf"(?:\A{BYTE_ORDER_MARK})?+"


def has_balanced_quotes(text: Column) -> Column:
    """Return whether every quoted field has a closing quote."""
    return text.rlike(rf"\A{_START}{_RECORD}(?:\r?\n{_RECORD})*+\z")


def first_record_length(text: Column) -> Column:
    """Return the first record's character count, including its line ending, or null if it has an unclosed quote."""
    return F.nullif(
        F.length(F.regexp_extract(text, rf"\A{_START}{_RECORD}(?:\r?\n|\z)", 0)),
        F.lit(0),
    )


def record_texts(text: Column) -> Column:
    """Split CSV text into raw records, dropping line endings, empty lines and any leading byte-order mark.

    Parsing stops before the first record with an unclosed quote.
    """
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"\G{_START}({_RECORD})(?:\r?\n|\z)"), 1), ""
    )


def csv_records(text: Column) -> Column:
    """Parse each record from :func:`record_texts` into an array of fields."""
    return F.transform(record_texts(text), _fields)


def to_csv_record(fields: Column) -> Column:
    """Serialize a string array as one CSV record with minimal quoting. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted_field = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",\r\n]'), quoted_field).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",", "")


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.regexp_replace(field, rf'\A"({_QUOTED_TEXT})"', "$1")
        return F.when(
            field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),"), 1),
        unquote,
    )
