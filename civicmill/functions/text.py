"""Whitespace handling, tokenization and text formatting shared by all corpora."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C to U+001F. Spark's built-in trim removes only U+0020.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    """Strip the text, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def parse_unsigned_integer(text: Column | str) -> Column:
    """Parse the stripped text as a bigint, returning null unless it consists of 1 to 18 ASCII digits."""
    return F.regexp_extract(strip(text), r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def tokens(text: Column | str) -> Column:
    """Tokenize the text on whitespace."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^\s\x1c-\x1f]+"), 0)


def words(text: Column | str) -> Column:
    """Extract lowercased words (maximal runs of Unicode letters) in order.

    Word boundaries are found first because lowercasing can add a non-letter ('İ' gains a combining dot).
    """
    return F.array_remove(
        F.split(F.lower(F.regexp_replace(text, r"[^\p{L} ]+", " ")), " "), ""
    )


def count_words(text: Column | str) -> Column:
    """Count the words in the text, as defined by :func:`words`."""
    return F.regexp_count(text, F.lit(r"\p{L}+"))


def join_text_parts(parts: Column | str, strip_parts: bool) -> Column:
    """Join paragraphs or pages with a blank line, skipping null and empty parts."""
    if strip_parts:
        parts = F.transform(parts, lambda part: strip(part))
    return F.array_join(F.array_remove(parts, ""), "\n\n")


def wrap_lines(text: Column | str, width: int) -> Column:
    """Wrap the text into lines of at most ``width`` characters, breaking at spaces where possible.

    Existing line breaks and empty lines are preserved.
    """
    line_pattern = rf"([^\n]{{1,{width}}}(?= |\n|\z)|[^\n]{{{width}}}|(?=\n)) *\n?"
    return F.regexp_extract_all(text, F.lit(line_pattern), 1)
