"""Parse and normalize speaker, member and respondent names, and build profile URLs from them."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicmill.functions.text import strip, tokens

_ALL_CAPITALS = r"(?s)\A(?=.*\p{IsUppercase})[^\p{IsLowercase}\p{IsTitlecase}]*\z"
_NONSPACING_MARKS = r"\p{Mn}+"


def split_name_country(label: Column) -> tuple[Column, Column]:
    """Split 'Name (Country)' at the last parentheses. If either one is missing, the whole label is the name."""
    has_parentheses = label.contains("(") & label.contains(")")
    name = strip(F.regexp_extract(label, r"(?s)\A(.*)\(", 1))
    country = strip(
        F.regexp_extract(F.substring_index(label, "(", -1), r"(?s)\A(.*)\)", 1)
    )
    return F.when(has_parentheses, name).otherwise(label), F.when(
        has_parentheses, country
    ).otherwise("")


def split_speaker_name(label: Column) -> tuple[Column, Column]:
    """Split 'First | Last'. Without a pipe, the first name is the unchanged label and the last name is empty."""
    first_name, last_name = (
        strip(F.split_part(label, F.lit("|"), F.lit(index))) for index in (1, 2)
    )
    return F.when(label.contains("|"), first_name).otherwise(label), last_name


def normalize_nfd(text: Column | str) -> Column:
    """Apply canonical Unicode decomposition (NFD), for which Spark has no built-in function."""

    def decompose_batch(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, form="NFD")

    return F.arrow_udf(decompose_batch, StringType())(text)


def fold_accents(text: Column | str) -> Column:
    """Remove accents. Letters that do not decompose, such as Ł and Ø, are left unchanged."""
    return F.regexp_replace(normalize_nfd(text), _NONSPACING_MARKS, "")


def name_slug(full_name: Column | str) -> Column:
    """Build the profile URL slug for a member's name: 'Ila van Tórvel' becomes 'ILA-VAN_TORVEL'.

    The surname starts at the first all-uppercase token, falling back to the last token.
    Hyphenated tokens keep their accents. Returns null for names with fewer than two tokens.
    """

    def normalize_and_mark(token: Column, unaccented_token: Column) -> Column:
        normalized = F.when(token.contains("-"), token).otherwise(unaccented_token)
        # Tokens contain no whitespace, so a tab prefix can mark uppercase tokens and a space prefix the rest.
        return F.concat(
            F.when(token.rlike(_ALL_CAPITALS), "\t").otherwise(" "), F.upper(normalized)
        )

    def build_slug(marked: Column) -> Column:
        # Split the given name from the surname at the first tab, or at the last space if there is no tab.
        given_name, surname = (
            F.regexp_extract(F.array_join(marked, ""), r"\A ?([^\t]*)[ \t](.*)", group)
            for group in (1, 2)
        )
        slug = F.concat_ws(
            "_",
            F.nullif(F.translate(given_name, " ", "-"), F.lit("")),
            F.translate(surname, " \t", "++"),
        )
        return F.when(F.size(marked) >= 2, slug)

    unaccented_tokens = F.split(fold_accents(F.array_join(tokens(full_name), " ")), " ")
    # Pass the tokens as a lambda argument so they are evaluated once despite being referenced repeatedly.
    marked_tokens = F.zip_with(tokens(full_name), unaccented_tokens, normalize_and_mark)
    return F.transform(F.array(marked_tokens), build_slug)[0]


def profile_url(base_url: str, member_id: Column | str, slug: Column | str) -> Column:
    """Build a member's profile URL without percent-encoding. Returns null if the ID or slug is missing."""
    return F.concat(
        F.lit(base_url.rstrip("/") + "/"),
        member_id,
        F.lit("/"),
        F.nullif(slug, F.lit("")),
        F.lit("/home"),
    )
