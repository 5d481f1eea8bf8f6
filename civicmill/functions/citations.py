"""Extract citations of legal acts, such as 'Regulation (EU) 2024/1689', and convert them to CELEX numbers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# CELEX document type code for each act type.
ACT_TYPE_CODES = {"Regulation": "R", "Directive": "L", "Decision": "D"}

_CITATION_PATTERN = rf"({'|'.join(ACT_TYPE_CODES)}) \(EU\) ([0-9]{{4}})/([0-9]+)"


def extract_cited_acts(text: Column | str, after: str = "") -> Column:
    """Extract the distinct CELEX numbers cited in the text, optionally only those directly following ``after``."""
    citations = F.regexp_extract_all(
        text, F.lit(f"{re.escape(after)}({_CITATION_PATTERN})"), 1
    )
    return F.transform(F.array_distinct(citations), _to_celex_number)


def _to_celex_number(citation: Column) -> Column:
    act_type, year, number = (
        F.regexp_extract(citation, _CITATION_PATTERN, group) for group in (1, 2, 3)
    )
    type_codes = F.create_map(
        *[F.lit(item) for pair in ACT_TYPE_CODES.items() for item in pair]
    )
    return F.concat(F.lit("3"), year, type_codes[act_type], number)
