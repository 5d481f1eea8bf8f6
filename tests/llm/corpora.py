"""Small test corpora for the training-data operators. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = [
    prefix + suffix
    for prefix in "ba do fi ku le mo nu pi ro su".split()
    for suffix in "n r s ta vé xo".split()
]


def random_text(seed: int, n_words: int, vocabulary: list[str] = VOCABULARY) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


def documents(
    spark: SparkSession, rows: list[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from ``(id, text)`` tuples."""
    ids, texts = zip(*rows) if rows else ([], [])
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


# Null, empty, whitespace-only, very long and unusual texts, each with a unique ID.
EDGE_CASE_TEXTS = list(
    enumerate(
        [
            None,
            "",
            " \t\n\v\f\r ",
            "One",
            "Two WORDS",
            "a b c a b c\na b c\n\n \na b c\n \n",
            "Ünïcode\u00a0İ ΣΑΣ 漢字 😀\x00 \x1c x\u2003 y \u3000z\x85",
            "it's  spaced \n\n<|endoftext|> #1 $2 <3> \u00a0 end ",
            "x" * 30_000,
            random_text(1, 70_000),
            random_text(2, 80),
            random_text(2, 80),
            random_text(2, 80).upper(),
        ],
        start=-2,
    )
)

# EDGE_CASE_TEXTS plus a duplicate row, a duplicate ID with a different text, and null IDs.
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS,
    EDGE_CASE_TEXTS[-2],
    (1, random_text(3, 60)),
    (None, random_text(4, 60)),
    (None, random_text(5, 60)),
    (None, None),
]
