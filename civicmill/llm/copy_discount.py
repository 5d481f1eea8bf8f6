"""Downweight heavily duplicated texts so that they do not dominate corpus statistics.

Each text has a MinHash signature: its minimum shingle hash under each of several hash functions. Exact duplicates
share all MinHash values, and near-duplicates share most. A value is *frequent* if its texts exceed a given share of
the corpus. A text with mostly frequent values gets a weight below 1, which caps its duplicate group at that share;
all other texts have a weight of exactly 1.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import NON_SPACE, Texts, chain, make_text_udf, mix_hashes
from civicmill.sources.scratch import materialize_measured

NUM_MINHASHES = 15

_SHINGLE_WORDS = 5


class DuplicateDiscount(NamedTuple):
    """Sorted frequent MinHash values (``marks``) and their corresponding ``weights``."""

    marks: np.ndarray
    weights: np.ndarray

    def weigh(self, texts: Texts) -> np.ndarray:
        """Return each text's weight in (0, 1], computed as the median weight of its MinHash values."""
        if not len(self.marks):
            return np.ones(texts.size)
        signatures = _compute_minhashes(texts)
        indices = np.minimum(
            np.searchsorted(self.marks, signatures), len(self.marks) - 1
        )
        return np.median(
            np.where(self.marks[indices] == signatures, self.weights[indices], 1),
            axis=1,
        )


NO_DISCOUNT = DuplicateDiscount(np.zeros(0, np.int64), np.zeros(0))


def fit_duplicate_discount(
    docs: DataFrame, max_share: float, text_col: str = "text"
) -> DuplicateDiscount:
    """Fit weights that cap each duplicate group at ``max_share`` of total bytes or at one text, whichever is larger.

    Every text is counted, but no text is shuffled. Fewer than ``NUM_MINHASHES / max_share`` MinHash values can be
    frequent, which bounds the data collected to the driver. Null texts and texts without words are treated as
    duplicates of each other.
    """

    def compute_signatures(texts: Texts) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(texts.size + 1) * NUM_MINHASHES, _compute_minhashes(texts).ravel()
        )

    size = F.zeroifnull(F.octet_length(text_col))
    minhashes = make_text_udf(compute_signatures, "array<bigint>")(text_col)
    signatures, metrics = materialize_measured(
        docs.select(size.alias("size"), minhashes.alias("marks")), size=F.sum("size")
    )
    max_bytes = max_share * (metrics["size"] or 0)
    frequent_hashes = (
        signatures.select(F.explode("marks").alias("mark"), "size")
        .groupBy("mark")
        .agg(F.sum("size").alias("size"), F.count("*").alias("texts"))
        .filter((F.col("size") > max_bytes) & (F.col("texts") > 1))
        .select(
            "mark",
            F.greatest(max_bytes / F.col("size"), 1 / F.col("texts")).alias("weight"),
        )
    )
    return DuplicateDiscount(
        *(
            column.to_numpy()
            for column in frequent_hashes.toArrow().sort_by("mark").columns
        )
    )


def _compute_minhashes(texts: Texts) -> np.ndarray:
    """Return one MinHash signature row per text. Shingles start at every word and are truncated at the end of the text."""
    words = texts.words(NON_SPACE)
    shingles = hashes = texts.hashes(words.starts, words.ends)
    text_indices = words.owners()
    has_words = words.counts() > 0
    for offset in range(1, _SHINGLE_WORDS):
        shifted_hashes = np.zeros_like(hashes)
        shifted_hashes[:-offset] = hashes[offset:] * (
            text_indices[offset:] == text_indices[:-offset]
        )
        shingles = chain(shingles, shifted_hashes)
    minhashes = np.zeros((texts.size, NUM_MINHASHES), np.uint64)
    for hash_index in range(NUM_MINHASHES):
        shingles = mix_hashes(shingles)
        minhashes[has_words, hash_index] = np.minimum.reduceat(
            shingles, words.bounds[:-1][has_words]
        )
    return mix_hashes(chain(minhashes, np.arange(NUM_MINHASHES, dtype=np.uint64))).view(
        np.int64
    )
