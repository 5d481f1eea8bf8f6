"""Bounded, deterministic sampling of labelled documents for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.operators.joins import semi_join
from civicmill.sources.scratch import materialize_measured


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and integer ``label`` for the documents in a sample of up to ``max_rows`` labelled ids.

    Null ids and null labels are ignored. If an id has several labels, the maximum is used.
    Only the sampled ids are broadcast; no text is shuffled.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labels_by_id = (
        labels.groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .dropna()
    )
    sample = bounded_sample(semi_join(labels_by_id, texts, ["id"]), "id", max_rows)
    return texts.join(F.broadcast(sample), "id").select("text", "label")


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows deterministically by hashing ``key_col``, which must be unique."""
    materialized_df, metrics = materialize_measured(df, rows=F.count("*"))
    hash_bucket = F.pmod(F.xxhash64(key_col), F.lit(max(metrics["rows"], 1)))
    # Pre-filter so that the number of rows merged for the global limit does not grow with the number of tasks.
    return (
        materialized_df.filter(hash_bucket < 2 * max_rows + 100)
        .orderBy(hash_bucket, key_col)
        .limit(max_rows)
    )
