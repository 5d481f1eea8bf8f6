"""Score documents with language models trained on the corpus itself.

The main model is byte-level context-tree weighting (see ``context_tree``); a word unigram model provides a baseline.
Both grow with the corpus, so neither is broadcast. Instead, documents are split into blocks, and each block emits
its distinct n-grams and words with their training counts. Aggregating these rows builds the models, and joining them
back to the models gives each block exactly the entries it needs for scoring. An n-gram or word therefore costs one
row per block, regardless of its frequency.
"""

import itertools
import math
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civicmill.llm.batches import (
    NON_SPACE,
    Texts,
    binary_array,
    lengths_to_offsets,
    iter_text_slices,
)
from civicmill.llm.context_tree import DEPTHS, gram_log_probabilities, text_grams
from civicmill.session import run_concurrently
from civicmill.sources.scratch import materialize, materialize_measured

_SLICE_BYTES = 2 << 20
_BLOCK_ROWS_DDL = "block bigint, documents binary, gram bigint, word binary, n bigint"
_BLOCK_ROWS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "documents": pa.binary(),
        "gram": pa.int64(),
        "word": pa.binary(),
        "n": pa.int64(),
    }
)
_SCORES_DDL = "held_out boolean, n_bytes bigint, score double, n_tokens bigint, n_known bigint, base_score double"


def score_documents(
    docs: DataFrame,
    training: Column,
    depth: int = 4,
    smoothing: float = 0.1,
    block_bytes: int = 48 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the texts where ``training`` is true, then score all texts, with A-Z lowercased.

    Each output row contains the id and:

    - ``held_out``: whether ``training`` is false or null.
    - ``score``: the log10 probability of the text's ``n_bytes`` bytes plus an end-of-text marker.
    - ``bits_per_byte``: the corresponding code length per byte, counting the marker as one byte.
    - ``n_tokens``: the number of words, split on ASCII whitespace, plus one end-of-text token.
    - ``n_known``: how many of those tokens were seen in training.
    - ``train_tokens``: the total number of training tokens.
    - ``base_score``: the unigram log10 probability of the tokens, with ``smoothing`` added to each count and one
      extra entry shared by all out-of-vocabulary tokens.

    A null or empty text is scored as just the end-of-text marker, and long texts are not truncated. Duplicate rows
    are all counted, other columns are dropped, and empty input gives empty output. Without training texts, every
    byte costs eight bits.
    """
    if depth not in DEPTHS:
        raise ValueError(f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]} bytes")
    inputs = docs.select(id_col, F.coalesce(training, F.lit(False)), text_col).toDF(
        "id", "training", "text"
    )
    blocks = inputs.mapInArrow(
        lambda batches: _build_blocks(batches, depth, block_bytes), _BLOCK_ROWS_DDL
    )
    blocks, n_partitions = _store_blocks(blocks)
    documents, grams, words = (
        blocks.filter(F.isnotnull(col_name))
        for col_name in ("documents", "gram", "word")
    )

    word_counts = words.filter("n > 0").groupBy("word").agg(F.sum("n").alias("value"))
    model, (vocabulary, train_metrics) = run_concurrently(
        docs.sparkSession,
        lambda: gram_log_probabilities(
            materialize(grams.groupBy("gram").agg(F.sum("n").alias("n"))), depth
        ),
        lambda: materialize_measured(
            word_counts, tokens=F.zeroifnull(F.sum("value")), words=F.count("*")
        ),
    )
    gram_values = grams.join(model, "gram").select(
        "block", "gram", F.col("log10_probability").alias("value")
    )
    word_values = words.join(vocabulary, "word", "left").select(
        "block", "word", F.zeroifnull("value").alias("value")
    )
    model_values = gram_values.unionByName(
        word_values, allowMissingColumns=True
    ).withColumnRenamed("block", "for_block")
    smoothed_total = train_metrics["tokens"] + smoothing * (train_metrics["words"] + 1)
    scored = (
        documents.select("block", "documents")
        .repartitionById(n_partitions, "block")
        .groupBy("block")
        .cogroup(
            model_values.repartitionById(n_partitions, "for_block").groupBy("for_block")
        )
        .applyInArrow(
            lambda documents, model_values: _score_block(
                documents, model_values, depth, smoothing, smoothed_total
            ),
            StructType(
                [
                    StructField("id", docs.schema[id_col].dataType),
                    *StructType.fromDDL(_SCORES_DDL),
                ]
            ),
        )
    )
    bits_per_byte = -F.col("score") * math.log2(10) / (F.col("n_bytes") + 1)
    extra_columns = {
        "train_tokens": F.lit(train_metrics["tokens"]).cast("bigint"),
        "bits_per_byte": bits_per_byte,
    }
    return scored.withColumns(extra_columns).withColumnRenamed("id", id_col)


def _build_blocks(
    batches: Iterator[pa.RecordBatch], depth: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split a partition into blocks and yield each block's compressed documents and its n-gram and word counts."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch, Texts]]:
        first_block_id = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            for texts in iter_text_slices(
                batch["text"], min(_SLICE_BYTES, block_bytes)
            ):
                yield first_block_id + bytes_seen // block_bytes, batch[
                    : texts.size
                ], texts.lower()
                batch = batch[texts.size :]
                bytes_seen = bytes_seen + len(texts.data) + texts.size

    for block_id, slices in itertools.groupby(iter_block_slices(), itemgetter(0)):
        counts = {"gram": [], "word": []}
        for _, rows, texts in slices:
            yield from _to_block_batches(
                block_id, pa.table({"documents": [_compress(rows)]})
            )
            is_training = rows["training"].to_numpy(zero_copy_only=False)
            flagged_grams, n = np.unique_counts(
                text_grams(texts, depth) << 1
                | is_training.repeat(np.diff(texts.offsets) + 1)
            )
            counts["gram"].append(
                pa.table({"gram": flagged_grams >> 1, "n": n * (flagged_grams & 1)})
            )
            tokens, text_indices = _tokenize(texts)
            n = np.bincount(
                tokens.indices.to_numpy()[is_training[text_indices]],
                minlength=len(tokens.dictionary),
            )
            counts["word"].append(pa.table({"word": tokens.dictionary, "n": n}))
        for key_col, partial_counts in counts.items():
            block_counts = (
                pa.concat_tables(partial_counts)
                .group_by(key_col, use_threads=False)
                .aggregate([("n", "sum")])
            )
            yield from _to_block_batches(
                block_id, block_counts.rename_columns({"n_sum": "n"})
            )


def _store_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the blocks and return them with the partition count.

    Blocks are renumbered so that the block id modulo the partition count is the partition id. Blocks are few and
    large, so hash partitioning would leave some tasks idle and give others several blocks.
    """
    partition_id = F.shiftright("block", 32)
    block_index = F.col("block").bitwiseAND(0xFFFFFFFF)
    materialized_df, metrics = materialize_measured(
        blocks, partitions=F.zeroifnull(F.max(partition_id)) + 1
    )
    n_partitions = metrics["partitions"]
    return (
        materialized_df.withColumn(
            "block", (block_index * n_partitions + partition_id).cast("int")
        ),
        n_partitions,
    )


def _to_block_batches(block_id: int, rows: pa.Table) -> list[pa.RecordBatch]:
    rows = rows.append_column("block", pa.array(np.full(len(rows), block_id)))
    return pa.concat_tables(
        [_BLOCK_ROWS_SCHEMA.empty_table(), rows], promote_options="default"
    ).to_batches(1 << 16)


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _tokenize(texts: Texts) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the tokens (all words, then one empty end-of-text token per text) and each token's text index."""
    words = texts.words(NON_SPACE)
    offsets = np.append(
        np.column_stack([words.starts, words.ends]),
        np.full(2 * texts.size, len(texts.data)),
    )
    tokens = binary_array(texts.data, offsets).take(np.arange(0, len(offsets), 2))
    return tokens.dictionary_encode(), np.append(words.owners(), np.arange(texts.size))


def _score_block(
    documents: pa.Table,
    model_values: pa.Table,
    depth: int,
    smoothing: float,
    smoothed_total: float,
) -> pa.Table:
    lookup_tables = {
        key_col: model_values.select([key_col, "value"]).drop_null().combine_chunks()
        for key_col in ("gram", "word")
    }

    def look_up_values(key_col: str, keys: pa.Array | np.ndarray) -> np.ndarray:
        return (
            lookup_tables[key_col]["value"]
            .take(pc.index_in(keys, lookup_tables[key_col][key_col]))
            .to_numpy()
        )

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        [texts] = map(Texts.lower, iter_text_slices(batch["text"], _SLICE_BYTES))
        n_bytes, (tokens, text_indices) = np.diff(texts.offsets), _tokenize(texts)
        counts = look_up_values("word", tokens.dictionary)[tokens.indices.to_numpy()]
        columns = {
            "id": batch["id"].take(np.arange(texts.size)),
            "held_out": pc.invert(batch["training"]),
            "n_bytes": n_bytes,
            "score": np.add.reduceat(
                look_up_values("gram", text_grams(texts, depth)),
                lengths_to_offsets(n_bytes + 1)[:-1],
            ),
            "n_tokens": np.bincount(text_indices),
            "n_known": np.bincount(text_indices[counts > 0], minlength=texts.size),
            "base_score": np.bincount(
                text_indices, np.log10((counts + smoothing) / smoothed_total)
            ),
        }
        return pa.record_batch(columns)

    batches = (
        pa.ipc.open_stream(compressed.as_py()).read_next_batch()
        for compressed in documents["documents"]
    )
    return pa.Table.from_batches(map(score_batch, batches))
