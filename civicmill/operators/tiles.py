"""Top-k dot products between two tables of sparse vectors, using block matrix multiplication.

Each side is packed once into blocks of bounded size, and Spark cross-joins the stored blocks without a shuffle. Each
pair of blocks (a *tile*) is multiplied and ranked within its task, so partial products are never emitted as rows.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmill.session import limit_python_batches
from civicmill.sources.scratch import scratch_folder

# Dense multiplication is cheaper than sparse for words shared by more than this fraction of a tile's pairs.
_DENSE_SHARE = 1 / 400
_WORDS_AT_ONCE = 512
_PRODUCTS_AT_ONCE = 1 << 18


class _VectorBlock(NamedTuple):
    """An inverted index of vectors. ``starts`` holds each word's entry offset; ``texts`` indexes the sorted ``names``."""

    names: pa.Array
    words: pa.Array
    starts: np.ndarray
    sizes: np.ndarray
    texts: np.ndarray
    weights: np.ndarray


def pack_blocks(entries: DataFrame, n_blocks: int) -> DataFrame:
    """Hash-partition (``name``, ``word``, ``weight``) rows by name and materialize them as one ``block`` per row."""

    def pack_block(table: pa.Table) -> pa.Table:
        names = table["name"].unique().sort()
        words = table["word"].unique()
        word_ids = pc.index_in(table["word"], words).to_numpy()
        sort_indices = np.argsort(word_ids, kind="stable")
        arrays = {
            "sizes": np.bincount(word_ids).astype("<i4"),
            "texts": pc.index_in(table["name"], names)
            .to_numpy()[sort_indices]
            .astype("<i4"),
            "weights": table["weight"].to_numpy()[sort_indices].astype("<f8"),
        }
        list_columns = [
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (names, words)
        ]
        return pa.table(
            [*list_columns, *([values.tobytes()] for values in arrays.values())],
            ["names", "words", *arrays],
        )

    spark = entries.sparkSession
    path = scratch_folder(entries.sparkSession, "blocks")
    name_type = dict(entries.dtypes)["name"]
    schema = f"names array<{name_type}>, words array<string>, sizes binary, texts binary, weights binary"
    bucketed = entries.dropna().withColumn(
        "block_no", F.pmod(F.xxhash64("name"), F.lit(n_blocks))
    )
    # Write one file per block so that a reader never decodes more than one block at a time.
    bucketed.groupBy("block_no").applyInArrow(pack_block, schema).write.option(
        "maxRecordsPerFile", 1
    ).parquet(path)
    return spark.read.schema(schema).parquet(path).select(F.struct("*").alias("block"))


def top_k_per_tile(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` targets per ``query`` and target block by positive ``similarity``, breaking ties by name."""

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*batch.columns):
                yield _top_k_in_tile(*map(_unpack_block, tile), k)

    limit_python_batches(queries.sparkSession)
    name_types = [
        df.schema["block"].dataType["names"].dataType.elementType.simpleString()
        for df in (queries, targets)
    ]
    tiles = queries.toDF("queries").crossJoin(
        targets.toDF("targets").hint("shuffle_replicate_nl")
    )
    return tiles.mapInArrow(
        score_tiles, f"query {name_types[0]}, target {name_types[1]}, similarity double"
    )


def _unpack_block(block: pa.StructScalar) -> _VectorBlock:
    sizes, texts = (
        np.frombuffer(block[name].as_buffer(), "<i4").astype(np.intp)
        for name in ("sizes", "texts")
    )
    weights = np.frombuffer(block["weights"].as_buffer(), "<f8")
    return _VectorBlock(
        block["names"].values,
        block["words"].values,
        sizes.cumsum() - sizes,
        sizes,
        texts,
        weights,
    )


def _top_k_in_tile(
    queries: _VectorBlock, targets: _VectorBlock, k: int
) -> pa.RecordBatch:
    scores = _dot_products(queries, targets)
    # Round so that identical texts tie regardless of floating-point summation order.
    remaining_scores = scores.round(12)
    remaining_scores[scores <= 0] = -1
    top_indices = np.empty((len(scores), min(k, len(targets.names))), np.intp)
    for rank in range(top_indices.shape[1]):
        top_indices[:, rank] = remaining_scores.argmax(axis=1)
        remaining_scores[np.arange(len(scores)), top_indices[:, rank]] = -np.inf
    similarities = np.take_along_axis(scores, top_indices, axis=1)
    matches = np.nonzero(similarities > 0)
    columns = [
        queries.names.take(matches[0]),
        targets.names.take(top_indices[matches]),
        pa.array(similarities[matches]),
    ]
    return pa.record_batch(columns, names=["query", "target", "similarity"])


def _dot_products(queries: _VectorBlock, targets: _VectorBlock) -> np.ndarray:
    """Compute the pairwise dot product matrix, using dense multiplication for common words and sparse for rare ones."""
    target_indices = pc.index_in(queries.words, targets.words).fill_null(-1).to_numpy()
    query_indices = np.flatnonzero(target_indices >= 0)
    shared_words = np.stack([query_indices, target_indices[query_indices]], axis=1)
    scores = np.zeros((len(queries.names), len(targets.names)))
    n_products = queries.sizes[shared_words[:, 0]] * targets.sizes[shared_words[:, 1]]
    is_common = n_products > _DENSE_SHARE * scores.size

    common_words = shared_words[is_common]
    for start in range(0, len(common_words), _WORDS_AT_ONCE):
        query_words, target_words = common_words[start : start + _WORDS_AT_ONCE].T
        scores += _to_dense_matrix(queries, query_words).T @ _to_dense_matrix(
            targets, target_words
        )

    rare_words = shared_words[~is_common]
    chunk_ids = n_products[~is_common].cumsum() // _PRODUCTS_AT_ONCE
    for start, end in itertools.pairwise(
        [*np.unique(chunk_ids, return_index=True)[1], len(rare_words)]
    ):
        query_words, target_words = rare_words[start:end].T
        query_entries = _entries(queries, query_words)
        matched_words = target_words.repeat(queries.sizes[query_words])
        query_entries = query_entries.repeat(targets.sizes[matched_words])
        target_entries = _entries(targets, matched_words)
        flat_indices = (
            queries.texts[query_entries] * len(targets.names)
            + targets.texts[target_entries]
        )
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            queries.weights[query_entries] * targets.weights[target_entries],
        )
    return scores


def _entries(block: _VectorBlock, words: np.ndarray) -> np.ndarray:
    """Return the indices of all entries for the given words, grouped by word."""
    sizes = block.sizes[words]
    return np.arange(sizes.sum()) + (
        block.starts[words] - sizes.cumsum() + sizes
    ).repeat(sizes)


def _to_dense_matrix(block: _VectorBlock, words: np.ndarray) -> np.ndarray:
    """Build a dense weight matrix with one row per given word and one column per text."""
    matrix = np.zeros((len(words), len(block.names)))
    entries = _entries(block, words)
    matrix[np.arange(len(words)).repeat(block.sizes[words]), block.texts[entries]] = (
        block.weights[entries]
    )
    return matrix
