"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

All matches are found by exact comparison: distinct fingerprints are grouped into tiles of equal popcount, and
pairs of tiles are compared by Hamming distance (XOR and bit count). Tiles whose popcounts differ by more than
the maximum distance cannot contain a match and are never joined.

Popcount pruning alone would still be quadratic, so tiles are built within hash buckets (the ``lane`` column).
Fingerprints that differ in at most r bits agree on at least one of r + 1 segments. Every fingerprint is bucketed
by the value of each segment, so every matching pair shares a bucket.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import Texts, make_text_udf
from civicmill.llm.rows import unwrap_row, wrap_row
from civicmill.operators.graphs import connected_components
from civicmill.operators.joins import lookup
from civicmill.sources.scratch import materialize, materialize_measured

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints match if they differ in at most ``max_distance`` bits. They are deduplicated first, so exact
    duplicates add no comparisons. Texts without words have fingerprint 0 and match like any other. Rows with
    null ids still connect other rows; ``component_id`` is null only if every id in the component is null.
    """
    members = _assign_components(docs, shingle_words, max_distance, id_col, text_col)
    min_ids = members.groupBy("component").agg(F.min("key.id").alias("component_id"))
    return lookup(members, min_ids, ["component"]).select(
        F.col("key.id").alias(id_col), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` component, choosing the smallest id (nulls last).

    Rows are selected using keys only. Texts are shuffled once to join with the keys to drop, or not at all if
    there are few such keys.
    """
    members = (
        _assign_components(docs, shingle_words, max_distance, id_col, text_col)
        .groupBy("component", "key")
        .count()
    )
    canonical_keys = members.groupBy("component").agg(F.min("key").alias("keeper"))
    flagged = lookup(members, canonical_keys, ["component"]).withColumn(
        "stays", F.col("key") == F.col("keeper")
    )
    duplicates, metrics = materialize_measured(
        flagged.filter("count > 1 OR NOT stays"), repeated=F.count_if("stays")
    )
    rows = wrap_row(docs, key=_row_key(id_col, text_col))
    deduplicated = lookup(rows, duplicates.select("key"), ["key"], "left_anti")
    if metrics["repeated"]:
        canonical_copies = lookup(
            rows, duplicates.filter("stays").select("key"), ["key"], "left_semi"
        )
        deduplicated = deduplicated.union(canonical_copies.dropDuplicates(["key"]))
    return unwrap_row(deduplicated)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle.
    """

    def hash_words(words: list[bytes]) -> np.ndarray:
        shifted_words = [
            itertools.islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ]
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes))

    def hash_texts(texts: Texts) -> pa.Array:
        data = texts.data.lower()
        fingerprints = [
            hash_words(data[start:end].split())
            for start, end in itertools.pairwise(texts.offsets.tolist())
        ]
        return pa.array(np.concatenate(fingerprints).view(np.int64))

    return make_text_udf(hash_texts, "bigint")(text)


def find_near_duplicate_edges(
    df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    lane_rows: int = 4096,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges (``source``, ``target``) with the same connectivity as the full ``fingerprint`` match graph.

    Buckets hold about ``lane_rows`` fingerprints and tiles at most about ``tile_rows``. A skewed bucket gets more
    tiles, whose pairs are spread across tasks. Each tile pair emits fewer edges than it has fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the radius must be from 0 to 63 bits")
    distinct, metrics = materialize_measured(
        df.select("fingerprint").distinct(), rows=F.count("*")
    )
    value = F.col("fingerprint")
    n_buckets = max(math.ceil(metrics["rows"] / lane_rows), 1)
    bit_ranges = itertools.pairwise(
        64 * i // (max_distance + 1) for i in range(max_distance + 2)
    )
    segments = [
        F.shiftrightunsigned(F.shiftleft(value, low), 64 - high + low)
        for low, high in bit_ranges
    ]
    bucket_ids = [
        F.pmod(F.xxhash64(segment), F.lit(n_buckets)) + i * n_buckets
        for i, segment in enumerate(segments)
    ]
    bucketed = distinct.select(
        value,
        F.explode(F.array(*bucket_ids)).alias("lane"),
        F.bit_count(value).alias("ones"),
    )

    tile_counts = materialize(
        bucketed.groupBy("lane", "ones").agg(
            F.ceil(F.count("*") / tile_rows).alias("n_tiles")
        )
    )
    tiles = materialize(
        lookup(bucketed, tile_counts, ["lane", "ones"])
        .groupBy("lane", "ones", F.pmod(F.xxhash64(value), "n_tiles").alias("tile"))
        .agg(F.collect_list(value).alias("members"))
    )
    probes = tiles.selectExpr(
        "lane",
        "struct(ones, tile) AS own",
        "members AS own_members",
        f"explode(sequence(ones, ones + {max_distance})) ones",
    )
    candidates = (
        lookup(probes, tile_counts, ["lane", "ones"], "inner")
        .withColumn("tile", F.expr("explode(sequence(0L, n_tiles - 1))"))
        .filter("own <= struct(ones, tile)")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                left = left.values.to_numpy()
                right = right.values.to_numpy()
                matches = np.flatnonzero(
                    np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                    <= max_distance
                )
                if len(matches):
                    edges = _spanning_edges(
                        left[matches // len(right)], right[matches % len(right)]
                    )
                    yield pa.record_batch(edges, names=["source", "target"])

    tile_pairs = candidates.join(tiles, ["lane", "ones", "tile"]).select(
        "own_members", "members"
    )
    return tile_pairs.mapInArrow(compare_tiles, "source bigint, target bigint")


def _spanning_edges(sources: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
    """Reduce the graph to one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([sources, targets]), return_inverse=True)
    roots = np.arange(len(nodes))
    while not np.array_equal(*(endpoints := roots[endpoints])):
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component`` (the smallest fingerprint in its component)."""
    fingerprints = materialize(
        docs.select(
            _row_key(id_col, text_col).alias("key"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts by id (nulls last), using a text hash to break ties between duplicate or null ids."""
    return F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("text"),
    )
