"""Exact Jaccard similarity self-join over word shingles, using prefix filtering with token combinations.

If every set is sorted by ascending shingle frequency, two sets with enough overlap must share a shingle in their
prefixes. Frequent shingles are poor filters, so shingles are grouped into frequency classes (Wang et al., 2016): a rare
shingle is a signature by itself, while shingles of class k are only used in combinations of k, with an extended
prefix. Combinations are formed within small partitions of a class, which keeps their number linear.

1. Deduplicate the texts and hash-partition them into blocks. Each block fetches the corpus-wide frequencies of its
   shingles and computes signatures. Most texts have too many unique shingles to match anything and get no signature.
2. Group the texts that share a signature under a *hub*, the most representative of them. Near duplicates share many
   signatures but few hubs, so a text is shuffled only a few times rather than once per signature or candidate pair.
3. Verify each hub's candidates in tiles, using their actual words. The tiles of a large hub are then compared pairwise
   unless they are already known to be connected, which avoids an all-pairs comparison of large near-duplicate groups.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmill.llm.batches import binary_array, hash_to_bucket
from civicmill.llm.shingle_sets import (
    count_linked_copies,
    prefix_signatures,
    build_shingle_sets,
    find_spanning_edges,
    max_missing_shingles,
)
from civicmill.operators.graphs import connected_components
from civicmill.operators.joins import semi_join, lookup
from civicmill.sources.scratch import materialize, materialize_measured

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Signatures are single shingles up to a document frequency of 16, pairs up to 1024, and triples above that.
CLASS_LIMITS = (16, 1024)

_BLOCK_BYTES = 4 << 20
_TILE_BYTES = 1 << 20
# Per-row overhead added to each text's size, so that the byte limits also bound the row count of blocks and tiles.
_ROW_BYTES = 512
_BLOCKS_PER_TASK = 4
_DIGEST_CACHE_SIZE = 1 << 18
_SCATTERED = -1


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    class_limits: Sequence[int] = CLASS_LIMITS,
    tile_bytes: int = _TILE_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct n-grams of
    ``shingle_words`` words, without truncation; a shorter text is a single shingle. Two texts are linked if their
    Jaccard similarity is at least ``threshold``. Null texts and texts without words have no shingles and no links.

    Every row counts as a document, including duplicates. A row with a null id still connects other rows;
    ``component_id`` is null only if all ids in the component are null. Empty input gives empty output.
    ``class_limits`` (rounded up to powers of two) and ``tile_bytes`` only affect performance.

    ``count_links`` adds ``n_links``, the exact number of other rows directly linked to each row. Pairs are never
    materialized and exact duplicates add no cost, but all distinct texts in a group must be compared, tile by tile.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    text = F.coalesce(text_col, F.lit(""))
    doc_digests, corpus_metrics = materialize_measured(
        docs.select(
            F.col(id_col).alias("id"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            _estimate_row_bytes(text),
        ),
        weight=F.sum("weight"),
    )
    text_signatures = materialize(
        compute_text_signatures(
            docs.select(text),
            corpus_metrics["weight"] or 0,
            shingle_words,
            min_similarity,
            class_limits,
        )
    )
    verifier = _CandidateVerifier(
        text_signatures, shingle_words, min_similarity, tile_bytes
    )
    candidates = _group_candidates_by_signature(text_signatures)

    texts = _with_components(
        text_signatures.select("digest", "node", "n_shingles"),
        verifier.components(candidates),
    )
    if count_links:
        texts = materialize(
            lookup(
                texts,
                doc_digests.groupBy("digest").agg(F.count("*").alias("copies")),
                ["digest"],
            )
        )
        texts = lookup(
            texts,
            materialize(
                verifier.link_counts(candidates, texts.select("node", "copies"))
            ),
            ["node"],
        )
        texts = texts.withColumn(
            "n_links", F.expr("if(n_shingles > 0, copies - 1 + zeroifnull(n_links), 0)")
        )
    members = lookup(doc_digests, texts, ["digest"])
    min_ids = members.groupBy("component").agg(F.min("id").alias("smallest"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(
        F.col("id")
    )
    return lookup(members, min_ids, ["component"]).select(
        F.col("id").alias(id_col),
        "n_shingles",
        component_id.alias("component_id"),
        *["n_links"] * count_links,
    )


def compute_text_signatures(
    texts: DataFrame,
    weight: int,
    shingle_words: int,
    share: Fraction,
    class_limits: Sequence[int],
) -> DataFrame:
    """Return ``digest``, ``node``, ``n_shingles`` and ``signatures`` for each distinct text.

    ``text`` is null for texts without signatures. The ``weight`` argument is the estimated corpus size in bytes, and
    ``share`` is the Jaccard threshold.

    Texts are shuffled once, into blocks. Each block sends its shingle counts to each hash bucket as one packed value
    and receives one byte per shingle: its corpus-wide frequency level. Shingles whose truncated hashes collide are
    counted together. This is consistent across blocks, so a collision can add a signature but never lose a link.
    The most representative texts get the smallest node ids.
    """
    n_blocks = max(math.ceil(weight / _BLOCK_BYTES), 1)
    class_levels = _frequency_level(np.sort(class_limits))

    def extract_shingles(block: pa.Table) -> tuple:
        shingle_sets = build_shingle_sets(block["text"].combine_chunks(), shingle_words)
        short_hashes = hash_to_bucket(shingle_sets.hashes, n_blocks) << 32 | (
            shingle_sets.hashes & np.uint64(0xFFFFFFFF)
        ).view(np.int64)
        return shingle_sets, *np.unique(
            short_hashes, return_inverse=True, return_counts=True
        )

    def count_block_shingles(block: pa.Table) -> pa.Table:
        _, shingles, _, counts = extract_shingles(block)
        offsets = np.flatnonzero(np.diff(shingles >> 32, prepend=-1, append=-2))
        packed = [
            binary_array(column.astype(np.uint32), 4 * offsets)
            for column in (shingles, counts)
        ]
        block_ids = np.full(len(offsets) - 1, block["block"][0].as_py())
        return pa.table(
            [block_ids, shingles[offsets[:-1]] >> 32, *packed],
            ["sender", "bucket", "shingles", "counts"],
        )

    def compute_frequency_levels(bucket: pa.Table) -> pa.Table:
        shingle_indices = np.unique_inverse(
            _binary_to_numpy(bucket["shingles"], np.uint32)
        ).inverse_indices
        levels = _frequency_level(
            np.bincount(shingle_indices, _binary_to_numpy(bucket["counts"], np.uint32))
        )[shingle_indices]
        offsets = np.append(
            0, np.cumsum(pc.binary_length(bucket["shingles"]).to_numpy() // 4)
        )
        return bucket.select(["sender", "bucket"]).append_column(
            "levels", binary_array(levels, offsets)
        )

    def compute_block_signatures(block: pa.Table, block_levels: pa.Table) -> pa.Table:
        block = block.sort_by("digest")
        shingle_sets, _, shingle_indices, _ = extract_shingles(block)
        levels = _binary_to_numpy(block_levels.sort_by("bucket")["levels"], np.uint8)[
            shingle_indices
        ]
        text_indices, *signature_fields = prefix_signatures(
            shingle_sets, levels, class_levels, share
        )
        offsets = np.searchsorted(text_indices, np.arange(len(block) + 1))
        n_unique_shingles = np.bincount(
            shingle_sets.owners()[levels == 0], minlength=len(block)
        )
        uniqueness = np.minimum(
            127
            * n_unique_shingles
            // (max_missing_shingles(shingle_sets.sizes, share) + 1),
            127,
        )
        columns = {
            "digest": block["digest"],
            "node": uniqueness << 56
            | np.arange(len(block)) * n_blocks + block["block"][0].as_py(),
            "n_shingles": shingle_sets.sizes,
            "signatures": pa.ListArray.from_arrays(
                offsets,
                pa.StructArray.from_arrays(signature_fields, ["signature", "reach"]),
            ),
            "text": pc.if_else(np.diff(offsets) > 0, block["text"], None),
        }
        return pa.table(columns)

    hashed_texts = texts.mapInArrow(
        _drop_recent_duplicates, "digest binary, text string"
    )
    hashed_texts = hashed_texts.withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.lit(n_blocks))
    )
    n_partitions = max(
        math.ceil(n_blocks / _BLOCKS_PER_TASK),
        min(n_blocks, texts.sparkSession.sparkContext.defaultParallelism),
    )
    by_block = (
        hashed_texts.repartition(n_partitions, "block")
        .dropDuplicates(["block", "digest"])
        .groupBy("block")
    )
    partial_counts = by_block.applyInArrow(
        count_block_shingles,
        "sender bigint, bucket bigint, shingles binary, counts binary",
    )
    by_bucket = partial_counts.repartition(n_partitions, "bucket").groupBy("bucket")
    frequency_levels = by_bucket.applyInArrow(
        compute_frequency_levels, "sender bigint, bucket bigint, levels binary"
    )
    schema = """digest binary, node bigint, n_shingles bigint,
        signatures array<struct<signature: bigint, reach: bigint>>, text string"""
    return (
        by_block.cogroup(frequency_levels.groupBy("sender"))
        .applyInArrow(compute_block_signatures, schema)
        .select("*", _estimate_row_bytes(F.col("text")))
    )


def _group_candidates_by_signature(text_signatures: DataFrame) -> DataFrame:
    """Assign each ``node`` to the ``hub`` of every signature for which it passes the set-size filter."""
    postings = text_signatures.select(
        "node", "n_shingles", "weight", F.inline("signatures")
    )
    signature_stats = postings.groupBy("signature").agg(
        *map(
            F.expr,
            [
                "min(node) AS hub",
                "min(n_shingles) AS least",
                "max(reach) AS most",
                "count(*) AS n_texts",
            ],
        )
    )
    shared_postings = lookup(
        postings, signature_stats.filter("n_texts > 1"), ["signature"], "inner"
    )
    candidates = shared_postings.filter("reach >= least AND n_shingles <= most")
    return materialize(
        candidates.groupBy("hub", "node", "weight").agg(F.max("reach").alias("reach"))
    )


class _CandidateVerifier:
    """Verifies each hub's candidate texts in tiles of about ``tile_bytes``."""

    def __init__(
        self,
        text_signatures: DataFrame,
        shingle_words: int,
        share: Fraction,
        tile_bytes: int,
    ) -> None:
        self._texts = text_signatures.select("node", "text").dropna()
        self._width = shingle_words
        self._share = share
        self._n_tiles = F.ceil(F.sum("weight") / tile_bytes).alias("n_tiles")

    def components(self, members: DataFrame) -> DataFrame:
        """Map each non-root ``node`` to its ``component``, the smallest node it is connected to."""
        hubs, metrics = materialize_measured(
            members.groupBy("hub").agg(self._n_tiles), most=F.max("n_tiles")
        )
        members = lookup(members, hubs, ["hub"])
        # Replicate the hub to all of its tiles, which connects most nodes of a large hub in a single pass.
        tile_ids_expr = "if(node = hub, sequence(0L, n_tiles - 1), array(pmod(xxhash64(node), n_tiles)))"
        tiled_members = lookup(members, self._texts, ["node"]).selectExpr(
            "*", "node component", f"explode({tile_ids_expr}) tile"
        )
        components = connected_components(
            self._links(_build_tiles(tiled_members, "hub", "tile"))
        )
        if (metrics["most"] or 0) < 2:
            return components
        large_hub_members = _with_components(
            members.filter("n_tiles > 1").drop("n_tiles"), components
        )
        extra_edges, metrics = materialize_measured(
            self._links(self._open_tile_pairs(large_hub_members)), links=F.count("*")
        )
        return (
            connected_components(extra_edges.union(components))
            if metrics["links"]
            else components
        )

    def link_counts(self, members: DataFrame, copy_counts: DataFrame) -> DataFrame:
        """Sum the ``copies`` of each node's neighbours as ``n_links``, counting each pair only at its first hub."""
        shingle_words = self._width
        min_similarity = self._share

        def count_tile_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile_pair, n_first in zip(
                    batch["members"], batch["n_first"].to_pylist()
                ):
                    nodes, n_copies, earlier_hubs, texts = tile_pair.values.flatten()
                    n_links = count_linked_copies(
                        build_shingle_sets(texts, shingle_words),
                        n_copies.to_numpy(),
                        earlier_hubs,
                        n_first,
                        min_similarity,
                    )
                    if n_links.any():
                        yield pa.record_batch(
                            [nodes, n_links], names=["node", "n_links"]
                        ).filter(n_links > 0)

        nodes = members.groupBy("node").agg(F.collect_list("hub").alias("hubs"))
        nodes = lookup(lookup(nodes, copy_counts, ["node"]), self._texts, ["node"])
        member_texts = lookup(
            lookup(members, members.groupBy("hub").agg(self._n_tiles), ["hub"]),
            nodes,
            ["node"],
        )
        by_tile = member_texts.groupBy(
            "hub", "n_tiles", F.pmod(F.xxhash64("node"), "n_tiles").alias("tile")
        )
        member_struct = F.expr(
            "struct(node, copies, filter(hubs, other -> other < hub) AS earlier_hubs, text)"
        )
        tiles = materialize(by_tile.agg(F.collect_list(member_struct).alias("members")))
        tile_pairs = tiles.withColumn(
            "other_tile", F.expr("explode(sequence(tile, n_tiles - 1))")
        ).join(
            tiles.selectExpr("hub", "tile AS other_tile", "members AS others"),
            ["hub", "other_tile"],
        )
        pair_members = tile_pairs.selectExpr(
            "if(tile = other_tile, members, concat(members, others)) AS members",
            "if(tile = other_tile, 0, size(members)) AS n_first",
        )
        partial_counts = pair_members.filter("size(members) > 1").mapInArrow(
            count_tile_links, "node bigint, n_links bigint"
        )
        return partial_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))

    def _open_tile_pairs(self, large_hub_members: DataFrame) -> DataFrame:
        """Return the combined ``members`` of each pair of a hub's tiles that could link different components.

        A component larger than one tile gets its own tile group (``camp``), whose tiles need not be compared with
        each other. All smaller components share the ``_SCATTERED`` group.
        """
        component_sizes = large_hub_members.groupBy("hub", "component").agg(
            self._n_tiles
        )
        group_id = F.when(F.col("n_tiles") > 1, F.col("component")).otherwise(
            _SCATTERED
        )
        large_hub_members = materialize(
            lookup(large_hub_members, component_sizes, ["hub", "component"])
            .withColumn("camp", group_id)
            .drop("n_tiles")
        )
        tile_groups = materialize(
            large_hub_members.groupBy("hub", "camp").agg(self._n_tiles)
        )
        group_pairs = tile_groups.join(
            tile_groups.toDF("hub", "other_camp", "other_tiles"), "hub"
        )
        group_pairs = group_pairs.filter(
            f"camp < other_camp OR other_camp = {_SCATTERED} AND camp = other_camp"
        )

        member_texts = lookup(
            lookup(
                semi_join(large_hub_members, group_pairs, ["hub"]),
                tile_groups,
                ["hub", "camp"],
            ),
            self._texts,
            ["node"],
        )
        tiles = _build_tiles(
            member_texts.withColumn("tile", F.pmod(F.xxhash64("node"), "n_tiles")),
            "hub",
            "camp",
            "tile",
        )
        tiles = materialize(tiles)
        left_tiles = (
            group_pairs.withColumn("tile", F.expr("explode(sequence(0L, n_tiles - 1))"))
            .join(tiles, ["hub", "camp", "tile"])
            .withColumn(
                "other_tile",
                F.expr(
                    "explode(sequence(if(camp = other_camp, tile, 0L), other_tiles - 1))"
                ),
            )
        )
        join_keys = ["hub", "other_camp", "other_tile"]
        tile_pairs = left_tiles.join(tiles.toDF(*join_keys, "others"), join_keys)
        members_expr = "if(camp = other_camp AND tile = other_tile, members, concat(members, others)) AS members"
        return tile_pairs.selectExpr(members_expr)

    def _links(self, tiles: DataFrame) -> DataFrame:
        shingle_words = self._width
        min_similarity = self._share

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = []
                for members in batch["members"]:
                    components, max_match_sizes, texts = members.values.flatten()
                    shingle_sets = build_shingle_sets(texts, shingle_words)
                    edges += find_spanning_edges(
                        shingle_sets,
                        components.to_numpy(),
                        max_match_sizes.to_numpy(),
                        min_similarity,
                    )
                yield pa.record_batch(
                    list(np.array(edges, np.int64).reshape(-1, 2).T),
                    names=["source", "target"],
                )

        return (
            tiles.select("members")
            .filter("size(members) > 1")
            .mapInArrow(verify_tiles, "source bigint, target bigint")
        )


def _build_tiles(members: DataFrame, *key: str) -> DataFrame:
    return members.groupBy(*key).agg(
        F.expr("sort_array(collect_list(struct(component, reach, text))) AS members")
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(nodes, components, ["node"]).withColumn(
        "component", F.coalesce("component", "node")
    )


def _drop_recent_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add each text's digest and drop recently seen texts, so that a heavily duplicated text does not skew its block."""
    seen = set()
    for batch in batches:
        digests = (
            hashlib.sha256(text).digest()
            for text in batch.column(0).cast(pa.large_binary()).to_pylist()
        )
        unseen = {
            digest: row_index
            for row_index, digest in enumerate(digests)
            if digest not in seen
        }
        if len(seen) > _DIGEST_CACHE_SIZE:
            seen.clear()
        seen.update(unseen)
        texts = batch.column(0).take(pa.array(unseen.values(), pa.int64()))
        yield pa.record_batch(
            [pa.array(unseen.keys(), pa.binary()), texts], names=["digest", "text"]
        )


def _estimate_row_bytes(text: Column) -> Column:
    return (F.octet_length(text).cast("bigint") + _ROW_BYTES).alias("weight")


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    """Return ``ceil(log2(count))``: 0 for a count of 1, 1 for 2, 2 for 3-4, 3 for 5-8, and so on."""
    return np.frexp(counts - 1)[1].astype(np.uint8)


def _binary_to_numpy(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
