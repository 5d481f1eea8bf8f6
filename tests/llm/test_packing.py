import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicmill.llm import jobs
from civicmill.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from civicmill.llm.tokenizing import default_tokenizer
from tests.helpers import read_rows, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents


def assert_harmonic_packing(chunks, capacity, num_classes):
    """Assert that sequences are contiguous and match their first chunk's size class, with at most one underfilled per lane."""
    underfilled_by_lane = Counter()
    for sequence_id, sequence_chunks in chunks.sort_values("offset").groupby(
        "sequence_id"
    ):
        lengths = sequence_chunks["length"].to_numpy()
        [size_class] = {
            *sequence_chunks["size_class"],
            capacity // lengths[0],
            capacity // lengths.max(),
        }
        assert len(set(np.minimum(capacity // lengths, num_classes))) == 1
        assert (
            sequence_chunks["offset"].tolist() == (lengths.cumsum() - lengths).tolist()
        )
        assert lengths.sum() <= capacity and len(sequence_chunks) <= size_class
        underfilled_by_lane[sequence_id >> 32] += len(sequence_chunks) < size_class
    assert max(underfilled_by_lane.values()) <= 1


def test_packs_every_sample_token_exactly_once_with_low_padding(
    spark, sample_data, token_ids
):
    chunks = jobs.packed_sequences(spark, sample_data).toPandas()
    tokens_by_doc = {
        row["doc_id"]: np.array(token_ids(row["text"]), "<u4")
        for row in read_rows(sample_data, "documents")
    }
    packed_counts = Counter()
    for chunk in chunks.sort_values("start").itertuples():
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(tokens_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            tokens_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
        packed_counts[chunk.doc_id] += chunk.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert_harmonic_packing(chunks, 1024, 32)
    assert packed_counts.total() / (1024 * chunks["sequence_id"].nunique()) > 0.96


def test_documents_round_trip_through_padded_sequences(spark, token_ids):
    chunks = chunk_documents(
        documents(spark, EDGE_CASE_TEXTS),
        default_tokenizer(),
        0,
        capacity=100,
        classes=5,
        max_slack=3,
    )
    unpacked_chunks = []
    for row in assemble_sequences(
        pack_chunks(chunks, 100, 5), pad_id=-1, capacity=100
    ).collect():
        end = row.pieces[-1].offset + row.pieces[-1].length
        assert row.input_ids[end:] == [-1] * (100 - end)
        unpacked_chunks += [
            (
                chunk.doc_id,
                chunk.start,
                row.input_ids[chunk.offset : chunk.offset + chunk.length],
            )
            for chunk in row.pieces
        ]
    expected = [token for _, text in EDGE_CASE_TEXTS for token in token_ids(text)]
    assert [token for *_, ids in sorted(unpacked_chunks) for token in ids] == expected


def test_splits_only_oversized_documents_without_max_slack(spark, token_ids):
    docs = documents(spark, EDGE_CASE_ROWS).withColumns(
        {"start": F.lit("x"), "length": F.lit("x")}
    )
    chunks = pack_chunks(
        chunk_documents(docs, default_tokenizer(), 0, max_slack=None)
    ).toPandas()
    token_counts = [len(token_ids(text)) for _, text in EDGE_CASE_ROWS]
    assert (len(chunks), chunks["length"].sum()) == (
        sum(-(-count // 1024) for count in token_counts),
        sum(token_counts),
    )
    assert_harmonic_packing(chunks, 1024, 32)


def test_distributes_skewed_size_class_across_lanes_regardless_of_input_partitioning(
    spark,
):
    chunks = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 2 = 0, 5, 1 + id % 16) AS length"
    )
    packed_df = pack_chunks(
        chunks.withColumn("lane", F.lit("own")), 16, 4, lane_pieces=100
    )
    packed_pdf = packed_df.toPandas()
    assert_harmonic_packing(packed_pdf, 16, 4)
    assert (
        set(packed_pdf["lane"]) == {"own"}
        and (packed_pdf["sequence_id"] // 2**32).value_counts().max() < 150
    )
    assert collect_sorted_tuples(packed_df.drop("lane")) == collect_sorted_tuples(
        pack_chunks(chunks.repartition(5), 16, 4, lane_pieces=100)
    )


def test_empty_input_returns_no_chunks_and_oversized_chunk_raises(spark):
    assert (
        pack_chunks(
            chunk_documents(documents(spark, []), default_tokenizer(), 0)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="capacity"):
        pack_chunks(spark.sql("SELECT 1 AS doc_id, 0 AS start, 1025 AS length"))


@pytest.mark.parametrize("doc_id", ["bigint(NULL)", "7L"])
def test_distributes_duplicate_chunks_with_same_doc_id_across_lanes(spark, doc_id):
    chunks = spark.range(2000, numPartitions=3).selectExpr(
        f"{doc_id} AS doc_id", "0L AS start", "512L AS length"
    )
    packed_df = pack_chunks(chunks, lane_pieces=100)
    lane_sizes = dict(
        packed_df.selectExpr("shiftright(sequence_id, 32) AS lane")
        .groupBy("lane")
        .count()
        .collect()
    )
    assert len(lane_sizes) == 20 and max(lane_sizes.values()) < 150
    assert (
        packed_df.where("offset IN (0, 512)")
        .select("sequence_id", "offset")
        .distinct()
        .count()
        == 2000
    )


@pytest.mark.parametrize("mean_length", [1, 6, 13, 21])
def test_packs_very_short_chunks_with_low_padding(spark, mean_length):
    length_expr = f"1L + pmod(hash(id), {2 * mean_length - 1}) AS length"
    chunks = pack_chunks(
        spark.range(4000).selectExpr("id AS doc_id", "0L AS start", length_expr)
    ).toPandas()
    assert_harmonic_packing(chunks, 1024, 32)
    assert chunks["length"].sum() / (1024 * chunks["sequence_id"].nunique()) > 0.9


def test_packing_is_valid_without_shuffling_single_chunk_sequences(spark):
    chunks = spark.range(900).selectExpr(
        "id % 7 AS doc_id", "0L AS start", "1 + id % 16 AS length"
    )
    packed_pdf = pack_chunks(chunks, 16, 4, lane_pieces=50, mix_full=False).toPandas()
    assert_harmonic_packing(packed_pdf, 16, 4)
    assert len(packed_pdf) == 900
