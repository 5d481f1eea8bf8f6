"""Pack documents into fixed-length training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk longer than 1/(k + 1) and at most 1/k of the capacity belongs to size class k, and each sequence of that class
holds exactly k chunks. No sequence depends on the chunk lengths in another, so workers can pack independently.

The steps are :func:`chunk_documents`, :func:`pack_chunks` and :func:`assemble_sequences`.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicmill.llm.batches import binary_array, lengths_to_offsets
from civicmill.llm.rows import unwrap_row, wrap_row
from civicmill.llm.tokenizing import TOKEN_DTYPE, make_text_encoder
from civicmill.operators.joins import lookup
from civicmill.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 1024
NUM_SIZE_CLASSES = 32

# Each salted group wastes less than one sequence and holds a similar number of tokens regardless of size class.
_SEQUENCES_PER_SALT = 256


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    classes: int = NUM_SIZE_CLASSES,
    max_slack: int | None = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into chunks of at most ``capacity`` tokens.

    Each chunk has its document's id and ``doc_tokens``, its ``start`` and ``length`` within the document, and
    ``token_ids`` (little-endian uint32). A null or empty text yields only the EOS token. The remainder after the full
    chunks is split at size class boundaries as long as it would leave more than ``max_slack`` tokens of its slot
    unused, which removes nearly all padding at the cost of one or two extra splits. With ``max_slack=None`` the
    remainder is not split. Other columns are dropped.
    """
    encode = make_text_encoder(docs.sparkSession, tokenizer_file, eos_id)
    remainder_splits = [
        _split_remainder(length, capacity, classes, max_slack)
        for length in range(capacity)
    ]

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch.column(0)
            for token_ids, doc_offsets in encode(batch.column(1)):
                doc_lengths = np.diff(doc_offsets)
                doc_splits = [
                    [capacity] * (n // capacity) + remainder_splits[n % capacity]
                    for n in doc_lengths.tolist()
                ]
                lengths = np.concatenate(doc_splits)
                doc_idx = np.repeat(
                    np.arange(len(doc_splits)), list(map(len, doc_splits))
                )
                chunk_offsets = lengths_to_offsets(lengths)
                columns = [
                    doc_ids.take(doc_idx),
                    chunk_offsets[:-1] - doc_offsets[doc_idx],
                    lengths,
                    doc_lengths[doc_idx],
                ]
                yield pa.record_batch(
                    [
                        *columns,
                        binary_array(token_ids, chunk_offsets * TOKEN_DTYPE.itemsize),
                    ],
                    names=schema.names,
                )
                doc_ids = doc_ids[len(doc_splits) :]

    fields = StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, token_ids binary"
    )
    schema = StructType([docs.schema[id_col], *fields])
    return docs.select(id_col, text_col).mapInArrow(chunk_batches, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    classes: int = NUM_SIZE_CLASSES,
    lane_pieces: int = 4000,
    id_col: str = "doc_id",
    mix_full: bool = True,
) -> DataFrame:
    """Assign chunks to sequences, adding ``sequence_id``, a contiguous ``offset`` and the sequence's ``size_class``.

    Each size class is hashed into salted groups (the ``lane`` column) of a few hundred sequences and at most about
    ``lane_pieces`` chunks, which also mixes the documents. Each group packs and numbers its sequences independently,
    so ids are unique but not consecutive, and only a group's last sequence may be incomplete. Size classes go up to
    the capacity, but those from ``classes`` upwards share groups, in which the last sequence of a class is filled
    from the next class. Other columns are preserved.

    If ``mix_full`` is false, chunks that take a whole sequence skip the shuffle and get ids within their partition.

    Chunks are hashed by id, start and length. If more than ``lane_pieces`` chunks share that key, as with null or
    duplicate ids, they are salted by input position to avoid skew.
    """
    chunk_class = F.least(
        F.floor(F.try_divide(F.lit(capacity), "length")), F.lit(capacity)
    ).cast("int")
    chunk_hash = F.xxhash64(id_col, "start", "length")
    row_id = F.monotonically_increasing_id()
    materialized_df = materialize(
        wrap_row(chunks, own_class=chunk_class, draw=chunk_hash, serial=row_id)
    )
    df = materialized_df if mix_full else materialized_df.filter("own_class <> 1")
    df = df.withColumn("lane_class", F.least("own_class", F.lit(classes)))
    class_counts = dict(df.groupBy("lane_class").count().collect())
    if min(class_counts, default=1) < 1:
        raise ValueError(
            f"the length of a piece is not between 0 and the capacity of {capacity}"
        )
    hot_keys = materialize(
        df.groupBy("draw").count().filter(F.col("count") > lane_pieces)
    )
    df = lookup(df, hot_keys, ["draw"]).withColumn(
        "draw", F.nvl2("count", F.xxhash64("draw", "serial"), "draw")
    )
    n_salts = [
        math.ceil(class_counts.get(k, 1) / min(lane_pieces, k * _SEQUENCES_PER_SALT))
        for k in range(1, classes + 1)
    ]
    salted_key = (
        F.pmod("draw", F.element_at(F.lit(n_salts), F.col("lane_class"))) * classes
        + F.col("lane_class")
        - 1
    )
    packed_df = _pack_salted_groups(df.withColumn("lane", salted_key))
    if not mix_full:
        id_offset = max(n_salts) * classes << 32
        packed_df = packed_df.union(
            materialized_df.filter("own_class = 1").selectExpr(
                "row", "1", f"serial + {id_offset}", "0L"
            )
        )
    return unwrap_row(packed_df, "size_class", "sequence_id", "offset")


def assemble_sequences(
    packed_df: DataFrame,
    pad_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence: ``input_ids`` padded to ``capacity``, and ordered ``pieces`` for attention masks."""

    def pad_sequences(sequences: pa.Array) -> pa.Array:
        padded = np.full((len(sequences), capacity), pad_id, np.int32)
        for row, chunks in zip(padded, sequences.to_pylist()):
            token_ids = np.frombuffer(b"".join(chunks), TOKEN_DTYPE)
            row[: len(token_ids)] = token_ids
        return pa.ListArray.from_arrays(
            np.arange(len(padded) + 1) * capacity, padded.ravel()
        )

    chunk = F.struct(
        F.struct("offset", "length", id_col, "start").alias("piece"), "token_ids"
    )
    sequences = packed_df.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(chunk)).alias("parts")
    )
    input_ids = F.arrow_udf(pad_sequences, "array<int>")("parts.token_ids")
    return sequences.select(
        "sequence_id",
        input_ids.alias("input_ids"),
        F.col("parts.piece").alias("pieces"),
    )


def _pack_salted_groups(df: DataFrame) -> DataFrame:
    """Pack each salted group from long chunks to short. A sequence starting with a class k chunk holds k chunks."""
    group_window = Window.partitionBy("lane")
    ordered_window = group_window.orderBy("own_class", "draw")
    df = df.withColumns(
        {
            "place": F.row_number().over(ordered_window) - 1,
            "before": F.lag("own_class").over(ordered_window),
        }
    )
    class_start = F.expr(
        "if(before <=> own_class, NULL, struct(place AS first, own_class AS class))"
    )
    # A size class starts its own sequences only after the previous class's last sequence is full.
    next_run_start = "run.first + int(ceil(greatest(next.first - run.first, 0) / run.class)) * run.class"
    current_run = f"""aggregate(class_starts, class_starts[0], (run, next) ->
        if({next_run_start} <= place, named_struct('first', {next_run_start}, 'class', next.class), run))"""
    df = df.withColumn(
        "class_starts", F.sort_array(F.collect_list(class_start).over(group_window))
    )
    df = df.withColumn("run", F.expr(current_run))
    df = df.withColumn(
        "sequence_id",
        F.expr("shiftleft(lane, 32) + place - (place - run.first) % run.class"),
    )
    sequence_window = Window.partitionBy("lane", "sequence_id").orderBy("place")
    offset = F.sum("row.length").over(sequence_window) - F.col("row.length")
    return df.select(
        "row",
        F.col("run.class").alias("size_class"),
        "sequence_id",
        offset.alias("offset"),
    )


def _split_remainder(
    length: int, capacity: int, classes: int, max_slack: int | None
) -> list[int]:
    """Return the chunk lengths for a document's last ``length`` tokens."""
    chunk_lengths = []
    while length:
        size_class = capacity // length
        skip_split = (
            max_slack is None
            or size_class >= classes
            or capacity // size_class - length <= max_slack
        )
        chunk_lengths.append(length if skip_split else capacity // (size_class + 1))
        length -= chunk_lengths[-1]
    return chunk_lengths
