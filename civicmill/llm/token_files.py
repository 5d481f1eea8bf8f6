"""Store a corpus as compressed binary files of token ids that support random access.

A folder contains ``.pfor`` files and a ``manifest`` Parquet table listing each file's name, corpus offset
(``first_token``) and ``n_tokens``. Documents never span files. The file layout is little-endian::

    "PFOR0001"
    token id blocks (see ``patched_blocks``); the last block is padded with its last id
    block index: the start offset of each block, then the end offset of the last (8 bytes each)
    document metadata: ids and token counts, as an Arrow stream
    trailer: the offsets of the block index and document metadata (8 bytes each), then "PFOR0001"
"""

import itertools
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from civicmill.llm.batches import binary_array, bounded_ranges, lengths_to_offsets
from civicmill.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from civicmill.llm.tokenizing import TOKEN_DTYPE, EncodeFn, make_text_encoder
from civicmill.operators.sequences import with_preceding_sum
from civicmill.sources.filesystem import (
    SharedPath,
    open_location,
    resolve_task_location,
)
from civicmill.sources.scratch import materialize

_MAGIC = b"PFOR0001"
_TRAILER = "<qq8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_TOKENS_PER_READ = 1 << 20
_TASKS_PER_SUM = 4096

# A batch of consecutive documents: their metadata (ids and token counts) and their concatenated tokens.
_TokenBatch = tuple[pa.RecordBatch, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 26,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the documents in ascending id order, and return the manifest.

    A null or empty text produces only ``end_id``. Null ids sort first, and ties are broken by text hash. Each task
    streams its id range into files of about ``file_tokens`` tokens. Retried tasks use new file names, so only files
    listed in the manifest are valid. The manifest is written last and must not already exist.
    """
    if not 0 < percentile <= 100:
        raise ValueError("the percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    if SharedPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds token files")
    location = resolve_task_location(spark, folder)
    encode = make_text_encoder(spark, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)
        filesystem.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        token_batches = _encode_batches(batches, encode)
        for file_idx, first_batch in enumerate(token_batches):
            filename = (
                f"tokens-{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex}.pfor"
            )
            with filesystem.open_output_stream(f"{root}/{filename}") as stream:
                n_tokens = _write_file(
                    stream,
                    itertools.chain([first_batch], token_batches),
                    percentile,
                    file_tokens,
                )
            entry = {
                "task": [partition_id],
                "number": [file_idx],
                "file": [filename],
                "n_tokens": [n_tokens],
            }
            yield pa.record_batch({**entry, "first_id": first_batch[0]["id"][:1]})

    schema = StructType.fromDDL(
        "task bigint, number bigint, file string, n_tokens bigint"
    )
    schema = schema.add("first_id", docs.schema[id_col].dataType)
    sorted_docs = docs.select(id_col, text_col).orderBy(id_col, F.xxhash64(text_col))
    files = materialize(sorted_docs.mapInArrow(write_partition, schema))
    block = F.floor(F.col("task") / _TASKS_PER_SUM)
    manifest = with_preceding_sum(
        files, [], ["task", "number"], block, F.col("n_tokens"), "first_token"
    )
    manifest.select("file", "first_token", "n_tokens", "first_id").write.parquet(
        f"{folder}/manifest"
    )
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession,
    folder: str,
    start: int = 0,
    end: int = (1 << 63) - 1,
    id_col: str = "doc_id",
) -> DataFrame:
    """Return the documents that overlap the token range ``[start, end)``, reading only their blocks.

    Each row contains the document id, ``start`` (its token offset in the corpus), ``n_tokens`` and ``token_ids``
    (little-endian unsigned 32-bit).
    """
    location = resolve_task_location(spark, folder)
    manifest = spark.read.parquet(f"{folder}/manifest")
    files = manifest.filter(
        (F.col("first_token") < end)
        & (F.col("first_token") + F.col("n_tokens") > start)
    )
    fields = StructType.fromDDL("start bigint, n_tokens bigint, token_ids binary")
    schema = StructType(
        [StructField(id_col, manifest.schema["first_id"].dataType), *fields]
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_location(location)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with filesystem.open_input_file(f"{root}/{entry['file']}") as file:
                for columns in _read_file(file, entry["first_token"], start, end):
                    yield pa.record_batch(columns, names=schema.names)

    return (
        files.select("file", "first_token")
        .repartition(max(files.count(), 1))
        .mapInArrow(read_partition, schema)
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], encode: EncodeFn
) -> Iterator[_TokenBatch]:
    for batch in batches:
        doc_ids = batch.column(0)
        for tokens, offsets in encode(batch.column(1)):
            counts = np.diff(offsets)
            # Copy the ids, since a slice would keep the batch's texts in memory until the file is complete.
            yield pa.record_batch(
                {"id": doc_ids.take(np.arange(len(counts))), "n_tokens": counts}
            ), tokens
            doc_ids = doc_ids[len(counts) :]


def _write_file(
    stream: pa.NativeFile,
    runs: Iterator[_TokenBatch],
    percentile: float,
    file_tokens: int,
) -> int:
    """Write token batches until ``file_tokens`` is reached or ``runs`` is exhausted, and return the token count."""
    index = [np.array([stream.write(_MAGIC)])]
    metadata_batches = []
    remainder, n_tokens = np.zeros(0, TOKEN_DTYPE), 0

    def write_blocks(tokens: np.ndarray) -> None:
        data, offsets = encode_blocks(tokens, percentile)
        index.append(stream.tell() + offsets[1:])
        stream.write(data)

    for metadata, tokens in runs:
        metadata_batches.append(metadata)
        n_tokens += len(tokens)
        tokens = np.concatenate([remainder, tokens])
        full_blocks, remainder = np.split(
            tokens, [len(tokens) // BLOCK_SIZE * BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if n_tokens >= file_tokens:
            break
    write_blocks(np.pad(remainder, (0, -len(remainder) % BLOCK_SIZE), "edge"))

    index_offset = stream.tell()
    metadata_offset = index_offset + stream.write(
        np.concatenate(index).astype("<i8").tobytes()
    )
    with pa.ipc.new_stream(
        sink := pa.BufferOutputStream(), metadata_batches[0].schema
    ) as writer:
        writer.write_batch(pa.concat_batches(metadata_batches))
    stream.write(sink.getvalue())
    stream.write(struct.pack(_TRAILER, index_offset, metadata_offset, _MAGIC))
    return n_tokens


def _read_file(
    file: pa.NativeFile, first_token: int, start: int, end: int
) -> Iterator[list]:
    trailer_offset = max(file.size() - _TRAILER_BYTES, 0)
    trailer = file.read_at(_TRAILER_BYTES, trailer_offset)
    if len(trailer) < _TRAILER_BYTES or not trailer.endswith(_MAGIC):
        raise ValueError("a token file is cut off or of another format")
    index_offset, metadata_offset, _ = struct.unpack(_TRAILER, trailer)
    index = np.frombuffer(
        file.read_at(metadata_offset - index_offset, index_offset), "<i8"
    )
    metadata = pa.ipc.open_stream(
        file.read_at(trailer_offset - metadata_offset, metadata_offset)
    ).read_next_batch()

    offsets = lengths_to_offsets(metadata["n_tokens"].to_numpy())
    low = np.searchsorted(offsets[1:], start - first_token, "right")
    high = np.searchsorted(offsets, end - first_token)
    metadata = metadata[low:high]
    offsets = offsets[low : high + 1]
    for batch_start, batch_end in bounded_ranges(offsets, _TOKENS_PER_READ):
        bounds = offsets[batch_start : batch_end + 1]
        block_offsets = index[
            bounds[0] // BLOCK_SIZE : (bounds[-1] - 1) // BLOCK_SIZE + 2
        ]
        data = np.frombuffer(
            file.read_at(block_offsets[-1] - block_offsets[0], block_offsets[0]),
            np.uint8,
        )
        tokens = decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            bounds[0] % BLOCK_SIZE :
        ]
        doc_ids, counts = metadata[batch_start:batch_end].columns
        yield [
            doc_ids,
            first_token + bounds[:-1],
            counts,
            binary_array(tokens, (bounds - bounds[0]) * TOKEN_DTYPE.itemsize),
        ]
