"""Vectorized byte access, tokenization and hashing for the texts in an Arrow batch."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from civicmill.session import limit_python_batches

# Intermediate arrays are several times larger than the input text, so batches are processed in slices of this size.
SLICE_BYTES = 1 << 19
BATCH_BYTES = 8_000_000

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_byte_class_table(punctuation: int) -> bytes:
    all_bytes = (bytes([value]) for value in range(256))
    return bytes(
        (
            0
            if byte.isspace()
            else 1 if byte.isalnum() or not byte.isascii() else punctuation
        )
        for byte in all_bytes
    )


# Tokenization lookup tables that map each byte to a class. A word is a maximal run of one nonzero class.
NON_SPACE = _build_byte_class_table(punctuation=1)
ALPHANUMERIC = _build_byte_class_table(punctuation=0)
WORDS_AND_PUNCTUATION = _build_byte_class_table(punctuation=2)


class WordSpans(NamedTuple):
    """Byte ranges of words. Text ``i`` contains the words at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())


class Texts(NamedTuple):
    """UTF-8 texts in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased, preserving byte offsets."""
        return self._replace(data=self.data.lower())

    def words(self, class_table: bytes) -> WordSpans:
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.empty(len(byte_classes) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        return WordSpans(
            starts, boundaries[word_runs + 1], np.searchsorted(starts, self.offsets)
        )

    def word_ids(self, words: WordSpans) -> np.ndarray:
        """Dictionary-encode words as zero-based IDs. Words share an ID if and only if their bytes are equal."""
        boundaries = np.append(
            np.column_stack([words.starts, words.ends]), len(self.data)
        )
        word_bytes = binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )
        return word_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes in each range."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=1
        )
        lengths = ends - starts
        hashes = uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        long_ranges = np.flatnonzero(lengths > 8)
        range_ids, block_indices = expand_group_indices((lengths[long_ranges] - 1) // 8)
        range_ids = long_ranges[range_ids]
        offsets = 8 * block_indices + 8
        tail_blocks = (
            uint64_view[starts[range_ids] + offsets]
            & _LOW_BYTES[np.minimum(lengths[range_ids] - offsets, 8)]
        )
        np.add.at(
            hashes, range_ids, mix_hashes(chain(offsets.view(np.uint64), tail_blocks))
        )
        return mix_hashes(chain(lengths.view(np.uint64), hashes))


class HashSet:
    """Sorted 64-bit hashes with a prefilter on their leading bits that quickly rejects most non-members."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        prefix_bits = min(len(hashes).bit_length() + 6, 26)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching probes and the index of each one's first match in ``hashes``."""
        candidates = np.flatnonzero(
            self._occupied[(probes >> self._shift).view(np.int64)]
        )
        positions = np.minimum(
            np.searchsorted(self.hashes, probes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already configures a size.

    Each task holds several copies of a batch outside the JVM heap, and Spark's default size has no benefit here.
    """
    limit_python_batches(spark, BATCH_BYTES)


def make_text_udf(
    slice_fn: Callable[[Texts], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``slice_fn``, which must return one value per text in a slice."""

    def apply(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([slice_fn(texts) for texts in iter_text_slices(column)])

    return F.arrow_udf(apply, result_type)


def iter_text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Yield consecutive slices of a string column. Nulls become empty strings, and a text is never split."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column):
        offsets = np.frombuffer(
            column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
        )
        data = memoryview(column.buffers()[2])
        for start, end in bounded_ranges(offsets, max_bytes):
            yield Texts(
                data[offsets[start] : offsets[end]].tobytes(),
                offsets[start : end + 1] - offsets[start],
            )


def bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive item ranges that span at most ``limit`` in ``offsets``, or contain one oversized item."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, split at the byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def chain(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each polynomial rolling hash by one element."""
    return prefix_hashes * _ODD_MULTIPLIER + next_values


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply an avalanche finalizer so that every output bit depends on every input bit."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(29))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to bucket indices. Supports up to 2**32 buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def bigrams(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of each pair of adjacent words within the same text."""
    same_text = text_indices[1:] == text_indices[:-1]
    return chain(hashes[:-1], hashes[1:])[same_text], text_indices[1:][same_text]
