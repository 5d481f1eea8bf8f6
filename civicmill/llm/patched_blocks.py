"""Patched frame-of-reference (PFOR) encoding of uint32 values (Zukowski et al., 2006), vectorized across blocks.

Each block stores 256 values relative to the block minimum. The layout is little-endian::

    minimum (4 bytes), width (1), number of exceptions (1), bytes per exception (1)
    the low `width` bits of each value, bit-packed
    the position of each exception (1 byte each), i.e. each value that does not fit in `width` bits
    the remaining high bits of each exception
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from civicmill.llm.batches import expand_group_indices, lengths_to_offsets

BLOCK_SIZE = 256

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Encode complete blocks of ``values`` and return the bytes and block offsets, including the end offset.

    A block's bit width is the bit length of its value at ``percentile``, which must be in (0, 100].
    """
    blocks = values.reshape(-1, BLOCK_SIZE)
    minimums = blocks.min(axis=1)
    blocks = blocks - minimums[:, None]
    rank = math.ceil(BLOCK_SIZE * percentile / 100) - 1
    widths = _bit_length(np.partition(blocks, rank, axis=1)[:, rank])
    masks = ((1 << widths) - 1).astype(np.uint32)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(blocks > masks), BLOCK_SIZE)
    n_exceptions = np.bincount(block_idx, minlength=len(blocks))
    high_bytes = (_bit_length(blocks.max(axis=1)) - widths + 7) // 8

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize
        + widths * (BLOCK_SIZE // 8)
        + n_exceptions * (1 + high_bytes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    headers = np.rec.fromarrays(
        [minimums, widths, n_exceptions, high_bytes], dtype=_HEADER_DTYPE
    )
    data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)] = headers.view(
        np.uint8
    ).reshape(-1, _HEADER_DTYPE.itemsize)
    for width in set(widths.tolist()) - {0}:
        selected = np.flatnonzero(widths == width)
        packed = _pack_bits(blocks[selected] & masks[selected], width)
        sliding_window_view(data, packed.shape[1], writeable=True)[
            starts[selected] + _HEADER_DTYPE.itemsize
        ] = packed

    _, position_offsets, high_offsets = _locate_exceptions(
        starts, widths, n_exceptions, high_bytes
    )
    data[position_offsets] = positions
    high_bits = blocks[block_idx, positions] >> widths[block_idx]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_idx] > byte
        data[high_offsets[has_byte] + byte] = high_bits[has_byte] >> 8 * byte & 0xFF
    return data, offsets


def decode_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at byte offsets ``starts`` in ``data`` into a flat array of values."""
    headers = (
        data[starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    widths, n_exceptions, high_bytes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    blocks = np.zeros((len(starts), BLOCK_SIZE), "<u4")
    for width in set(widths.tolist()) - {0}:
        selected = np.flatnonzero(widths == width)
        packed = sliding_window_view(data, width * (BLOCK_SIZE // 8))[
            starts[selected] + _HEADER_DTYPE.itemsize
        ]
        blocks[selected] = _unpack_bits(packed, width)

    block_idx, position_offsets, high_offsets = _locate_exceptions(
        starts, widths, n_exceptions, high_bytes
    )
    high_bits = np.zeros(len(block_idx), np.int64)
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes[block_idx] > byte
        high_bits[has_byte] |= (
            data[high_offsets[has_byte] + byte].astype(np.int64) << 8 * byte
        )
    blocks[block_idx, data[position_offsets]] |= (
        high_bits << widths[block_idx]
    ).astype(np.uint32)
    blocks += headers["minimum"][:, None]
    return blocks.ravel()


def _locate_exceptions(
    starts: np.ndarray,
    widths: np.ndarray,
    n_exceptions: np.ndarray,
    high_bytes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exception's block index and the byte offsets of its position and its high bits."""
    block_idx, exception_idx = expand_group_indices(n_exceptions)
    base = (starts + _HEADER_DTYPE.itemsize + widths * (BLOCK_SIZE // 8))[block_idx]
    return (
        block_idx,
        base + exception_idx,
        base + n_exceptions[block_idx] + exception_idx * high_bytes[block_idx],
    )


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack ``blocks``, vectorized across groups of 32 values, which all fill ``width`` words in the same layout."""
    values = np.ascontiguousarray(blocks.reshape(-1, 32).T)
    words = np.zeros((width, values.shape[1]), "<u4")
    for position, value in enumerate(values):
        word, shift = divmod(position * width, 32)
        words[word] |= value << shift
        if shift + width > 32:
            words[word + 1] |= value >> 32 - shift
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.view("<u4").reshape(-1, width).T)
    values = np.empty((32, words.shape[1]), "<u4")
    for position in range(32):
        word, shift = divmod(position * width, 32)
        values[position] = words[word] >> shift
        if shift + width > 32:
            values[position] |= words[word + 1] << 32 - shift
    return (values & (1 << width) - 1).T.reshape(-1, BLOCK_SIZE)


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)
