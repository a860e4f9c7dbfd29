"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Each block stores 256 values as deltas from the block minimum, bit-packed at a width that fits 90%
of them. Larger deltas are exceptions: their low bits are packed in place and their high bits are
stored in an exception list. Block layout (little-endian):

    minimum u32 | width u8 | exceptions u8 | bytes per exception u8
    256 values of ``width`` bits | a position u8 per exception | the exceptions' high bits
"""

import numpy as np

from meterflow.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

BLOCK_SIZE = 256
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("extra", "u1")]
)


def _bits_needed(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(float))[1].astype(np.int64)


def _locate_exceptions(
    block_starts: np.ndarray, headers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each exception's block index, position offset, high-bits offset and size in bytes."""
    widths, counts, high_sizes = (
        headers[name].astype(np.int64) for name in _HEADER_DTYPE.names[1:]
    )
    block_ids = np.repeat(np.arange(len(block_starts)), counts)
    ranks = concat_ranges(0 * counts, counts)
    list_starts = (block_starts + _HEADER_DTYPE.itemsize + widths * BLOCK_SIZE // 8)[
        block_ids
    ]
    return (
        block_ids,
        list_starts + ranks,
        list_starts + counts[block_ids] + ranks * high_sizes[block_ids],
        high_sizes[block_ids],
    )


def encode(values: np.ndarray, percentile: int = PERCENTILE) -> Ragged:
    """Return the encoded bytes of each block, padding a partial final block with its last value."""
    blocks = np.append(values, values[-1:].repeat(-len(values) % BLOCK_SIZE)).reshape(
        -1, BLOCK_SIZE
    )
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = (blocks - headers["minimum"][:, None]).astype("<u4", copy=False)
    rank = -(-BLOCK_SIZE * percentile // 100) - 1
    widths = _bits_needed(np.partition(deltas, rank, axis=1)[:, rank])
    is_exception = deltas > ((1 << widths) - 1).astype(np.uint32)[:, None]
    counts = is_exception.sum(axis=1)
    high_sizes = (_bits_needed(deltas.max(axis=1)) - widths + 7) // 8
    headers["width"], headers["exceptions"], headers["extra"] = (
        widths,
        counts,
        high_sizes,
    )

    offsets = lengths_to_offsets(
        _HEADER_DTYPE.itemsize + widths * BLOCK_SIZE // 8 + counts * (1 + high_sizes)
    )
    data = np.zeros(offsets[-1], np.uint8)
    block_starts = offsets[:-1]
    data[(block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)).ravel()] = (
        headers.view(np.uint8)
    )
    for width in np.unique(widths[widths > 0]):
        has_width = widths == width
        bits = np.unpackbits(
            deltas[has_width].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        byte_offsets = (
            block_starts[has_width, None]
            + _HEADER_DTYPE.itemsize
            + np.arange(width * BLOCK_SIZE // 8)
        )
        data[byte_offsets.ravel()] = np.packbits(bits[:, :width], bitorder="little")

    block_ids, position_offsets, high_offsets, sizes = _locate_exceptions(
        block_starts, headers
    )
    positions = np.flatnonzero(is_exception) % BLOCK_SIZE
    high_bits = deltas[block_ids, positions] >> widths[block_ids]
    data[position_offsets] = positions
    for byte in range(4):
        data[high_offsets[sizes > byte] + byte] = (
            high_bits[sizes > byte] >> 8 * byte & 0xFF
        )
    return Ragged(data, offsets)


def decode(data: bytes, block_starts: np.ndarray) -> np.ndarray:
    """Decode all values of the blocks at byte offsets ``block_starts`` in ``data``."""
    padded = data + bytes(8)
    uint8_view = np.frombuffer(padded, np.uint8)
    int64_view = np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))
    headers = (
        uint8_view[block_starts[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    widths = headers["width"].astype(np.int64)[:, None]
    bit_offsets = widths * np.arange(BLOCK_SIZE)
    values = int64_view[
        (block_starts + _HEADER_DTYPE.itemsize)[:, None] + (bit_offsets >> 3)
    ]
    values >>= bit_offsets & 7
    values &= (1 << widths) - 1

    block_ids, position_offsets, high_offsets, sizes = _locate_exceptions(
        block_starts, headers
    )
    high_bits = int64_view[high_offsets] & ((1 << 8 * sizes) - 1)
    values[block_ids, uint8_view[position_offsets]] |= high_bits << widths[block_ids, 0]
    return (values.astype("<u4") + headers["minimum"][:, None]).ravel()
