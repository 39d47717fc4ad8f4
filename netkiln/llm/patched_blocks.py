"""Patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski et al. 2006).

A block stores 256 values as deltas from the block minimum, in four sections:

1. the header: minimum (4 bytes), bit width, number of exceptions, and bytes per exception;
2. the low ``width`` bits of every delta, as one 32-byte bit plane per bit;
3. the position of each exception (a delta that needs more than ``width`` bits);
4. the remaining high bits of each exception.

The bit width is chosen to fit a percentile of the block's deltas, so a few rare tokens do not increase the width of
the whole block. All numbers are little-endian.
"""

from __future__ import annotations

import numpy as np

from netkiln.llm.arrays import bit_lengths, lengths_to_offsets, lengths_to_segment_ids

VALUES_PER_BLOCK = 256

HEADER_DTYPE = np.dtype(
    [
        ("minimum", "<u4"),
        ("width", "u1"),
        ("exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)

_VALUE_DTYPE = np.dtype("<u4")
_BIT_PLANE_BYTES = VALUES_PER_BLOCK // 8
_HEADERS, _PLANES, _POSITIONS, _HIGH_BITS = range(4)


def _section_sizes(headers: np.ndarray) -> np.ndarray:
    width, exceptions, exception_bytes = (
        headers[name].astype(np.int64) for name in HEADER_DTYPE.names[1:]
    )
    header_bytes = np.full(len(headers), HEADER_DTYPE.itemsize)
    return np.column_stack(
        [
            header_bytes,
            width * _BIT_PLANE_BYTES,
            exceptions,
            exceptions * exception_bytes,
        ]
    )


def _byte_section_ids(sizes: np.ndarray) -> np.ndarray:
    return np.tile(np.arange(sizes.shape[1], dtype=np.uint8), len(sizes)).repeat(
        sizes.ravel()
    )


def _prefix_mask(counts: np.ndarray, num_columns: int) -> np.ndarray:
    """Return a mask that selects the first ``counts[row]`` columns of each row."""
    return np.arange(num_columns) < counts[:, None]


def _as_byte_view(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(*values.shape, _VALUE_DTYPE.itemsize)


def _to_bit_planes(values: np.ndarray, width: int) -> np.ndarray:
    planes = np.empty((len(values), width, _BIT_PLANE_BYTES), np.uint8)
    for bit_offset in range(0, width, 8):
        byte_lane = _as_byte_view(values)[:, :, bit_offset // 8].copy()
        for bit in range(min(8, width - bit_offset)):
            planes[:, bit_offset + bit] = np.packbits(
                byte_lane & (1 << bit), bitorder="little"
            ).reshape(-1, _BIT_PLANE_BYTES)
    return planes


def _from_bit_planes(planes: np.ndarray) -> np.ndarray:
    num_blocks, width, _ = planes.shape
    values = np.zeros((num_blocks, VALUES_PER_BLOCK), _VALUE_DTYPE)
    for bit_offset in range(0, width, 8):
        byte_lane = np.zeros(values.size, np.uint8)
        for bit in range(min(8, width - bit_offset)):
            byte_lane |= np.unpackbits(
                planes[:, bit_offset + bit], bitorder="little"
            ) * np.uint8(1 << bit)
        _as_byte_view(values)[:, :, bit_offset // 8] = byte_lane.reshape(values.shape)
    return values


def encode_blocks(
    values: np.ndarray, percentile: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the size of each block. A partial last block is padded by repeating its values."""
    aligned_length = len(values) - len(values) % VALUES_PER_BLOCK
    if aligned_length < len(values):
        values = np.append(
            values[:aligned_length],
            np.resize(values[aligned_length:], VALUES_PER_BLOCK),
        )
    blocks = values.astype(_VALUE_DTYPE, copy=False).reshape(-1, VALUES_PER_BLOCK)
    headers = np.zeros(len(blocks), HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    deltas = blocks - headers["minimum"].copy()[:, None]
    rank = round(percentile / 100 * (VALUES_PER_BLOCK - 1))
    headers["width"] = bit_lengths(np.partition(deltas, rank, axis=1)[:, rank])

    high_bits = deltas >> headers["width"].astype(_VALUE_DTYPE)[:, None]
    block_idx, positions = np.divmod(np.flatnonzero(high_bits > 0), VALUES_PER_BLOCK)
    headers["exceptions"] = np.bincount(block_idx, minlength=len(blocks))
    headers["exception_bytes"] = (bit_lengths(high_bits.max(axis=1)) + 7) // 8

    sizes = _section_sizes(headers)
    max_width = int(headers["width"].max(initial=0))
    section_ids = _byte_section_ids(sizes)
    encoded = np.empty(len(section_ids), np.uint8)
    encoded[section_ids == _HEADERS] = headers.view(np.uint8)
    encoded[section_ids == _PLANES] = _to_bit_planes(deltas, max_width)[
        _prefix_mask(headers["width"], max_width)
    ].ravel()
    encoded[section_ids == _POSITIONS] = positions
    byte_mask = _prefix_mask(
        headers["exception_bytes"][block_idx], _VALUE_DTYPE.itemsize
    )
    encoded[section_ids == _HIGH_BITS] = _as_byte_view(high_bits[block_idx, positions])[
        byte_mask
    ]
    return encoded, sizes.sum(axis=1)


def read_block_headers(encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return (
        encoded[starts[:, None] + np.arange(HEADER_DTYPE.itemsize)]
        .ravel()
        .view(HEADER_DTYPE)
    )


def decode_blocks(encoded: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks at byte offsets ``starts``. The result includes any padding in the last block."""
    headers = read_block_headers(encoded, starts)
    sizes = _section_sizes(headers)
    max_width = int(headers["width"].max(initial=0))
    if not np.array_equal(
        lengths_to_offsets(sizes.sum(axis=1)), np.append(starts, len(encoded))
    ):
        raise ValueError("the headers of the blocks do not agree with their index")
    section_ids = _byte_section_ids(sizes)
    planes = np.zeros((len(headers), max_width, _BIT_PLANE_BYTES), np.uint8)
    planes[_prefix_mask(headers["width"], max_width)] = encoded[
        section_ids == _PLANES
    ].reshape(-1, _BIT_PLANE_BYTES)
    values = _from_bit_planes(planes)

    block_idx = lengths_to_segment_ids(headers["exceptions"])
    high_bits = np.zeros(len(block_idx), _VALUE_DTYPE)
    byte_mask = _prefix_mask(
        headers["exception_bytes"][block_idx], _VALUE_DTYPE.itemsize
    )
    _as_byte_view(high_bits)[byte_mask] = encoded[section_ids == _HIGH_BITS]
    values[block_idx, encoded[section_ids == _POSITIONS]] |= (
        high_bits << headers["width"][block_idx]
    )
    values += headers["minimum"].copy()[:, None]
    return values.ravel()
