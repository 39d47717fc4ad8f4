"""Vectorized NumPy and Arrow helpers for flat arrays with offsets, avoiding per-element Python loops."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def size_bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total size, excluding the last item of each, is at most ``limit``."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(*bounds) for bounds in itertools.pairwise([*starts, len(sizes)])]


def fixed_size_slices(count: int, size: int) -> list[slice]:
    """Split ``count`` items into slices of at most ``size`` items. A ``size`` of 0 is treated as 1."""
    size = max(size, 1)
    return [slice(start, min(start + size, count)) for start in range(0, count, size)]


def bit_lengths(values: np.ndarray) -> np.ndarray:
    """Return the bit length of each value. Values must be non-negative integers below 2**53."""
    return np.frexp(values.astype(np.float64))[1]


def get_byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string or binary column's data buffer and the value offsets into that view."""
    _, offsets, data = (large_binary := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, large_binary.offset + len(large_binary) + 1
    )[large_binary.offset :]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose elements are the raw bytes of ``values`` between consecutive offsets."""
    data = np.ascontiguousarray(values).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
