"""Split texts into passages so that identical substrings fall in passages with the same anchor.

A *window* is a substring of the target length at some position in a text. Its *anchor* is the hash of its minimizer,
the lowest-ranked k-mer in the window (Roberts et al. 2004), which depends only on the window's bytes. A *passage* is
a run of consecutive windows with the same anchor, so each window belongs to exactly one passage.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from netkiln.llm.arrays import run_starts

# A k-mer's rank and its position in the slice are packed into 32 bits, which limits the slice size and window length.
_POSITION_BITS = 16
_WINDOWS_PER_SLICE = 1 << 15
MAX_LENGTH = 1 << 15

# An odd multiplier for hashing: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


class Passages(NamedTuple):
    """Each passage's text index, byte offset in the batch, window count, anchor, and whether it may be periodic."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray

    def select(self, rows: np.ndarray | slice) -> Passages:
        return Passages(*(column[rows] for column in self))


def _substring_hashes(data: np.ndarray, kmer_size: int) -> np.ndarray:
    """Return a polynomial hash of every substring of ``kmer_size`` bytes. The size must be a power of two."""
    hashes = (data + np.uint64(1)) * np.uint64(_GOLDEN_RATIO_64)
    span = 1
    while span < kmer_size:
        hashes = (
            hashes[:-span] * np.uint64(pow(_GOLDEN_RATIO_64, span, 1 << 64))
            + hashes[span:]
        )
        span *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _find_anchor_runs(
    data: np.ndarray, slice_start: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and anchor of each run in a slice, and whether its minimizer occurs at multiple positions."""
    kmer_size = 1 << max((length // 3).bit_length() - 1, 0)
    hashes = _substring_hashes(
        data[slice_start : slice_start + _WINDOWS_PER_SLICE + length - 1], kmer_size
    )
    ranks = (hashes >> 32 + _POSITION_BITS).astype(
        np.uint32
    ) << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint32)
    minimizers = _sliding_minimum(ranks, length - kmer_size + 1)
    minimizer_starts = run_starts(minimizers)
    anchors = hashes[minimizers[minimizer_starts] % (1 << _POSITION_BITS)]
    anchor_starts = run_starts(anchors)
    return (
        slice_start + minimizer_starts[anchor_starts],
        anchors[anchor_starts],
        np.diff(anchor_starts, append=len(minimizer_starts)) > 1,
    )


def split_passages(data: np.ndarray, offsets: np.ndarray, length: int) -> Passages:
    """Split the texts delimited by ``offsets`` into passages. Texts shorter than ``length`` produce none."""
    runs = [
        _find_anchor_runs(data, start, length)
        for start in range(0, len(data) - length + 1, _WINDOWS_PER_SLICE)
    ]
    if not runs:
        return Passages(
            *(
                np.empty(0, dtype)
                for dtype in (np.int64, np.int64, np.int64, np.int64, bool)
            )
        )
    starts, anchors, periodic = map(np.concatenate, zip(*runs))
    # Minimizer hashes are skewed towards small values. Remix them across all bits, leaving the sign bit clear.
    anchors = ((anchors ^ anchors >> 29) * np.uint64(_GOLDEN_RATIO_64) >> 1).astype(
        np.int64
    )

    # Runs ignore text boundaries, so split them there and drop the windows that cross a boundary.
    stops = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    split_points = np.sort(np.concatenate([starts, offsets, stops]))
    text_idx = np.searchsorted(offsets[:-1], split_points[:-1], side="right") - 1
    run_idx = np.searchsorted(starts, split_points[:-1], side="right") - 1
    passages = Passages(
        text_idx,
        split_points[:-1],
        np.diff(split_points),
        anchors[run_idx],
        periodic[run_idx],
    )
    return passages.select((passages.windows > 0) & (passages.starts < stops[text_idx]))
