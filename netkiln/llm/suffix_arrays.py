"""An append-only set of strings, stored as tiered suffix arrays (the logarithmic method of Bentley and Saxe 1980).

Each batch of text gets its own suffix array, which is merge-scanned against the existing levels to find strings
that were already seen. The new strings form a level, and levels of the same size class are merged like carries in
a binary counter. There are therefore O(log n) levels, and each suffix takes part in O(log n) merges.

Only fixed-length matches are needed, so suffixes are sorted and deduplicated by their first ``depth`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from netkiln.llm.arrays import (
    fixed_size_slices,
    concat_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    run_starts,
)

SUFFIX_DTYPE = np.dtype("<u4")

_SCAN_BYTES = 1 << 19


@dataclass(frozen=True)
class SuffixArray:
    """Offsets into ``text``, sorted lexicographically by the ``depth`` bytes starting at each offset."""

    text: np.ndarray
    suffixes: np.ndarray
    depth: int

    @property
    def size_class(self) -> int:
        return len(self.suffixes).bit_length()

    def prefixes(self, rows: slice = slice(None)) -> np.ndarray:
        """Return the first ``depth`` bytes of the selected suffixes as fixed-width NumPy byte strings."""
        windows = np.ndarray(
            len(self.text) - self.depth + 1, f"S{self.depth}", self.text, strides=(1,)
        )
        return windows[self.suffixes[rows]]

    def scan(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge-scan sorted ``prefixes`` against this array, returning each one's rank and whether it is present."""
        ranks = np.full(len(prefixes), len(self.suffixes))
        found = np.zeros(len(prefixes), bool)
        cursor = 0
        for rows in fixed_size_slices(len(self.suffixes), _SCAN_BYTES // self.depth):
            chunk = self.prefixes(rows)
            query_slice = slice(
                cursor, cursor := np.searchsorted(prefixes, chunk[-1:], side="right")[0]
            )
            positions = np.searchsorted(chunk, prefixes[query_slice])
            ranks[query_slice], found[query_slice] = (
                rows.start + positions,
                chunk[positions] == prefixes[query_slice],
            )
        return ranks, found

    def merged_with(self, other: SuffixArray) -> SuffixArray:
        slices = fixed_size_slices(len(other.suffixes), 32 * _SCAN_BYTES // self.depth)
        ranks = np.concatenate([self.scan(other.prefixes(rows))[0] for rows in slices])
        suffixes = np.insert(self.suffixes, ranks, other.suffixes + len(self.text))
        return SuffixArray(np.append(self.text, other.text), suffixes, self.depth)


class TieredSuffixArray:
    """The set of all ``depth``-byte substrings seen so far, stored in ``levels`` of decreasing size."""

    def __init__(self, depth: int, levels: Iterable[SuffixArray] = ()):
        self.depth, self.levels = depth, list(levels)

    def add(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Add a batch of passages and return a mask, in window order, of the windows that were already seen."""
        window_counts = np.diff(offsets) - self.depth + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        prefixes = SuffixArray(text, starts, self.depth).prefixes()
        # A stable sort puts the earliest occurrence first in each run of equal prefixes.
        order = np.argsort(prefixes, kind="stable")
        new_indices = order[run_starts(prefixes[order])]
        for level in self.levels:
            new_indices = new_indices[~level.scan(prefixes[new_indices])[1]]

        if len(new_indices):
            passage_indices = lengths_to_segment_ids(window_counts)[new_indices]
            has_new_window = (
                np.bincount(passage_indices, minlength=len(window_counts)) > 0
            )
            dropped_bytes_before = offsets - lengths_to_offsets(
                np.diff(offsets) * has_new_window
            )
            suffixes = (
                starts[new_indices] - dropped_bytes_before[passage_indices]
            ).astype(SUFFIX_DTYPE)
            self._push(
                SuffixArray(
                    text[has_new_window.repeat(np.diff(offsets))], suffixes, self.depth
                )
            )
        seen = np.ones(len(starts), bool)
        seen[new_indices] = False
        return seen

    def _push(self, level: SuffixArray) -> None:
        while self.levels and self.levels[-1].size_class <= level.size_class:
            level = self.levels.pop().merged_with(level)
        self.levels.append(level)
