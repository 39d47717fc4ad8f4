"""Plan the bin packing of chunks into fixed-capacity sequences, using only the histogram of chunk lengths.

Chunks of equal length are interchangeable, so a plan is a list of patterns with their usage counts. Plan size and
planning time depend on the capacity, not on the number of chunks.
"""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_TERMS = 3
_REOPENING_STEPS = 16


class PackingPattern(NamedTuple):
    """A layout with ``pieces[length]`` chunks of each length, and the number of ``sequences`` that use it."""

    pieces: Counter[int]
    sequences: int


class ComplementIndex:
    """The available chunk lengths, with lookup tables keyed by the sums of one, two and three lengths.

    ``_ways[n][total]`` counts the ordered selections of n available lengths that sum to ``total``. A single lookup
    shows whether a gap can be filled exactly, and the tables for fewer terms are used to enumerate the combinations.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._ways = [(np.arange(len(counts)) == 0).astype(np.int64)]
        for _ in range(_MAX_COMPLEMENT_TERMS):
            self._ways.append(np.convolve(self._ways[-1], counts > 0)[: len(counts)])

    def _shifted(self, num_terms: int, shift: int) -> np.ndarray:
        return np.append(np.zeros(shift, np.int64), self._ways[num_terms])[
            : len(self.counts)
        ]

    def _strike(self, length: int) -> None:
        """Remove all sums that include an exhausted length from the tables, using the binomial theorem."""
        self._ways[1] -= self._shifted(0, length)
        self._ways[2] -= 2 * self._shifted(1, length) + self._shifted(0, 2 * length)
        self._ways[3] -= (
            3 * self._shifted(2, length)
            + 3 * self._shifted(1, 2 * length)
            + self._shifted(0, 3 * length)
        )

    def _combinations(
        self, total: int, num_terms: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield non-decreasing tuples of lengths that sum to ``total``.

        The most balanced combinations come first, to save short chunks for small gaps.
        """
        if not self._ways[num_terms][total]:
            return
        if num_terms == 1:
            yield (total,)
            return
        lengths = np.arange(total // num_terms, min_length - 1, -1)
        for length in lengths[
            (self.counts[lengths] > 0)
            & (self._ways[num_terms - 1][total - lengths] > 0)
        ].tolist():
            yield from (
                (length, *rest)
                for rest in self._combinations(total - length, num_terms - 1, length)
            )

    def has(self, chunks: Counter[int]) -> bool:
        return all(self.counts[length] >= count for length, count in chunks.items())

    def completed(self, chunks: Counter[int]) -> Counter[int] | None:
        """Return ``chunks`` plus the fewest extra chunks that fill a sequence exactly, or None if unavailable."""
        if not self.has(chunks):
            return None
        if not (
            gap := len(self.counts)
            - 1
            - sum(length * count for length, count in chunks.items())
        ):
            return chunks
        complements = itertools.chain(
            *(
                self._combinations(gap, num_terms)
                for num_terms in range(1, _MAX_COMPLEMENT_TERMS + 1)
            )
        )
        return next(
            filter(
                self.has, (chunks + Counter(complement) for complement in complements)
            ),
            None,
        )

    def consume(self, chunks: Counter[int]) -> PackingPattern:
        """Deduct a combination from the counts as many times as possible and return the resulting pattern."""
        num_sequences = min(
            int(self.counts[length]) // count for length, count in chunks.items()
        )
        for length, count in chunks.items():
            self.counts[length] -= num_sequences * count
            if not self.counts[length]:
                self._strike(length)
        return PackingPattern(chunks, num_sequences)


def find_exact_fit_patterns(
    counts: np.ndarray,
) -> tuple[list[PackingPattern], np.ndarray]:
    """Build patterns that fill a sequence exactly, starting each from the longest remaining chunk.

    Also returns the residual counts of chunks for which no complement was found.
    """
    capacity = len(counts) - 1
    index = ComplementIndex(counts)
    patterns, residuals = [], np.zeros_like(counts)
    for longest in range(capacity, 0, -1):
        # Repeat a short chunk until the gap is small enough for three more chunks to fill it.
        repeat_counts = range(
            max(1, capacity // longest - _MAX_COMPLEMENT_TERMS), capacity // longest + 1
        )
        while index.counts[longest]:
            candidates = (
                index.completed(Counter({longest: count})) for count in repeat_counts
            )
            if chunks := next(filter(None, candidates), None):
                patterns.append(index.consume(chunks))
            else:
                residuals[longest] = index.consume(Counter([longest])).sequences
    return patterns, residuals


def best_fit_patterns(counts: np.ndarray) -> list[PackingPattern]:
    """Pack chunks with best-fit decreasing, processing all sequences with the same pattern in one step."""
    capacity = len(counts) - 1
    bins: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern(Counter(), int(counts.sum())))
    ]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, best_fit = bins.pop(
                bisect.bisect_left(bins, length, key=lambda entry: entry[0])
            )
            count = min(free_space // length, remaining)
            num_filled = min(best_fit.sequences, remaining // count)
            remaining -= num_filled * count
            updated_entry = free_space - count * length, PackingPattern(
                best_fit.pieces + Counter({length: count}), num_filled
            )
            for entry in (
                updated_entry,
                (
                    free_space,
                    PackingPattern(best_fit.pieces, best_fit.sequences - num_filled),
                ),
            ):
                if entry[1].sequences:
                    bisect.insort(bins, entry, key=lambda entry: entry[0])
    return [pattern for _, pattern in bins if pattern.pieces]


def sequences_of(patterns: list[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def plan_sequences(counts: np.ndarray) -> list[PackingPattern]:
    """Return packing patterns for ``counts[length]`` chunks of each length up to the capacity.

    Exact fits are packed first, and the residuals are then packed with best fit. An exact fit can consume short chunks
    that would have fitted in the unused space beside long residuals. Until the plan meets the lower bound, the last
    exact fits (which have the shortest chunks) are therefore moved back to the residuals in steps and repacked. The
    plan with the fewest sequences is returned, with ties broken in favour of more exact fits.
    """
    exact_fits, residuals = find_exact_fit_patterns(counts)
    lower_bound = -(-int(counts @ np.arange(len(counts))) // (len(counts) - 1))
    best_plan = exact_fits + best_fit_patterns(residuals)
    step = math.ceil(len(exact_fits) / _REOPENING_STEPS)
    while exact_fits and sequences_of(best_plan) > lower_bound:
        exact_fits, reopened = exact_fits[:-step], exact_fits[-step:]
        for chunks, num_sequences in reopened:
            for length, count in chunks.items():
                residuals[length] += count * num_sequences
        best_plan = min(
            best_plan, exact_fits + best_fit_patterns(residuals), key=sequences_of
        )
    return best_plan
