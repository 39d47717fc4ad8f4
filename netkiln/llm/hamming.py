"""Hamming distance self-join on 64-bit fingerprints, using the generalised pigeonhole principle (Qin et al. 2018).

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within ``distance`` are then within the threshold in at least one
partition. Every such allocation finds all matches, so each fingerprint uses the one with the fewest expected
candidates: it skips partitions where its bucket is dense (threshold -1) and probes a larger radius in others.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.llm.arrays import (
    size_bounded_slices,
    fixed_size_slices,
    concat_ranges,
    lengths_to_offsets,
)
from netkiln.llm.components import EDGE_SCHEMA, Edges, contract_edges
from netkiln.llm.tasks import Batches, Columns, map_batches, sum_over_batches
from netkiln.operators.joins import lookup_join

FINGERPRINT_BITS = 64

# Shuffling one row costs about as much as verifying this many candidates.
_ROW_COST = 50
_HISTOGRAM_BITS = 16
_TILE_ROWS = 2048
_BATCH_ROWS = 1 << 20


def _to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _values(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _bit_mask(positions: np.ndarray | tuple[int, ...]) -> np.int64:
    return np.bitwise_or.reduce(np.int64(1) << np.array(positions, np.int64))


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(math.comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _hamming_ball_masks(positions: np.ndarray, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the given bit positions."""
    subsets = (itertools.combinations(positions, count) for count in range(radius + 1))
    return np.array([_bit_mask(subset) for subset in itertools.chain(*subsets)])


def partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of bit partitions for uniform bits. Larger inputs need fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        radii = (len(chunk) - 1 for chunk in np.array_split(range(distance + 1), count))
        n_probes = sum(
            _hamming_ball_size(FINGERPRINT_BITS // count, radius) for radius in radii
        )
        return (count + n_probes) * _ROW_COST + n_probes * n_fingerprints / 2 ** (
            FINGERPRINT_BITS / count
        )

    return min(range(1, min(distance + 1, FINGERPRINT_BITS) + 1), key=estimate_cost)


def group_correlated_bits(joint_probs: np.ndarray, count: int) -> list[np.ndarray]:
    """Greedily group correlated bits into ``count`` partitions.

    ``joint_probs[i, j]`` is the fraction of fingerprints with both bits i and j set. Grouping confines redundant bits
    to a few partitions, which the threshold allocation can skip, and keeps the others selective.
    """
    mean = np.diag(joint_probs)
    std = np.sqrt(mean * (1 - mean))
    scale = np.outer(std, std)
    both_constant = np.outer(std == 0, std == 0).astype(float)
    abs_corr = np.divide(
        np.abs(joint_probs - np.outer(mean, mean)),
        scale,
        out=both_constant,
        where=scale > 0,
    )
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for slots in np.array_split(range(FINGERPRINT_BITS), count):
        members: list[int] = []
        for _ in slots:
            members.append(
                unassigned.pop(
                    abs_corr[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds for each fingerprint by dynamic programming over the partitions.

    ``costs[p, f, t + 1]`` is the cost of threshold t for fingerprint f in partition p. The result is indexed by
    ``[p, f]``.
    """
    _, count, n_options = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        totals = [
            min_costs[:, budget::-1] + cost[:, : budget + 1]
            for budget in range(n_options)
        ]
        backpointers.append(np.column_stack([total.argmin(axis=1) for total in totals]))
        min_costs = np.column_stack([total.min(axis=1) for total in totals])
    remaining = np.full(count, n_options - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(count), remaining])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


@dataclass(frozen=True)
class BitPartition:
    """A set of bit positions, split into sections small enough for a dense histogram.

    ``nearby[s][v, d]`` is the fraction of fingerprints whose section s is at Hamming distance exactly d from value v.
    """

    sections: list[np.ndarray]
    nearby: list[np.ndarray]

    @property
    def positions(self) -> np.ndarray:
        return np.concatenate(self.sections)

    def costs(self, bits: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate the probe plus candidate cost of each threshold from -1 up, assuming independent sections."""
        pmf, *other_pmfs = (
            hist[_values(bits, section)]
            for section, hist in zip(self.sections, self.nearby)
        )
        radii = range(pmf.shape[1])
        for other_pmf in other_pmfs:
            pmf = np.column_stack(
                [(pmf[:, : d + 1] * other_pmf[:, d::-1]).sum(axis=1) for d in radii]
            )
        n_probes = np.array(
            [_hamming_ball_size(len(self.positions), radius) for radius in radii], float
        )
        return np.pad(
            n_probes * _ROW_COST + n_fingerprints * pmf.cumsum(axis=1), ((0, 0), (1, 0))
        )


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitions and row count of a fingerprint table. The plan's size is independent of the row count."""

    partitions: list[BitPartition]
    fingerprints: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        bits = _to_bit_matrix(fingerprints)
        return allocate_thresholds(
            np.array([part.costs(bits, self.fingerprints) for part in self.partitions])
        )


def _histogram_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    values = np.arange(len(histogram))
    by_distance = np.pad(histogram[:, None], ((0, 0), (0, distance)))
    for bit in range(len(histogram).bit_length() - 1):
        by_distance[:, 1:] += by_distance[values ^ (1 << bit), :-1]
    return by_distance


def plan_search(fingerprints: DataFrame, distance: int) -> SearchPlan:
    """Build a search plan in two passes: one to partition the bits and one to compute per-section histograms."""

    def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
        bits = _to_bit_matrix(batch["fingerprint"].to_numpy()).astype(np.float64)
        return np.append(bits.T @ bits, len(bits))

    pair_counts = sum_over_batches(
        fingerprints, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    total = max(int(pair_counts[-1]), 1)
    groups = group_correlated_bits(
        pair_counts[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / total,
        partition_count(total, distance),
    )
    split_groups = [
        np.array_split(group, math.ceil(len(group) / _HISTOGRAM_BITS))
        for group in groups
    ]
    sections = list(itertools.chain(*split_groups))

    def count_section_values(batch: pa.RecordBatch) -> np.ndarray:
        bits = _to_bit_matrix(batch["fingerprint"].to_numpy())
        return np.concatenate(
            [
                np.bincount(_values(bits, part), minlength=1 << len(part))
                for part in sections
            ]
        )

    offsets = lengths_to_offsets(np.array([1 << len(section) for section in sections]))
    histograms = np.split(
        sum_over_batches(fingerprints, count_section_values, int(offsets[-1])) / total,
        offsets[1:-1],
    )
    nearby = (_histogram_by_distance(histogram, distance) for histogram in histograms)
    return SearchPlan(
        [
            BitPartition(group, list(itertools.islice(nearby, len(group))))
            for group in split_groups
        ],
        total,
    )


def _emit_bucket_entries(plan: SearchPlan, batches: Batches) -> Iterator[Columns]:
    """Emit one index row per fingerprint and bit partition, plus a probe row for each bucket within its threshold."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for partition, thresholds in zip(
            plan.partitions, plan.thresholds(fingerprints)
        ):
            mask = _bit_mask(partition.positions)
            yield fingerprints & mask, fingerprints, np.zeros(len(fingerprints), bool)
            for radius in np.unique(thresholds[thresholds >= 0]):
                xor_masks = _hamming_ball_masks(partition.positions, radius)
                probes = fingerprints[thresholds == radius]
                for rows in fixed_size_slices(
                    len(probes), _BATCH_ROWS // len(xor_masks)
                ):
                    buckets = ((probes[rows, None] & mask) ^ xor_masks).ravel()
                    yield buckets, probes[rows].repeat(len(xor_masks)), np.ones(
                        len(buckets), bool
                    )


def _split_skewed_buckets(entries: DataFrame) -> DataFrame:
    """Split skewed buckets into grids of bounded-size tiles, so each probe/index pair lands in exactly one tile."""

    def count_splits(condition: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(condition) / _TILE_ROWS), F.lit(1))

    is_probe = F.col("probe")
    probe_splits = F.col("across")
    index_splits = F.col("down")
    grids = entries.groupBy("bucket").agg(
        count_splits(is_probe).alias("across"), count_splits(~is_probe).alias("down")
    )
    joined = lookup_join(
        entries,
        grids.filter(probe_splits * index_splits > 1),
        ["bucket"],
        spread_by="fingerprint",
        how="left",
    )
    replicated = joined.fillna(1, ["across", "down"]).select(
        "*",
        F.pmod(
            F.xxhash64("fingerprint"),
            F.when(is_probe, probe_splits).otherwise(index_splits),
        ).alias("own"),
        F.explode(
            F.sequence(
                F.lit(0), F.when(is_probe, index_splits).otherwise(probe_splits) - 1
            )
        ).alias("other"),
    )
    tile = F.when(is_probe, F.xxhash64("bucket", "own", "other")).otherwise(
        F.xxhash64("bucket", "other", "own")
    )
    return replicated.select(tile.alias("tile"), "fingerprint", "probe")


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        carryover = [rows[last_tile_start:]]
        yield rows[:last_tile_start]
    yield from carryover


def _verify_candidate_pairs(distance: int, batches: Batches) -> Iterator[Edges]:
    for batch in _align_batches_to_tiles(batches):
        tiles, fingerprints, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        probes = fingerprints[is_probe]
        indexed = fingerprints[~is_probe]
        starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
        counts = (
            np.searchsorted(tiles[~is_probe], tiles[is_probe], side="right") - starts
        )
        for rows in size_bounded_slices(counts, _BATCH_ROWS):
            left = probes[rows].repeat(counts[rows])
            right = indexed[concat_ranges(starts[rows], counts[rows])]
            is_match = (left > right) & (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            )
            yield left[is_match], right[is_match]


def find_hamming_edges(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connected components as all pairs within ``distance`` bits.

    ``fingerprints`` must have distinct values in a long column ``fingerprint`` and is scanned several times. Each task
    contracts its verified pairs, so a dense cluster yields about one edge per member.
    """
    if not 0 <= distance < FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS - 1}, not {distance}"
        )
    fingerprints = fingerprints.select("fingerprint")
    emit_entries = partial(_emit_bucket_entries, plan_search(fingerprints, distance))
    entries = map_batches(
        fingerprints, emit_entries, "bucket long, fingerprint long, probe boolean"
    )
    # Sort on all columns so that edge contraction is deterministic across task retries.
    tiles = (
        _split_skewed_buckets(entries)
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint", "probe")
    )
    return map_batches(
        tiles,
        lambda batches: contract_edges(_verify_candidate_pairs(distance, batches)),
        EDGE_SCHEMA,
    )
