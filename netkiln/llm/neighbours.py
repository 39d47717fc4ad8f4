"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling (after Gao and Long 2023).

Each query probes its highest-scoring inverted lists in three widening rounds (rings). Its current k-th best score
sets the distance threshold for candidates in the next ring. Distances are accumulated one column block at a time.
After each block, a hypothesis test prunes candidates whose partial distance makes them unlikely to be within the
threshold. Only the remaining candidates are scored exactly, using the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.llm.arrays import fixed_size_slices
from netkiln.llm.tasks import Batches, Columns, map_batches
from netkiln.llm.vector_index import (
    Rotation,
    VectorIndex,
    filter_nonzero_vectors,
    read_segments,
    sample_vectors,
)
from netkiln.llm.vectors import (
    Matches,
    reduce_top_k,
    rank_matches,
    search_in_blocks,
    to_vector_matrix,
)
from netkiln.nn.arrow import lists_from_matrix, matrix_from_lists
from netkiln.runtime import broadcasting, materialize, create_empty_df

_MATCH_SCHEMA = "query_id long, id long, score double"

_MAX_BATCH_VALUES = 1 << 21

# Rounding tolerances for single-precision distances and double-precision centroid scores.
_DISTANCE_TOLERANCE = 1e-5
_SCORE_TOLERANCE = 1e-9


class NeighbourSearchResult(NamedTuple):
    """The result ``rows``, the number of lists probed per query, and the ``recall`` measured against brute force."""

    rows: DataFrame
    probes: int
    recall: float


class _QueryBlock(NamedTuple):
    """A block of queries. Ring r covers the lists with centroid scores in ``[rings[:, r + 1], rings[:, r])``."""

    ids: np.ndarray
    originals: np.ndarray
    rings: np.ndarray
    rotation: Rotation
    centroids: np.ndarray


def compute_pruning_thresholds(
    block_ends: np.ndarray, significance: float
) -> np.ndarray:
    """Return, per block, the cumulative fraction of a squared distance exceeded with probability ``significance``.

    Under a random rotation, the fraction contributed by d of D columns follows a Beta(d / 2, (D - d) / 2) distribution.
    """
    grid = np.linspace(0, 1, 10_001)[1:-1]
    prefix_dims = block_ends[:-1, None]
    log_density = (prefix_dims / 2 - 1) * np.log(grid) + (
        (block_ends[-1] - prefix_dims) / 2 - 1
    ) * np.log1p(-grid)
    cumulative = np.exp(log_density - log_density.max(axis=1, keepdims=True)).cumsum(
        axis=1
    )
    return np.append(
        grid[(cumulative >= (1 - significance) * cumulative[:, -1:]).argmax(axis=1)], 1
    )


def prune_candidate_pairs(
    query_blocks: list[np.ndarray],
    candidate_blocks: list[np.ndarray],
    limits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose partial squared distance is within ``limits[block, query]`` after every block."""
    query_head = query_blocks[0]
    candidate_head = candidate_blocks[0]
    distances = (
        (query_head**2).sum(axis=1)[:, None]
        + (candidate_head**2).sum(axis=1)
        - 2 * query_head @ candidate_head.T
    )
    query_idx, candidate_idx = np.nonzero(distances <= limits[0][:, None])
    distances = distances[query_idx, candidate_idx]
    for query_block, candidate_block, limit in zip(
        query_blocks[1:], candidate_blocks[1:], limits[1:]
    ):
        difference = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        distances += np.einsum("ij,ij->i", difference, difference)
        within_limit = np.flatnonzero(distances <= limit[query_idx])
        query_idx = query_idx[within_limit]
        candidate_idx = candidate_idx[within_limit]
        distances = distances[within_limit]
    return query_idx, candidate_idx


def _scan_ring(
    shared: Broadcast[_QueryBlock],
    ring: int,
    limits: np.ndarray,
    k: int,
    batches: Batches,
) -> Iterator[Matches]:
    query_ids, query_vectors, ring_bounds, rotation, centroids = shared.value
    rotated_queries = rotation.of_queries(query_vectors)
    query_blocks = rotation.column_blocks(rotated_queries)

    def scan_segments() -> Iterator[Matches]:
        for segment in (
            full_segment.first_copies(k + 1)
            for full_segment in read_segments(rotation, batches)
        ):
            centroid_scores = rotated_queries @ centroids[segment.list_no]
            active_idx = np.flatnonzero(
                (ring_bounds[:, ring + 1] <= centroid_scores)
                & (centroid_scores < ring_bounds[:, ring])
            )
            for rows in fixed_size_slices(
                len(active_idx), _MAX_BATCH_VALUES // segment.originals.size
            ):
                batch_idx = active_idx[rows]
                query_idx, candidate_idx = prune_candidate_pairs(
                    [block[batch_idx] for block in query_blocks],
                    segment.blocks,
                    limits[:, batch_idx],
                )
                not_self = query_ids[batch_idx[query_idx]] != segment.ids[candidate_idx]
                query_idx = batch_idx[query_idx[not_self]]
                candidate_idx = candidate_idx[not_self]
                scores = (
                    query_vectors[query_idx] * segment.originals[candidate_idx]
                ).sum(axis=1)
                yield query_ids[query_idx], segment.ids[candidate_idx], scores

    return reduce_top_k(scan_segments(), k)


def _with_ring_bounds(
    index: VectorIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Add each query's ring bounds. The first ring spans enough lists to contain ``k`` rows besides the query."""
    rotation = index.rotation
    centroids = index.centroids
    list_sizes = index.sizes

    def add_bounds(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows in fixed_size_slices(
                len(batch), _MAX_BATCH_VALUES // len(centroids)
            ):
                centroid_scores = (
                    rotation.of_queries(
                        to_vector_matrix(batch["vector"][rows], rotation.dimensions)
                    )
                    @ centroids.T
                )
                order = np.argsort(-centroid_scores, axis=1)
                min_probes = (list_sizes[order].cumsum(axis=1) <= k).sum(
                    axis=1, keepdims=True
                ) + 1
                ring_probes = np.minimum(
                    np.maximum(min_probes, [1, math.ceil(probes / 8), probes]),
                    len(centroids),
                )
                bounds = (
                    np.take_along_axis(
                        centroid_scores,
                        np.take_along_axis(order, ring_probes - 1, 1),
                        1,
                    )
                    - _SCORE_TOLERANCE
                )
                yield batch["id"][rows], batch["vector"][rows], lists_from_matrix(
                    np.insert(bounds, 0, np.inf, axis=1)
                )

    return map_batches(
        queries, add_bounds, "id long, vector array<double>, rings array<double>"
    )


def _search_block(
    index: VectorIndex, k: int, significance: float, block: pa.RecordBatch
) -> DataFrame:
    spark = index.segments.sparkSession
    rotation = index.rotation
    query_ids = block["id"].to_numpy()
    query_vectors = to_vector_matrix(block["vector"], rotation.dimensions)
    ring_bounds = matrix_from_lists(block["rings"])
    thresholds = compute_pruning_thresholds(rotation.block_ends, significance)
    top_k_df = rank_matches(create_empty_df(spark, _MATCH_SCHEMA), k)
    kth_scores = np.full(len(query_ids), -np.inf)
    with broadcasting(
        spark,
        _QueryBlock(query_ids, query_vectors, ring_bounds, rotation, index.centroids),
    ) as shared:
        for ring in range(ring_bounds.shape[1] - 1):
            kth_matches = top_k_df.filter(F.col("rank") == k).toArrow()
            kth_scores[
                np.searchsorted(query_ids, kth_matches["query_id"].to_numpy())
            ] = kth_matches["score"].to_numpy()
            limits = (
                np.outer(
                    thresholds, rotation.squared_distances(query_vectors, kth_scores)
                )
                + _DISTANCE_TOLERANCE
            )
            scan = partial(_scan_ring, shared, ring, limits.astype(np.float32), k)
            top_k_df = materialize(
                rank_matches(
                    map_batches(index.segments, scan, _MATCH_SCHEMA).union(
                        top_k_df.drop("rank")
                    ),
                    k,
                )
            )
    return top_k_df


def _brute_force_search(
    index: VectorIndex, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> DataFrame:
    """Return the exact neighbours of a small set of queries by scoring every indexed row."""
    rotation = index.rotation
    tolerance = (
        _SCORE_TOLERANCE * rotation.scale * np.linalg.norm(query_vectors, axis=1)
    )

    def scan_segments(batches: Batches) -> Iterator[Matches]:
        min_scores = np.full(len(query_ids), -np.inf)
        for segment in read_segments(rotation, batches):
            for rows in fixed_size_slices(
                len(query_ids), _MAX_BATCH_VALUES // segment.originals.size
            ):
                not_self = query_ids[rows, None] != segment.ids
                scores = np.where(
                    not_self, query_vectors[rows] @ segment.originals.T, -np.inf
                )
                if scores.shape[1] >= k:
                    min_scores[rows] = np.maximum(
                        min_scores[rows],
                        np.partition(scores, -k)[:, -k] - tolerance[rows],
                    )
                query_idx, candidate_idx = np.nonzero(
                    not_self & (scores >= min_scores[rows, None])
                )
                exact_scores = (
                    query_vectors[rows][query_idx] * segment.originals[candidate_idx]
                ).sum(axis=1)
                yield query_ids[rows][query_idx], segment.ids[
                    candidate_idx
                ], exact_scores

    return rank_matches(
        map_batches(
            index.segments,
            lambda batches: reduce_top_k(scan_segments(batches), k),
            _MATCH_SCHEMA,
        ),
        k,
    )


def _count_required_probes(
    index: VectorIndex,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ground_truth_df: DataFrame,
) -> np.ndarray:
    """For each ground-truth neighbour of a small set of queries, return the number of probes needed to find it."""
    assignments = (
        index.members.join(F.broadcast(ground_truth_df), "id")
        .select("query_id", "list")
        .toArrow()
    )
    centroid_scores = index.rotation.of_queries(query_vectors) @ index.centroids.T
    list_ranks = np.argsort(np.argsort(-centroid_scores, axis=1), axis=1)
    return (
        1
        + list_ranks[
            np.searchsorted(query_ids, assignments["query_id"].to_numpy()),
            assignments["list"].to_numpy(),
        ]
    )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.95,
    significance: float = 0.002,
    check_queries: int = 256,
) -> NeighbourSearchResult:
    """Find each query's approximate top ``k`` neighbours by inner product.

    Result rows have ``query_id``, a 1-based ``rank``, ``id`` and the exact ``score``.

    A sample of up to ``check_queries`` queries is also searched by brute force. This ground truth determines how many
    lists are probed, and the search is widened and retried if recall on the sample is below ``min_recall``.
    ``significance`` is the probability that a single test wrongly prunes a candidate right at the distance threshold.

    Queries must have ``id`` and ``vector`` columns; other columns are ignored. Self-matches by id are excluded, ties
    are broken by the smaller id, and a query with fewer than ``k`` candidates returns all of them. For both queries
    and candidates, rows with a null id or a null, zero or non-finite vector are dropped, ids are deduplicated, and
    shorter vectors are zero-padded. The result is empty if either side is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    queries = materialize(filter_nonzero_vectors(queries))
    dimensions = index.rotation.dimensions
    num_lists = len(index.centroids)
    sample = (
        sample_vectors(queries, queries.count(), check_queries, seed=1)
        .toArrow()
        .sort_by("id")
    )
    if not len(sample) or not num_lists:
        return NeighbourSearchResult(
            rank_matches(create_empty_df(queries.sparkSession, _MATCH_SCHEMA), k),
            0,
            1.0,
        )
    query_ids = sample["id"].to_numpy()
    query_vectors = to_vector_matrix(sample["vector"].combine_chunks(), dimensions)
    ground_truth_df = materialize(
        _brute_force_search(index, query_ids, query_vectors, k)
    )
    required_probes = _count_required_probes(
        index, query_ids, query_vectors, ground_truth_df
    )
    # Reserve half of the allowed recall loss for pruning errors and sampling noise.
    probes = (
        math.ceil(np.quantile(required_probes, (1 + min_recall) / 2))
        if len(required_probes)
        else 1
    )
    while True:
        search = partial(_search_block, index, k, significance)
        matches_df = search_in_blocks(
            _with_ring_bounds(index, queries, k, probes), dimensions, search, "double"
        )
        recall = (
            matches_df.join(F.broadcast(ground_truth_df), ["query_id", "id"]).count()
            / len(required_probes)
            if len(required_probes)
            else 1.0
        )
        if recall >= min_recall or (probes == num_lists and not significance):
            return NeighbourSearchResult(matches_df, probes, recall)
        probes, significance = min(2 * probes, num_lists), (
            significance / 10 if probes < num_lists else 0
        )
