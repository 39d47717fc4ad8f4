"""Exact top-k search by integer inner product, with distributed histogram selection.

Each pass scores every candidate against a block of queries and builds a 256-bin histogram over the range known to
contain each query's k-th score. The bin containing that score becomes the range for the next pass. Once the bin
width reaches one, a final pass keeps the scores at or above the k-th. Only bin counts and top matches are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkiln.functions.columns import ColumnLike
from netkiln.llm.arrays import fixed_size_slices
from netkiln.llm.tasks import Batches, Columns, map_batches
from netkiln.llm.vectors import (
    VectorStats,
    Matches,
    reduce_top_k,
    compute_vector_stats,
    coalesce_small_partitions,
    rank_matches,
    search_in_blocks,
    clean_vectors,
    to_vector_matrix,
)
from netkiln.runtime import broadcasting, materialize

_BIN_BITS = 8
_NUM_BINS = 1 << _BIN_BITS
_MAX_TILE_SCORES = 1 << 18

_SCORE_LIMIT = 1 << 61
_SELF_MATCH_SCORE = -2 * _SCORE_LIMIT


class _QueryBlock(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


def quantize(vector: ColumnLike, scale: float) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        return F.when(
            F.abs(value) < float("inf"), F.floor(value.cast("double") * scale)
        )

    return F.transform(vector, quantize_component)


def _select_exact_dtype(score_bound: int) -> type:
    """Return the fastest dtype that represents every integer up to ``score_bound`` exactly."""
    if score_bound >= _SCORE_LIMIT:
        raise OverflowError(
            "scores could exceed 61 bits; quantize the vectors more coarsely"
        )
    return (
        np.float32
        if score_bound < 1 << 24
        else np.float64 if score_bound < 1 << 53 else np.int64
    )


def _score_tiles(
    queries: _QueryBlock, batches: Batches
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the query row slice, ascending candidate ids and score matrix of each tile."""
    for batch in (unsorted_batch.sort_by("id") for unsorted_batch in batches):
        ids = batch["id"].to_numpy()
        matrix = to_vector_matrix(batch["vector"], queries.matrix.shape[1]).astype(
            queries.matrix.dtype
        )
        for rows in fixed_size_slices(len(queries.ids), _MAX_TILE_SCORES // len(ids)):
            scores = (queries.matrix[rows] @ matrix.T).astype(np.int64)
            scores[queries.ids[rows, None] == ids] = _SELF_MATCH_SCORE
            yield rows, ids, scores


def _build_score_histograms(
    queries: Broadcast[_QueryBlock],
    lowest: np.ndarray,
    shift: int,
    k: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Yield a task's per-query score histograms, with an overflow bin for scores above the range.

    Bins below the task's local k-th score are omitted because they cannot affect the result.
    """
    counts = np.zeros((len(lowest), _NUM_BINS + 2), np.int32)
    for rows, _, scores in _score_tiles(queries.value, batches):
        scores -= lowest[rows, None]
        scores >>= shift
        bin_indices = np.clip(scores, -1, _NUM_BINS, out=scores)
        bin_indices += 1 + counts.shape[1] * np.arange(len(bin_indices))[:, None]
        counts[rows] += np.bincount(
            bin_indices.ravel(), minlength=counts[rows].size
        ).reshape(len(bin_indices), -1)
    reversed_counts = counts[:, :0:-1]
    query_idx, reversed_idx = np.nonzero(
        (reversed_counts > 0)
        & (reversed_counts.cumsum(axis=1, dtype=np.int32) - reversed_counts < k)
    )
    yield query_idx, _NUM_BINS - reversed_idx, reversed_counts[query_idx, reversed_idx]


def _find_kth_scores(
    candidates: DataFrame, queries: Broadcast[_QueryBlock], score_bound: int, k: int
) -> np.ndarray:
    """Return each query's k-th highest score, or its lowest score if it has fewer than ``k`` candidates."""
    lowest = np.full(len(queries.value.ids), -score_bound)
    count_above = F.sum("scores").over(
        Window.partitionBy("query").orderBy(F.desc("bin"))
    ) - F.col("scores")
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        build_histograms = partial(_build_score_histograms, queries, lowest, shift, k)
        partial_counts = map_batches(
            candidates, build_histograms, "query int, bin long, scores long"
        )
        histograms = partial_counts.groupBy("query", "bin").agg(
            F.sum("scores").alias("scores")
        )
        top_bins = histograms.withColumn("higher", count_above).filter(
            F.col("higher") < k
        )
        kth_bins = top_bins.groupBy("query").agg(F.min("bin").alias("bin")).toArrow()
        lowest[kth_bins["query"].to_numpy()] += kth_bins["bin"].to_numpy() << shift
    return lowest


def _select_top_matches(
    queries: Broadcast[_QueryBlock], kth: np.ndarray, k: int, batches: Batches
) -> Iterator[Matches]:
    """Select a task's top matches scoring at or above the k-th score, breaking ties by smallest id."""

    def iter_matches() -> Iterator[Matches]:
        for rows, ids, scores in _score_tiles(queries.value, batches):
            is_tied = scores == kth[rows, None]
            first_k_ties = is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
            query_idx, candidate_idx = np.nonzero(
                (scores > kth[rows, None]) | first_k_ties
            )
            yield queries.value.ids[rows][query_idx], ids[candidate_idx], scores[
                query_idx, candidate_idx
            ]

    return reduce_top_k(iter_matches(), k)


def _search_block(
    candidates: DataFrame, extent: VectorStats, k: int, block: pa.RecordBatch
) -> DataFrame:
    matrix = to_vector_matrix(block["vector"], extent.dimensions)
    score_bound = math.ceil(
        np.linalg.norm(matrix, axis=1).max() * extent.largest_norm * (1 + 1e-9)
    )
    queries = _QueryBlock(
        block["id"].to_numpy(), matrix.astype(_select_exact_dtype(score_bound))
    )
    with broadcasting(candidates.sparkSession, queries) as broadcast_queries:
        select_matches = partial(
            _select_top_matches,
            broadcast_queries,
            _find_kth_scores(candidates, broadcast_queries, score_bound, k),
            k,
        )
        return materialize(
            rank_matches(
                map_batches(
                    candidates, select_matches, "query_id long, id long, score long"
                ),
                k,
            )
        )


def _to_integer_vectors(df: DataFrame) -> DataFrame:
    return clean_vectors(
        df.select("id", F.col("vector").try_cast("array<long>").alias("vector"))
    )


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` largest inner products as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

    Both inputs need an ``id`` and an integer ``vector``, such as the output of ``quantize``. Other columns are
    ignored. A candidate with the same id as the query is skipped. Ties are broken by smallest id, and a query with
    fewer than ``k`` candidates returns all of them. Rows with a null id, vector or component are dropped, ids are
    deduplicated, and shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    candidates = materialize(_to_integer_vectors(candidates))
    stats = compute_vector_stats(candidates)
    search = partial(
        _search_block, coalesce_small_partitions(candidates, stats), stats, k
    )
    return search_in_blocks(
        _to_integer_vectors(queries), stats.dimensions, search, "long"
    )
