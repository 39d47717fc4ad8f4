"""Shared vector search utilities: input cleaning, query batching and per-query top-k selection."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netkiln.llm.arrays import fixed_size_slices
from netkiln.llm.tasks import batch_by_size
from netkiln.operators.numbering import number_rows
from netkiln.runtime import create_empty_df, scratch_folder, task_slots

# Size limits for a broadcast block of queries.
_BLOCK_QUERIES = 1 << 15
_MAX_BLOCK_VALUES = 1 << 21

_VALUES_PER_TASK = 1 << 22
_MATCH_BUFFER_SIZE = 1 << 20

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


class VectorStats(NamedTuple):
    count: int
    dimensions: int
    largest_norm: float


def l2_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x))


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per ``id``, dropping null ids and null or non-finite vectors.

    A vector with any null or non-finite component is dropped. Duplicate ids keep the smallest vector.
    """
    typed_df = df.select(
        F.col("id").cast("long"), F.col("vector").cast("array<double>")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return (
        typed_df.filter(F.col("id").isNotNull() & is_finite)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def compute_vector_stats(vectors: DataFrame) -> VectorStats:
    count, dimensions, largest_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(l2_norm())
    ).first()
    return VectorStats(count, dimensions or 1, largest_norm or 0.0)


def coalesce_small_partitions(candidates: DataFrame, stats: VectorStats) -> DataFrame:
    """Coalesce small partitions of stored candidates, since even a small task emits top matches for every query."""
    num_tasks = math.ceil(stats.count * stats.dimensions / _VALUES_PER_TASK)
    return candidates.coalesce(max(num_tasks, task_slots(candidates.sparkSession)))


def to_vector_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded or truncated to ``dimensions`` columns."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]


def reduce_top_k(match_batches: Iterable[Matches], k: int) -> Iterator[Matches]:
    """Reduce a task's stream of query ids, candidate ids and scores to the top ``k`` matches per query."""
    top_matches: list[Matches] = []
    for buffered in batch_by_size(
        match_batches, lambda matches: len(matches[0]), _MATCH_BUFFER_SIZE
    ):
        query_ids, ids, scores = map(np.concatenate, zip(*top_matches, *buffered))
        order = np.lexsort((ids, -scores, query_ids))
        top_indices = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        top_matches = [(query_ids[top_indices], ids[top_indices], scores[top_indices])]
    return iter(top_matches)


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's ``k`` highest scores with a 1-based ``rank``, breaking ties by smallest ``id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return matches.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def search_in_blocks(
    queries: DataFrame,
    dimensions: int,
    search: Callable[[pa.RecordBatch], DataFrame],
    score_type: str,
) -> DataFrame:
    """Run ``search`` on each size-limited block of queries in turn and combine its ``rank_matches`` output.

    Query blocks are broadcast, so the candidates are never shuffled or replicated, regardless of the query count.
    """
    spark = queries.sparkSession
    schema = f"query_id long, rank int, id long, score {score_type}"
    numbered_queries, num_queries, _ = number_rows(
        queries.withColumn("vector", F.slice("vector", 1, dimensions)), ["id"]
    )
    folder = scratch_folder(spark, "matches")
    for rows in fixed_size_slices(
        num_queries, min(_BLOCK_QUERIES, _MAX_BLOCK_VALUES // dimensions)
    ):
        block = (
            numbered_queries.filter(
                F.col("row_index").between(rows.start, rows.stop - 1)
            )
            .toArrow()
            .sort_by("id")
        )
        search(pa.concat_batches(block.to_batches())).write.parquet(
            f"{folder}/block={rows.start}"
        )
    return (
        spark.read.schema(schema).parquet(folder).drop("block")
        if num_queries
        else create_empty_df(spark, schema)
    )
