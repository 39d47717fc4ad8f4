"""An inverted file (IVF) index that stores randomly rotated vectors in column blocks.

Vectors are scaled into the unit ball and mapped onto the unit sphere with one extra component, which reduces maximum
inner product search to nearest neighbour search (Bachrach et al. 2014). After a random rotation, any subset of
components gives an unbiased estimate of the squared distance, which lets a search prune candidates early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.functions.randomness import uniform_draw
from netkiln.llm.arrays import fixed_size_slices
from netkiln.llm.tasks import Batches, Columns, map_batches, iter_sorted_groups
from netkiln.llm.vectors import (
    compute_vector_stats,
    coalesce_small_partitions,
    l2_norm,
    clean_vectors,
    to_vector_matrix,
)
from netkiln.runtime import materialize

_SEGMENT_SCHEMA = "list int, size long, ids binary, columns binary, originals binary"

# Maximum element counts for the training sample, all centroids, a stored segment and a matrix product.
_MAX_SAMPLE_VALUES = 1 << 23
_MAX_CENTROID_VALUES = 1 << 20
_MAX_SEGMENT_VALUES = 1 << 18
_MAX_BATCH_VALUES = 1 << 20

_MIN_BLOCK_WIDTH = 16
_MAX_BLOCKS = 8
_KMEANS_ITERATIONS = 8
_ROWS_PER_CENTROID = 48


@dataclass(frozen=True)
class Rotation:
    """Maps candidates and queries onto the rotated unit sphere. ``scale`` is the largest candidate norm."""

    matrix: np.ndarray
    scale: float

    @property
    def dimensions(self) -> int:
        return len(self.matrix) - 1

    @property
    def block_ends(self) -> np.ndarray:
        num_blocks = min(max(len(self.matrix) // _MIN_BLOCK_WIDTH, 1), _MAX_BLOCKS)
        return np.arange(1, num_blocks + 1) * len(self.matrix) // num_blocks

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.scale
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
            )
            @ self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors / _norms(vectors)[:, None] @ self.matrix[:-1]

    def squared_distances(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Convert each query's inner product score to a squared Euclidean distance between points on the sphere."""
        return 2 - 2 * scores / _norms(queries) / self.scale

    def column_blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        return [
            np.ascontiguousarray(block, np.float32)
            for block in np.hsplit(rotated, self.block_ends[:-1])
        ]


class Segment(NamedTuple):
    """A size-limited chunk of one inverted list, sorted by id."""

    list_no: int
    ids: np.ndarray
    blocks: list[np.ndarray]
    originals: np.ndarray

    def first_copies(self, max_copies: int) -> Segment:
        """Keep at most ``max_copies`` rows per distinct vector, preferring the smallest ids since they win ties."""
        vector_bytes = self.originals.view(f"V{self.originals[0].nbytes}").ravel()
        order = np.argsort(vector_bytes, kind="stable")
        keep_idx = np.delete(
            order,
            max_copies
            + np.flatnonzero(
                vector_bytes[order[max_copies:]] == vector_bytes[order[:-max_copies]]
            ),
        )
        return Segment(
            self.list_no,
            self.ids[keep_idx],
            [block[keep_idx] for block in self.blocks],
            self.originals[keep_idx],
        )


@dataclass(frozen=True)
class VectorIndex:
    """The stored ``segments``, the ``id`` to ``list`` mapping in ``members``, and each list's centroid and size."""

    segments: DataFrame
    members: DataFrame
    rotation: Rotation
    centroids: np.ndarray
    sizes: np.ndarray


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)


def filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return clean_vectors(df).filter(l2_norm() > 0)


def sample_vectors(
    vectors: DataFrame, row_count: int, sample_size: int, seed: int
) -> DataFrame:
    """Sample at most ``sample_size`` of the ``row_count`` input rows by id hash."""
    random_value = uniform_draw("id", seed)
    return (
        vectors.filter(random_value < (1.2 * sample_size + 100) / max(row_count, 1))
        .orderBy(random_value, "id")
        .limit(sample_size)
    )


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    row_slices = fixed_size_slices(len(points), _MAX_BATCH_VALUES // len(centroids))
    return np.concatenate(
        [
            (points[rows] @ centroids.T - half_squared_norms).argmax(axis=1)
            for rows in row_slices
        ]
    )


def _fit_centroids(points: np.ndarray, lists: int) -> np.ndarray:
    """Run Lloyd's k-means, initialized with the first points of a random sample."""
    centroids = np.unique(points[:lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS if len(points) else 0):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
    return centroids


def _assign_to_centroids(
    rotation: Rotation, centroids: np.ndarray, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        points = rotation.of_candidates(
            to_vector_matrix(batch["vector"], rotation.dimensions)
        )
        yield _nearest_centroids(points, centroids), batch["id"], batch["vector"]


def _pack(rotation: Rotation, batches: Batches) -> Iterator[Columns]:
    for list_no, group in iter_sorted_groups(batches, "list"):
        for batch in group:
            for rows in fixed_size_slices(
                len(batch), _MAX_SEGMENT_VALUES // rotation.dimensions
            ):
                ids = batch["id"][rows].to_numpy()
                originals = to_vector_matrix(batch["vector"][rows], rotation.dimensions)
                columns = b"".join(
                    rotation.column_blocks(rotation.of_candidates(originals))
                )
                yield [list_no], [len(ids)], [ids.tobytes()], [columns], [
                    originals.tobytes()
                ]


def read_segments(rotation: Rotation, batches: Batches) -> Iterator[Segment]:
    for batch in batches:
        for list_no, size, ids, columns, originals in zip(*batch.columns):
            num_rows = size.as_py()
            blocks = np.split(
                np.frombuffer(columns.as_buffer(), np.float32),
                num_rows * rotation.block_ends[:-1],
            )
            yield Segment(
                list_no.as_py(),
                np.frombuffer(ids.as_buffer(), np.int64),
                [block.reshape(num_rows, -1) for block in blocks],
                np.frombuffer(originals.as_buffer()).reshape(num_rows, -1),
            )


def build_index(
    candidates: DataFrame,
    lists: int | None = None,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> VectorIndex:
    """Build an index over all rows with a valid ``id`` and a valid, nonzero ``vector``.

    The index has at most ``lists`` centroids, by default the square root of the row count. Only centroid training
    uses a sample, with 48 rows per centroid, capped at ``sample_rows`` rows and 64 MB. Rows are range-partitioned and
    sorted by list and id, so a skewed list is spread across many tasks.
    """
    vectors = materialize(filter_nonzero_vectors(candidates))
    count, dimensions, largest_norm = stats = compute_vector_stats(vectors)
    matrix, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions + 1, dimensions + 1))
    )
    rotation = Rotation(matrix, largest_norm or 1.0)

    lists = min(lists or math.isqrt(count), _MAX_CENTROID_VALUES // dimensions)
    sample = sample_vectors(
        vectors,
        count,
        min(sample_rows, _ROWS_PER_CENTROID * lists, _MAX_SAMPLE_VALUES // dimensions),
        seed,
    )
    points = rotation.of_candidates(
        to_vector_matrix(sample.toArrow()["vector"].combine_chunks(), dimensions)
    )
    centroids = _fit_centroids(points, lists)

    members = map_batches(
        vectors,
        partial(_assign_to_centroids, rotation, centroids),
        "list int, id long, vector array<double>",
    )
    sorted_members = members.repartitionByRange("list", "id").sortWithinPartitions(
        "list", "id"
    )
    segments = materialize(
        map_batches(sorted_members, partial(_pack, rotation), _SEGMENT_SCHEMA)
    )
    list_counts = segments.groupBy("list").agg(F.sum("size").alias("size")).toArrow()
    sizes = np.bincount(
        list_counts["list"].to_numpy(), list_counts["size"].to_numpy(), len(centroids)
    )
    return VectorIndex(
        coalesce_small_partitions(segments, stats),
        members.drop("vector"),
        rotation,
        centroids,
        sizes,
    )
