"""Memory-bounded aggregation of per-task vectors, such as weights or gradients.

Each task pre-aggregates its own results and emits rows of ``VECTOR_SCHEMA``. Vectors are summed by ``part`` and
``key``, and all vectors in a part have the same length. Small outputs are collected and summed on the driver;
larger ones first go through a tree reduction on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.functions.columns import integer_divide
from netkiln.nn.arrow import binary_from_matrix, matrix_from_binary

VECTOR_SCHEMA = "part string, origin long, key long, vals binary"

# Size limit for a single collect, and the number of task outputs merged per group at each tree reduction level.
COLLECT_BYTES = 256 << 20
FAN_IN = 64

# Spark's overhead per task result, and the target bytes each task contributes to one reduction bucket.
_RESULT_OVERHEAD_BYTES = 8 << 10
_BUCKET_BYTES = 1 << 20

# Maximum number of values per vector chunk, and maximum size of an Arrow batch of chunks.
_CHUNK_VALUES = 1 << 14
_BATCH_BYTES = 32 << 20


def message_batch(
    part: str, keys: np.ndarray, vals: pa.Array, origin: int | None = None
) -> pa.RecordBatch:
    """Build a record batch with ``VECTOR_SCHEMA``. ``origin`` defaults to the current task's partition ID."""
    origins = np.full(
        len(keys),
        TaskContext.get().partitionId() if origin is None else origin,
        np.int64,
    )
    columns = {
        "part": pa.repeat(part, len(keys)),
        "origin": origins,
        "key": keys.astype(np.int64),
        "vals": vals,
    }
    return pa.record_batch(columns)


def emit_rows(
    part: str, keys: np.ndarray, matrix: np.ndarray, origin: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield record batches containing one keyed vector per matrix row."""
    batch_size = max(1, _BATCH_BYTES // (matrix.shape[1] * matrix.itemsize))
    for start in range(0, len(keys), batch_size):
        yield message_batch(
            part,
            keys[start : start + batch_size],
            binary_from_matrix(matrix[start : start + batch_size]),
            origin,
        )


def emit_vector(part: str, vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Emit a vector as equal-length chunks so that separate tasks can sum them in parallel."""
    chunk_size = min(len(vector), _CHUNK_VALUES)
    chunks = np.pad(vector, (0, -len(vector) % chunk_size)).reshape(-1, chunk_size)
    return emit_rows(part, np.arange(len(chunks)), chunks)


def scatter_add_rows(
    accumulator: np.ndarray, places: np.ndarray, matrix: np.ndarray
) -> None:
    """Add the rows of ``matrix`` to ``accumulator[places]`` in place, accumulating duplicate indices.

    Tasks emit keys in ascending order, and a strictly increasing run has no duplicates, so each run is added at once.
    """
    run_boundaries = [0, *(np.flatnonzero(np.diff(places) <= 0) + 1), len(places)]
    for start, stop in zip(run_boundaries, run_boundaries[1:]):
        accumulator[places[start:stop]] += matrix[start:stop]


def select_part(table: pa.Table, part: str) -> pa.Table:
    return table.filter(pc.equal(table["part"], part))


def sum_rows_by_key(
    table: pa.Table, part: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys of ``part`` and their float64 vector sums. ``part`` must exist in ``table``."""
    part_rows = select_part(table, part)
    keys = np.unique(part_rows["key"].to_numpy())
    sums = np.zeros(
        (len(keys), part_rows["vals"][0].as_buffer().size // np.dtype(dtype).itemsize)
    )
    for batch in filter(len, part_rows.to_batches()):
        scatter_add_rows(
            sums,
            np.searchsorted(keys, batch["key"].to_numpy()),
            matrix_from_binary(batch["vals"], dtype),
        )
    return keys, sums


def sum_vector_chunks(
    table: pa.Table, part: str, dtype: np.dtype, length: int
) -> np.ndarray:
    """Sum the chunks produced by ``emit_vector`` and reassemble them into a single vector."""
    return sum_rows_by_key(table, part, dtype)[1].reshape(-1)[:length]


def fits_collect(tasks: int, bytes_per_task: float) -> bool:
    return tasks * (bytes_per_task + _RESULT_OVERHEAD_BYTES) <= COLLECT_BYTES


def collect_partial_sums(
    vectors: DataFrame, dtype: np.dtype, tasks: int, bytes_per_task: int
) -> pa.Table:
    """Collect partial sums to the driver, first merging task outputs in groups of ``FAN_IN`` until they fit."""

    def sum_group(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        origin = table["origin"][0].as_py()
        keys, sums = sum_rows_by_key(table, part, dtype)
        return pa.Table.from_batches(emit_rows(part, keys, sums.astype(dtype), origin))

    while tasks > 1 and not fits_collect(tasks, bytes_per_task):
        bucket = F.pmod("key", F.lit(math.ceil(bytes_per_task / _BUCKET_BYTES)))
        bucketed_df = vectors.withColumns(
            {"origin": integer_divide("origin", FAN_IN), "bucket": bucket}
        )
        vectors = bucketed_df.groupBy("part", "origin", "bucket").applyInArrow(
            sum_group, VECTOR_SCHEMA
        )
        tasks = math.ceil(tasks / FAN_IN)
    return vectors.toArrow()
