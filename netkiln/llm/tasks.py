"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from netkiln.functions.columns import ColumnLike
from netkiln.llm.arrays import size_bounded_slices, lengths_to_offsets, run_starts
from netkiln.operators.vector_sums import (
    VECTOR_SCHEMA,
    collect_partial_sums,
    emit_vector,
    sum_vector_chunks,
)
from netkiln.runtime import materialize, ship_package

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | Sequence]

# Vectorized processing needs 10 to 20 times the size of the input text in memory.
TEXT_BATCH_BYTES = 4 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            if len(columns[0]):
                yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def _text_slices(texts: pa.Array, target_bytes: int = TEXT_BATCH_BYTES) -> list[slice]:
    return size_bounded_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_text_size(
    batches: Batches, target_bytes: int = TEXT_BATCH_BYTES
) -> Batches:
    """Split batches so that each holds about ``target_bytes`` of ``text``. Individual texts are never split."""
    return (
        batch[rows]
        for batch in batches
        for rows in _text_slices(batch["text"], target_bytes)
    )


def compute_text_metric(
    spark: SparkSession,
    text_col: Column,
    metric_fn: Callable[[pa.Array], np.ndarray],
    return_type: str,
) -> Column:
    """Return a column of SQL type ``return_type`` with one number per text, computed in size-bounded batches."""

    @F.arrow_udf(return_type)
    def metric_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [metric_fn(texts[rows]) for rows in _text_slices(texts) or [slice(0)]]
            )
        )

    ship_package(spark)
    return metric_udf(text_col)


def repartition_shards_round_robin(df: DataFrame, shards: int) -> DataFrame:
    """Assign each ``shard`` round-robin to a new ``task`` partition column. Hashing so few keys would cause skew."""
    num_partitions = max(
        1, min(shards, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    return df.withColumn(
        "task", (F.col("shard") % num_partitions).cast("int")
    ).repartitionById(num_partitions, "task")


def iter_sorted_groups(batches: Batches, key_col: str) -> Iterator[tuple[int, Batches]]:
    """Yield each value of the integer column ``key_col`` with an iterator of its batches. Rows must be sorted by it."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, stop in itertools.pairwise([*run_starts(keys), len(keys)]):
                yield int(keys[start]), batch[start:stop]

    return (
        (key, map(itemgetter(1), group))
        for key, group in itertools.groupby(split_by_key(), itemgetter(0))
    )


def batch_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], threshold: int
) -> Iterator[list[T]]:
    """Group consecutive items into lists, flushing each list as soon as its total size reaches ``threshold``."""
    buffer, buffer_size = [], 0
    for item in items:
        buffer.append(item)
        buffer_size += size_fn(item)
        if buffer_size >= threshold:
            yield buffer
            buffer, buffer_size = [], 0
    if buffer:
        yield buffer


def sum_over_batches(
    df: DataFrame, vector_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum a fixed-size vector over all batches. With many tasks, partial sums are reduced on the executors."""

    def sum_partition(batches: Batches) -> Batches:
        return emit_vector("sum", sum(map(vector_fn, batches), np.zeros(size)))

    ship_package(df.sparkSession)
    dtype = np.dtype(np.float64)
    num_tasks = df.rdd.getNumPartitions()
    partial_sums = collect_partial_sums(
        df.mapInArrow(sum_partition, VECTOR_SCHEMA),
        dtype=dtype,
        tasks=num_tasks,
        bytes_per_task=8 * size,
    )
    return (
        sum_vector_chunks(partial_sums, "sum", dtype, size)
        if len(partial_sums)
        else np.zeros(size)
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnLike], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows. Only one total per range partition is collected.

    Spark reads ``df`` twice to sort it, so materialize it first if it is expensive to compute.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_partition", F.spark_partition_id())
    )
    partition_totals = dict(
        sorted(sorted_df.groupBy("_partition").agg(F.sum(value_col)).collect())
    )
    partition_offsets = dict(
        zip(
            partition_totals, itertools.accumulate(partition_totals.values(), initial=0)
        )
    )

    def accumulate(batches: Batches) -> Iterator[Columns]:
        for partition, group in iter_sorted_groups(batches, "_partition"):
            total = partition_offsets[partition]
            for batch in group:
                offsets = total + lengths_to_offsets(batch[value_col].to_numpy())
                total = offsets[-1]
                yield *batch.columns[:-1], offsets[:-1]

    return map_batches(
        sorted_df, accumulate, StructType([*df.schema]).add(output_col, "long")
    )
