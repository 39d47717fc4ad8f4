"""Consecutive row numbers and lookback windows that never sort a whole table or group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netkiln.functions.columns import ColumnLike, integer_divide
from netkiln.operators.joins import lookup_join
from netkiln.runtime import materialize, task_slots

_COPIES_AT_ONCE = 1 << 14


class NumberedRows(NamedTuple):
    rows: DataFrame
    count: int
    partitions: int


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str = "row_index"
) -> NumberedRows:
    """Number rows from 0 in the given order, and return them with the row and partition counts.

    Spark sorts into range partitions and numbers the rows within each; only the partition sizes are collected,
    to compute offsets. The range bounds are sampled, so the sorted rows are materialized first: otherwise a
    retried stage could produce different partitions from the ones that were counted.
    """
    helper_cols = {
        "_partition": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    ordered = materialize(df.orderBy(*order_by).withColumns(helper_cols))
    sizes = sorted(
        ordered.groupBy("_partition").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (sizes[-1][0] + 1 if sizes else 1)
    count = 0
    for partition, size, first_serial in sizes:
        offsets[partition] = count - first_serial
        count += size
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_partition]")
    return NumberedRows(
        ordered.withColumn(name, F.col("_serial") + offset).drop(*helper_cols),
        count,
        len(offsets),
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnLike], name: str = "row_index"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order."""
    return number_rows(df, order_by, name).rows


def with_group_index(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Add a global ``row_index``, ordered by group first, and each row's index within its group as ``name``."""
    numbered = with_row_index(df, [*group_by, *order_by]).withColumn(
        "_group", F.struct(*group_by)
    )
    group_starts = numbered.groupBy("_group").agg(F.min("row_index").alias("_start"))
    joined = lookup_join(numbered, group_starts, ["_group"], spread_by="row_index")
    return joined.select(
        *df.columns, "row_index", (F.col("row_index") - F.col("_start")).alias(name)
    )


def with_content_ids(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a 64-bit id hashed from a row's values and its index among duplicates, independent of partitioning.

    Duplicates are counted before the shuffle and re-expanded after it, across many tasks for heavily duplicated rows.
    """
    row_counts = materialize(
        df.select(F.struct("*").alias("row")).groupBy("row").count()
    )
    last = F.col("count") - 1
    first = F.col("run") * _COPIES_AT_ONCE
    batches = row_counts.withColumn(
        "run", F.explode(F.sequence(F.lit(0), integer_divide(last, _COPIES_AT_ONCE)))
    )
    rebalanced = batches.filter("run = 0").union(
        batches.filter("run > 0").repartition(task_slots(df.sparkSession), "run")
    )
    expanded = rebalanced.withColumn(
        "copy", F.explode(F.sequence(first, F.least(last, first + _COPIES_AT_ONCE - 1)))
    )
    return expanded.select(F.xxhash64("row", "copy").alias(name), "row.*")


def join_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[ColumnLike],
    right_order: Sequence[ColumnLike],
) -> DataFrame:
    """Join the i-th rows of both sides on ``row_index``, dropping the longer side's unmatched rows."""
    return with_row_index(left, left_order).join(
        with_row_index(right, right_order), "row_index"
    )


def with_lookback(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
    block_bits: Sequence[int] = (8, 20),
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows within a group of any size.

    Each group is partitioned into blocks by its first order column, which must be an integer. Only the first
    ``lookback`` rows of a block depend on earlier blocks, and the rows they read lie within ``lookback`` rows
    of a block boundary. So only those boundary rows are recomputed, recursively over coarser blocks and finally
    over one window per group. No window partition then holds more than a few thousand times ``lookback`` rows.
    """
    if not block_bits:
        return df.withColumns(
            build_columns(Window.partitionBy(*group_by).orderBy(*order_by))
        )
    bits, *coarser_bits = block_bits
    window = Window.partitionBy(*group_by, F.shiftright(order_by[0], bits)).orderBy(
        *order_by
    )
    head, tail = f"_head_{bits}", f"_tail_{bits}"
    flags = {
        head: F.row_number().over(window) <= lookback,
        tail: F.lead(F.lit(1), lookback).over(window).isNull(),
    }
    flagged = df.withColumns(flags | build_columns(window))
    boundary_rows = with_lookback(
        flagged.filter(F.col(head) | F.col(tail)),
        group_by,
        order_by,
        lookback,
        build_columns,
        coarser_bits,
    )
    return (
        flagged.filter(~F.col(head))
        .unionByName(boundary_rows.filter(head))
        .drop(*flags)
    )
