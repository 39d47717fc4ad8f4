"""Timing breakdown of training runs, based on per-minibatch load and compute durations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUND_KEYS = ("run_id", "round_no")
_DURATION_COLUMNS = ("load_ms", "compute_ms")


def round_timing_breakdown(timings: DataFrame) -> DataFrame:
    """Compute load, compute, straggler wait and replay time per round. The input must be deduplicated.

    A timing is valid if neither duration is null or negative. Only a minibatch's last attempt counts as busy time;
    earlier attempts count as replayed. Workers and rounds without a valid last attempt are excluded.
    """
    load = F.col("load_ms")
    compute = F.col("compute_ms")
    busy = F.col("load_ms") + F.col("compute_ms")
    cleaned = timings.withColumns(
        {
            name: F.when((load >= 0) & (compute >= 0), F.col(name))
            for name in _DURATION_COLUMNS
        }
    )
    last_attempt = (F.max_by(name, "attempt").alias(name) for name in _DURATION_COLUMNS)
    steps = cleaned.groupBy(*_ROUND_KEYS, "worker", "step").agg(
        *last_attempt, F.sum(busy).alias("spent_ms")
    )
    sums = [F.sum(name).alias(name) for name in (*_DURATION_COLUMNS, "spent_ms")]
    workers = steps.groupBy(*_ROUND_KEYS, "worker").agg(*sums)
    slowest = F.min_by(
        "worker", F.when(busy.isNotNull(), F.struct(-busy, "worker"))
    ).alias("slowest_worker")
    rounds = workers.groupBy(*_ROUND_KEYS).agg(
        F.count(busy).alias("workers"), *sums, F.max(busy).alias("round_ms"), slowest
    )
    available_ms = F.col("workers") * F.col("round_ms")
    overhead_cols = {
        "wait_ms": available_ms - busy,
        "wait_share": F.try_divide(available_ms - busy, available_ms),
        "replayed_ms": F.col("spent_ms") - busy,
    }
    return (
        rounds.filter(F.col("workers") > 0).withColumns(overhead_cols).drop("spent_ms")
    )
