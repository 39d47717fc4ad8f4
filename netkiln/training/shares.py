"""Sharding of examples across the workers and rounds of parameter averaging."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.columns import integer_divide
from netkiln.functions.randomness import shuffle_key
from netkiln.operators.numbering import number_rows
from netkiln.runtime import ScratchTable, task_slots

DEFAULT_AVERAGING_FREQUENCY = 5
DEFAULT_WORKERS = 8

# A stretch is a group of rounds trained by one Spark job. These are the maximum rounds per stretch, and the minimum
# rounds per epoch at which grouping is faster than one job per round.
STRETCH_ROUNDS = 512
FEWEST_STRETCH_ROUNDS = 4


@dataclass(frozen=True)
class Schedule:
    """How an epoch is split into minibatches, shards and rounds. Settings are never adjusted to data or cluster size.

    Examples are ordered by ``id``, or shuffled if ``seed`` is set, and split into minibatches. A *shard* is the
    ``frequency`` minibatches (``share_size`` examples) that one worker trains on between two averaging steps. A round
    has at most ``workers`` shards, so the number of rounds scales with the data. Setting ``rounds`` scales the number
    of workers instead.

    Shards are consecutive minibatches, assigned to rounds round-robin so that all rounds are about the same size.
    With ``interleaved``, rounds are consecutive minibatches instead, assigned to workers round-robin. With
    ``by_length``, a shard's sequences are sorted by length before batching, so long sequences slow few minibatches.
    """

    batch_size: int = 32
    frequency: int = DEFAULT_AVERAGING_FREQUENCY
    workers: int = DEFAULT_WORKERS
    rounds: int | None = None
    seed: int | None = None
    interleaved: bool = False
    by_length: bool = False

    def __post_init__(self) -> None:
        if any(
            size is not None and size < 1
            for size in (self.batch_size, self.frequency, self.workers, self.rounds)
        ):
            raise ValueError(f"sizes and counts must be positive in {self}")
        if self.rounds and self.interleaved:
            raise ValueError(
                "interleaving needs a fixed number of workers, not of rounds"
            )

    @property
    def share_size(self) -> int:
        return self.batch_size * self.frequency

    def rounds_for(self, n_examples: int) -> int:
        n_shards = math.ceil(n_examples / self.share_size)
        return (
            min(n_shards, self.rounds)
            if self.rounds
            else math.ceil(n_shards / self.workers)
        )

    def deal(self, index_col: str, n_examples: int) -> dict[str, Column]:
        """Return the ``round_no`` and ``worker`` columns that assign each example by its index in the epoch."""
        if self.interleaved:
            round_no = integer_divide(index_col, self.workers * self.share_size)
            batch_index = integer_divide(index_col, self.batch_size)
            return {
                "round_no": round_no,
                "worker": (batch_index % self.workers).cast("int"),
            }
        shard_index = integer_divide(index_col, self.share_size)
        n_rounds = max(self.rounds_for(n_examples), 1)
        return {
            "round_no": shard_index % n_rounds,
            "worker": integer_divide(shard_index, n_rounds).cast("int"),
        }

    def share_sizes(self, n_examples: int, round_no: int) -> Counter[int]:
        """Count a round's shards by their number of examples."""
        if self.interleaved:
            remaining = n_examples - round_no * self.workers * self.share_size
            batch_sizes = np.clip(
                remaining - self.batch_size * np.arange(self.workers * self.frequency),
                0,
                self.batch_size,
            )
            return Counter(
                filter(None, batch_sizes.reshape(-1, self.workers).sum(axis=0).tolist())
            )
        (n_full_shards, remainder), n_rounds = divmod(
            n_examples, self.share_size
        ), self.rounds_for(n_examples)
        partial_shard = Counter(
            [remainder] if remainder and n_full_shards % n_rounds == round_no else []
        )
        return (
            Counter({self.share_size: len(range(round_no, n_full_shards, n_rounds))})
            + partial_shard
        )


class WorkerShards:
    """Examples packed into one row per shard and written once, partitioned by round.

    In every epoch, a round reads only its own files and shuffles no examples. Worker assignment depends only
    on the ids and the schedule, not on the cluster or the input partitioning.

    With ``group_rounds``, a schedule with a fixed number of workers and enough rounds is instead partitioned by
    stretch, a group of ``STRETCH_ROUNDS`` rounds.
    """

    def __init__(
        self, examples: DataFrame, schedule: Schedule, group_rounds: bool = False
    ):
        sort_keys = (
            ["id"]
            if schedule.seed is None
            else [shuffle_key("id", schedule.seed), "id"]
        )
        indexed_df, self.n_examples, n_partitions = number_rows(
            examples.select("id", "features", "label"), sort_keys
        )
        self.spark, self.schedule, self.rounds = (
            examples.sparkSession,
            schedule,
            schedule.rounds_for(self.n_examples),
        )
        self.in_stretches = (
            group_rounds
            and not schedule.rounds
            and self.rounds >= FEWEST_STRETCH_ROUNDS
        )
        shards_df = self._pack(indexed_df, n_partitions)
        if self.in_stretches:
            shards_df = shards_df.withColumn(
                "stretch", integer_divide("round_no", STRETCH_ROUNDS)
            )
        self._table = ScratchTable(
            shards_df,
            "shares",
            partition_by=["stretch" if self.in_stretches else "round_no"],
        )

    def _pack(self, indexed_df: DataFrame, n_partitions: int) -> DataFrame:
        assigned_df = indexed_df.withColumns(
            self.schedule.deal("row_index", self.n_examples)
        )
        # Each round gets one file per worker or task slot. On small data, one task writes several rounds.
        target_files = max(task_slots(self.spark), n_partitions // max(self.rounds, 1))
        files_per_round = min(target_files, self.workers(0)) if self.rounds else 1
        n_round_buckets = max(1, n_partitions // files_per_round)
        partition_id = (
            F.col("round_no") % n_round_buckets * files_per_round
            + F.col("worker") % files_per_round
        )
        partitioned_df = assigned_df.withColumn(
            "task", partition_id.cast("int")
        ).repartitionById(n_round_buckets * files_per_round, "task")
        sort_keys = (
            [F.size("features"), "row_index"]
            if self.schedule.by_length
            else ["row_index"]
        )
        sorted_examples = F.sort_array(
            F.collect_list(F.struct(*sort_keys, "features", "label"))
        )
        agg_exprs = sorted_examples["features"].alias("features"), sorted_examples[
            "label"
        ].alias("labels")
        return (
            partitioned_df.groupBy("round_no", "worker", "task")
            .agg(*agg_exprs)
            .drop("task")
        )

    def __enter__(self) -> WorkerShards:
        return self

    def __exit__(self, *_) -> None:
        self._table.drop()

    def of_round(self, round_no: int) -> DataFrame:
        """Return one row per ``worker``, with its ``features`` and ``labels`` arrays and their source ``file``."""
        round_df = self._table.rows.filter(f"round_no = {round_no}")
        return round_df.selectExpr(
            "worker", "features", "labels", "_metadata.file_path AS file"
        )

    def stretch_from(self, round_no: int) -> range:
        """Return the rounds from ``round_no`` to the end of its storage partition."""
        rounds_per_partition = STRETCH_ROUNDS if self.in_stretches else 1
        return range(
            round_no,
            min(
                (round_no // rounds_per_partition + 1) * rounds_per_partition,
                self.rounds,
            ),
        )

    def of_stretch(self, rounds: range) -> DataFrame:
        """Return one row per ``round_no`` and ``worker`` for a range of rounds within a single stretch."""
        stretch_df = self._table.rows.filter(
            F.col("stretch") == rounds.start // STRETCH_ROUNDS
        )
        return stretch_df.filter(F.col("round_no").between(rounds[0], rounds[-1])).drop(
            "stretch"
        )

    def workers(self, round_no: int) -> int:
        return self.schedule.share_sizes(self.n_examples, round_no).total()

    def examples_by_steps(self, round_no: int) -> np.ndarray:
        """Count a round's examples in shards of 1, 2, ... minibatches, up to the round's step count.

        The step count is that of the longest shard, or of a full shard if the schedule sets ``rounds``.
        """
        counts = np.zeros(self.schedule.frequency, np.int64)
        for shard_size, n_shards in self.schedule.share_sizes(
            self.n_examples, round_no
        ).items():
            counts[math.ceil(shard_size / self.schedule.batch_size) - 1] += (
                shard_size * n_shards
            )
        return counts if self.schedule.rounds else np.trim_zeros(counts, "b")

    @cached_property
    def tasks_per_round(self) -> int:
        return self.of_round(0).rdd.getNumPartitions()
