"""Run multiple rounds of parameter averaging in one barrier stage, using the same arithmetic as ``averaging``.

With a fixed number of workers, the number of rounds grows with the data and each is too short to justify a Spark job.
Instead, the shards of a *segment* (or stretch) of consecutive rounds are partitioned across concurrent tasks. Each task
also owns a slice of the averaged parameters and a block of the embedding. After each round it receives all partial sums
for those, and sends back the merged slice and the embedding rows that the other tasks need next. The driver collects
the model once per segment, and Spark retries a segment that fails.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.nn.model import Model, TaskModel, broadcast_network
from netkiln.nn.network import Network
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.vector_sums import (
    VECTOR_SCHEMA,
    emit_rows,
    emit_vector,
    sum_rows_by_key,
    sum_vector_chunks,
)
from netkiln.runtime import barrier_slots, materialize, scratch_folder
from netkiln.sources import files
from netkiln.training.averaging import (
    ReplicaAccumulator,
    RoundSummary,
    Trainer,
    merge_rows_in_place,
)
from netkiln.training.blocks import BLOCK_BYTES, BatchIterator, EmbeddingBlocks
from netkiln.training.exchange import Exchange
from netkiln.training.log import SegmentLog
from netkiln.training.monitor import (
    AVERAGES,
    ITERATIONS,
    emit_reports,
    compute_weight_statistics,
)
from netkiln.training.shares import WorkerShards

# Maximum size of the embedding block, including updater state, that a task keeps in memory.
RESIDENT_BLOCK_BYTES = 256 << 20

# After freeing an allocation this large, glibc reuses smaller ones instead of calling mmap again at every step.
_MEMORY_REUSE_BYTES = 30 << 20

_BODY, _WORDS, _ROUNDS = "body", "words", "rounds"


def _embedding_bytes(spec: NetworkSpec) -> int:
    return spec.state_bytes(spec.embedding_rows * spec.embedding_width)


def supports_barrier_training(spark: SparkSession, spec: NetworkSpec) -> bool:
    """Return whether the cluster supports barrier stages and the embedding fits in their tasks' combined memory."""
    return _embedding_bytes(spec) < barrier_slots(spark) * RESIDENT_BLOCK_BYTES


@dataclass(frozen=True)
class _SegmentConfig:
    """Configuration sent to every task. ``blocks`` holds the initial, current and next versions of the embedding table."""

    epoch: int
    first_round: int
    places: range
    examples_by_steps: list[np.ndarray]
    batch_size: int
    initial: Broadcast[Network]
    present: Broadcast[Network]
    blocks: tuple[EmbeddingBlocks, EmbeddingBlocks, EmbeddingBlocks] | None
    exchange_uri: str
    log: SegmentLog | None


class _EmbeddingBlock:
    """The embedding rows owned by one task, partitioned by token id modulo the number of blocks."""

    def __init__(self, stretch: _SegmentConfig, block: int, count: int):
        if stretch.blocks:
            initial, current, _ = stretch.blocks
            self.spec = current.spec
            initial_rows = initial.read(block, with_updater=False)
            rows = current.read(block)
        else:
            networks = stretch.initial.value, stretch.present.value
            initial_rows, rows = (
                network.split_embedding()[1][block::count] for network in networks
            )
            self.spec = stretch.present.value.spec
        self.token_ids = np.arange(block, self.spec.embedding_rows, count)
        self._count = count
        self._initial = initial_rows[:, 0].copy()
        self._state = rows.swapaxes(0, 1).copy()
        self.rows = self._state.swapaxes(0, 1)

    def take(self, token_ids: np.ndarray) -> np.ndarray:
        if ((token_ids < 0) | (token_ids >= self.spec.embedding_rows)).any():
            raise ValueError("a token id lies outside the network's embedding")
        return self.rows[token_ids // self._count]

    def merge(
        self,
        partial_sums: list[tuple[np.ndarray, np.ndarray]],
        steps_done: int,
        examples_by_steps: np.ndarray,
    ) -> float:
        """Average the rows from each task's token ids and sums, and return the squared distance from the initial weights."""
        if not len(self.rows):
            return 0.0
        updated_ids = _unique_token_ids([token_ids for token_ids, _ in partial_sums])
        sums = np.zeros((len(updated_ids), partial_sums[0][1].shape[1]))
        for token_ids, rows in partial_sums:
            sums[np.searchsorted(updated_ids, token_ids)] += rows
        state = self._state.reshape(len(self._state), -1)
        merge_rows_in_place(
            self.spec,
            steps_done,
            examples_by_steps,
            state,
            updated_ids // self._count,
            sums,
        )
        return _squared_distance(self._state[0], self._initial)


def _unique_token_ids(token_ids: list[np.ndarray]) -> np.ndarray:
    """Return the sorted, deduplicated ids from all arrays. Sorting is many times faster than ``np.unique``'s hashing."""
    ids = np.sort(np.concatenate([np.empty(0, np.int64), *token_ids]))
    return np.concatenate([ids[:1], ids[1:][ids[1:] != ids[:-1]]])


def _squared_distance(weights: np.ndarray, initial: np.ndarray) -> float:
    delta = weights - initial
    return float(np.square(delta, out=delta).sum(dtype=np.float64))


def _group_by_round(
    batches: BatchIterator, places: range
) -> Iterator[list[pa.RecordBatch]]:
    """Yield the task's shards for each round, or an empty list if it has none in that round."""
    shards = (batch[row : row + 1] for batch in batches for row in range(len(batch)))
    shard = next(shards, None)
    for round_idx in places:
        round_shards = []
        while shard is not None and shard["round_no"][0].as_py() == round_idx:
            round_shards.append(shard)
            shard = next(shards, None)
        yield round_shards


def _token_ids_by_block(
    spec: NetworkSpec, shards: list[pa.RecordBatch], blocks: int
) -> list[np.ndarray]:
    """Return the distinct token ids used by the shards, grouped by embedding block."""
    ids_per_shard = [
        shard["features"].flatten().flatten().unique().to_numpy()
        for shard in shards
        if spec.reads_sequences
    ]
    token_ids = _unique_token_ids(ids_per_shard)
    block_ids = token_ids % blocks
    return [token_ids[block_ids == block] for block in range(blocks)]


def _build_task_model(
    body: Network, requests: list[np.ndarray], responses: list[np.ndarray]
) -> TaskModel:
    token_ids = np.sort(np.concatenate(requests))
    rows = np.empty((len(token_ids), *responses[0].shape[1:]), body.spec.dtype)
    for requested_ids, received_rows in zip(requests, responses):
        rows[np.searchsorted(token_ids, requested_ids)] = received_rows
    return TaskModel(body, token_ids, rows)


def _train_stretch(stretch: _SegmentConfig, batches: BatchIterator) -> BatchIterator:
    """Train one segment in a barrier task. The leader (task 0) also reports on the averaged network and emits its final body."""
    np.empty(_MEMORY_REUSE_BYTES, np.uint8)
    exchange, log, network = (
        Exchange(stretch.exchange_uri),
        stretch.log,
        stretch.present.value,
    )
    block = _EmbeddingBlock(stretch, exchange.task, exchange.tasks)
    body = network.split_embedding()[0]
    spec, is_leader = body.spec, exchange.task == 0
    watch_average = is_leader and log and log.watch_average
    watched_workers = log.watched_workers if log else 0

    def build_requests(shards: list[pa.RecordBatch]) -> list[np.ndarray]:
        if watch_average and not stretch.blocks:
            return [
                np.arange(owner, block.spec.embedding_rows, exchange.tasks)
                for owner in range(exchange.tasks)
            ]
        return _token_ids_by_block(spec, shards, exchange.tasks)

    initial_weights = stretch.initial.value.split_embedding()[0].weights
    shards_by_round = _group_by_round(batches, stretch.places)
    requests = build_requests(shards := next(shards_by_round))
    task_model = _build_task_model(
        body,
        requests,
        exchange.swap([block.take(ids) for ids in exchange.swap(requests)]),
    )
    rounds, reports, average_stats = [], [], []
    for round_no, examples_by_steps in enumerate(
        stretch.examples_by_steps, stretch.first_round
    ):
        n_examples, round_key = int(examples_by_steps.sum()), {
            "epoch": stretch.epoch,
            "round_no": round_no,
        }
        accumulator = ReplicaAccumulator(
            task_model, stretch.batch_size, len(examples_by_steps)
        )
        step_reports = [
            report | round_key
            for shard in shards
            for report in accumulator.add(shard, watched_workers)
        ]
        reports += step_reports if log else []

        requests = build_requests(shards := next(shards_by_round, []))
        token_ids, embedding_sums = accumulator.words()
        owner_masks = (
            token_ids % exchange.tasks == owner for owner in range(exchange.tasks)
        )
        block_sums = [(token_ids[mask], embedding_sums[mask]) for mask in owner_masks]
        payloads = zip(
            np.array_split(accumulator.body(), exchange.tasks),
            block_sums,
            requests,
            itertools.repeat(accumulator.loss()),
        )
        body_slices, block_sums, peer_requests, losses = zip(
            *exchange.swap(list(payloads))
        )

        mean = np.zeros(len(body_slices[0]))
        for body_slice in body_slices:
            mean += body_slice
        mean = (mean / n_examples).astype(spec.dtype, copy=False)
        sq_distance = block.merge(block_sums, body.steps_done, examples_by_steps)
        should_commit = log and log.commits_after(round_no)
        if should_commit and len(block.rows):
            log.write_block(round_no, exchange.task, block.token_ids, block.rows)
        task_reports = [
            reports if should_commit and receiver == 0 else []
            for receiver in range(exchange.tasks)
        ]
        payloads = [
            (mean, block.take(ids), sq_distance, entries)
            for ids, entries in zip(peer_requests, task_reports)
        ]
        means, responses, sq_distances, task_reports = zip(*exchange.swap(payloads))

        body = Network(
            spec,
            np.concatenate(means).reshape(body.state.shape),
            body.steps_done + len(examples_by_steps),
        )
        task_model = _build_task_model(body, requests, responses)
        if is_leader:
            sq_distance = _squared_distance(body.weights, initial_weights) + sum(
                sq_distances
            )
            rounds.append(
                RoundSummary(
                    stretch.epoch,
                    round_no,
                    n_examples,
                    sum(losses) / n_examples,
                    math.sqrt(sq_distance),
                )
            )
        if watch_average:
            previous_network, network = network, (
                body if stretch.blocks else body.with_embedding(task_model.rows)
            )
            average_stats += (
                entry | round_key
                for entry in compute_weight_statistics(
                    network, previous_network.weights
                )
            )
        if should_commit:
            if is_leader:
                log.commit(
                    rounds,
                    list(itertools.chain(*task_reports)),
                    average_stats,
                    body,
                    block.spec.embedding_rows,
                )
            reports, average_stats = [], []
        elif log and not log.commits_later(round_no):
            yield from (emit_reports(reports), emit_reports(average_stats, AVERAGES))
            reports, average_stats = [], []

    if stretch.blocks:
        stretch.blocks[-1].write(exchange.task, block.rows)
    elif len(block.rows):
        yield from emit_rows(
            _WORDS, block.token_ids, block.rows.reshape(len(block.rows), -1)
        )
    if is_leader:
        yield from emit_vector(_BODY, body.state.reshape(-1))
        yield from emit_vector(
            _ROUNDS,
            np.array([(summary.loss, summary.moved) for summary in rounds]).reshape(-1),
        )


class BarrierTrainer(Trainer):
    """A ``Trainer`` for shards stored by segment. Uses additional tasks for a large embedding."""

    def __init__(self, shards: WorkerShards, start: Model, model: Model):
        n_slots = max(barrier_slots(shards.spark), 1)
        n_workers = shards.workers(0)
        n_worker_tasks = math.ceil(n_workers / math.ceil(n_workers / n_slots))
        n_tasks = max(
            n_worker_tasks,
            min(n_slots, math.ceil(_embedding_bytes(start.spec) / BLOCK_BYTES)),
        )
        super().__init__(shards, start, model, n_tasks)
        self._tasks = self._initial.count if self._initial else n_tasks

    def train_stretch(
        self, epoch: int, places: range, log: SegmentLog | None = None
    ) -> tuple[list[RoundSummary], DataFrame]:
        """Train a segment of consecutive rounds in an epoch. Return their summaries and the reports not yet logged."""
        shards = self._shares
        spark = self._shares.spark
        network = self.model.network
        current_blocks = self._present
        exchange_folder = scratch_folder(spark, "exchange")
        next_blocks = current_blocks and EmbeddingBlocks(
            spark, current_blocks.spec, current_blocks.count
        )
        config = _SegmentConfig(
            epoch=epoch,
            first_round=epoch * shards.rounds + places.start,
            places=places,
            examples_by_steps=[
                shards.examples_by_steps(round_idx) for round_idx in places
            ],
            batch_size=shards.schedule.batch_size,
            initial=broadcast_network(
                spark, self._start.network.with_settings(updater="sgd")
            ),
            present=broadcast_network(spark, network),
            blocks=current_blocks and (self._initial, current_blocks, next_blocks),
            exchange_uri=files.make_folder(spark, exchange_folder),
            log=log,
        )
        partitioned_df = shards.of_stretch(places).repartitionById(
            self._tasks, "worker"
        )
        sorted_df = partitioned_df.sortWithinPartitions("round_no", "worker")
        trained_df = sorted_df.mapInArrow(
            partial(_train_stretch, config), VECTOR_SCHEMA, barrier=True
        )
        # Spark retries a failed barrier stage only if it ends in a shuffle.
        output_df = materialize(trained_df.repartition(self._tasks, "origin", "key"))
        results = output_df.filter(F.col("part").isin(_BODY, _WORDS, _ROUNDS)).toArrow()
        config.initial.destroy()
        config.present.destroy()
        filesystem, path = files.resolve(spark, exchange_folder)
        filesystem.delete(path, True)

        body, rows = network.split_embedding()
        dtype = body.spec.dtype
        n_steps = sum(map(len, config.examples_by_steps))
        state = sum_vector_chunks(results, _BODY, dtype, body.state.size).reshape(
            body.state.shape
        )
        merged = Network(body.spec, state.astype(dtype), network.steps_done + n_steps)
        if len(rows):
            merged = merged.with_embedding(
                sum_rows_by_key(results, _WORDS, dtype)[1]
                .reshape(rows.shape)
                .astype(dtype)
            )
        self._advance(merged, next_blocks)
        round_metrics = (
            sum_vector_chunks(results, _ROUNDS, np.float64, 2 * len(places))
            .reshape(-1, 2)
            .tolist()
        )
        round_sizes = enumerate(
            (int(counts.sum()) for counts in config.examples_by_steps),
            config.first_round,
        )
        return [
            RoundSummary(epoch, *size, *metrics)
            for size, metrics in zip(round_sizes, round_metrics)
        ], output_df
