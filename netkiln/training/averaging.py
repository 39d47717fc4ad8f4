"""One round of data-parallel training by parameter averaging (Zinkevich et al. 2010; McMahan et al. 2017).

A model replica is trained on each worker shard, and the replicas' weights and updater state are averaged,
weighted by example count. Each task pre-aggregates the replicas of all its shards before emitting them.

A replica holds only the embedding rows for the tokens in its shard. All other rows would change only through L2
decay and momentum, identically in every replica, so these *zero-gradient steps* are computed once when the round
is merged. Similarly, in a long shard each minibatch updates only the rows it uses, and zero-gradient steps for the
other rows are deferred and applied in bulk. The result is equivalent to training full replicas.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.nn.arrow import (
    matrix_from_binary,
    minibatch_gradients,
    network_inputs,
    reindex_tokens,
)
from netkiln.nn.model import Model, TaskModel, broadcast_network, map_with_network
from netkiln.nn.network import Network, apply_l2_only_steps
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.vector_sums import (
    VECTOR_SCHEMA,
    scatter_add_rows,
    collect_partial_sums,
    emit_rows,
    emit_vector,
    fits_collect,
    select_part,
    sum_rows_by_key,
    sum_vector_chunks,
)
from netkiln.runtime import ScratchTable, materialize
from netkiln.training.blocks import EmbeddingBlocks
from netkiln.training.monitor import (
    ITERATIONS,
    REPORT_BYTES,
    emit_reports,
    parse_reports,
    compute_step_statistics,
)
from netkiln.training.shares import WorkerShards

# Task output parts, both sums weighted by example count. The body (non-embedding state) is followed by the loss.
# Each embedding row is followed by the number of examples in the shards of 1, 2, ... minibatches that trained it.
_BODY, _WORDS = "body", "words"
# An embedding block's contribution to the squared distance from the initial weights.
_DISTANCE_PART = "moved"

# Weights per chunk for zero-gradient steps, sized so that a chunk stays in the CPU cache for all steps of a round.
_IDLE_RUN = 1 << 14

# Minimum minibatches per shard for sparse updates. From here on, each uses few enough rows that deferring pays off.
LONG_SHARE_STEPS = 16


class RoundSummary(NamedTuple):
    """Metrics for one round: ``loss`` is the mean training loss, ``moved`` the L2 distance from the initial weights."""

    epoch: int
    round_no: int
    examples: int
    loss: float
    moved: float


@dataclass(frozen=True)
class RoundResult:
    """A round's mean loss, the L2 distance between its averaged and initial weights, and its iteration reports."""

    examples: int
    loss: float
    moved: float
    iterations: DataFrame | None


def _train_replica(
    network: Network,
    features: pa.Array,
    labels: pa.Array,
    batch_size: int,
    watched: bool,
) -> list[dict]:
    """Train ``network`` in place with one step per minibatch, and return a report for each step."""
    reports = []
    gradients = minibatch_gradients(network, features, labels, batch_size)
    for step, start in enumerate(range(0, len(labels), batch_size)):
        size = min(batch_size, len(labels) - start)
        snapshot = network.with_settings(updater="sgd") if watched else None
        start_time = time.perf_counter()
        loss, gradient = next(gradients)
        network.step(gradient)
        report = {
            "step": step,
            "n_examples": size,
            "loss": loss,
            "seconds": time.perf_counter() - start_time,
        }
        if snapshot:
            activations = snapshot.activations(
                network_inputs(network.spec, features.slice(start, size))
            )
            report["stats"] = list(
                compute_step_statistics(network, snapshot.weights, activations)
            )
        reports.append(report | {"logged_at": datetime.now(UTC).isoformat()})
    return reports


def _apply_deferred_steps(network: Network, row_steps: np.ndarray) -> None:
    """Apply zero-gradient steps until each embedding row reaches ``network.steps_done``. ``row_steps`` must be sorted."""
    width = network.spec.embedding_width
    stale_steps = row_steps[row_steps < network.steps_done]
    chunk_size = max(1, _IDLE_RUN // width)
    for start in range(0, len(stale_steps), chunk_size):
        chunk_steps = stale_steps[start : start + chunk_size]
        steps = range(chunk_steps[0] + 1, network.steps_done + 1)
        state = network.state[:, start * width : (start + len(chunk_steps)) * width]
        apply_l2_only_steps(
            network.spec,
            state,
            steps,
            (np.searchsorted(chunk_steps, steps) * width).tolist(),
        )


def _train_replica_sparse(
    body: Network,
    rows: np.ndarray,
    features: pa.Array,
    labels: pa.Array,
    batch_size: int,
) -> tuple[Network, list[dict]]:
    """Like ``_train_replica``, but with sparse, in-place updates to ``rows``. Return the trained body and the reports."""
    row_steps = np.full(len(rows), body.steps_done)
    reports = []
    for step, start in enumerate(range(0, len(labels), batch_size)):
        active_idx, sequences = reindex_tokens(features.slice(start, batch_size))
        order = np.argsort(row_steps[active_idx], kind="stable")
        active_idx = active_idx[order]
        sequences = pa.ListArray.from_arrays(
            sequences.offsets, np.argsort(order)[sequences.values.to_numpy()]
        )
        replica = body.with_embedding(rows[active_idx])
        _apply_deferred_steps(replica, row_steps[active_idx])
        (report,) = _train_replica(
            replica,
            sequences,
            labels.slice(start, batch_size),
            batch_size,
            watched=False,
        )
        reports.append(report | {"step": step})
        body, rows[active_idx] = replica.split_embedding()
        row_steps[active_idx] = body.steps_done
    for last_step in np.unique(row_steps):
        stale_idx = np.flatnonzero(row_steps == last_step)
        replica = body.with_embedding(rows[stale_idx])
        _apply_deferred_steps(replica, row_steps[stale_idx])
        rows[stale_idx] = replica.split_embedding()[1]
    return body, reports


class ReplicaAccumulator:
    """Accumulates the sum of the replicas that one task trains in a round, weighted by example count."""

    def __init__(self, task: TaskModel, batch_size: int, most_steps: int):
        self._task = task
        self._spec = task.body.spec
        self._batch_size = batch_size
        self._row_values = len(self._spec.slots) * self._spec.embedding_width
        self._body = np.zeros(task.body.state.shape)
        self._loss = 0.0
        self._words = np.zeros((len(task.rows), self._row_values + most_steps))
        self._touched = np.zeros(len(task.rows), bool)

    def add(self, shards: pa.RecordBatch, watched_workers: float) -> list[dict]:
        """Train a replica on each shard, add it to the sums, and return the iteration reports."""
        task = self._task
        active_idx = np.empty(0, np.intp)
        reports = []
        for worker, features, labels in zip(
            shards["worker"].to_pylist(), shards["features"], shards["labels"]
        ):
            features = features.values
            n = len(labels)
            watched = worker < watched_workers
            if self._spec.reads_sequences:
                token_ids, features = reindex_tokens(features)
                active_idx = task.locate(token_ids)
            rows = task.rows[active_idx]
            if len(rows) and n >= LONG_SHARE_STEPS * self._batch_size and not watched:
                body, step_reports = _train_replica_sparse(
                    task.body, rows, features, labels.values, self._batch_size
                )
            else:
                replica = task.body.with_embedding(rows)
                step_reports = _train_replica(
                    replica, features, labels.values, self._batch_size, watched
                )
                body, rows = replica.split_embedding()
            rows *= n
            self._body += n * body.state
            self._loss += sum(
                report["n_examples"] * report["loss"] for report in step_reports
            )
            row_idx = active_idx if len(active_idx) < len(task.rows) else slice(None)
            self._words[row_idx, : self._row_values] += rows.reshape(
                len(active_idx), self._row_values
            )
            self._words[row_idx, self._row_values + len(step_reports) - 1] += n
            self._touched[row_idx] = True
            reports += [report | {"worker": worker} for report in step_reports]
        return reports

    def body(self) -> np.ndarray:
        return self._body.reshape(-1).astype(self._spec.dtype, copy=False)

    def loss(self) -> float:
        return float(self._spec.dtype.type(self._loss))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs and weighted sums of the trained embedding rows."""
        row_idx = slice(None) if self._touched.all() else self._touched
        return self._task.token_ids[row_idx], self._words[row_idx].astype(
            self._spec.dtype, copy=False
        )


def _train_shards(
    batch_size: int,
    most_steps: int,
    watched_workers: float | None,
    task: TaskModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train a replica on each shard in a partition, and emit the weighted sum of the replicas."""
    accumulator = ReplicaAccumulator(task, batch_size, most_steps)
    trained_any = False
    for batch in batches:
        reports = accumulator.add(batch, watched_workers or 0)
        trained_any |= bool(reports)
        if watched_workers is not None:
            yield emit_reports(reports)
    if trained_any:
        yield from emit_vector(
            _BODY,
            np.append(
                accumulator.body(), task.body.spec.dtype.type(accumulator.loss())
            ),
        )
        yield from emit_rows(_WORDS, *accumulator.words())


def _iter_zero_gradient_steps(
    spec: NetworkSpec, steps_done: int, examples_by_steps: np.ndarray, state: np.ndarray
) -> Iterator[int]:
    """Apply zero-gradient steps in place, yielding the ``examples_by_steps`` index whenever some replicas finish."""
    for prev_step, end_step in itertools.pairwise(
        [-1, *np.flatnonzero(examples_by_steps).tolist()]
    ):
        for start in range(0, state.shape[1], _IDLE_RUN):
            steps = range(steps_done + prev_step + 2, steps_done + end_step + 2)
            apply_l2_only_steps(spec, state[:, start : start + _IDLE_RUN], steps)
        yield end_step


def merge_rows_in_place(
    spec: NetworkSpec,
    steps_done: int,
    examples_by_steps: np.ndarray,
    state: np.ndarray,
    trained_idx: Sequence[int] = (),
    sums: np.ndarray | None = None,
) -> None:
    """Apply ``merge_rows`` in place to a [slot, weight] state. ``sums`` covers only the sorted rows ``trained_idx``."""
    counts = examples_by_steps.tolist()
    width = spec.embedding_width
    chunk_size = max(1, _IDLE_RUN // width)
    for start in range(0, state.shape[1] // width, chunk_size):
        chunk = state[:, start * width : (start + chunk_size) * width]
        chunk_rows = chunk.reshape(len(chunk), -1, width)
        span = slice(*np.searchsorted(trained_idx, [start, start + chunk_size]))
        total = None
        for step in _iter_zero_gradient_steps(
            spec, steps_done, examples_by_steps, chunk
        ):
            weighted = counts[step] * chunk_rows
            if span.start < span.stop:
                row_idx = trained_idx[span] - start
                zero_grad_counts = counts[step] - sums[span, step - len(counts), None]
                contribution = (
                    np.maximum(zero_grad_counts, 0).astype(spec.dtype)
                    * chunk_rows[:, row_idx]
                )
                if total is None:
                    contribution += (
                        sums[span, : -len(counts)]
                        .reshape(len(row_idx), -1, width)
                        .swapaxes(0, 1)
                        .astype(spec.dtype)
                    )
                weighted[:, row_idx] = contribution
            total = weighted if total is None else total + weighted
        np.divide(total, sum(counts), out=chunk_rows)


def merge_rows(
    spec: NetworkSpec,
    steps_done: int,
    examples_by_steps: np.ndarray,
    rows: np.ndarray,
    sums: np.ndarray,
) -> np.ndarray:
    """Average embedding rows over the replicas that trained them (``sums``) and those where they had zero gradient."""
    max_steps = len(examples_by_steps)
    total = (
        sums[:, :-max_steps]
        .reshape(rows.shape)
        .swapaxes(0, 1)
        .astype(spec.dtype, order="C")
    )
    zero_grad_counts = np.maximum(examples_by_steps - sums[:, -max_steps:], 0).astype(
        spec.dtype
    )
    zero_grad_state = rows.swapaxes(0, 1).copy()
    for step in _iter_zero_gradient_steps(
        spec,
        steps_done,
        examples_by_steps,
        zero_grad_state.reshape(len(zero_grad_state), -1),
    ):
        total += zero_grad_counts[:, step, None] * zero_grad_state
    total /= int(examples_by_steps.sum())
    return total.swapaxes(0, 1)


def _merge_block(
    versions: tuple[EmbeddingBlocks, EmbeddingBlocks, EmbeddingBlocks],
    steps_done: int,
    examples_by_steps: np.ndarray,
    block: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a block's next version and sum the body chunks routed to it. ``versions`` is (initial, current, next)."""
    initial_blocks, current_blocks, next_blocks = versions
    spec = current_blocks.spec
    rows = current_blocks.read(block)
    sums = np.zeros((len(rows), rows[0].size + len(examples_by_steps)))
    body_sums = {}
    for batch in batches:
        if len(updates := select_part(batch, _WORDS)):
            scatter_add_rows(
                sums,
                updates["key"].to_numpy() // current_blocks.count,
                matrix_from_binary(updates["vals"], spec.dtype),
            )
        if len(chunks := select_part(batch, _BODY)):
            for key, chunk in zip(
                chunks["key"].to_pylist(),
                matrix_from_binary(chunks["vals"], spec.dtype),
            ):
                body_sums[key] = body_sums.get(key, 0) + chunk.astype(np.float64)
        yield select_part(batch, ITERATIONS)
    merged = merge_rows(spec, steps_done, examples_by_steps, rows, sums)
    next_blocks.write(block, merged)
    squared_distance = np.square(
        merged[:, :1] - initial_blocks.read(block, with_updater=False)
    ).sum(dtype=np.float64)
    yield from emit_vector(_DISTANCE_PART, np.array([squared_distance]))
    if body_sums:
        yield from emit_rows(
            _BODY,
            np.array(list(body_sums)),
            np.array(list(body_sums.values()), spec.dtype),
        )


def _merge_collected(
    network: Network, sums: pa.Table, examples_by_steps: np.ndarray
) -> tuple[Network, float]:
    """Return the average of a network's replicas, including any embedding rows it holds, and the mean loss."""
    body, rows = network.split_embedding()
    spec = body.spec
    means = (
        sum_vector_chunks(sums, _BODY, spec.dtype, body.state.size + 1)
        / examples_by_steps.sum()
    )
    state = means[:-1].reshape(body.state.shape).astype(spec.dtype)
    merged = Network(spec, state, network.steps_done + len(examples_by_steps))
    if len(rows):
        token_ids, trained_sums = sum_rows_by_key(sums, _WORDS, spec.dtype)
        embedding_sums = np.zeros((len(rows), trained_sums.shape[1]))
        embedding_sums[token_ids] = trained_sums
        merged = merged.with_embedding(
            merge_rows(
                spec, network.steps_done, examples_by_steps, rows, embedding_sums
            )
        )
    return merged, float(means[-1])


class Trainer:
    """Trains ``model`` round by round and tracks the L2 distance of its weights from ``start``."""

    def __init__(
        self,
        shards: WorkerShards,
        start: Model,
        model: Model,
        blocks: int | None = None,
    ):
        self.model = model
        self._shares = shards
        self._start = start
        self._initial = self._present = (
            EmbeddingBlocks.of(start, blocks) if start.embedding else None
        )
        if start.embedding and model is not start:
            self._present = EmbeddingBlocks.of(model, self._initial.count)
        self._replaced: list[EmbeddingBlocks] = []

    def _reports_fit(self, round_no: int, tasks: int, watched_workers: float) -> bool:
        spec = self.model.spec
        num_workers = self._shares.workers(round_no)
        entries_per_step = num_workers + min(num_workers, watched_workers) * (
            2 * len(spec.tensors) + len(spec.layers)
        )
        report_bytes = entries_per_step * self._shares.schedule.frequency * REPORT_BYTES
        return fits_collect(
            tasks, self.model.network.state.nbytes + report_bytes / tasks
        )

    def _collect(
        self,
        output: DataFrame,
        round_no: int,
        tasks: int,
        watched_workers: float | None,
    ) -> tuple[pa.Table, DataFrame | None]:
        """Return the tasks' partial sums and iteration reports. Reports too large to collect stay on the executors."""
        network = self.model.network
        has_reports = watched_workers is not None
        size_kwargs = {"tasks": tasks, "bytes_per_task": network.state.nbytes}
        collect_sums = partial(
            collect_partial_sums, dtype=network.spec.dtype, **size_kwargs
        )
        if has_reports and not self._reports_fit(round_no, tasks, watched_workers):
            scratch = ScratchTable(output, "round")
            results = collect_sums(
                scratch.rows.filter(F.col("part") != ITERATIONS)
            ), materialize(parse_reports(scratch.rows))
            scratch.drop()
            return results
        sums = collect_sums(output)
        reports = select_part(sums, ITERATIONS).combine_chunks()
        return sums, (
            parse_reports(output.sparkSession.createDataFrame(reports))
            if has_reports
            else None
        )

    def train_round(
        self, round_no: int, watched_workers: float | None = None
    ) -> RoundResult:
        """Train on the shards for one round of an epoch, and set ``model`` to the average of the replicas.

        Unless ``watched_workers`` is None, every iteration is reported, with statistics for that many workers.
        """
        shards = self._shares
        spark = self._shares.spark
        network = self.model.network
        round_df = shards.of_round(round_no)
        examples_by_steps = shards.examples_by_steps(round_no)
        train_fn = partial(
            _train_shards,
            shards.schedule.batch_size,
            len(examples_by_steps),
            watched_workers,
        )
        network_bc = broadcast_network(spark, network)
        next_blocks = None
        if current_blocks := self._present:
            next_blocks = EmbeddingBlocks(
                spark, current_blocks.spec, current_blocks.count
            )
            merge_fn = partial(
                _merge_block,
                (self._initial, current_blocks, next_blocks),
                network.steps_done,
                examples_by_steps,
            )
            partial_sums_df = current_blocks.map_shares(
                round_df, shards.tasks_per_round, network_bc, train_fn
            )
            # Each block sums a disjoint part of the body, so their combined output is the size of one task's.
            output = current_blocks.at_each_block(
                partial_sums_df, merge_fn, VECTOR_SCHEMA
            )
            tasks = 1
        else:
            output = map_with_network(round_df, network_bc, train_fn, VECTOR_SCHEMA)
            tasks = shards.tasks_per_round
        sums, iterations = self._collect(output, round_no, tasks, watched_workers)
        network_bc.destroy()

        merged, loss = _merge_collected(network, sums, examples_by_steps)
        squared_distance = np.square(merged.weights - self._start.network.weights).sum(
            dtype=np.float64
        )
        if next_blocks:
            squared_distance += sum_vector_chunks(sums, _DISTANCE_PART, np.float64, 1)[
                0
            ]
        self._advance(merged, next_blocks)
        return RoundResult(
            int(examples_by_steps.sum()),
            loss,
            float(np.sqrt(squared_distance)),
            iterations,
        )

    def _advance(self, merged: Network, next_blocks: EmbeddingBlocks | None) -> None:
        self._replaced += [self._present] * (self._present is not self._initial)
        self.model, self._present = (
            Model(merged, next_blocks and next_blocks.table(self._shares.spark)),
            next_blocks,
        )

    def drop_replaced(self) -> None:
        """Delete the embedding tables of earlier rounds. Call this only once nothing reads them any more."""
        while self._replaced:
            self._replaced.pop().drop(self._shares.spark)

    def finish(self) -> None:
        """Delete all embedding tables except the one used by ``model``."""
        self._replaced += [self._initial] if self._initial else []
        self.drop_replaced()
