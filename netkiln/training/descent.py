"""Full-batch gradient descent: each step sums the exact gradient over all examples in one Spark job.

Multiple networks can share each pass over the data, which is used to compare hyperparameters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.nn.arrow import batch_gradient, reindex_tokens
from netkiln.nn.model import Model, TaskModel, map_with_model, require_broadcastable
from netkiln.nn.network import Network
from netkiln.operators.vector_sums import (
    VECTOR_SCHEMA,
    collect_partial_sums,
    emit_vector,
    sum_vector_chunks,
)
from netkiln.runtime import materialize, ship_package, create_small_df

# A loss above this fraction of the previous loss counts as a plateau.
_PLATEAU_THRESHOLD = 0.999


class MaterializedBatches:
    """Rows materialized as serialized Arrow batches to avoid row-by-row conversion on later passes."""

    def __init__(self, rows: DataFrame):
        def serialize_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as stream:
                    stream.write(batch)
                yield pa.record_batch(
                    {"n": [len(batch)], "block": [sink.getvalue().to_pybytes()]}
                )

        ship_package(rows.sparkSession)
        self._blocks = materialize(
            rows.mapInArrow(serialize_batches, "n long, block binary")
        )
        totals_df = self._blocks.select("n", F.spark_partition_id().alias("task")).agg(
            F.sum("n"), F.max("task") + 1
        )
        self.count, self._tasks = (total or 0 for total in totals_df.first())

    def sum(
        self,
        func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        n_values: int,
    ) -> pa.Table:
        """Run ``func``, which emits up to ``n_values`` doubles per task, and collect the partial sums."""

        def apply_func(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffers = (
                block.as_buffer() for batch in batches for block in batch["block"]
            )
            return func(
                pa.ipc.open_stream(buffer).read_next_batch() for buffer in buffers
            )

        return collect_partial_sums(
            self._blocks.mapInArrow(apply_func, VECTOR_SCHEMA),
            np.float64,
            self._tasks,
            8 * n_values,
        )


class LossGradient(NamedTuple):
    loss: float
    gradient: np.ndarray


class DescentResult(NamedTuple):
    """A trained network, with the loss before each step and the learning rate used for that step."""

    network: Network
    losses: list[float]
    learning_rates: list[float]


def with_gradient_descent(network: Network, learning_rate: float) -> Network:
    """Return a copy configured for plain gradient descent at the given learning rate, without L2 regularization."""
    return network.with_settings(updater="sgd", learning_rate=learning_rate, l2=0.0)


def has_plateaued(loss: float, previous_loss: float) -> bool:
    return loss > _PLATEAU_THRESHOLD * previous_loss


def compute_full_gradients(
    examples: MaterializedBatches, networks: Sequence[Network]
) -> list[LossGradient]:
    """Compute each network's mean loss and its gradient, excluding L2 regularization.

    ``examples`` must be non-empty and have ``features`` and ``label`` columns.
    """
    networks = [network.with_settings(updater="sgd") for network in networks]
    for network in networks:
        require_broadcastable(network.spec)
    end_offsets = np.cumsum([1 + network.spec.n_weights for network in networks])

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_offsets[-1])
        for batch in batches:
            for network, total in zip(networks, np.split(totals, end_offsets)):
                loss, gradient = batch_gradient(
                    network, batch["features"], batch["label"]
                )
                total[0] += len(batch) * loss
                total[1:] += len(batch) * gradient
        return emit_vector("gradients", totals)

    means = (
        sum_vector_chunks(
            examples.sum(sum_gradients, end_offsets[-1]),
            "gradients",
            np.float64,
            end_offsets[-1],
        )
        / examples.count
    )
    return [
        LossGradient(float(mean[0]), mean[1:])
        for mean in np.split(means, end_offsets[:-1])
    ]


def compute_gradient_norms(model: Model, examples: DataFrame) -> DataFrame:
    """Compute per-tensor gradient norms of the mean loss over ``features`` and ``label`` rows.

    Empty input produces no rows. The gradient is aggregated on the executors, so the embedding can be any size.
    """
    tensors = model.spec.tensors
    width = model.spec.embedding_width
    offsets = [tensor.start for tensor in tensors]
    body_offset = model.spec.embedding_rows * width

    def sum_gradients(
        task_model: TaskModel, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        embedding_grad = np.zeros((len(task_model.rows), width))
        body_grad = np.zeros(task_model.body.spec.n_weights)
        row_idx = np.empty(0, np.intp)
        for batch in filter(len, batches):
            features = batch["features"]
            if width:
                token_ids, features = reindex_tokens(features)
                row_idx = task_model.locate(token_ids)
            _, gradient = batch_gradient(
                task_model.body.with_embedding(task_model.rows[row_idx]),
                features,
                batch["label"],
            )
            embedding_grad[row_idx] += len(batch) * gradient[
                : len(row_idx) * width
            ].reshape(len(row_idx), width)
            body_grad += len(batch) * gradient[len(row_idx) * width :]
        indices = np.append(
            task_model.token_ids[:, None] * width + np.arange(width),
            body_offset + np.arange(len(body_grad)),
        )
        values = np.append(embedding_grad, body_grad)
        # Always emit each tensor's first weight so that an all-zero gradient still produces an output row.
        indices = np.append(offsets, indices[values != 0])
        values = np.append(np.zeros(len(offsets)), values[values != 0])
        tensor_ids = np.searchsorted(offsets, indices, side="right") - 1
        yield pa.record_batch({"number": tensor_ids, "place": indices, "value": values})

    examples = materialize(examples.select("features", "label"))
    count = examples.count()
    partials_df = map_with_model(
        model,
        examples,
        "features",
        sum_gradients,
        "number long, place long, value double",
    )
    abs_grad_df = (
        partials_df.filter(F.lit(count > 0))
        .groupBy("number", "place")
        .agg(F.abs(F.sum("value") / count).alias("slope"))
    )
    norms_df = abs_grad_df.groupBy("number").agg(
        F.sqrt(F.sum(F.col("slope") ** 2)).alias("gradient_norm"),
        F.max("slope").alias("max_abs"),
    )
    metadata = [
        (tensor_id, tensor.layer, tensor.name, math.prod(tensor.shape))
        for tensor_id, tensor in enumerate(tensors)
    ]
    metadata_df = create_small_df(
        examples.sparkSession,
        metadata,
        "number long, layer int, tensor string, n_values long",
    )
    return metadata_df.join(norms_df, "number").drop("number")


def run_gradient_descent(
    examples: MaterializedBatches,
    networks: Sequence[Network],
    steps: int,
    plateau_decay: float | None = None,
) -> list[DescentResult]:
    """Run full-batch gradient descent on copies of the networks.

    If ``plateau_decay`` is set, a network's learning rate is multiplied by it whenever its loss plateaus.
    """
    results = [DescentResult(network.with_settings(), [], []) for network in networks]
    for _ in range(steps if examples.count else 0):
        loss_gradients = compute_full_gradients(
            examples, [result.network for result in results]
        )
        for (network, losses, learning_rates), loss_gradient in zip(
            results, loss_gradients
        ):
            if (
                plateau_decay
                and losses
                and has_plateaued(loss_gradient.loss, losses[-1])
            ):
                network.spec = replace(
                    network.spec,
                    learning_rate=network.spec.learning_rate * plateau_decay,
                )
            losses.append(loss_gradient.loss)
            learning_rates.append(network.spec.learning_rate)
            network.step(loss_gradient.gradient)
    return results
