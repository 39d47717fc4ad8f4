"""Full-batch gradient descent for regressors with one ReLU layer, without running a Spark job per step.

Given the ReLU activation mask of each row, such a network's error is linear in a few terms per row, and the
exact gradient follows from their second moments. One pass computes those moments along a *predicted* weight
trajectory, and the steps are replayed from them. Steps whose weights match the prediction are exact and are
accepted; the rest become the next, improved prediction. This is Picard iteration, as in Shih et al. 2023,
"Parallel Sampling of Diffusion Models". Every pass accepts at least one step, and typically ten to twenty.

Weights are stored as a flat vector: hidden weights and biases as [input + 1, unit], then the output layer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.columns import integer_divide
from netkiln.nn.arrow import lists_from_matrix, matrix_from_lists
from netkiln.nn.network import Network
from netkiln.nn.spec import NetworkSpec
from netkiln.operators.joins import lookup_join
from netkiln.operators.numbering import number_rows
from netkiln.operators.vector_sums import emit_rows, sum_rows_by_key
from netkiln.runtime import (
    ScratchTable,
    materialize,
    ship_package,
    create_small_df,
    task_slots,
    union_all,
)
from netkiln.training.descent import MaterializedBatches

FITTED_SCHEMA = "set_id long, examples long, loss double, weights array<double>"

# Target row count of the bucket of sets that one task trains. A set is bucketed if its row count is at most
# total rows / task slots, clamped to the bounds below, so no bucketed set is larger than a bucket.
ROWS_PER_BUCKET = 500_000
TASK_ROWS = (50_000, ROWS_PER_BUCKET)

_LOOKAHEAD_STEPS = 128
_ROUNDING_TOLERANCE = 1e-12
_SETS_PER_WAVE = 256
_ROWS_PER_CHUNK = 4096


def is_shallow(spec: NetworkSpec) -> bool:
    """Return whether a network has one ReLU layer and one linear output, and uses unregularized SGD."""
    layers = [(layer.kind, layer.activation) for layer in spec.layers]
    is_plain_sgd = spec.updater == "sgd" and not spec.l2
    return (
        is_plain_sgd
        and layers == [("dense", "relu"), ("dense", "identity")]
        and spec.n_outputs == 1
    )


def _split_weights(
    weights: np.ndarray, n_units: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ``weights`` into hidden weights, output weights and output bias, preserving any trailing axes."""
    return (
        weights[: -n_units - 1].reshape(-1, n_units, *weights.shape[1:]),
        weights[-n_units - 1 : -1],
        weights[-1],
    )


def _to_inputs_and_targets(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the inputs as [input + 1, row], with a constant 1 appended for the bias, and the targets."""
    inputs = np.vstack([matrix_from_lists(rows["features"]).T, np.ones(len(rows))])
    return np.ascontiguousarray(inputs), matrix_from_lists(rows["label"])[:, 0]


def _build_regression_terms(
    x: np.ndarray, y: np.ndarray, relu_mask: np.ndarray
) -> np.ndarray:
    """Build each row's terms: every input times every unit's ReLU mask, then a constant 1, then the target."""
    return np.vstack(
        [(x[:, None] * relu_mask).reshape(len(x) * len(relu_mask), len(y)), x[-1], y]
    )


def _compute_moment_deltas(
    x: np.ndarray, y: np.ndarray, hidden: np.ndarray
) -> np.ndarray:
    """Return the terms' second moments at the first step, followed by their delta at each later step.

    ``hidden`` has shape [input + 1, unit, step]. Only the few rows whose ReLU mask changes between consecutive
    steps are recomputed.
    """
    _, n_units, steps = hidden.shape
    relu_mask = (hidden.T.reshape(steps * n_units, -1) @ x > 0).reshape(
        steps, n_units, -1
    )
    initial_terms = _build_regression_terms(x, y, relu_mask[0])
    deltas = np.zeros((_LOOKAHEAD_STEPS, len(initial_terms), len(initial_terms)))
    deltas[0] = initial_terms @ initial_terms.T
    step_idx, row_idx = np.divmod(
        np.flatnonzero((relu_mask[1:] != relu_mask[:-1]).any(axis=1)), len(y)
    )
    if len(step_idx):
        old, new = (
            _build_regression_terms(
                x[:, row_idx], y[row_idx], relu_mask[idx, :, row_idx].T
            )
            for idx in (step_idx, step_idx + 1)
        )
        changed_steps, offsets = np.unique(step_idx + 1, return_index=True)
        deltas[changed_steps] = np.add.reduceat(
            new[:, None] * new - old[:, None] * old, offsets, axis=2
        ).T
    return deltas


class _DescentTrajectory:
    """Gradient descent state for one network.

    ``guesses[0]`` holds the latest accepted weights. ``loss`` is set once all steps have been accepted.
    """

    def __init__(self, network: Network, steps: int):
        self.units = network.spec.layers[0].n_out
        self.rate = network.spec.learning_rate
        self.guesses = network.weights[None].astype(np.float64)
        self.steps_left = steps
        self.loss = None

    def _slope(
        self, weights: np.ndarray, moments: np.ndarray
    ) -> tuple[float, np.ndarray]:
        hidden, output, bias = _split_weights(weights, self.units)
        coefficients = np.concatenate([(hidden * output).ravel(), [bias, -1]])
        error_moments = moments @ coefficients / moments[-2, -2]
        unit_moments = error_moments[:-2].reshape(hidden.shape)
        gradient = np.concatenate(
            [
                (unit_moments * output).ravel(),
                (unit_moments * hidden).sum(axis=0),
                error_moments[-2:-1],
            ]
        )
        return float(coefficients @ error_moments), 2 * gradient

    def advance(self, moments: np.ndarray) -> None:
        """Replay the steps from the moments at the predicted weights, reusing the last moments for later steps."""
        n_predicted = len(self.guesses)
        trajectory = [self.guesses[0]]
        if not self.steps_left:
            self.loss = self._slope(trajectory[0], moments[0])[0]
            return
        for step in range(min(self.steps_left, _LOOKAHEAD_STEPS)):
            trajectory.append(
                trajectory[-1]
                - self.rate
                * self._slope(trajectory[-1], moments[min(step, n_predicted - 1)])[1]
            )
        trajectory = np.array(trajectory)
        matches = np.isclose(
            trajectory[:n_predicted],
            self.guesses,
            _ROUNDING_TOLERANCE,
            _ROUNDING_TOLERANCE,
            equal_nan=True,
        ).all(axis=1)
        n_accepted = min(int(np.cumprod(matches).sum()), self.steps_left)
        self.guesses, self.steps_left = (
            trajectory[n_accepted:],
            self.steps_left - n_accepted,
        )


def _fit_sets_distributed(
    examples: DataFrame, network: Network, steps: int, set_ids: list[int]
) -> list[_DescentTrajectory]:
    """Train one network per entry of ``set_ids``, with each set's rows distributed across all tasks."""
    batches = MaterializedBatches(
        examples.select("set_id", "features", "label").sortWithinPartitions("set_id")
    )
    trajectories = {set_id: _DescentTrajectory(network, steps) for set_id in set_ids}
    n_units = network.spec.layers[0].n_out
    n_terms = network.spec.n_weights - n_units + 1
    while predicted_weights := {
        set_id: trajectory.guesses
        for set_id, trajectory in trajectories.items()
        if trajectory.loss is None
    }:
        moments_fn = partial(
            _compute_moments,
            {
                set_id: _split_weights(weights.T, n_units)[0]
                for set_id, weights in predicted_weights.items()
            },
        )
        partial_sums = batches.sum(
            moments_fn, len(predicted_weights) * _LOOKAHEAD_STEPS * n_terms**2
        )
        for set_id, deltas in zip(
            *sum_rows_by_key(partial_sums, "moments", np.float64)
        ):
            trajectories[set_id].advance(
                deltas.reshape(-1, n_terms, n_terms).cumsum(axis=0)
            )
    return list(trajectories.values())


def _compute_moments(
    hidden: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        x, y = _to_inputs_and_targets(batch)
        for set_id, offset, size in zip(
            *np.unique(
                batch["set_id"].to_numpy(), return_index=True, return_counts=True
            )
        ):
            for start in (
                range(offset, offset + size, _ROWS_PER_CHUNK)
                if set_id in hidden
                else ()
            ):
                rows = slice(start, min(start + _ROWS_PER_CHUNK, offset + size))
                totals[set_id] = totals.get(set_id, 0) + _compute_moment_deltas(
                    x[:, rows], y[rows], hidden[set_id]
                )
    for set_id, total in totals.items():
        yield from emit_rows("moments", np.array([set_id]), total.reshape(1, -1))


def fit_shallow_network(examples: DataFrame, network: Network, steps: int) -> Network:
    """Return the network after ``steps`` full-batch steps on a non-empty DataFrame of ``features`` and ``label``."""
    (trajectory,) = _fit_sets_distributed(
        examples.withColumn("set_id", F.lit(0)), network, steps, [0]
    )
    return Network(
        network.spec,
        trajectory.guesses[:1].astype(network.spec.dtype),
        network.steps_done + steps,
    )


def _fit_bucket(network: Network, steps: int, table: pa.Table) -> pa.Table:
    """Train all sets in a table with vectorized updates, amortizing the per-step Python overhead across small sets."""
    table = table.sort_by("set_id").combine_chunks()
    n_units = network.spec.layers[0].n_out
    set_ids, sizes = np.unique(table["set_id"].to_numpy(), return_counts=True)
    chunks = []
    for batch in table.to_batches(_ROWS_PER_CHUNK):
        batch_set_ids, offsets, counts = np.unique(
            batch["set_id"].to_numpy(), return_index=True, return_counts=True
        )
        chunks.append(
            (
                *_to_inputs_and_targets(batch),
                np.searchsorted(set_ids, batch_set_ids),
                offsets,
                counts,
            )
        )

    def compute_mean_gradients_and_loss(weights: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(weights) + 1, len(set_ids)))
        for x, y, set_indices, offsets, counts in chunks:
            hidden, output, bias = _split_weights(
                np.repeat(weights[:, set_indices], counts, axis=1), n_units
            )
            activations = np.maximum((hidden * x[:, None]).sum(axis=0), 0)
            error = (activations * output).sum(axis=0) + bias - y
            hidden_jacobian = (x[:, None] * (output * (activations > 0))).reshape(
                -1, len(y)
            )
            per_row = np.vstack([hidden_jacobian, activations, x[-1], error / 2]) * (
                2 * error
            )
            totals[:, set_indices] += np.add.reduceat(per_row, offsets, axis=1)
        return totals / sizes

    weights = np.repeat(
        network.weights[:, None].astype(np.float64), len(set_ids), axis=1
    )
    for _ in range(steps):
        weights -= (
            network.spec.learning_rate * compute_mean_gradients_and_loss(weights)[:-1]
        )
    loss = compute_mean_gradients_and_loss(weights)[-1]
    return pa.table(
        {
            "set_id": set_ids,
            "examples": sizes,
            "loss": loss,
            "weights": lists_from_matrix(weights.T),
        }
    )


def fit_per_set(examples: DataFrame, network: Network, steps: int) -> DataFrame:
    """Train a copy of a shallow network for each ``set_id`` and return a DataFrame with ``FITTED_SCHEMA``.

    Sets that fit in one task are hash-partitioned into buckets and trained locally after a single shuffle. Larger
    sets stay distributed and are trained over multiple passes, in waves that each read only their own partition.
    """
    if not is_shallow(network.spec):
        raise ValueError(
            "per-set training needs one ReLU layer, one linear output and plain gradient descent"
        )
    spark = examples.sparkSession
    n_slots = task_slots(examples.sparkSession)
    examples = materialize(examples.select("set_id", "features", "label"))
    total_rows = examples.count()
    size_threshold = min(max(total_rows // n_slots, TASK_ROWS[0]), TASK_ROWS[1])
    set_sizes = examples.groupBy("set_id").agg(F.count("*").alias("size"))
    large_sets, n_large_sets, _ = number_rows(
        set_sizes.filter(F.col("size") > size_threshold), ["set_id"]
    )
    large_sets = large_sets.select(
        "set_id", "size", integer_divide("row_index", _SETS_PER_WAVE).alias("wave")
    )
    with_wave = lookup_join(
        examples, large_sets.drop("size"), ["set_id"], spread_by="features", how="left"
    )

    ship_package(spark)
    n_buckets = max(n_slots, total_rows // ROWS_PER_BUCKET)
    bucket = F.pmod(F.xxhash64("set_id"), F.lit(n_buckets)).cast("int")
    bucketed = (
        with_wave.filter(F.col("wave").isNull())
        .withColumn("bucket", bucket)
        .repartitionById(n_buckets, "bucket")
    )
    fitted_dfs = [
        bucketed.groupBy("bucket").applyInArrow(
            lambda table: _fit_bucket(network, steps, table), FITTED_SCHEMA
        )
    ]
    if n_large_sets:
        wave_table = ScratchTable(
            with_wave.filter(F.col("wave").isNotNull()),
            "large-sets",
            partition_by=["wave"],
        )
        for wave in range(math.ceil(n_large_sets / _SETS_PER_WAVE)):
            wave_sets, wave_rows = (
                df.filter(F.col("wave") == wave) for df in (large_sets, wave_table.rows)
            )
            set_ids, counts, _ = zip(*wave_sets.collect())
            trajectories = _fit_sets_distributed(
                wave_rows, network, steps, list(set_ids)
            )
            results = [
                (*id_and_count, trajectory.loss, trajectory.guesses[0])
                for *id_and_count, trajectory in zip(set_ids, counts, trajectories)
            ]
            fitted_dfs.append(create_small_df(spark, results, FITTED_SCHEMA))
        wave_table.drop()
    return union_all(fitted_dfs)


def predict_shallow(
    weights: str, spec: NetworkSpec, features: Sequence[float]
) -> Column:
    """Return each network's prediction for one feature vector, given the name of its flat ``weights`` column."""
    hidden, output, bias = _split_weights(
        np.arange(spec.n_weights), spec.layers[0].n_out
    )
    terms = [f"{weights}[{bias}]"]
    for input_indices, output_index in zip(hidden.T, output):
        pre_activation = " + ".join(
            f"{weights}[{index}] * {float(value)}D"
            for index, value in zip(input_indices, [*features, 1])
        )
        terms.append(f"greatest(0D, {pre_activation}) * {weights}[{output_index}]")
    return F.expr(" + ".join(terms))
