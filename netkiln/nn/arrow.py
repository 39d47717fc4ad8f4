"""Conversions between the Arrow columns that Spark passes to tasks and the NumPy arrays that networks use."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

from netkiln.functions.images import MAX_PIXEL
from netkiln.nn.layers import Sequences
from netkiln.nn.network import Inputs, Network
from netkiln.nn.spec import NetworkSpec

# Batch limits for tasks that can choose their own batch size, measured in images, layer output values or sequences.
_IMAGE_BATCH_SIZE = 64
_MAX_DENSE_BATCH_VALUES = 1 << 15
_MAX_SEQUENCE_BATCH_VALUES = 1 << 22
_MAX_BATCH_SEQUENCES = 1024


def binary_from_matrix(matrix: np.ndarray) -> pa.Array:
    """Encode each row as one binary value. Spark copies binary values in bulk, but lists element by element."""
    matrix = np.ascontiguousarray(matrix)
    offsets = np.arange(len(matrix) + 1, dtype=np.int64) * (
        matrix.shape[1] * matrix.itemsize
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers).cast(
        pa.binary()
    )


def matrix_from_binary(column: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Return a read-only matrix view of a non-empty column of equal-length binary values."""
    _, offsets, data = column.buffers()
    offset_type = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    start, stop = np.frombuffer(offsets, offset_type, column.offset + len(column) + 1)[
        [column.offset, -1]
    ]
    return np.frombuffer(data[start:stop], dtype).reshape(len(column), -1)


def lists_from_matrix(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def matrix_from_lists(column: pa.Array) -> np.ndarray:
    """Return a matrix view of a non-empty column of equal-length lists without nulls."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def network_inputs(spec: NetworkSpec, features: pa.Array) -> Inputs:
    """Convert features to network inputs. Only integer pixels and raw image bytes are normalized, to [0, 1]."""
    if spec.reads_sequences:
        return Sequences(
            features.flatten().to_numpy(), features.value_lengths().to_numpy()
        )
    values = (
        matrix_from_lists(features)
        if pa.types.is_list(features.type)
        else matrix_from_binary(features, np.uint8)
    )
    inputs = values.T.astype(spec.dtype, order="C")
    if spec.reads_images and values.dtype.kind != "f":
        inputs /= MAX_PIXEL
    return inputs.reshape(*spec.input_shape, len(features))


def labels_to_targets(spec: NetworkSpec, labels: pa.Array) -> np.ndarray:
    """Convert labels to class indices for a classifier, or to batch-last target values for a regressor."""
    return (
        labels.to_numpy()
        if spec.classifies
        else matrix_from_lists(labels).T.astype(spec.dtype)
    )


def reindex_tokens(sequences: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the sorted unique token ids and the sequences re-encoded as indices into them."""
    unique_ids, indices = np.unique(sequences.flatten().to_numpy(), return_inverse=True)
    offsets = np.append(
        0, np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())
    ).astype(np.int32)
    return unique_ids, pa.ListArray.from_arrays(
        offsets, indices, mask=sequences.is_null()
    )


def working_batches(spec: NetworkSpec, features: pa.Array) -> list[np.ndarray]:
    """Split the non-null row indices into memory-bounded micro-batches. Sequences are sorted by length first."""
    valid_indices = (
        np.flatnonzero(features.is_valid())
        if features.null_count
        else np.arange(len(features))
    )
    max_width = max(layer.n_out or 0 for layer in spec.layers)
    if spec.reads_sequences:
        lengths = np.diff(features.offsets)
        valid_indices = valid_indices[np.argsort(lengths[valid_indices], kind="stable")]
        batch_fractions = np.maximum(
            lengths[valid_indices] * (max_width / _MAX_SEQUENCE_BATCH_VALUES),
            1 / _MAX_BATCH_SEQUENCES,
        )
        starts = np.flatnonzero(np.diff(np.ceil(np.cumsum(batch_fractions)), prepend=0))
    else:
        batch_size = (
            _IMAGE_BATCH_SIZE
            if spec.reads_images
            else max(_IMAGE_BATCH_SIZE, _MAX_DENSE_BATCH_VALUES // max_width)
        )
        starts = range(0, len(valid_indices), batch_size)
    return [
        valid_indices[start:stop]
        for start, stop in itertools.pairwise([*starts, len(valid_indices)])
    ]


def _sequences_fit_one_batch(spec: NetworkSpec, features: pa.Array) -> bool:
    """Return whether the token and row counts alone guarantee a single micro-batch, which avoids a sort."""
    if not spec.reads_sequences:
        return False
    n_values = (features.offsets[-1].as_py() - features.offsets[0].as_py()) * max(
        layer.n_out for layer in spec.layers
    )
    return (
        n_values / _MAX_SEQUENCE_BATCH_VALUES + len(features) / _MAX_BATCH_SEQUENCES
        <= 1
    )


def take_rows(column: pa.Array, rows: np.ndarray) -> pa.Array:
    """Select rows by index, using a zero-copy slice if the indices are consecutive."""
    return (
        column.slice(rows[0], len(rows))
        if (rows[1:] - rows[:-1] == 1).all()
        else column.take(rows)
    )


def batch_gradient(
    network: Network, features: pa.Array, labels: pa.Array
) -> tuple[float, np.ndarray]:
    """Compute ``Network.gradient`` for a non-empty batch of any size, accumulating over micro-batches."""
    spec = network.spec
    if (
        _sequences_fit_one_batch(spec, features)
        or len(micro_batches := working_batches(spec, features)) == 1
    ):
        return network.gradient(
            network_inputs(spec, features), labels_to_targets(spec, labels)
        )
    mean_loss = 0.0
    mean_gradient = np.zeros(spec.n_weights, spec.dtype)
    for rows in micro_batches:
        inputs = network_inputs(spec, take_rows(features, rows))
        loss, gradient = network.gradient(
            inputs, labels_to_targets(spec, take_rows(labels, rows))
        )
        mean_loss += len(rows) / len(labels) * loss
        mean_gradient += len(rows) / len(labels) * gradient
    return mean_loss, mean_gradient


def minibatch_gradients(
    network: Network, features: pa.Array, labels: pa.Array, batch_size: int
) -> Iterator[tuple[float, np.ndarray]]:
    """Lazily yield the ``batch_gradient`` of each minibatch, using the network's current weights at each step.

    Short vectors are converted up front, since converting a small minibatch costs as much as computing its gradient.
    """
    spec = network.spec
    starts = range(0, len(labels), batch_size)
    if (
        spec.reads_sequences
        or spec.reads_images
        or batch_size > _IMAGE_BATCH_SIZE
        or features.null_count
    ):
        for start in starts:
            yield batch_gradient(
                network,
                features.slice(start, batch_size),
                labels.slice(start, batch_size),
            )
    else:
        inputs = network_inputs(spec, features)
        targets = labels_to_targets(spec, labels)
        for start in starts:
            yield network.gradient(
                inputs[..., start : start + batch_size],
                targets[..., start : start + batch_size],
            )
