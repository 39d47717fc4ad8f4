"""Forward and backward passes for each layer type, run on one minibatch inside a Spark task.

Each kernel returns its output and a ``backward(d_output, gradients)`` function, which fills in the layer's
gradients and returns the input gradient; it may overwrite ``d_output``. Arrays use a batch-last layout, which makes
the window copies in convolution and pooling contiguous.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from netkiln.nn.narrow_lstm import narrow_lstm
from netkiln.nn.spec import Layer

Tensors = dict[str, np.ndarray]

# Cell states and gradients vanish over long sequences, and CPU arithmetic is many times slower on subnormal values.
# Adding this epsilon, which is far below rounding error for any significant value, keeps them in the normal range.
_UNDERFLOW_THRESHOLDS = {np.dtype("float32"): 1e-15, np.dtype("float64"): 1e-100}

# Limits for chunked filter multiplication: the maximum filter size (also the maximum columns per chunk), and the
# minimum columns per chunk.
_SMALL_FACTOR, _SHORTEST_PIECE = 1024, 64

# Maximum input size plus hidden size for the ``narrow_lstm`` fast path.
NARROW_LSTM = 64

# Cells per chunk in a wide LSTM, sized so that a chunk stays in the CPU cache across all elementwise operations.
_CELLS_AT_ONCE = 1 << 14


class Sequences(NamedTuple):
    """Concatenated token sequences. After the embedding layer, ``ids`` are row indices into ``vectors``."""

    ids: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray | None = None


class PassConfig(NamedTuple):
    """Whether a backward pass will follow, and whether it needs the gradient of this layer's input."""

    training: bool
    propagate: bool


def _activation(name: str | None) -> tuple[Callable, Callable]:
    """Return an activation function and its derivative in terms of its output. Softmax is handled by the loss."""
    if name == "relu":
        return (lambda z: np.maximum(z, 0)), (lambda y: y > 0)
    if name == "softsign":
        return (lambda z: z / (1 + np.abs(z))), (lambda y: np.square(1 - np.abs(y)))
    return (lambda z: z), (lambda y: 1)


def _sigmoid(z: np.ndarray, half: np.ndarray) -> np.ndarray:
    """Apply the logistic sigmoid in place."""
    z *= half
    np.tanh(z, z)
    z *= half
    z += half
    return z


def dense(layer: Layer, weights: Tensors, x: np.ndarray, mode: PassConfig):
    activate, derivative = _activation(layer.activation)
    x_flat = x.reshape(-1, x.shape[-1])
    y = activate(weights["w"].T @ x_flat + weights["b"][:, None])

    def backward(d_y: np.ndarray, gradients: Tensors):
        d_z = d_y * derivative(y)
        np.matmul(x_flat, d_z.T, out=gradients["w"])
        d_z.sum(axis=1, out=gradients["b"])
        return np.dot(weights["w"], d_z).reshape(x.shape) if mode.propagate else None

    return y, backward


def _kernel_offset_views(layer: Layer, x: np.ndarray) -> list[np.ndarray]:
    """Return a strided view of ``x`` for each kernel offset, in row-major order."""
    _, height, width = layer.output_shape(x.shape[:3])
    stride = layer.stride
    return [
        x[
            :,
            row : row + height * stride : stride,
            column : column + width * stride : stride,
        ]
        for row in range(layer.kernel)
        for column in range(layer.kernel)
    ]


def _sliding_windows(layer: Layer, x: np.ndarray) -> np.ndarray:
    """Return a sliding-window view of a contiguous ``x``, shaped [channel, kernel row, kernel column, row, column, 1].

    Each element packs the raw bytes of the whole batch at one position, which NumPy copies much faster than a short
    numeric row.
    """
    _, height, width = layer.output_shape(x.shape[:3])
    column_bytes = x.shape[3] * x.itemsize
    row_bytes = x.shape[2] * column_bytes
    shape = (len(x), layer.kernel, layer.kernel, height, width, 1)
    strides = (
        x.shape[1] * row_bytes,
        row_bytes,
        column_bytes,
        row_bytes * layer.stride,
        column_bytes * layer.stride,
        column_bytes,
    )
    return np.ndarray(shape, f"V{column_bytes}", x, strides=strides)


def _apply_filters(filters: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Compute ``filters @ columns``. For small filters, chunking the columns makes BLAS about twice as fast."""
    chunk_size = math.gcd(columns.shape[1], _SMALL_FACTOR)
    if filters.size > _SMALL_FACTOR or chunk_size < _SHORTEST_PIECE:
        return filters @ columns
    z = np.empty((len(filters), columns.shape[1]), columns.dtype)
    np.matmul(
        filters,
        *(
            matrix.reshape(len(matrix), -1, chunk_size).swapaxes(0, 1)
            for matrix in (columns, z)
        ),
    )
    return z


def conv(layer: Layer, weights: Tensors, x: np.ndarray, mode: PassConfig):
    activate, derivative = _activation(layer.activation)
    patches = _sliding_windows(layer, np.ascontiguousarray(x)).copy().view(x.dtype)
    patches = patches.reshape(len(x), -1, *patches.shape[3:])
    filters = weights["w"].reshape(layer.n_out, -1)
    columns = patches.reshape(filters.shape[1], -1)
    z = _apply_filters(filters, columns)
    z += weights["b"][:, None]
    # Compare against a row of zeros: NumPy vectorizes the maximum of two arrays, but not of an array and a scalar.
    y = (
        np.maximum(z, np.zeros_like(z[0]), out=z)
        if layer.activation == "relu"
        else activate(z)
    )

    def backward(d_y: np.ndarray, gradients: Tensors):
        d_z = d_y.reshape(y.shape)
        if layer.activation not in (None, "identity"):
            d_z *= derivative(y)
        np.matmul(d_z, columns.T, out=gradients["w"].reshape(filters.shape))
        d_z.sum(axis=1, out=gradients["b"])
        if not mode.propagate:
            return None
        d_patches = (filters.T @ d_z).reshape(patches.shape)
        d_x = np.zeros_like(x)
        for offset, d_x_view in enumerate(_kernel_offset_views(layer, d_x)):
            d_x_view += d_patches[:, offset]
        return d_x

    return y.reshape(layer.n_out, *patches.shape[2:]), backward


def pool(layer: Layer, weights: Tensors, x: np.ndarray, mode: PassConfig):
    """Apply max pooling. On ties, the gradient goes to the first maximum in the window."""
    kernel_first_axes = 1, 2, 0, 3, 4, 5
    windows = (
        _sliding_windows(layer, np.ascontiguousarray(x))
        .transpose(kernel_first_axes)
        .copy()
    )
    window_values = windows.view(x.dtype).reshape(
        layer.kernel**2, *windows.shape[2:5], -1
    )
    y = window_values.max(axis=0)

    def backward(d_y: np.ndarray, gradients: Tensors):
        max_masks = window_values == y
        max_seen = max_masks[0].copy()
        for mask in max_masks[1:]:
            np.greater(mask, max_seen, out=mask)
            max_seen |= mask
        np.multiply(d_y, max_masks, out=window_values)
        d_x = np.zeros(x.shape, x.dtype)
        if layer.stride >= layer.kernel:
            _sliding_windows(layer, d_x).transpose(kernel_first_axes)[...] = windows
        else:
            for d_x_view, d_values in zip(
                _kernel_offset_views(layer, d_x), window_values
            ):
                d_x_view += d_values
        return d_x

    return y, backward


def embedding(layer: Layer, weights: Tensors, x: Sequences, mode: PassConfig):
    """Look up embeddings for deduplicated token ids, so the LSTM also projects each unique token only once."""
    activate, derivative = _activation(layer.activation)
    unique_ids, ids = np.unique(x.ids, return_inverse=True)
    vectors = activate(weights["w"][unique_ids])

    def backward(d_vectors: np.ndarray, gradients: Tensors):
        gradients["w"][unique_ids] = d_vectors * derivative(vectors)

    return Sequences(ids, x.lengths, vectors), backward


def _chunk_slices(offset: int, n: int, size: int) -> Iterator[tuple[slice, slice]]:
    """Yield the sequence and token slices for each chunk of a timestep whose ``n`` tokens start at ``offset``."""
    for start in range(0, n, size):
        stop = min(start + size, n)
        yield slice(start, stop), slice(offset + start, offset + stop)


def _lstm_cell_step(
    layer: Layer,
    peepholes: np.ndarray,
    z: np.ndarray,
    prev_cell: np.ndarray,
    hidden: np.ndarray,
    backward_cache: tuple[np.ndarray, np.ndarray] | None,
) -> None:
    """Advance the LSTM by one timestep, overwriting ``prev_cell`` and ``hidden`` with the new states.

    ``z`` holds the gate pre-activations as [gate, sequence, unit], without the peephole terms. If given,
    ``backward_cache`` receives the local gate derivatives and a tape of the previous cell state, the new cell state,
    d(hidden)/d(cell) and d(cell)/d(prev_cell).
    """
    (activate, derivative), half = _activation(layer.activation), np.array(0.5, z.dtype)
    (input_gate, forget_gate, z_candidate, output_gate), tiled_peepholes = z, peepholes[
        :, None
    ].repeat(len(hidden), axis=1)
    gates = z[:2]
    gates += tiled_peepholes[:2] * prev_cell
    _sigmoid(gates, half)
    candidate = activate(z_candidate)
    input_term = input_gate * candidate
    forget_term = forget_gate * prev_cell
    cell = input_term + forget_term
    cell += _UNDERFLOW_THRESHOLDS[z.dtype]
    output_gate += tiled_peepholes[2] * cell
    activated_cell = activate(cell)
    np.multiply(_sigmoid(output_gate, half), activated_cell, hidden)
    if backward_cache:
        d_z, tape = backward_cache
        input_term *= 1 - input_gate
        forget_term *= 1 - forget_gate
        output_term = hidden * (1 - output_gate)
        d_z[:, 0], d_z[:, 1], d_z[:, 2], d_z[:, 3] = (
            input_term,
            forget_term,
            input_gate * derivative(candidate),
            output_term,
        )
        tape[0], tape[1] = prev_cell, cell
        np.add(
            output_gate * derivative(activated_cell),
            output_term * tiled_peepholes[2],
            tape[2],
        )
        np.add(
            forget_gate + input_term * tiled_peepholes[0],
            forget_term * tiled_peepholes[1],
            tape[3],
        )
    prev_cell[...] = cell


def lstm(layer: Layer, weights: Tensors, x: Sequences, mode: PassConfig):
    """Run a peephole LSTM (Graves 2013) and output the final hidden state of each sequence.

    Sequences are sorted longest first, so those still active at a timestep form a prefix and need no padding.
    Each timestep uses one matrix multiplication. Everything else, including local derivatives, runs in small chunks.
    """
    is_narrow = x.vectors.shape[1] + layer.n_out <= NARROW_LSTM
    if (
        is_narrow
        and layer.activation == "softsign"
        and x.vectors.dtype == np.float64
        and len(x.ids)
    ):
        return narrow_lstm(
            weights, *x, mode.training, _UNDERFLOW_THRESHOLDS[x.vectors.dtype]
        )
    recurrent = weights["r"]
    peepholes = weights["p"]
    width = layer.n_out
    order = np.argsort(-x.lengths, kind="stable")
    starts = (np.cumsum(x.lengths) - x.lengths)[order]
    batch_sizes = np.searchsorted(
        -x.lengths[order], -np.arange(x.lengths.max())
    ).tolist()
    projected = x.vectors @ weights["w"]
    projected += weights["b"]
    # With few active sequences, BLAS is about three times faster when the large matrix is the left operand.
    recurrent_t = np.ascontiguousarray(recurrent.T)
    hidden = np.zeros((len(order), width), projected.dtype)
    timesteps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    step_offsets = np.cumsum(batch_sizes) - batch_sizes
    ids = x.ids[starts[np.arange(len(timesteps)) - step_offsets[timesteps]] + timesteps]
    gate_inputs = projected.reshape(-1, 4, width)
    cells = np.zeros_like(hidden)
    chunk_size = max(1, _CELLS_AT_ONCE // width)
    # Per-token buffers for the backward pass: the four gates' local derivatives and the previous hidden state.
    d_z, prev_hiddens = (
        np.empty((len(ids) * mode.training, *shape), hidden.dtype)
        for shape in ((4, width), (width,))
    )
    tape = np.empty((4, *prev_hiddens.shape), hidden.dtype)
    for offset, n in zip(step_offsets.tolist(), batch_sizes):
        # The initial hidden state is zero, so skip the recurrent term at the first timestep.
        z_recurrent = (
            (recurrent_t @ hidden[:n].T).reshape(4, width, n) if offset else None
        )
        for rows, tokens in _chunk_slices(offset, n, chunk_size):
            z = gate_inputs.take(ids[tokens], 0).swapaxes(0, 1).copy()
            if offset:
                z += np.ascontiguousarray(z_recurrent[:, :, rows]).swapaxes(1, 2).copy()
            if mode.training:
                prev_hiddens[tokens] = hidden[rows]
            backward_cache = (d_z[tokens], tape[:, tokens]) if mode.training else None
            _lstm_cell_step(
                layer, peepholes, z, cells[rows], hidden[rows], backward_cache
            )

    def backward(d_y: np.ndarray, gradients: Tensors):
        prev_cell, cell, d_hidden_d_cell, d_cell_d_prev = tape
        d_hiddens = d_y.T[order]
        d_cells = np.zeros_like(hidden)
        epsilon = _UNDERFLOW_THRESHOLDS[hidden.dtype]
        d_flat = d_z.reshape(len(ids), -1)
        for offset, n in zip(step_offsets[::-1].tolist(), reversed(batch_sizes)):
            for rows, tokens in _chunk_slices(offset, n, chunk_size):
                d_hidden = d_hiddens[rows]
                d_cell = d_cells[rows]
                d_gates = d_z[tokens]
                d_cell_from_hidden = d_hidden_d_cell[tokens]
                d_cell_from_hidden *= d_hidden
                d_cell_from_hidden += epsilon
                d_cell += d_cell_from_hidden
                d_gates *= np.stack([d_cell, d_cell, d_cell, d_hidden], axis=1)
                d_gates += epsilon
                d_cell *= d_cell_d_prev[tokens]
            if offset:
                d_hiddens[:n] = (recurrent @ d_flat[offset : offset + n].T).T

        gradients["p"][:2] = np.einsum("tgw,tw->gw", d_z[:, :2], prev_cell)
        gradients["p"][2] = np.einsum("tw,tw->w", d_z[:, 3], cell)
        np.matmul(
            prev_hiddens[batch_sizes[0] :].T,
            d_flat[batch_sizes[0] :],
            out=gradients["r"],
        )
        d_projected = _sum_rows_by_id(ids, d_flat)
        np.matmul(x.vectors.T, d_projected, out=gradients["w"])
        d_projected.sum(axis=0, out=gradients["b"])
        return d_projected @ weights["w"].T

    return hidden[np.argsort(order)].T, backward


def _sum_rows_by_id(ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Group rows by id and sum them into row ``id`` of the result. Ids with equal counts are processed in one batch."""
    counts = np.bincount(ids)
    order = np.argsort(ids, kind="stable")
    group_offsets = np.cumsum(counts) - counts
    sums = np.empty((len(counts), rows.shape[1]), rows.dtype)
    for count in np.unique(counts):
        group_ids = np.flatnonzero(counts == count)
        sums[group_ids] = rows[
            order[group_offsets[group_ids] + np.arange(count)[:, None]]
        ].sum(axis=0)
    return sums


KERNELS = {
    "dense": dense,
    "conv": conv,
    "pool": pool,
    "embedding": embedding,
    "lstm": lstm,
}
