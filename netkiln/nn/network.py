"""Network weights and updater state, stored in one flat array so that replicas are easy to serialize and average."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

from netkiln.nn.layers import KERNELS, PassConfig, Sequences, Tensors
from netkiln.nn.spec import NetworkSpec

# Nesterov momentum (Sutskever et al. 2013), and Adam's decay rates and epsilon (Kingma and Ba 2015).
_MOMENTUM = 0.9
_BETA1, _BETA2, _EPSILON = 0.9, 0.999, 1e-8

# Weights are updated in chunks that fit in the CPU cache.
_UPDATE_BYTES = 1 << 16
_CACHE_LINE_DOUBLES = 8

# The weights of unused units decay toward zero, as do their moments and the errors on well-learned examples. In
# float32 they or their products would become subnormal, which is many times slower on CPUs, so they are flushed to 0
# below these thresholds, far under the rounding error of any significant value. Decay is slow, so checks are periodic.
_FLUSH_THRESHOLDS = {"value": 1e-12, "velocity": 1e-20, "m": 1e-20, "v": 1e-34}
_ERROR_FLUSH_THRESHOLD = 1e-24
_FLUSH_INTERVAL_STEPS = 32
# float64 has a wider exponent range: thresholds are raised to this power, and the flush interval is multiplied by it.
_THRESHOLD_EXPONENTS = {np.dtype("float32"): 1, np.dtype("float64"): 8}

Inputs = np.ndarray | Sequences


@dataclass
class Network:
    """``state`` has one row per updater slot and one column per weight, in the order of ``spec.tensors``."""

    spec: NetworkSpec
    state: np.ndarray
    steps_done: int = 0

    @classmethod
    def zeros(cls, spec: NetworkSpec) -> Network:
        return cls(spec, np.zeros((len(spec.slots), spec.n_weights), spec.dtype))

    @classmethod
    def xavier(cls, spec: NetworkSpec, seed: int) -> Network:
        """Initialize weights as in Glorot and Bengio 2010. Biases start at 0, except LSTM forget gate biases at 1."""
        network = cls.zeros(spec)
        rng = np.random.default_rng(seed)
        for tensor in spec.tensors:
            values = network.weights[tensor.span]
            if tensor.name != "b":
                fan_sum = sum(tensor.shape[:2]) * math.prod(tensor.shape[2:])
                values[:] = rng.normal(0, math.sqrt(2 / fan_sum), values.size)
            elif spec.layers[tensor.layer].kind == "lstm":
                values.reshape(4, -1)[1] = 1
        return network

    @property
    def weights(self) -> np.ndarray:
        return self.state[0]

    def by_layer(self, flat: np.ndarray) -> list[Tensors]:
        """Split a flat vector of weights or gradients into named tensor views for each layer."""
        layers: list[Tensors] = [{} for _ in self.spec.layers]
        for tensor in self.spec.tensors:
            layers[tensor.layer][tensor.name] = flat[tensor.span].reshape(tensor.shape)
        return layers

    def with_settings(self, **settings) -> Network:
        """Return a copy with the given training settings. Changing the updater resets its state."""
        spec = replace(self.spec, **settings)
        if spec.updater == self.spec.updater:
            return Network(spec, self.state.astype(spec.dtype), self.steps_done)
        network = Network.zeros(spec)
        network.weights[:] = self.weights
        return network

    def split_embedding(self) -> tuple[Network, np.ndarray]:
        """Return views of the network without its embedding and of the embedding rows as [token, slot, width]."""
        n_rows = self.spec.embedding_rows
        width = self.spec.embedding_width
        body = Network(
            replace(self.spec, embedding_rows=0),
            self.state[:, n_rows * width :],
            self.steps_done,
        )
        return body, self.state[:, : n_rows * width].reshape(
            len(self.state), n_rows, width
        ).swapaxes(0, 1)

    def with_embedding(self, rows: np.ndarray) -> Network:
        """Return a copy with the given embedding rows, reversing ``split_embedding``."""
        by_slot = rows.swapaxes(0, 1)
        size = rows.size // len(self.state)
        state = np.empty(
            (len(self.state), size + self.state.shape[1]),
            np.result_type(rows, self.state),
        )
        state[:, :size].reshape(by_slot.shape)[...], state[:, size:] = (
            by_slot,
            self.state,
        )
        return Network(
            replace(self.spec, embedding_rows=len(rows)), state, self.steps_done
        )

    def _forward(
        self, inputs: Inputs, training: bool
    ) -> tuple[list[Inputs], list[Callable]]:
        outputs, backward_fns = [], []
        for index, (layer, weights) in enumerate(
            zip(self.spec.layers, self.by_layer(self.weights))
        ):
            inputs, backward = KERNELS[layer.kind](
                layer, weights, inputs, PassConfig(training, propagate=index > 0)
            )
            outputs.append(inputs)
            backward_fns.append(backward)
        return outputs, backward_fns

    def activations(self, inputs: Inputs) -> list[np.ndarray]:
        """Return each layer's output, with examples (or tokens, for an embedding) on the last axis."""
        *hidden, last = self._forward(inputs, training=False)[0]
        hidden = [
            output.vectors[output.ids].T if isinstance(output, Sequences) else output
            for output in hidden
        ]
        return [*hidden, self._finish(last)]

    def predict(self, inputs: Inputs) -> np.ndarray:
        """Return one row of outputs per example."""
        return self._finish(self._forward(inputs, training=False)[0][-1]).T

    def _finish(self, outputs: np.ndarray) -> np.ndarray:
        return np.exp(_log_softmax(outputs)) if self.spec.classifies else outputs

    def gradient(self, inputs: Inputs, targets: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the mean minibatch loss and its gradient, both excluding the L2 term."""
        outputs, backward_fns = self._forward(inputs, training=True)
        loss, upstream_grad = (
            _cross_entropy if self.spec.classifies else _squared_error
        )(outputs[-1], targets)
        gradient = np.zeros(self.spec.n_weights, self.spec.dtype)
        for backward, layer_grads in zip(
            reversed(backward_fns), reversed(self.by_layer(gradient))
        ):
            upstream_grad = backward(upstream_grad, layer_grads)
        return loss, gradient

    def step(self, gradient: np.ndarray) -> None:
        """Clip ``gradient`` and add the L2 term (except for biases), both in place, then update the weights."""
        if limit := self.spec.gradient_limit:
            np.clip(gradient, -limit, limit, out=gradient)
        for tensor in self.spec.tensors:
            if self.spec.l2 and tensor.name != "b":
                gradient[tensor.span] += self.spec.l2 * self.weights[tensor.span]
        self.steps_done += 1
        apply_updater(self.spec, self.state, gradient, self.steps_done)


def apply_updater(
    spec: NetworkSpec, state: np.ndarray, gradient: np.ndarray, step: int
) -> None:
    """Apply update number ``step`` (1-based) in place to a state of shape [slot, weight]."""
    lr = spec.learning_rate
    chunk_size = _UPDATE_BYTES // state.itemsize
    for start in range(0, len(gradient), chunk_size):
        chunk = slice(start, start + chunk_size)
        g, (weights, *updater_state) = gradient[chunk], state[:, chunk]
        if spec.updater == "sgd":
            weights -= lr * g
        elif spec.updater == "nesterov":
            (velocity,) = updater_state
            velocity *= _MOMENTUM
            velocity -= lr * g
            weights += _MOMENTUM * velocity - lr * g
        else:
            m, v = updater_state
            update, denom = (1 - _BETA1) * g, (1 - _BETA2) * g
            m *= _BETA1
            m += update
            denom *= g
            v *= _BETA2
            v += denom
            np.sqrt(np.divide(v, 1 - _BETA2**step, denom), denom)
            denom += _EPSILON
            np.multiply(m, lr / (1 - _BETA1**step), update)
            update /= denom
            weights -= update
    _flush_tiny_values(spec, state, range(step, step + 1))


def apply_l2_only_steps(
    spec: NetworkSpec, state: np.ndarray, steps: range, counts: list[int] | None = None
) -> None:
    """Apply the given update steps in place to weights whose gradient is only the L2 term.

    Adam's moments then reduce to exponentially decaying sums of the weight and its square. With all constant factors
    folded into the learning rate and epsilon, a step takes 10 passes over the weights instead of 14 and allocates
    nothing. ``counts`` gives the number of leading weights to update at each step, and defaults to all of them.
    """
    counts = counts or [state.shape[1]] * len(steps)
    if spec.updater != "adam" or spec.l2 <= 0 or state.dtype != np.float64:
        for step, count in zip(steps, counts):
            apply_updater(spec, state[:, :count], spec.l2 * state[0, :count], step)
        return
    scales = np.array([[1], [(1 - _BETA1) * spec.l2], [(1 - _BETA2) * spec.l2**2]])
    weights, sums, square_sums, update = rows = _aligned_rows(4, state.shape[1])
    np.multiply(state, 1 / scales, rows[:3])
    for step, count in zip(steps, counts):
        if count != len(weights):
            weights, sums, square_sums, update = rows[:, :count]
        denom_scale = math.sqrt(scales[2, 0] / (1 - _BETA2**step))
        sums *= _BETA1
        sums += weights
        square_sums *= _BETA2
        square_sums += np.square(weights, update)
        np.sqrt(square_sums, update)
        update += _EPSILON / denom_scale
        np.divide(sums, update, update)
        update *= spec.learning_rate * scales[1, 0] / (1 - _BETA1**step) / denom_scale
        weights -= update
    np.multiply(rows[:3], scales, state)
    _flush_tiny_values(spec, state, steps)


def _aligned_rows(count: int, length: int) -> np.ndarray:
    """Allocate uninitialized, cache-line-aligned float64 rows so that no SIMD load or store spans two cache lines."""
    padded_length = length + -length % _CACHE_LINE_DOUBLES
    buffer = np.empty(count * padded_length + _CACHE_LINE_DOUBLES)
    start = -(buffer.ctypes.data // buffer.itemsize) % _CACHE_LINE_DOUBLES
    return buffer[start : start + count * padded_length].reshape(count, padded_length)[
        :, :length
    ]


def _flush_tiny_values(spec: NetworkSpec, state: np.ndarray, steps: range) -> None:
    """Flush near-zero values to 0 if a periodic flush falls within ``steps``."""
    exponent = _THRESHOLD_EXPONENTS.get(state.dtype, 1)
    if -steps.start % (exponent * _FLUSH_INTERVAL_STEPS) < len(steps):
        for slot, values in zip(spec.slots, state):
            values *= np.abs(values) >= _FLUSH_THRESHOLDS[slot] ** exponent


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def _cross_entropy(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    log_p = _log_softmax(logits)
    label_idx = (labels, np.arange(len(labels)))
    grad = np.exp(log_p)
    grad[grad < _ERROR_FLUSH_THRESHOLD ** _THRESHOLD_EXPONENTS.get(grad.dtype, 1)] = 0
    grad[label_idx] -= 1
    return -float(log_p[label_idx].mean()), grad / len(labels)


def _squared_error(
    outputs: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    errors = outputs - targets
    return float(np.square(errors).mean()), errors * (2 / errors.size)
