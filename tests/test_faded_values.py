"""Test that long training runs avoid subnormal floats, which CPUs process many times more slowly."""

import numpy as np
import pytest

from netkiln.nn import presets
from netkiln.nn.network import Network


def has_subnormals(values):
    return ((values != 0) & (np.abs(values) < np.finfo(values.dtype).tiny)).any()


@pytest.mark.parametrize(
    ("updater", "precision", "steps"),
    [
        ("adam", "float32", 16000),
        ("nesterov", "float32", 3000),
        ("adam", "float64", 16000),
    ],
)
def test_unused_weights_decay_to_zero_without_becoming_subnormal(
    updater, precision, steps
):
    spec = presets.mlp_regressor(
        4, (4,), updater=updater, learning_rate=0.01, l2=0.5, precision=precision
    )
    network = Network.xavier(spec, seed=0)
    network.state[2:] = 100
    for _ in range(steps):
        network.step(np.zeros_like(network.weights))
        assert not has_subnormals(network.state)
    assert not network.weights.any()


def test_small_and_non_finite_weights_are_not_flushed_to_zero():
    network = Network.zeros(presets.mlp_regressor(3, (), precision="float32"))
    network.weights[:] = expected = np.array([np.nan, np.inf, -1e-10, 0.5], np.float32)
    for _ in range(100):
        network.step(np.zeros_like(expected))
    np.testing.assert_array_equal(network.weights, expected)


def test_saturated_softmax_has_no_subnormal_gradient():
    network = Network.zeros(presets.linear_softmax((1,), 2))
    network.weights[0] = 95
    loss, gradient = network.gradient(np.ones((1, 1), np.float32), np.array([0]))
    assert loss == 0 and not has_subnormals(gradient)
