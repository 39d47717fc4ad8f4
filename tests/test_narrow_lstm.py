"""Tests that the narrow LSTM fast path gives the same outputs and gradients with fewer calls per time step."""

import cProfile
import pstats

import numpy as np
import pytest

from netkiln.nn import layers, presets
from netkiln.nn.network import Network


def make_random_case(lengths, embedding=16, hidden=16):
    rng = np.random.default_rng(0)
    network = Network.zeros(
        presets.text_lstm(50, 3, embedding, hidden, precision="float64")
    )
    network.weights[:] = rng.normal(0, 0.3, len(network.weights))
    sequences = layers.Sequences(rng.integers(0, 50, sum(lengths)), np.array(lengths))
    return network, sequences, rng.integers(0, 3, len(lengths))


def assert_implementations_agree(monkeypatch, network, sequences, labels):
    fast_results = network.predict(sequences), *network.gradient(sequences, labels)
    monkeypatch.setattr(layers, "NARROW_LSTM", 0)
    for actual, expected in zip(
        fast_results, (network.predict(sequences), *network.gradient(sequences, labels))
    ):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-10, atol=1e-13, equal_nan=False
        )


@pytest.mark.parametrize(
    "lengths", [[1], [3, 400, 1, 130, 128, 3], [*range(1, 70)], [2, 3] * 400, [2, 0, 5]]
)
def test_fast_path_matches_general_kernel_for_mixed_lengths(monkeypatch, lengths):
    assert_implementations_agree(monkeypatch, *make_random_case(lengths))


def test_fast_path_avoids_python_calls_per_time_step():
    network, sequences, labels = make_random_case([2000])
    with cProfile.Profile() as profile:
        network.gradient(sequences, labels)
    calls = pstats.Stats(profile).stats.items()
    assert (
        sum(count for (filename, _, _), (count, *_) in calls if "netkiln" in filename)
        < 1000
    )


@pytest.mark.filterwarnings("error")
def test_fast_path_is_numerically_stable_with_saturated_gates(monkeypatch):
    network, sequences, labels = make_random_case(
        [600, *range(1, 32)], embedding=32, hidden=24
    )
    biases = network.by_layer(network.weights)[1]["b"]
    biases[::5], biases[1::7] = -1000, 1000
    with monkeypatch.context() as without_general_kernel:
        without_general_kernel.delattr(layers, "_sigmoid")
        network.gradient(sequences, labels)
    assert_implementations_agree(monkeypatch, network, sequences, labels)
