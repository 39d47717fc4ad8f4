"""Test that a wide LSTM processes sequences in chunks, without allocating full-batch intermediate arrays."""

import tracemalloc

import numpy as np
import pytest

from netkiln.nn import layers, presets
from netkiln.nn.network import Network

WIDTH = 128


def make_random_case(lengths):
    rng = np.random.default_rng(0)
    network = Network.xavier(presets.text_lstm(300, 3, WIDTH, WIDTH), seed=0)
    sequences = layers.Sequences(rng.integers(0, 300, sum(lengths)), np.array(lengths))
    return network, sequences, rng.integers(0, 3, len(lengths))


@pytest.mark.parametrize("sequences_at_once", [1, 7])
def test_results_are_identical_across_chunk_sizes(monkeypatch, sequences_at_once):
    network, sequences, labels = make_random_case([*range(1, 30), 3, 90])
    expected = network.predict(sequences), *network.gradient(sequences, labels)
    monkeypatch.setattr(layers, "_CELLS_AT_ONCE", sequences_at_once * WIDTH)
    np.testing.assert_equal(
        (network.predict(sequences), *network.gradient(sequences, labels)), expected
    )


def test_gradient_peak_memory_is_under_twelve_values_per_token_per_unit():
    network, sequences, labels = make_random_case([20] * 400)
    tracemalloc.start()
    network.gradient(sequences, labels)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes / (len(sequences.ids) * WIDTH * network.state.itemsize) < 12
