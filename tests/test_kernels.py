"""Tests for the numerical kernels run in tasks, including gradient checks and preset parameter counts."""

import numpy as np
import pyarrow as pa
import pytest

from netkiln.nn import presets
from netkiln.nn.arrow import network_inputs, working_batches
from netkiln.nn.network import Network
from netkiln.nn.spec import Layer, NetworkSpec

SEQUENCES = [[2, 3, 2], [4], [1, 2, 3, 4, 5, 5, 2], [3, 3, 3]]
OVERLAPPING_POOL = (
    Layer("conv", 3, kernel=2, stride=1, activation="softsign"),
    Layer("pool", kernel=3, stride=1),
    Layer("conv", 2, kernel=3, stride=2, activation="relu"),
    Layer("dense", 3, activation="softmax"),
)
LINEAR_LSTM = (
    Layer("embedding", 3),
    Layer("lstm", 4),
    Layer("dense", 3, activation="softmax"),
)
RNG = np.random.default_rng(0)
LABELS = np.array([0, 2, 1, 2])


@pytest.mark.parametrize(
    ("spec", "features", "targets"),
    [
        (
            presets.mlp_regressor(3, (4, 3), 2),
            RNG.normal(size=(4, 3)).tolist(),
            RNG.normal(size=(2, 4)),
        ),
        (
            NetworkSpec((2, 9, 8), OVERLAPPING_POOL),
            RNG.normal(size=(4, 144)).tolist(),
            LABELS,
        ),
        (
            presets.text_lstm(7, 3, embedding=3, hidden=4, precision="float64"),
            SEQUENCES,
            LABELS,
        ),
        (
            presets.text_lstm(7, 3, embedding=3, hidden=4, precision="float64"),
            [[2], [3], [2], [6]],
            LABELS,
        ),
        (NetworkSpec((), LINEAR_LSTM, embedding_rows=7), SEQUENCES, LABELS),
    ],
    ids=[
        "dense",
        "convolutional",
        "recurrent",
        "single tokens",
        "recurrent without activation",
    ],
)
def test_gradient_matches_finite_differences(spec, features, targets):
    network = Network.zeros(spec)
    inputs = network_inputs(spec, pa.array(features))
    network.weights[:] = np.random.default_rng(1).normal(0, 0.5, spec.n_weights)

    def loss_at(delta):
        return Network(spec, network.state + delta).gradient(inputs, targets)[0]

    numerical_gradient = [
        (loss_at(delta) - loss_at(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(spec.n_weights)
    ]
    np.testing.assert_allclose(
        network.gradient(inputs, targets)[1], numerical_gradient, atol=1e-8
    )


def test_sequence_predictions_are_independent_of_batching():
    network = Network.xavier(
        presets.text_lstm(7, 3, embedding=3, hidden=4, precision="float64"), seed=1
    )
    unbatched = [
        network.predict(network_inputs(network.spec, pa.array([ids])))[0]
        for ids in SEQUENCES
    ]
    np.testing.assert_allclose(
        network.predict(network_inputs(network.spec, pa.array(SEQUENCES))),
        unbatched,
        atol=1e-15,
    )


def test_working_batches_cover_each_non_null_row_once():
    lengths = np.random.default_rng(2).integers(0, 400, 3000)
    features = pa.array([[2] * length or None for length in lengths])
    batches = list(working_batches(presets.text_lstm(3, 2), features))
    assert (
        len(batches) > 1
        and sorted(np.concatenate(batches)) == np.flatnonzero(lengths).tolist()
    )


def test_gradient_clipping_bounds_large_values_and_propagates_nan():
    network = Network.zeros(
        presets.mlp_regressor(3, (), learning_rate=1.0, gradient_limit=2.0)
    )
    network.step(np.array([np.nan, np.inf, -1e30, 0.5]))
    np.testing.assert_array_equal(network.weights, [np.nan, -2, 2, -0.5])


def test_preset_parameter_counts():
    assert presets.text_lstm(1000, 2).n_weights == 512 * 1000 + 2_101_762
    assert presets.lenet_strided().n_weights == 131_080
    assert presets.lenet_classic().n_weights == 431_080
    assert presets.mlp_regressor().n_weights == 9


@pytest.mark.parametrize(
    "layers",
    [
        (),
        (Layer("attention", 2), Layer("dense", 2)),
        (Layer("lstm", 2), Layer("dense", 2)),
        (Layer("dense", 2, activation="softmax"), Layer("dense", 2)),
    ],
)
def test_invalid_network_specs_are_rejected(layers):
    with pytest.raises(ValueError):
        NetworkSpec((2,), layers)
