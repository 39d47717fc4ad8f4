"""Test that a worker converts its feature vectors from Arrow once rather than once per minibatch."""

from unittest.mock import Mock

import numpy as np

from netkiln.nn import arrow, presets
from netkiln.nn.network import Network
from netkiln.training.averaging import _train_replica


def test_shard_is_converted_once_and_matches_per_minibatch_training(monkeypatch):
    values = np.random.default_rng(0).normal(size=(330, 5))
    features = arrow.lists_from_matrix(values[:, :4])
    labels = arrow.lists_from_matrix(values[:, 4:])
    actual, expected = (
        Network.xavier(presets.mlp_regressor(4, (16,), updater="adam"), seed=0)
        for _ in range(2)
    )
    for start in range(0, len(values), 32):
        expected.step(
            arrow.batch_gradient(
                expected, features.slice(start, 32), labels.slice(start, 32)
            )[1]
        )

    monkeypatch.setattr(
        arrow, "network_inputs", convert_spy := Mock(wraps=arrow.network_inputs)
    )
    reports = _train_replica(actual, features, labels, 32, watched=False)
    np.testing.assert_array_equal(actual.state, expected.state)
    assert [report["n_examples"] for report in reports] == [32] * 10 + [10]
    assert convert_spy.call_count == 1
