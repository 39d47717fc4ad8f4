"""Tests that short rounds avoid sorting minibatches and copying the arrays exchanged between tasks."""

import numpy as np
import pyarrow as pa
import pytest

from netkiln.nn import arrow, presets
from netkiln.nn.network import Network
from netkiln.training import exchange


def test_array_serialization_is_zero_copy():
    rows = np.random.default_rng(0).random((50, 3, 4))
    payload = (
        rows,
        np.ones(3, np.float32),
        np.arange(5),
        rows[:0],
        rows[::2].swapaxes(0, 1),
        0.25,
    )
    buffers = exchange.pack(payload)
    unpacked = exchange.unpack(serialized := b"".join(buffers))
    for actual, expected in zip(unpacked, payload, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)
    assert any(
        np.shares_memory(np.frombuffer(buffer, np.uint8), rows) for buffer in buffers
    )
    assert np.shares_memory(unpacked[0], np.frombuffer(serialized, np.uint8))
    assert exchange.unpack(b"".join(exchange.pack([{"step": 1}]))) == [{"step": 1}]


def test_only_large_text_minibatches_are_split_into_working_batches(monkeypatch):
    network = Network.xavier(
        presets.text_lstm(9, 2, embedding=32, hidden=24, precision="float64"), seed=0
    )
    texts = pa.array([[2] * 200_000, [3, 4], [5], [6, 7, 8]])
    labels = pa.array([0, 1, 0, 1])
    expected = network.gradient(
        arrow.network_inputs(network.spec, texts[1:]), labels[1:].to_numpy()
    )
    monkeypatch.delattr(arrow, "working_batches")
    np.testing.assert_equal(
        arrow.batch_gradient(network, texts[1:], labels[1:]), expected
    )
    with pytest.raises(NameError, match="working_batches"):
        arrow.batch_gradient(network, texts, labels)
