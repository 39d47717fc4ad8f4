"""Test convolution and pooling against reference implementations, and check for unnecessary array copies."""

import tracemalloc

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from netkiln.nn.layers import PassConfig, conv, pool
from netkiln.nn.spec import Layer


@pytest.mark.parametrize(("examples", "stride"), [(1, 1), (16, 1), (3, 2), (16, 2)])
def test_convolution_matches_reference(examples, stride):
    rng = np.random.default_rng(0)
    layer = Layer("conv", 4, kernel=5, stride=stride, activation="relu")
    x = rng.normal(size=(examples, 12, 20, 2)).T
    filters = rng.normal(size=(4, 2, 5, 5))
    biases = np.arange(4.0)
    windows = sliding_window_view(x, (5, 5), (1, 2))[:, ::stride, ::stride]
    expected = (
        np.einsum("fckl,chwnkl->fhwn", filters, windows) + biases[:, None, None, None]
    )
    actual, _ = conv(layer, {"w": filters, "b": biases}, x, PassConfig(False, False))
    np.testing.assert_allclose(actual, np.maximum(expected, 0), atol=1e-12)


@pytest.mark.parametrize(("kernel", "stride"), [(2, 2), (2, 3), (3, 2)])
def test_max_pool_routes_gradient_to_first_maximum_in_window(kernel, stride):
    x = np.random.default_rng(0).integers(0, 3, (2, 7, 9, 3)).astype(np.float32)
    y, backward = pool(
        Layer("pool", kernel=kernel, stride=stride), {}, x, PassConfig(True, True)
    )
    d_y = np.arange(y.size, dtype=np.float32).reshape(y.shape)
    expected = np.zeros_like(x)
    for (channel, row, column, example), upstream_gradient in np.ndenumerate(d_y):
        top, left = row * stride, column * stride
        window = np.s_[channel, top : top + kernel, left : left + kernel, example]
        assert y[channel, row, column, example] == x[window].max()
        expected[window][divmod(x[window].argmax(), kernel)] += upstream_gradient
    np.testing.assert_array_equal(backward(d_y, {}), expected)


def test_convolution_does_not_copy_output_or_output_gradient():
    layer = Layer("conv", 64, 2, 1, "relu")
    x = np.ones((1, 17, 17, 16))
    d_y = np.ones((64, 16, 16, 16))
    weights, gradients = (
        {"w": np.ones((64, 1, 2, 2)), "b": np.ones(64)} for _ in range(2)
    )
    tracemalloc.start()
    conv(layer, weights, x, PassConfig(True, False))[1](d_y, gradients)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 1.5 * d_y.nbytes
