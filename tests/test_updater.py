"""Test that Adam updates in place, using temporary arrays small enough to fit in the CPU cache."""

import tracemalloc

import numpy as np
import pytest

from netkiln.nn import presets
from netkiln.nn.network import apply_updater


@pytest.mark.parametrize("precision", ["float32", "float64"])
def test_adam_matches_reference_formula_with_bounded_memory(precision):
    spec = presets.mlp_regressor(
        updater="adam", learning_rate=0.015, precision=precision
    )
    weights, m, v, g = np.random.default_rng(0).random((4, 100_000)).astype(precision)
    state = np.array([weights, m, v])
    tracemalloc.start()
    apply_updater(spec, state, g, 3)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    m = 0.9 * m + (1 - 0.9) * g
    v = 0.999 * v + (1 - 0.999) * g * g
    weights -= 0.015 / (1 - 0.9**3) * m / (np.sqrt(v / (1 - 0.999**3)) + 1e-8)
    np.testing.assert_array_equal(state, [weights, m, v])
    assert peak_bytes < 300_000
