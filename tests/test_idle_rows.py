"""Test that embedding rows unused in a round still receive all of its optimizer steps, through a faster calculation."""

import numpy as np
import pytest

from netkiln.nn import network, presets
from netkiln.training import averaging

SPEC = presets.text_lstm(
    3, 2, embedding=4, hidden=4, learning_rate=0.03, l2=0.0002, precision="float64"
)


def random_state(n_weights):
    return np.random.default_rng(0).random((3, n_weights)) * [[0.1], [-1e-5], [1e-9]]


def get_state_history(state, steps_done, n_steps):
    history = [state]
    for step_no in range(steps_done + 1, steps_done + n_steps + 1):
        history.append(state := state.copy())
        network.apply_updater(SPEC, state, SPEC.l2 * state[0], step_no)
    return np.array(history[1:])


def assert_same_state(actual, expected):
    for actual_values, expected_values in zip(actual, expected, strict=True):
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=0,
            atol=1e-12 * np.abs(expected_values).max(),
        )


@pytest.mark.parametrize(
    ("steps_done", "counts"),
    [(0, [0] * 24 + [80]), (400, [3, 0, 7, 0, 40]), (5, [0, 9, 0])],
)
def test_unused_rows_match_stepwise_updates_without_calling_updater(
    monkeypatch, steps_done, counts
):
    state = random_state(20_004)
    expected = np.average(
        get_state_history(state, steps_done, len(counts)), axis=0, weights=counts
    )
    for module in (network, averaging):
        monkeypatch.delattr(module, "apply_updater", raising=False)
    averaging.merge_rows_in_place(SPEC, steps_done, np.array(counts), state)
    assert_same_state(state, expected)


def test_rare_term_gets_decay_only_updates_in_replicas_that_did_not_train_it(
    monkeypatch,
):
    state = random_state(4)
    trained_state = 2 * random_state(4)
    counts = np.array([0, 6, 0, 30])
    history = get_state_history(state, 10, len(counts))
    for module in (network, averaging):
        monkeypatch.delattr(module, "apply_updater", raising=False)
    weighted_sums = np.append(10 * trained_state, [0, 0, 0, 10])
    (merged_state,) = averaging.merge_rows(
        SPEC, 10, counts, state[None], weighted_sums[None]
    )
    assert_same_state(
        merged_state, (10 * trained_state + 6 * history[1] + 20 * history[3]) / 36
    )
