"""Tests that the cost of a text depends on its own tokens, not on those of the whole shard or vocabulary."""

import numpy as np
import pyarrow as pa
import pytest

from netkiln.nn import network, presets
from netkiln.nn.model import TaskModel
from netkiln.operators import encoding
from netkiln.runtime import create_small_df
from netkiln.training import averaging


def small_spec(**settings):
    return presets.text_lstm(
        3000, 2, embedding=8, hidden=4, **{"learning_rate": 0.03} | settings
    )


@pytest.mark.parametrize("settings", [{}, {"l2": 0.0}, {"updater": "nesterov"}])
def test_sparse_embedding_updates_match_dense_updates_on_long_shard(
    monkeypatch, settings
):
    rng = np.random.default_rng(0)
    initial_network = network.Network.xavier(
        small_spec(precision="float64", **settings), 0
    )
    initial_network.steps_done = 7
    texts = [
        rng.integers(0, rng.choice([30, 3000]), 1 + row % 6).tolist()
        for row in range(98)
    ]
    shard = pa.record_batch(
        {
            "worker": [0],
            "features": [texts],
            "labels": [[text[0] % 2 for text in texts]],
        }
    )
    body, rows = initial_network.split_embedding()
    original_step = network.Network.step
    rows_per_step = []

    def spy_step(replica, gradient):
        rows_per_step.append(replica.spec.embedding_rows)
        original_step(replica, gradient)

    def train():
        acc = averaging.ReplicaAccumulator(
            TaskModel(body, np.arange(len(rows)), rows), batch_size=4, most_steps=25
        )
        reports = [
            (report["step"], report["n_examples"], report["loss"])
            for report in acc.add(shard, 0)
        ]
        return reports, acc.body(), *acc.words()

    monkeypatch.setattr(network.Network, "step", spy_step)
    monkeypatch.setattr(averaging, "_IDLE_RUN", 40)
    sparse_results = train()
    assert len(rows_per_step) == 25 and max(rows_per_step) <= 4 * 6
    monkeypatch.setattr(averaging, "LONG_SHARE_STEPS", 26)
    for actual, expected in zip(sparse_results, train(), strict=True):
        np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("precision", ["float32", "float64"])
@pytest.mark.parametrize("counts", [[0, 0, 30], [4, 0, 20, 0]])
def test_in_place_merge_matches_merge_rows_for_trained_and_idle_rows(precision, counts):
    rng = np.random.default_rng(0)
    spec = small_spec(precision=precision)
    counts = np.array(counts)
    rows = rng.random((7000, 3, 8)).astype(precision)
    sums = np.zeros((7000, 24 + len(counts)))
    trained_ids = np.array([0, 5, 2047, 2048, 6999])
    sums[trained_ids, :24], sums[trained_ids, 24:] = (
        rng.random((len(trained_ids), 24)),
        counts // 2,
    )
    state = rows.swapaxes(0, 1).copy()
    averaging.merge_rows_in_place(
        spec, 9, counts, state.reshape(3, -1), trained_ids, sums[trained_ids]
    )
    np.testing.assert_array_equal(
        state.swapaxes(0, 1), averaging.merge_rows(spec, 9, counts, rows, sums)
    )


@pytest.mark.parametrize(("bitmap_bits", "joined"), [(1 << 20, 4), (64, 6)])
def test_only_candidate_rare_tokens_are_joined(spark, monkeypatch, bitmap_bits, joined):
    vocabulary = spark.range(2, 2000).selectExpr(
        "concat('w', id) AS token", "int(id) AS token_id"
    )
    texts = [
        ["w1999", *["w2", "w3"] * 50, "other", "w1500", "w1999"],
        ["w4", None],
        [],
        None,
        ["w1000"],
    ]
    expected = [[1999, *[2, 3] * 50, 1, 1500, 1999], [4, 1], [], [], [1000]]
    original_join = encoding.salted_join
    join_input_counts = []

    def spy_join(occurrences, *args):
        join_input_counts.append(occurrences.count())
        return original_join(occurrences, *args)

    monkeypatch.setattr(encoding, "salted_join", spy_join)
    monkeypatch.setattr(encoding, "TOKEN_BROADCAST_BYTES", 4000)
    monkeypatch.setattr(encoding, "_BITMAP_BITS", bitmap_bits, raising=False)
    df = create_small_df(spark, list(enumerate(texts)), "id long, tokens array<string>")
    encoded = encoding.encode_tokens(df, vocabulary)
    assert encoded.columns == ["id", "tokens", "token_ids"]
    assert [row.token_ids for row in sorted(encoded.collect())] == expected
    assert join_input_counts == [joined]
