"""Test that training schedules apply at any data size and that training is independent of input partitioning."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from netkiln.jobs.text import train_text_classifier
from netkiln.nn import presets
from netkiln.nn.model import init_model
from netkiln.operators.numbering import with_content_ids
from netkiln.training.fit import fit_network
from netkiln.training.log import TrainingLog
from netkiln.training.shares import Schedule


def make_regression_examples(spark, count):
    return spark.range(count).selectExpr(
        "id", "array(sin(id), cos(id)) AS features", "array(sin(id)) AS label"
    )


@pytest.mark.parametrize("interleaved", [False, True])
def test_round_count_scales_with_row_count_at_fixed_batch_size(
    spark, tmp_path, interleaved
):
    schedule = Schedule(batch_size=4, frequency=2, workers=3, interleaved=interleaved)
    initial_model = init_model(spark, presets.mlp_regressor(), seed=0)
    log = TrainingLog(spark, str(tmp_path))
    for rounds in (1, 10):
        fit = fit_network(
            make_regression_examples(spark, 24 * rounds),
            initial_model,
            schedule,
            log=log,
        )
        assert (fit.epochs, len(fit.rounds), fit.model.network.steps_done) == (
            1,
            rounds,
            2 * rounds,
        )
        assert Counter(
            log.iterations().select("worker", "n_examples").collect()
        ) == dict.fromkeys([(0, 4), (1, 4), (2, 4)], 2 * rounds)
    assert schedule.rounds_for(24 * 10**10) == 10**10


@pytest.mark.parametrize(
    "settings", [{"workers": 3}, {"workers": 3, "interleaved": True}, {"rounds": 4}]
)
@pytest.mark.parametrize("n_examples", [1, 24, 59])
def test_shard_sizes_match_example_assignment(spark, settings, n_examples):
    schedule = Schedule(batch_size=4, frequency=2, **settings)
    assigned_df = spark.range(n_examples).withColumns(schedule.deal("id", n_examples))
    shards = assigned_df.groupBy("round_no", "worker").count().collect()
    assert {shard.round_no for shard in shards} == set(
        range(schedule.rounds_for(n_examples))
    )
    for round_no in range(schedule.rounds_for(n_examples)):
        sizes = Counter(
            shard["count"] for shard in shards if shard.round_no == round_no
        )
        assert (
            schedule.share_sizes(n_examples, round_no) == sizes and sizes.total() <= 3
        )


@pytest.mark.parametrize(
    "settings", [{"workers": 0}, {"rounds": 0}, {"rounds": 2, "interleaved": True}]
)
def test_rejects_invalid_schedules(settings):
    with pytest.raises(ValueError):
        Schedule(**settings)


def test_callback_runs_after_each_epoch_and_can_stop_training(spark):
    calls = []

    def stop_after_second_epoch(epoch):
        calls.append((epoch.number, epoch.examples, epoch.model.network.steps_done))
        return epoch.number == 1

    initial_model = init_model(spark, presets.mlp_regressor(), seed=0)
    fit = fit_network(
        make_regression_examples(spark, 9),
        initial_model,
        Schedule(batch_size=3),
        epochs=5,
        after_epoch=stop_after_second_epoch,
    )
    assert calls == [(0, 9, 3), (1, 9, 6)] and (
        fit.epochs,
        fit.finished,
        len(fit.rounds),
    ) == (2, True, 2)


def test_content_ids_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("netkiln.operators.numbering._COPIES_AT_ONCE", 16)
    df = spark.range(300).select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 50).alias("value")
    )
    first, second = (
        sorted(with_content_ids(df.repartition(n_partitions)).collect())
        for n_partitions in (1, 7)
    )
    assert first == second and len({row.id for row in first}) == 300
    assert Counter(row.value for row in first) == Counter(
        row.value for row in df.collect()
    )
