"""Tests that multi-round barrier stages train and log the same as one Spark job per round, with less overhead."""

import uuid
from contextlib import contextmanager
from functools import partial

import numpy as np
import pytest
from pyspark import TaskContext

from netkiln.nn import presets
from netkiln.nn.model import distribute_embedding, init_model, collect_embedding
from netkiln.sources.models import write_model
from netkiln.training import lockstep
from netkiln.training.fit import fit_network
from netkiln.training.log import MAX_RETAINED_CHECKPOINTS, TrainingLog
from netkiln.training.shares import Schedule
from tests.compare import assert_same_rows
from tests.test_recovery import crash_before_commit
from tests.test_schedules import make_regression_examples


def make_token_examples(spark, count):
    tokens_expr = (
        "transform(sequence(0, id % 6), place -> int(pmod(xxhash64(id, place), 80)))"
    )
    return spark.range(count).selectExpr(
        "id", f"{tokens_expr} AS features", "int(id % 2) AS label"
    )


def make_small_lstm(spark, embedding_rows=90):
    return init_model(
        spark,
        presets.text_lstm(
            embedding_rows, 2, embedding=3, hidden=4, precision="float64"
        ),
        seed=0,
    )


def assert_same_fit(actual, expected):
    np.testing.assert_allclose(actual.rounds, expected.rounds, rtol=1e-10)
    actual_net, expected_net = (
        collect_embedding(fit.model).network for fit in (actual, expected)
    )
    np.testing.assert_allclose(actual_net.state, expected_net.state, atol=1e-11)
    assert (actual_net.spec, actual_net.steps_done) == (
        expected_net.spec,
        expected_net.steps_done,
    )


@contextmanager
def counting_jobs(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(("as_table", "interleaved"), [(False, True), (True, False)])
def test_barrier_stages_match_one_job_per_round(
    spark, tmp_path, monkeypatch, as_table, interleaved
):
    initial_model = (
        distribute_embedding(spark, make_small_lstm(spark))
        if as_table
        else make_small_lstm(spark)
    )
    schedule = Schedule(batch_size=2, frequency=2, workers=5, interleaved=interleaved)

    def train(name):
        log = TrainingLog(
            spark, f"{tmp_path}/{name}", watch_average=True, watched_workers=2, run_id=7
        )
        return (
            fit_network(
                make_token_examples(spark, 61), initial_model, schedule, log=log
            ),
            log,
        )

    monkeypatch.setattr("netkiln.training.shares.STRETCH_ROUNDS", 3)
    fit, log = train("stretches")
    monkeypatch.setattr(lockstep, "RESIDENT_BLOCK_BYTES", 0)
    expected, expected_log = train("rounds")
    assert_same_fit(fit, expected)
    for get_table in (
        TrainingLog.iterations,
        TrainingLog.layer_statistics,
        TrainingLog.average_statistics,
    ):
        assert_same_rows(
            *(
                get_table(run_log).drop("seconds", "logged_at", "stats")
                for run_log in (log, expected_log)
            )
        )


def test_job_count_does_not_grow_with_rounds_per_barrier_stage(spark):
    initial_model = init_model(spark, presets.mlp_regressor(), seed=0)
    schedule = Schedule(2, frequency=1, workers=2)
    with counting_jobs(spark) as get_job_count:
        assert (
            len(
                fit_network(
                    make_regression_examples(spark, 400), initial_model, schedule
                ).rounds
            )
            == 100
        )
    assert get_job_count() < 20


def test_barrier_stage_is_retried_after_task_failure_without_double_counting(
    spark, tmp_path, monkeypatch
):
    original_train = lockstep._train_stretch
    failure_marker = tmp_path / "failed"

    def fail_once(stage, batches):
        for batch in original_train(stage, batches):
            yield batch
            if TaskContext.get().partitionId() == 1 and not failure_marker.exists():
                failure_marker.touch()
                raise RuntimeError("a task failure made up for the test")

    fit_args = (
        make_token_examples(spark, 60),
        make_small_lstm(spark),
        Schedule(batch_size=2, frequency=2, workers=3),
    )
    expected = fit_network(*fit_args)
    log = TrainingLog(spark, f"{tmp_path}/log")
    monkeypatch.setattr(lockstep, "_train_stretch", fail_once)
    assert_same_fit(fit_network(*fit_args, log=log), expected)
    assert failure_marker.exists() and log.iterations().count() == 30


def test_tasks_checkpoint_every_round_and_old_checkpoints_are_pruned(
    spark, tmp_path, monkeypatch
):
    driver_writes = []
    monkeypatch.setattr(
        "netkiln.training.log.write_model",
        lambda *args: driver_writes.append(write_model(*args)),
    )
    log = TrainingLog(spark, str(tmp_path), checkpoint_every=1)
    fit_network(
        make_token_examples(spark, 120),
        make_small_lstm(spark),
        Schedule(2, frequency=2, workers=3),
        log=log,
    )
    assert (len(list(tmp_path.glob("_commits/v*checkpoint"))), len(driver_writes)) == (
        10,
        1,
    )
    assert (
        len(list(tmp_path.glob("_versions/*/checkpoint"))) == MAX_RETAINED_CHECKPOINTS
    )


def test_training_resumes_from_checkpoint_written_by_tasks(
    spark, tmp_path, monkeypatch
):
    train = partial(
        fit_network,
        make_token_examples(spark, 84),
        make_small_lstm(spark),
        Schedule(2, frequency=2, workers=3),
    )
    log = TrainingLog(
        spark, str(tmp_path), checkpoint_every=2, watch_average=True, watched_workers=1
    )
    crash_before_commit(monkeypatch, "_commits/v000000004")
    with pytest.raises(OSError, match="made up"):
        train(log=log)
    assert len(log.last_checkpoint()[1]["rounds"]) == 6

    assert_same_fit(train(log=log), train())
    steps = (
        log.iterations()
        .filter("logged_at IS NOT NULL")
        .select("round_no", "worker", "step")
        .collect()
    )
    assert len(steps) == len(set(steps)) == 42
    assert [
        row["count"]
        for row in log.average_statistics().groupBy("round_no").count().collect()
    ] == [14] * 7
