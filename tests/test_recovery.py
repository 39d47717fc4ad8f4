"""Tests that interrupted training runs and streams recover to the same results as uninterrupted ones."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from netkiln.cli import main
from netkiln.plans import inputs
from netkiln.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    shared_folder,
    create_small_df,
)
from netkiln.sources import files
from netkiln.sources.commits import KeyedTable, read_table
from netkiln.sources.models import load_model, save_model
from netkiln.sources.tables import TABLES, scan_table
from netkiln.streaming.images import ingest_image_stream
from netkiln.streaming.replay import read_landing_stream
from netkiln.streaming.texts import score_text_stream
from netkiln.training import averaging
from netkiln.training.fit import fit_network
from netkiln.training.log import TrainingLog
from netkiln.training.shares import Schedule
from tests.compare import assert_same_rows
from tests.odd_tables import timestamp_at, make_idx_images_file, make_idx_labels_file

SCHEDULE = Schedule(batch_size=8, rounds=2, seed=1)


def crash_before_commit(monkeypatch, marker: str) -> None:
    """Make the next write of a matching commit marker fail, after all that commit's files are written."""
    original_write_bytes = files.write_bytes

    def fail_once(spark, path, content):
        if marker in path:
            monkeypatch.undo()
            raise OSError("a crash made up for the test")
        original_write_bytes(spark, path, content)

    monkeypatch.setattr(files, "write_bytes", fail_once)


@pytest.fixture(scope="module")
def rows(spark, tiny_dir):
    return materialize(inputs.dense_examples(spark, tiny_dir))


@pytest.fixture(scope="module")
def start(spark, tiny_dir):
    model = load_model(spark, tiny_dir, "xor_wide")
    return type(model)(model.network.with_settings(updater="adam", learning_rate=0.02))


@pytest.fixture(scope="module")
def uninterrupted(rows, start):
    return fit_network(rows, start, SCHEDULE, epochs=2)


def test_uncommitted_checkpoint_is_ignored(
    spark, rows, start, uninterrupted, tmp_path, monkeypatch
):
    log = TrainingLog(spark, str(tmp_path), checkpoint_every=1)
    train = partial(fit_network, rows, start, epochs=2, log=log)
    crash_before_commit(monkeypatch, "_commits/v000000004")
    with pytest.raises(OSError, match="made up"):
        train(SCHEDULE)
    assert (
        len(list(tmp_path.glob("_versions/*/checkpoint"))) == 4
        and len(log.last_checkpoint()[1]["rounds"]) == 3
    )

    fit = train(SCHEDULE)
    np.testing.assert_allclose(
        fit.model.network.state, uninterrupted.model.network.state, atol=1e-12
    )
    np.testing.assert_allclose(fit.rounds, uninterrupted.rounds)
    iterations = log.iterations()
    assert (
        iterations.count()
        == iterations.select("round_no", "worker", "step").distinct().count()
    )
    assert iterations.agg(F.sum("n_examples")).first()[0] == 2 * rows.count()
    with pytest.raises(ValueError, match="was made with"):
        train(Schedule(batch_size=9))


def test_save_and_load_between_epochs_matches_uninterrupted_run(
    spark, rows, start, uninterrupted, tmp_path
):
    save_model(spark, fit_network(rows, start, SCHEDULE).model, str(tmp_path))
    resumed = fit_network(rows, load_model(spark, str(tmp_path)), SCHEDULE)
    np.testing.assert_allclose(
        resumed.model.network.state, uninterrupted.model.network.state, atol=1e-12
    )


def test_retried_tasks_are_not_double_counted(rows, start, uninterrupted, monkeypatch):
    original_map = averaging.map_with_network

    def flaky_map(df, network, func, schema):
        def fail_first_attempt(task, batches):
            yield from func(task, batches)
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 0
            ):
                raise RuntimeError("a task failure made up for the test")

        return original_map(df, network, fail_first_attempt, schema)

    monkeypatch.setattr(averaging, "map_with_network", flaky_map)
    fit = fit_network(rows, start, SCHEDULE, epochs=2)
    np.testing.assert_allclose(
        fit.model.network.state, uninterrupted.model.network.state, atol=1e-12
    )


def test_learning_rate_decays_after_each_plateau_epoch(rows, start):
    fit = fit_network(
        rows,
        start.with_learning_rate(1e-9),
        Schedule(rounds=1),
        epochs=3,
        plateau_decay=0.5,
    )
    assert fit.model.spec.learning_rate == 0.25e-9


def test_stream_counts_texts_exactly_once_after_crash_between_table_commits(
    spark, tiny_dir, tmp_path, monkeypatch
):
    texts = scan_table(spark, tiny_dir, "incoming_texts")
    landing_dir = f"{tmp_path}/landing"
    texts.filter(F.xxhash64("text_id") > 0).write.parquet(landing_dir)
    stream_df = read_landing_stream(spark, landing_dir, "incoming_texts")
    job = score_text_stream(
        stream_df, str(tmp_path), inputs.review_classifier(spark, tiny_dir)
    )
    job.catch_up()
    texts.write.mode("append").parquet(landing_dir)
    crash_before_commit(monkeypatch, "hourly/_commits")
    with pytest.raises(StreamingQueryException, match="made up"):
        job.catch_up()
    job.catch_up()

    expected = (
        inputs.tokenized_incoming(spark, tiny_dir)
        .filter(F.size("tokens") > 0)
        .select("text_id")
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/predictions").select("text_id"), expected
    )
    assert job.result().agg(F.sum("texts")).first()[0] == expected.count()


def test_idx_files_are_paired_across_restarts_and_redelivery_is_idempotent(
    spark, tmp_path
):
    def make_file_row(shard_id, kind, payload):
        return shard_id, kind, "train", "name", timestamp_at(0), payload

    pair = [
        make_file_row(1, "images", make_idx_images_file(2)),
        make_file_row(1, "labels", make_idx_labels_file([4, 4])),
    ]
    mismatched = [
        make_file_row(2, "images", make_idx_images_file(2)),
        make_file_row(2, "labels", make_idx_labels_file([4])),
    ]
    Path(tmp_path, "landing").mkdir()
    job = ingest_image_stream(
        read_landing_stream(spark, f"{tmp_path}/landing", "idx_files"), str(tmp_path)
    )
    snapshots = []
    for batch in ([pair[0], *mismatched], [pair[1]], pair):
        create_small_df(spark, batch, TABLES["idx_files"].schema).write.mode(
            "append"
        ).parquet(f"{tmp_path}/landing")
        job.catch_up()
        snapshots.append([(row.shard_id, row.images) for row in job.result().collect()])
    assert snapshots == [[], [(1, 2)], [(1, 2)]]
    assert [
        row[:2] for row in read_table(spark, f"{tmp_path}/quarantine").collect()
    ] == [(2, "count_mismatch")]


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert scratch_folder(spark, "anything").startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_requires_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
