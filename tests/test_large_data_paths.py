"""Tests that the large-data code paths produce the same results as the small-data paths.

Each test lowers a size threshold so that a small input exceeds it.
"""

from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from netkiln.nn import presets
from netkiln.nn.model import distribute_embedding, init_model
from netkiln.operators import encoding, joins, vector_sums
from netkiln.operators.encoding import encode_examples
from netkiln.operators.numbering import with_group_index, with_lookback
from netkiln.operators.scoring import predict_classes, predict_text
from netkiln.plans import examples, inputs, runs, scoring, streams, text, training
from netkiln.runtime import materialize, create_small_df
from netkiln.sources.models import load_model, save_model
from netkiln.training import recipes, shallow
from netkiln.training.descent import MaterializedBatches, run_gradient_descent
from netkiln.training.fit import fit_network
from netkiln.training.log import TrainingLog
from netkiln.training.shares import Schedule
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query
from tests.test_against_sql import REFERENCE_SQL_BY_QUERY


@pytest.mark.parametrize(
    "query",
    [
        text.encode_tokens,
        text.encode_labels,
        text.vocabulary_coverage,
        examples.line_numbering,
        runs.worker_drift,
        runs.update_stats,
        runs.parameter_histograms,
        runs.diverged_runs,
        streams.stream_unknown_word_rate,
    ],
)
def test_salted_join_fallback_matches_reference_sql(spark, odd_dir, monkeypatch, query):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr("netkiln.operators.encoding.TOKEN_BROADCAST_BYTES", 0)
    assert_same_rows(
        query(spark, odd_dir), run_duckdb_query(odd_dir, REFERENCE_SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize(
    "query", [streams.stream_loss_windows, streams.stream_image_ingest]
)
def test_streams_with_rocksdb_state_store_match_reference_sql(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr("netkiln.streaming.replay.HEAP_STATE_INPUT_BYTES", 0)
    assert_same_rows(
        query(spark, odd_dir), run_duckdb_query(odd_dir, REFERENCE_SQL_BY_QUERY[query])
    )


def test_regressor_too_large_to_inline_matches_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("netkiln.operators.scoring.INLINE_WEIGHTS", 0)
    assert_same_rows(
        scoring.predict_values(spark, odd_dir),
        run_duckdb_query(odd_dir, REFERENCE_SQL_BY_QUERY[scoring.predict_values]),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(9000).withColumn(
        "key", F.when(F.col("id") < 8000, 0).otherwise(F.col("id"))
    )
    joined = joins.salted_join(
        skewed_df, session.range(9000).toDF("key"), ["key"], spread_by="id"
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 3500


def test_group_index_handles_skew_and_is_independent_of_partitioning(spark):
    df = spark.range(5000).withColumn("group", F.when(F.col("id") % 10 > 0, "hot"))
    numbered = with_group_index(df.repartition(7), ["group"], [F.desc("id")], "place")
    expected = {
        "row_index": F.row_number().over(Window.orderBy("group", F.desc("id"))) - 1,
        "place": F.row_number().over(Window.partitionBy("group").orderBy(F.desc("id")))
        - 1,
    }
    assert_same_rows(numbered, df.withColumns(expected))
    assert (
        numbered.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1500
    )


@pytest.mark.parametrize(
    ("depth", "block_bits"), [(1, [0]), (3, [2]), (3, [5]), (9, [3]), (2, [3, 6])]
)
def test_blockwise_lookback_matches_single_window(spark, depth, block_bits):
    with_gaps = (
        spark.range(-300, 300)
        .filter(F.xxhash64("id") % 3 != 0)
        .withColumn("group", F.xxhash64("id", "id") % 2)
    )

    def build_columns(window):
        return {"seen": F.collect_list("id").over(window.rowsBetween(-depth, 0))}

    expected = with_gaps.withColumns(
        build_columns(Window.partitionBy("group").orderBy("id"))
    )
    assert_same_rows(
        with_lookback(with_gaps, ["group"], ["id"], depth, build_columns, block_bits),
        expected,
    )


@pytest.fixture(scope="module")
def reviews(spark, tiny_dir):
    classifier = inputs.review_classifier(spark, tiny_dir)
    encoded = encode_examples(
        inputs.corpus_examples(spark, tiny_dir), classifier.words, classifier.labels
    )
    return classifier.model, materialize(encoded)


def test_distributed_embedding_trains_saves_and_scores_like_broadcast_embedding(
    spark, reviews, monkeypatch, tmp_path
):
    (model, encoded), schedule = reviews, Schedule(batch_size=7, rounds=2)
    expected = fit_network(encoded, model, schedule)
    monkeypatch.setattr("netkiln.nn.model.GROUP_EMBEDDING_BYTES", 1 << 19)
    monkeypatch.setattr("netkiln.training.blocks.BLOCK_BYTES", 1 << 19)
    log = TrainingLog(spark, str(tmp_path / "log"))
    fit = fit_network(encoded, distribute_embedding(spark, model), schedule, log=log)
    np.testing.assert_allclose(fit.rounds, expected.rounds, rtol=1e-10)
    assert log.iterations().agg(F.sum("n_examples")).first()[0] == encoded.count()

    save_model(spark, fit.model, str(tmp_path / "model"))
    loaded = load_model(spark, str(tmp_path / "model"))
    rows = [
        np.frombuffer(row.weights + row.updater_state)
        for row in sorted(loaded.embedding.rows.collect())
    ]
    np.testing.assert_allclose(
        rows,
        expected.model.network.split_embedding()[1].reshape(len(rows), -1),
        atol=1e-12,
    )
    assert_same_rows(
        predict_classes(loaded, encoded), predict_classes(expected.model, encoded)
    )


def test_distributed_embedding_resumes_from_checkpoint(spark, reviews, tmp_path):
    (model, encoded), schedule = reviews, Schedule(
        batch_size=16, workers=3, interleaved=True
    )
    log = TrainingLog(spark, str(tmp_path), checkpoint_every=1)
    train = partial(
        fit_network, encoded, distribute_embedding(spark, model), schedule, log=log
    )
    assert not train(stop_after=(0, 0)).finished
    np.testing.assert_allclose(
        train().rounds, fit_network(encoded, model, schedule).rounds, rtol=1e-10
    )


def test_catalog_save_and_load_does_not_collect_weights(spark, tiny_dir, monkeypatch):
    for name in ("_assemble", "weights_table"):
        monkeypatch.delattr(f"netkiln.sources.models.{name}")
    assert scoring.model_save_load(spark, tiny_dir).count() > 0


def test_scoring_reuses_broadcasts_until_released(spark, tiny_dir):
    def list_broadcast_files():
        return set(Path(spark.sparkContext._temp_dir).iterdir())

    classifier = inputs.review_classifier(spark, tiny_dir)
    texts = inputs.tokenized_incoming(spark, tiny_dir)
    files_before = list_broadcast_files()
    for _ in range(3):
        predict_text(classifier, texts).collect()
    assert len(list_broadcast_files() - files_before) == 2
    classifier.release()
    assert not list_broadcast_files() - files_before


def test_token_index_handles_hash_collisions():
    index = encoding._TokenIndex(
        pa.table({"token": ["b", "a", "c"], "value": [2, 3, 4]}), default=1
    )
    index._hashes[:] = encoding._hashes(pa.array(["a"]))
    assert index.look_up(pa.array([["a", "z"], []])).to_pylist() == [[3, 1], []]


def test_extended_embedding_is_distributed_above_broadcast_threshold(
    spark, odd_dir, monkeypatch
):
    classifier = inputs.review_classifier(spark, odd_dir)
    corpus = inputs.corpus_examples(spark, odd_dir)
    in_memory = recipes.extend_text_classifier(classifier, corpus)
    monkeypatch.setattr("netkiln.nn.model.EMBEDDING_BROADCAST_BYTES", 0)
    distributed = recipes.extend_text_classifier(classifier, corpus)
    assert (
        distributed.model.embedding
        and not in_memory.model.embedding
        and distributed.model.spec == in_memory.model.spec
    )
    texts = inputs.tokenized_incoming(spark, odd_dir)
    assert_same_rows(predict_text(distributed, texts), predict_text(in_memory, texts))


def test_term_ids_are_preserved_with_joined_vocabulary_and_distributed_embedding(
    spark, monkeypatch
):
    rows = [(1, "pos", ["good", "tea"]), (2, "neg", ["bad"]), (3, "neg", [])]
    texts = create_small_df(spark, rows, "id long, label string, tokens array<string>")
    classifier = recipes.build_text_classifier(
        texts, embedding=2, hidden=2, precision="float64"
    )
    expected = collect_rows(predict_text(classifier, texts, ids="term_ids"))
    monkeypatch.setattr(encoding, "TOKEN_BROADCAST_BYTES", 0)
    distributed = replace(
        classifier, model=distribute_embedding(spark, classifier.model)
    )
    assert_same_rows(predict_text(distributed, texts, ids="term_ids"), expected)


def test_network_too_large_to_broadcast_is_rejected(spark):
    with pytest.raises(ValueError, match="too large"):
        init_model(spark, presets.text_lstm(10, classes=10**6), seed=0)


def test_tree_aggregation_matches_driver_side_sum(
    spark, reviews, monkeypatch, tmp_path
):
    (model, encoded), schedule = reviews, Schedule(batch_size=7, rounds=2)
    expected = fit_network(encoded, model, schedule)
    monkeypatch.setattr(vector_sums, "COLLECT_BYTES", 0)
    monkeypatch.setattr(vector_sums, "FAN_IN", 2)
    log = TrainingLog(spark, str(tmp_path))
    fit = fit_network(encoded.repartition(3), model, schedule, log=log)
    np.testing.assert_allclose(
        fit.model.network.state, expected.model.network.state, atol=1e-12
    )
    assert log.iterations().agg(F.sum("n_examples")).first()[0] == encoded.count()


def test_datasets_too_large_for_one_task_use_multi_pass_training(
    spark, tiny_dir, monkeypatch
):
    expected = collect_rows(training.per_set_regressors(spark, tiny_dir))
    assert max(shallow.TASK_ROWS) <= shallow.ROWS_PER_BUCKET
    third_largest = sorted(row["examples"] for row in expected)[-3]
    monkeypatch.setattr(shallow, "TASK_ROWS", (third_largest - 1, third_largest - 1))
    monkeypatch.setattr(shallow, "_SETS_PER_WAVE", 2)
    assert_same_rows(training.per_set_regressors(spark, tiny_dir), expected)


@pytest.mark.parametrize("steps", [0, 1, 25])
def test_lookahead_matches_one_pass_per_step(spark, sample_dir, steps):
    df = materialize(
        inputs.dense_examples(spark, sample_dir).select("features", "label")
    )
    initial_network = load_model(spark, sample_dir, "xor_rough").network
    (expected,) = run_gradient_descent(
        MaterializedBatches(df), [initial_network], steps
    )
    np.testing.assert_allclose(
        shallow.fit_shallow_network(df, initial_network, steps).state,
        expected.network.state,
        atol=1e-12,
    )
