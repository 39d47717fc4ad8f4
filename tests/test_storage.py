"""Test round trips, validation and failed writes for stored tables, corpora, datasets, vocabularies and models."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from netkiln.functions.text import words
from netkiln.nn import presets
from netkiln.nn.model import init_model
from netkiln.operators.encoding import encode_tokens
from netkiln.operators.vocabulary import (
    build_vocabulary,
    label_vocabulary,
    vocabulary_size,
)
from netkiln.runtime import create_small_df
from netkiln.sources import commits, files
from netkiln.sources.examples import examples_from_arrays, read_examples, write_examples
from netkiln.sources.models import (
    IncompleteModelError,
    load_model,
    save_model,
    weights_table,
)

# Synthetic reviews.
REVIEWS = [
    "pos\tGood movie, good cast!",
    "neg\tBad movie.",
    "pos\tGreat   cast 2024",
    "neg\tbad bad plot\tignored field",
    "pos\tGOOD",
]


def collect_sorted_tuples(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "a location")


def test_overwrite_is_opt_in_and_preserves_existing_files(spark, location):
    Path(location).mkdir()
    Path(location, "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        commits.write_table(spark.range(3), location)
    commits.write_table(spark.range(3), location, overwrite=True)
    commits.write_table(spark.range(2), location, overwrite=True)
    assert (
        commits.read_table(spark, location).count() == 2
        and Path(location, "notes.txt").exists()
    )


def test_failed_write_is_not_visible_to_readers(spark, location):
    failing_df = spark.range(4).filter(F.assert_true(F.col("id") < 3).isNull())
    with pytest.raises(PySparkException):
        commits.write_table(failing_df, location)
    with pytest.raises(FileNotFoundError):
        commits.read_table(spark, location)
    commits.write_table(spark.range(2), location, overwrite=True)
    with pytest.raises(PySparkException):
        commits.write_table(failing_df, location, overwrite=True)
    assert commits.read_table(spark, location).count() == 2


def test_upserts_keep_latest_row_per_key_after_replay_and_compaction(spark, location):
    table = commits.KeyedTable(spark, location, ["key"], compact_after=2)
    for tag, rows in [
        ("a", [(1, 1), (None, 1)]),
        ("b", [(1, 2), (2, 2)]),
        ("c", [(None, 3)]),
        ("d", [(2, None)]),
    ]:
        table.upsert(create_small_df(spark, rows, "key int, value int"), tag)
    table.upsert(create_small_df(spark, [(1, 1)], "key int, value int"), "a")
    assert collect_sorted_tuples(table.read()) == [(1, 2), (2, None), (None, 3)]
    assert len(commits.live_commits(spark, location)) == 2


def test_read_table_merges_all_upserts_and_appends(spark, tmp_path, location):
    table = commits.KeyedTable(spark, location, ["id"])
    table.upsert(spark.range(100).withColumn("value", F.lit("old")))
    table.upsert(spark.range(99, 103).withColumn("value", F.lit("new")))
    assert collect_sorted_tuples(
        commits.read_table(spark, location).groupBy("value").count()
    ) == [("new", 4), ("old", 99)]
    for tag in ("a", "b", "a"):
        commits.append_once(spark.range(2), str(tmp_path / "appended"), tag)
    assert commits.read_table(spark, str(tmp_path / "appended")).count() == 4


def test_overwritten_data_is_hidden_from_parquet_readers_and_listed_for_cleanup(
    spark, location
):
    commits.write_table(spark.range(10), location)
    superseded_dir = commits.current_folder(spark, location)
    assert commits.superseded_folders(spark, location) == []
    commits.write_table(spark.range(7), location, overwrite=True)
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(location)
    assert commits.superseded_folders(spark, location) == [superseded_dir]
    assert spark.read.parquet(commits.current_folder(spark, location)).count() == 7


def test_upsert_rejects_existing_plain_parquet_table(spark, location):
    spark.range(3).write.parquet(location)
    with pytest.raises(FileExistsError, match="another tool"):
        commits.KeyedTable(spark, location, ["id"]).upsert(spark.range(1))


def test_read_examples_reads_only_the_requested_split(spark, location):
    rows = [(1, [0.5], 0, "train"), (2, [0.25], 1, "test")]
    examples_df = create_small_df(
        spark, rows, "id long, features array<double>, label int, split string"
    )
    write_examples(examples_df, location)
    with pytest.raises(FileExistsError):
        write_examples(examples_df, location)
    write_examples(examples_df, location, overwrite=True)
    train_files = list(Path(location).rglob("split=train/*.parquet"))
    assert train_files
    for path in train_files:
        # Corrupt the file so that any read of the train split fails.
        path.write_bytes(b"not parquet")
    assert collect_sorted_tuples(read_examples(spark, location, "test")) == rows[1:]


def test_read_examples_rejects_invalid_schema(spark, location):
    spark.range(1).selectExpr(
        "id", "'pixels' AS features", "1 AS label", "'train' AS split"
    ).write.parquet(location)
    with pytest.raises(ValueError, match="features"):
        read_examples(spark, location, "train")


def test_examples_from_matrices(spark):
    assert collect_sorted_tuples(
        examples_from_arrays(spark, np.eye(2), [[1], [0]])
    ) == [(0, [1, 0], [1]), (1, [0, 1], [0])]
    with pytest.raises(ValueError, match="do not match"):
        examples_from_arrays(spark, np.eye(2), [[1]])


def test_model_round_trip_is_exact_with_or_without_optimizer_state(
    spark, tiny_dir, location
):
    model = load_model(spark, tiny_dir, "review_lstm")
    save_model(spark, model, location)
    loaded = load_model(spark, location).network
    assert (loaded.spec, loaded.steps_done) == (model.spec, 400) and np.array_equal(
        loaded.state, model.network.state
    )
    with pytest.raises(FileExistsError):
        save_model(spark, model, location)
    save_model(spark, model, location, overwrite=True, with_updater=False)
    weights_only = load_model(spark, location).network
    assert (
        np.array_equal(weights_only.weights, loaded.weights)
        and not weights_only.state[1:].any()
        and weights_only.steps_done == 0
    )


def test_load_model_rejects_incomplete_model(spark, tmp_path, location):
    model = init_model(spark, presets.linear_softmax(), seed=0)
    save_model(spark, model, location)
    metadata = files.read_json(
        spark, f"{commits.current_folder(spark, location)}/network.json"
    )
    files.write_json(spark, f"{tmp_path}/partial/network.json", metadata)
    with pytest.raises(IncompleteModelError):
        load_model(spark, f"{tmp_path}/partial")
    weights_table(spark, model.network).filter(
        "slot != 'v' OR chunk = 0"
    ).write.parquet(f"{tmp_path}/partial/weights")
    with pytest.raises(IncompleteModelError):
        load_model(spark, f"{tmp_path}/partial")
