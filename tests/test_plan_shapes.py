"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from netkiln.plans import examples, inputs, runs, scoring, text
from netkiln.runtime import create_small_df
from netkiln.sources.commits import KeyedTable
from netkiln.training.shares import Schedule, WorkerShards


@pytest.fixture
def plan_of(capsys, monkeypatch):
    """Return a function that captures a DataFrame's explain output.

    Inputs are treated as large so that nothing is repartitioned just to increase parallelism.
    """
    monkeypatch.setattr("netkiln.sources.tables.SMALL_SCAN_BYTES", 0)
    monkeypatch.setattr("netkiln.sources.tables.SMALL_SHUFFLE_BYTES", 0)

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (text.text_tokenize, 1),
        (text.token_ngrams, 1),
        (text.approx_vocabulary_size, 1),
        (text.corpus_dimensions, 2),
    ],
)
def test_each_field_is_tokenized_once_without_python_udfs(
    spark, tiny_dir, plan_of, query, fields
):
    optimized, _, physical = plan_of(query(spark, tiny_dir), "cost").partition(
        "== Physical Plan =="
    )
    assert optimized.count("regexp_replace(") == fields and not re.search(
        "Python|Arrow|Pandas", physical
    )


@pytest.mark.parametrize(
    "query", [text.text_tokenize, text.encode_labels, scoring.predict_vector_classes]
)
def test_row_wise_queries_do_not_shuffle(spark, tiny_dir, plan_of, query):
    assert count_shuffles(plan_of(query(spark, tiny_dir))) == 0


@pytest.mark.parametrize(
    "query", [text.encode_tokens, examples.image_examples, scoring.predict_values]
)
def test_deduplication_uses_partial_aggregation_and_one_shuffle(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert (
        count_shuffles(plan) == 1 and "partial_first" in plan.partition("Exchange")[2]
    )


def test_small_regressor_runs_without_python_udfs(spark, tiny_dir, plan_of):
    assert "Arrow" not in plan_of(scoring.regression_errors(spark, tiny_dir))


def test_filters_and_projections_are_pushed_down(spark, tiny_dir, plan_of):
    assert "pixels" not in plan_of(examples.train_test_split(spark, tiny_dir))
    assert "EqualTo(split,test)" in plan_of(scoring.network_comparison(spark, tiny_dir))


def test_top_misclassifications_are_limited_before_shuffle(spark, tiny_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(runs.worst_mistakes(spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        examples.line_numbering,
        examples.positional_join,
        examples.epoch_shuffle,
        examples.padded_minibatches,
        runs.loss_history,
        runs.update_stats,
        runs.prediction_changes,
    ],
)
def test_plans_have_no_single_partition_exchange_or_cross_join(
    spark, tiny_dir, plan_of, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", plan_of(query(spark, tiny_dir))
    )


def test_round_uses_partition_pruning_and_all_task_slots(spark, tiny_dir, plan_of):
    with WorkerShards(
        inputs.dense_examples(spark, tiny_dir), Schedule(batch_size=2, rounds=3)
    ) as shards:
        round_df = shards.of_round(1)
        assert (
            re.search(r"PartitionFilters: \[.*round_no#\d+L = 1", plan_of(round_df))
            and count_shuffles(plan_of(round_df)) == 0
        )
        assert (
            round_df.select(F.spark_partition_id()).distinct().count()
            == spark.sparkContext.defaultParallelism
        )


def test_lookup_resolves_versions_only_for_requested_keys(
    spark, tmp_path, plan_of, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["day", "channel"])
    schema = "day int, channel string, texts long"
    keys_df = create_small_df(
        spark, [(1, None, 0), (2, "mail", 0), (3, "new", 0)], schema
    )
    table.upsert(
        create_small_df(spark, [(1, None, 1), (1, "mail", 2), (2, "mail", 3)], schema)
    )
    assert set(table.lookup(keys_df).collect()) == {(1, None, 1), (2, "mail", 3)}

    table.upsert(create_small_df(spark, [(1, None, 4), (2, None, 5)], schema))
    assert set(table.lookup(keys_df).collect()) == {(1, None, 4), (2, "mail", 3)}
    after_join, join, before_join = plan_of(table.lookup(keys_df)).partition(
        "BroadcastHashJoin"
    )
    assert join and (count_shuffles(after_join), count_shuffles(before_join)) == (1, 0)

    monkeypatch.setattr("netkiln.operators.joins.BROADCAST_BYTES", 0)
    assert set(table.lookup(keys_df).collect()) == {(1, None, 4), (2, "mail", 3)}


def test_network_comparison_uses_one_arrow_pass_over_smallint_pixels(
    spark, tiny_dir, plan_of
):
    plan = plan_of(scoring.network_comparison(spark, tiny_dir))
    assert plan.count("MapInArrow") == 1 and "array<smallint>" in plan


def test_idx_decoding_does_not_shuffle_pixels(spark, tiny_dir, plan_of):
    after_decoding, _, before_decoding = plan_of(
        examples.idx_decode(spark, tiny_dir)
    ).partition("MapInArrow")
    assert (
        count_shuffles(after_decoding) == 0
        and "pixels" not in before_decoding.partition("\n")[2]
    )


def test_pruned_vocabulary_avoids_global_sort(spark, tiny_dir, plan_of, monkeypatch):
    monkeypatch.setattr("netkiln.operators.numbering.materialize", lambda df: df)
    assert "TakeOrderedAndProject" in plan_of(text.pruned_vocabulary(spark, tiny_dir))
