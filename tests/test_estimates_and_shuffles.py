"""Test approximate and randomized queries: sketches stay within their error bounds, and shuffles are reproducible."""

import numpy as np
import pytest
from netkiln.plans import examples, examples_sql, runs, runs_sql, text, text_sql
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows, run_duckdb_query

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["sample", "odd", "empty"], indirect=True
)


@parametrize_datasets
def test_distinct_ngrams_are_estimated_within_five_percent(spark, tables):
    estimates = sorted(text.approx_vocabulary_size(spark, tables).collect())
    exact_counts = sorted(
        tuple(row.values())
        for row in run_duckdb_query(tables, text_sql.EXACT_NGRAM_COUNTS)
    )
    assert estimates == [
        (n, occurrences, pytest.approx(distinct, rel=0.05))
        for n, occurrences, distinct in exact_counts
    ]


@parametrize_datasets
def test_frequent_tokens_are_all_found(spark, tables):
    exact_counts = {
        row["token"]: row["freq"]
        for row in run_duckdb_query(tables, text_sql.EXACT_TOKEN_COUNTS)
    }
    total = sum(exact_counts.values())
    estimates = text.approx_frequent_tokens(spark, tables).collect()
    assert {token for token, freq in exact_counts.items() if freq >= total / 1000} <= {
        row.token for row in estimates
    }
    for token, estimate, n_tokens in estimates:
        assert (
            n_tokens == total
            and abs(estimate - exact_counts[token])
            <= total / 2000
            <= exact_counts[token]
        )


@parametrize_datasets
@pytest.mark.parametrize(
    ("query", "pools_sql", "percents"),
    [
        (text.approx_length_quantiles, text_sql.EXACT_LENGTHS, 4),
        (runs.approx_weight_quantiles, runs_sql.EXACT_WEIGHTS, 5),
    ],
    ids=["lengths", "weights"],
)
def test_percentile_rank_error_is_within_half_a_percent(
    spark, tables, query, pools_sql, percents
):
    values_by_group = {
        (*row.values(),)[:-1]: np.array(row["pool"])
        for row in run_duckdb_query(tables, pools_sql)
    }
    estimates = query(spark, tables).collect()
    assert len(estimates) == percents * len(values_by_group)
    for *key, pct, size, value in estimates:
        group_values = values_by_group[tuple(key)]
        assert size == len(group_values) and value in group_values
        assert (
            100 * (group_values <= value).mean() >= pct - 0.5
            and 100 * (group_values < value).mean() <= pct + 0.5
        )


def test_train_test_split_preserves_predefined_splits(spark, odd_dir):
    source_splits = {
        row["image_id"]: row["split"]
        for row in brute_force.read_rows(odd_dir, "digit_images")
    }
    assignments = examples.train_test_split(spark, odd_dir).collect()
    assert len(assignments) == len(source_splits)
    for image_id, predefined_split, split in assignments:
        assert predefined_split == (
            source_splits[image_id]
            if source_splits[image_id] in ("train", "test")
            else None
        )
        assert (
            split == predefined_split
            if predefined_split
            else split in ("train", "test")
        )


def test_epoch_shuffles_are_uncorrelated_permutations(spark, sample_dir):
    shuffled_pdf = examples.epoch_shuffle(spark, sample_dir).toPandas()
    positions = shuffled_pdf.pivot(index="image_id", columns="epoch", values="place")
    assert sorted(positions[0]) == sorted(positions[1]) == list(range(len(positions)))
    correlations = np.corrcoef(
        [np.arange(len(positions)), positions[0], positions[1]]
    ) - np.eye(3)
    assert abs(correlations).max() <= 5 / len(positions) ** 0.5


def test_export_contains_every_image_in_full_shuffled_reproducible_batches(
    spark, odd_dir
):
    exported_df = examples.image_export_job(spark, odd_dir)
    expected = run_duckdb_query(odd_dir, examples_sql.DECODED_IMAGES)
    for image in expected:
        image["feature_sum"] = sum(image.pop("pixels")) / 255
    assert_same_rows(exported_df.drop("batch_no"), expected)
    for _, split_pdf in exported_df.toPandas().groupby("split"):
        assert sorted(split_pdf.batch_no) == [
            position // 32 for position in range(len(split_pdf))
        ]
        assert (
            split_pdf.shard_id.nunique() == 1
            or split_pdf[split_pdf.batch_no == 0].shard_id.nunique() > 1
        )
    assert_same_rows(
        examples.image_export_job(spark, odd_dir), collect_rows(exported_df)
    )


def test_export_returns_no_rows_for_empty_input(spark, empty_dir):
    assert examples.image_export_job(spark, empty_dir).collect() == []
