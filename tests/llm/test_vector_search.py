"""Test exact and approximate vector search against a brute-force reference."""

from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from netkiln.llm.neighbours import (
    compute_pruning_thresholds,
    find_nearest_neighbours,
    prune_candidate_pairs,
)
from netkiln.llm.top_k import exact_top_k, quantize
from netkiln.llm.vector_index import Rotation, build_index
from netkiln.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [
    (None, [1.0, 2.0]),
    (-1, None),
    (-2, [None, 1.0]),
    (-3, [nan, 1.0]),
    (-4, [1.0, inf]),
    (-5, [-inf]),
]


def table(spark, rows, element_type="double"):
    return with_conflicting_columns(
        create_small_df(spark, list(rows), f"id long, vector array<{element_type}>")
    )


def test_quantize_rounds_down_and_nulls_non_finite_values(spark):
    df = table(spark, [(0, [0.51, -0.01, 0.0, nan, inf, None])])
    assert df.select(quantize("vector", 64)).first()[0] == [32, -1, 0, None, None, None]


@pytest.mark.parametrize("largest", [2, 5000, 10**8])
def test_exact_search_matches_brute_force_at_every_magnitude(spark, largest):
    vectors = dict(
        enumerate(
            np.random.default_rng(0).integers(-largest, largest, (200, 6)).tolist()
        )
    )
    queries = {vector_id: vectors[vector_id] for vector_id in range(0, 200, 9)}
    actual_df = exact_top_k(
        table(spark, queries.items(), "long"), table(spark, vectors.items(), "long"), 7
    )
    assert sorted(actual_df.collect()) == brute_force.top_k(queries, vectors, 7)


def test_exact_search_breaks_ties_by_id_across_blocks_and_skips_invalid_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("netkiln.llm.vectors._BLOCK_QUERIES", 4)
    vectors = {vector_id: [3.0, 1.0] for vector_id in range(6, 300)}
    vectors |= {
        0: [0.0, 0.0],
        1: [],
        2: [-4.0],
        3: [1.0, 1.0, 9.0],
        4: [3.0, 1.0],
        5: [4.0, 0.0],
    }
    df = table(
        spark,
        [
            *reversed(vectors.items()),
            *INVALID_VECTORS,
            (5, [4.0, 0.0]),
            (4, [8.0, 8.0]),
        ],
    )
    actual_df = exact_top_k(df.filter("id < 7 OR id IS NULL"), df, 5)
    assert sorted(actual_df.collect()) == brute_force.top_k(
        {vector_id: vectors[vector_id] for vector_id in range(7)}, vectors, 5
    )


def exact(queries, candidates, k):
    return exact_top_k(queries, candidates, k)


def approximate(queries, candidates, k):
    return find_nearest_neighbours(build_index(candidates), queries, k).rows


@pytest.mark.parametrize("search", [exact, approximate])
def test_search_returns_all_candidates_when_fewer_than_k(spark, search):
    vectors = {1: [1.0, 2.0], 2: [-3.0], 3: [1.0, 2.0], 4: [2.0, -5.0, 1.0]}
    df = table(spark, [*vectors.items(), *INVALID_VECTORS, (1, [1.0, 2.0])])
    assert sorted(search(df, df, 20).collect()) == brute_force.top_k(
        vectors, vectors, 20
    )


@pytest.mark.parametrize("search", [exact, approximate])
def test_search_returns_no_rows_without_queries_or_other_candidates(spark, search):
    single_row_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    for queries, candidates in (
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ):
        assert search(queries, candidates, 3).collect() == []


def test_exact_search_raises_when_scores_could_overflow(spark):
    df = table(spark, [(1, [2**40]), (2, [2**40])], "long")
    with pytest.raises(OverflowError):
        exact_top_k(df, df, 1)


def test_pruning_thresholds_drop_borderline_candidates_at_significance_rate():
    squares = np.random.default_rng(0).normal(size=(100_000, 65)) ** 2
    block_ends = np.array([16, 32, 48, 65])
    distance_fractions = squares.cumsum(axis=1)[:, block_ends - 1] / squares.sum(
        axis=1, keepdims=True
    )
    np.testing.assert_allclose(
        (distance_fractions > compute_pruning_thresholds(block_ends, 0.01)).mean(
            axis=0
        )[:-1],
        0.01,
        atol=0.002,
    )


def test_pruning_drops_distant_candidates_early_and_keeps_near_ones():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 128))
    rotation = Rotation(
        np.linalg.qr(rng.normal(size=(129, 129)))[0],
        np.linalg.norm(vectors, axis=1).max(),
    )
    queries = vectors[:20] + 0.5 * rng.normal(size=(20, 128))
    squared_radii = rotation.squared_distances(
        queries, 0.9 * (queries * vectors[:20]).sum(axis=1)
    )
    thresholds = np.outer(
        compute_pruning_thresholds(rotation.block_ends, 0.001), squared_radii
    )
    blocks = [
        rotation.column_blocks(rotated)
        for rotated in (rotation.of_queries(queries), rotation.of_candidates(vectors))
    ]
    assert (
        len(prune_candidate_pairs(blocks[0][:3], blocks[1][:3], thresholds[:3])[0])
        < 0.01 * 20 * 3000
    )
    assert [
        indices.tolist() for indices in prune_candidate_pairs(*blocks, thresholds)
    ] == [list(range(20))] * 2


def compute_recall(actual, expected) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_approximate_search_meets_recall_target_with_exact_scores_on_unequal_norms(
    spark, monkeypatch
):
    monkeypatch.setattr("netkiln.llm.vectors._BLOCK_QUERIES", 60)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 48)).repeat(100, axis=0) + rng.normal(size=(1200, 48))
    vectors = dict(enumerate((matrix * rng.uniform(0.5, 2, (1200, 1))).tolist()))
    df = table(spark, [*vectors.items(), *INVALID_VECTORS, (-10, [0.0] * 48)])
    index = build_index(df, sample_rows=400)
    result = find_nearest_neighbours(
        index, df.filter("id % 10 = 0"), 10, check_queries=40
    )
    actual = sorted(result.rows.collect())
    expected = brute_force.top_k(dict([*vectors.items()][::10]), vectors, 10)

    assert index.sizes.sum() == 1200 and result.probes < len(index.centroids)
    assert result.recall >= 0.95 and compute_recall(actual, expected) >= 0.9
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        [row.score for row in actual],
        [np.dot(vectors[q], vectors[c]) for q, _, c, _ in actual],
    )


def test_skewed_inverted_list_is_split_and_ties_break_by_smallest_id(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(900, 40)).tolist()))
    df = table(spark, (vectors | dict.fromkeys(range(0, 900, 2), [2.0] * 40)).items())
    index = build_index(df)
    assert index.sizes.max() >= 450 > 2 * index.segments.agg(F.max("size")).first()[0]
    actual_df = find_nearest_neighbours(index, df.filter("id = 4"), 4).rows
    assert sorted(actual_df.collect()) == [
        (4, rank, neighbour_id, 160.0)
        for rank, neighbour_id in enumerate([0, 2, 6, 8], 1)
    ]


def test_search_is_widened_when_recall_is_below_target(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(300, 64)).tolist()))
    df = table(spark, vectors.items())
    result = find_nearest_neighbours(
        build_index(df, lists=4), df.filter("id < 9"), 5, min_recall=1, significance=0.9
    )
    expected = brute_force.top_k(
        {vector_id: vectors[vector_id] for vector_id in range(9)}, vectors, 5
    )
    assert result.recall == compute_recall(result.rows.collect(), expected) == 1
