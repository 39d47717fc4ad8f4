"""Tests for SimHash fingerprints, pigeonhole Hamming search and connected components against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from netkiln.llm import hamming
from netkiln.llm.components import EDGE_SCHEMA, connected_components
from netkiln.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from netkiln.runtime import create_small_df
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate random walks of a few bit flips per step, a dense cluster, and a skewed group sharing its top 40 bits."""
    rng, fingerprints = random.Random(seed), {0, -1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(8):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(to_signed_int64(value))
    fingerprints |= {
        to_signed_int64(value ^ rng.getrandbits(7) << 30) for _ in range(60)
    }
    return sorted(
        fingerprints
        | {to_signed_int64(value >> 24 << 24 | rng.getrandbits(24)) for _ in range(250)}
    )


def make_fingerprints_df(spark, values):
    return create_small_df(spark, [(value,) for value in values], "fingerprint long")


@pytest.mark.parametrize("shingle_words", [1, 3, 5])
def test_fingerprint_matches_brute_force(shingle_words):
    for text in [*EDGE_CASE_TEXTS, generate_prose(0, 200), "a b a b a b"]:
        assert fingerprint((text or "").encode(), shingle_words) == to_signed_int64(
            brute_force.simhash(text, shingle_words)
        )


def test_fingerprint_does_not_truncate_long_texts_or_words():
    assert fingerprint(b"early " * 200_000 + b"late " * 200_100, 3) == fingerprint(
        b"late late late", 3
    )
    assert fingerprint(b"x" * 1_100_000 + b" y", 3) == to_signed_int64(
        brute_force.simhash("x" * 1_100_000 + " y")
    )


@pytest.mark.parametrize(("partitions", "distance"), [(1, 2), (3, 2), (4, 5)])
def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint(
    partitions, distance
):
    costs = (
        np.random.default_rng(0)
        .exponential(size=(partitions, 50, distance + 2))
        .cumsum(axis=2)
    )
    all_allocations = itertools.product(range(-1, distance + 1), repeat=partitions)
    valid_allocations = [
        np.array(thresholds)
        for thresholds in all_allocations
        if sum(thresholds) == distance - partitions + 1
    ]
    for row_costs, actual in zip(
        costs.swapaxes(0, 1), hamming.allocate_thresholds(costs).T
    ):
        expected = min(
            valid_allocations,
            key=lambda thresholds, row_costs=row_costs: row_costs[
                range(partitions), thresholds + 1
            ].sum(),
        )
        assert actual.tolist() == expected.tolist()


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(0, 2, (2000, 64))
    bits[:, 1::4] = bits[:, [1]]
    groups = hamming.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(np.concatenate(groups)) == list(range(64)) and sorted(
        groups[0]
    ) == list(range(1, 64, 4))


def test_partition_count_decreases_with_fingerprint_count():
    assert [hamming.partition_count(count, 2) for count in (10**3, 10**10)] == [3, 2]


def test_fingerprints_in_hot_bucket_skip_skewed_partition(spark):
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 12_000)
    values[:9000] |= 2**22 - 1
    thresholds = hamming.plan_search(make_fingerprints_df(spark, values), 2).thresholds(
        values
    )
    assert (thresholds.sum(axis=0) == 0).all()
    assert (thresholds[0, :9000] == -1).all() and (thresholds[:, 9000:] == 0).all()


@pytest.mark.parametrize(("distance", "partitions"), [(0, 1), (2, 3), (2, 2), (4, 3)])
def test_hamming_edges_yield_same_components_as_all_pairs_search(
    spark, monkeypatch, distance, partitions
):
    monkeypatch.setattr(hamming, "partition_count", lambda *_: partitions)
    monkeypatch.setattr(hamming, "_TILE_ROWS", 40)
    values = generate_clustered_fingerprints(distance)
    edges = hamming.find_hamming_edges(
        make_fingerprints_df(spark, values), distance
    ).collect()
    assert brute_force.components(values, edges) == brute_force.hamming_components(
        values, distance
    )


def test_skewed_input_with_unequal_thresholds_preserves_components_with_few_edges(
    spark,
):
    random_values = np.random.default_rng(1).integers(0, 2**40, 4000) << 22
    values = np.unique(
        np.concatenate(
            [
                random_values,
                random_values[:500] ^ (1 << 23 | 1 << 61),
                np.arange(512) << 40,
            ]
        )
    )
    close_pairs = np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1)
    )
    assert (
        hamming.plan_search(make_fingerprints_df(spark, values), 2).thresholds(values)
        == 1
    ).any()
    edges = hamming.find_hamming_edges(make_fingerprints_df(spark, values), 2).collect()
    assert brute_force.components(values.tolist(), edges) == brute_force.components(
        values.tolist(), values[close_pairs]
    )
    assert len(edges) < len(close_pairs) / 2


def test_connected_components_on_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *itertools.pairwise(path),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
    ]
    expected = [(node, -150) for node in range(-149, 150)] + [
        (node, 1000) for node in [*range(1001, 1500), 5000]
    ]
    assert (
        sorted(
            connected_components(
                create_small_df(spark, edges * 2, EDGE_SCHEMA)
            ).collect()
        )
        == expected
    )


@pytest.fixture(scope="module")
def rows():
    long_text = generate_prose(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text.upper(),
        *(f"{long_text} {generate_prose(seed, 4)}" for seed in range(25)),
    ]
    base_rows = list(
        enumerate(
            texts + [generate_prose(seed % 20, 40) for seed in range(45)], start=-5
        )
    )
    return (
        base_rows
        + base_rows[3:5]
        + [(None, "one"), (None, "only this row has these words")]
    )


def test_near_duplicate_groups_match_brute_force_on_edge_cases(spark, rows):
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    groups = brute_force.hamming_components(set(fingerprints), 2)
    expected = Counter()
    for (doc_id, _), fp in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in groups[fp] and other_id is not None
        ]
        expected[doc_id, f"{fp:016x}", min(member_ids, default=None)] += 1
    assert max(map(len, groups.values())) > 3
    assert (
        Counter(find_near_duplicate_groups(make_documents_df(spark, rows)).collect())
        == expected
    )

    deduped_df = drop_near_duplicates(documents_df := make_documents_df(spark, rows))
    assert deduped_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        {component for *_, component in expected}
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
