"""Tests for per-source targets, the splitting tree and source mixing."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from netkiln.llm import mixing
from netkiln.llm.mixing import (
    SplittingTree,
    mix_sources,
    feistel_permute,
    compute_source_targets,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

SOURCE_WEIGHTS = {"hot": 1, "small": 5, "é": 2, None: 1}


@pytest.mark.parametrize(
    ("sizes", "weights", "expected"),
    [
        ([100, 100], [3, 2], [180, 120]),
        ([10, 70, 120], [5, 2, 1], [20, 140, 140]),
        ([0, 100, 100], [5, 0, 1], [0, 0, 200]),
        ([], [], []),
    ],
)
def test_budget_above_epoch_cap_is_redistributed_by_weight(sizes, weights, expected):
    assert compute_source_targets(sizes, weights, budget=1.5, max_epochs=2) == expected


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000])
def test_feistel_permute_returns_key_dependent_permutation(size):
    first, second = (
        feistel_permute(
            np.arange(size), np.full(size, size), np.full(size, key)
        ).tolist()
        for key in (0, 1)
    )
    assert sorted(first) == sorted(second) == list(range(size)) and (
        size < 4 or sorted(first) != first != second
    )


def test_block_assignment_is_balanced_disjoint_and_independent_of_batching():
    tree = SplittingTree(np.array([700, 0, 1, 299]), shards=13, seed=3)

    def assign_blocks(*shard_ranges):
        batches = (pa.record_batch({"id": shard_ids}) for shard_ids in shard_ranges)
        return [
            row
            for columns in tree.deal(batches)
            for row in zip(*(column.tolist() for column in columns))
        ]

    assignments = assign_blocks(range(13))
    assert assignments == assign_blocks(range(5), range(5, 6), range(6, 13))
    assert sorted(row[1:] for row in assignments) == [
        (s, block) for s, n in enumerate(tree.quotas) for block in range(n)
    ]
    assert set(Counter(row[0] for row in assignments).values()) == {76, 77}


def test_shard_block_counts_follow_hypergeometric_distribution():
    leaves = (
        next(SplittingTree(np.array([30, 70]), 5, seed).leaves(range(3, 4)))
        for seed in range(2000)
    )
    counts = np.array([block_counts[0] for _, _, block_counts in leaves])
    assert counts.mean() == pytest.approx(
        6, abs=0.15
    ) and counts.var() == pytest.approx(4.2 * 80 / 99, rel=0.1)


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 6 + ["small", "é", "é", None, None, "unlisted"]
    regular_rows = [
        (i, generate_prose(i, 5 + i % 40), sources[i % 12]) for i in range(720)
    ]
    edge_case_rows = [
        (-i, text, "hot")
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 900)], 1)
    ]
    return (
        regular_rows
        + edge_case_rows
        + regular_rows[:12]
        + [(None, "no id", "small"), (7, "same id, other text", "small")]
    )


def build_mix(documents_df, seed=0):
    return mix_sources(
        documents_df,
        SOURCE_WEIGHTS,
        budget=1.2,
        max_epochs=2,
        block_words=100,
        shard_blocks=30,
        seed=seed,
    )


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark, rows):
    report = build_mix(make_documents_df(spark, rows)).report().collect()
    expected_sizes = Counter(
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in report) == expected_sizes
    rows_by_source = defaultdict(list)
    for row in report:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2 + 1
        )
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1} or epochs <= {1, 2}
    targets = {
        source: source_rows[0].target for source, source_rows in rows_by_source.items()
    }
    assert (
        targets["unlisted"] == 0
        and targets["small"] == 2 * rows_by_source["small"][0].source_size
    )
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row.size for row in report))


def test_shards_match_report_and_are_shuffled_deterministically_by_seed(spark, rows):
    documents_df = make_documents_df(spark, rows)
    mix = build_mix(documents_df)
    shard_rows = sorted(mix.shards().collect())
    assert shard_rows == sorted(
        build_mix(documents_df.repartition(3)).shards().collect()
    )
    assert shard_rows != sorted(build_mix(documents_df, seed=1).shards().collect())

    sampled_words = Counter()
    reported_words = Counter()
    sources_by_shard = defaultdict(list)
    for shard, position, document in shard_rows:
        assert (
            position == len(sources_by_shard[shard])
            and document[:3] in rows
            and document.shard == "extra"
        )
        sources_by_shard[shard].append(document.source)
        sampled_words[document.doc_id] += len(brute_force.words(document.text))
    for row in mix.report().collect():
        reported_words[row.doc_id] += row.taken
    assert sampled_words == reported_words and len(sources_by_shard) > 5
    assert all(len(set(sources[:30])) > 2 for sources in sources_by_shard.values())


@pytest.mark.parametrize("wordless", [[], [(1, None, "hot"), (2, "", None)]])
def test_corpus_without_words_returns_empty_mix(spark, wordless):
    mix = build_mix(make_documents_df(spark, wordless))
    assert mix.shards().collect() == []
    assert sorted(mix.report().collect()) == [
        (doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in wordless
    ]


def test_rejects_too_many_sources(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        build_mix(make_documents_df(spark, rows))
