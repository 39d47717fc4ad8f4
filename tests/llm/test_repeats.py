"""Tests for passage splitting, tiered suffix arrays and duplicate span removal against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from netkiln.llm import repeats
from netkiln.llm.arrays import get_byte_buffer
from netkiln.llm.passages import split_passages
from netkiln.llm.repeats import find_repeats, remove_repeats
from netkiln.llm.suffix_arrays import TieredSuffixArray
from netkiln.llm.suffix_index import SuffixIndex
from netkiln.sources import files
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

repetitive_bytes = st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes)


def windows(text: bytes, length: int) -> list[bytes]:
    return [text[start : start + length] for start in range(len(text) - length + 1)]


def collect_spans_by_id(repeats_df) -> dict:
    return {
        row.document.doc_id: [tuple(span) for span in row.repeats]
        for row in repeats_df.collect()
    }


def expected_spans(rows: list[tuple], length: int) -> dict:
    doc_ids, texts = zip(*rows)
    return dict(
        zip(
            doc_ids,
            brute_force.find_duplicate_spans(
                [(text or "").encode() for text in texts], length
            ),
        )
    )


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(repetitive_bytes, max_size=5), length=st.integers(1, 14))
def test_passages_cover_each_window_once_with_consistent_anchors(texts, length):
    data, offsets = get_byte_buffer(pa.array(texts, pa.binary()))
    covered_windows, anchor_by_window = [], {}
    for text_idx, start, count, anchor, is_periodic in zip(
        *split_passages(data, offsets, length)
    ):
        passage_windows = windows(
            data[start : start + count + length - 1].tobytes(), length
        )
        covered_windows += [(text_idx, window) for window in passage_windows]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in passage_windows
        )
        assert is_periodic or len(set(passage_windows)) == len(passage_windows)
    assert covered_windows == [
        (text_idx, window)
        for text_idx, text in enumerate(texts)
        for window in windows(text, length)
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(
    batches=st.lists(st.lists(repetitive_bytes, min_size=1, max_size=3), max_size=12),
    depth=st.integers(1, 7),
)
def test_tiered_suffix_array_flags_only_previously_seen_windows(batches, depth):
    suffix_array = TieredSuffixArray(depth)
    seen = set()
    for batch in batches:
        passages, expected = [text.ljust(depth, b"\0") for text in batch], []
        for window in (
            window for passage in passages for window in windows(passage, depth)
        ):
            expected.append(window in seen)
            seen.add(window)
        assert (
            suffix_array.add(*get_byte_buffer(pa.array(passages))).tolist() == expected
        )
    assert sum(len(level.suffixes) for level in suffix_array.levels) == len(seen)


def test_levels_merge_like_a_binary_counter_and_stay_sorted():
    suffix_array = TieredSuffixArray(100)
    rng = np.random.default_rng(0)
    for num_batches in range(1, 12):
        suffix_array.add(*get_byte_buffer(pa.array([rng.bytes(4096 + 99)])))
        sizes = [len(level.suffixes) // 4096 for level in suffix_array.levels]
        assert sizes == [bit for bit in (8, 4, 2, 1) if num_batches & bit]
    prefixes = suffix_array.levels[0].prefixes()
    assert (prefixes[:-1] < prefixes[1:]).all()


@pytest.fixture(scope="module")
def rows():
    shared = generate_prose(0, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        shared[:99],
        shared[:100],
        "ab" * 50,
        "ab" * 51,
        "z" * 70_000,
        "é" * 200,
        "é" * 60 + "è",
    ]
    texts += [
        f"{generate_prose(seed, seed)} {shared[seed:]} {generate_prose(-seed, 30)}"
        for seed in range(1, 40)
    ]
    texts += [
        generate_prose(50, 12_000) + shared + generate_prose(50, 200),
        *[generate_prose(60, 50)] * 30,
        shared[150:],
        shared[:150],
    ]
    return list(enumerate(texts, start=-3))


@pytest.mark.parametrize("length", [100, 7])
def test_find_repeats_matches_brute_force_on_edge_cases(
    spark, rows, monkeypatch, length
):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 10_000)
    null_id_row = (None, rows[20][1] + " and more")
    duplicate_id_row = (rows[30][0], "short")
    documents_df = make_documents_df(
        spark, [null_id_row, *rows[::-1], *rows[15:25], duplicate_id_row, null_id_row]
    )
    repeats_df = find_repeats(documents_df, length)
    assert (
        collect_spans_by_id(repeats_df) == expected_spans([*rows, null_id_row], length)
        and repeats_df.count() == len(rows) + 1
    )


def test_persisted_index_finds_duplicates_across_incremental_batches(
    spark, rows, tmp_path
):
    batches = [rows[40:], rows[:20], [], rows[20:40]]
    index_path = str(tmp_path / "an index")
    actual = {}
    SuffixIndex.create(spark, index_path, shards=2)
    for batch_id, batch in enumerate(batches):
        actual |= collect_spans_by_id(
            SuffixIndex.open(spark, index_path).add(
                make_documents_df(spark, batch), batch_id
            )
        )
    assert actual == expected_spans(sum(batches, []), 100)
    with pytest.raises(FileExistsError):
        SuffixIndex.create(spark, index_path, shards=2)


def test_index_add_writes_only_changed_levels(spark, tmp_path):
    def get_level_file_sizes() -> dict[str, int]:
        return {
            path.relative_to(tmp_path).as_posix(): path.stat().st_size
            for path in tmp_path.rglob("*.level")
        }

    index = SuffixIndex.create(spark, str(tmp_path), shards=1)
    index.add(make_documents_df(spark, [(1, generate_prose(1, 5000))]), 1)
    ((large_file, large_size),) = get_level_file_sizes().items()
    index.add(make_documents_df(spark, [(2, generate_prose(2, 200)[:400])]), 2)
    (small_file,) = get_level_file_sizes().keys() - {large_file}
    assert index.superseded_files().collect() == []

    index.add(make_documents_df(spark, [(3, generate_prose(3, 200)[:400])]), 3)
    assert [row.file for row in index.superseded_files().collect()] == [small_file]
    assert (
        len(get_level_file_sizes()) == 3
        and sum(get_level_file_sizes().values()) < 1.1 * large_size
    )


def test_index_add_is_idempotent_after_crash_or_rerun(spark, tmp_path, monkeypatch):
    def raise_write_error(*_):
        raise OSError("a failure made up for the test")

    rows = [
        (1, generate_prose(1, 50)),
        (2, generate_prose(2, 50) + generate_prose(1, 50)),
        (3, generate_prose(2, 50)),
    ]
    index = SuffixIndex.create(spark, str(tmp_path), shards=2)
    first_batch_df = make_documents_df(spark, rows[:2])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "write_bytes", raise_write_error)
        index.add(first_batch_df, 1)
    first_spans = collect_spans_by_id(index.add(first_batch_df, 1))
    assert first_spans | collect_spans_by_id(
        index.add(make_documents_df(spark, rows[2:]), 2)
    ) == expected_spans(rows, 100)
    assert collect_spans_by_id(index.add(first_batch_df, 1)) == first_spans


def test_long_periodic_texts_keep_only_first_period(spark):
    repeats_df = find_repeats(
        make_documents_df(spark, [(1, "a" * 2_000_000), (2, "word " * 400_000)])
    )
    assert collect_spans_by_id(repeats_df) == {1: [(1, 2_000_000)], 2: [(5, 2_000_000)]}


def test_hot_passage_text_is_emitted_once_per_task():
    batch = pa.record_batch(
        {"doc": range(500), "text": [generate_prose(0, 40).encode()] * 500}
    )
    emitted = [
        text
        for *_, column in repeats._emit_passages(100, 8, iter([batch]))
        for text in column.to_pylist()
    ]
    assert len(set(filter(None, emitted))) == len(list(filter(None, emitted))) < 30


def test_remove_repeats_preserves_other_columns_nulls_and_valid_utf8(spark):
    documents_df = make_documents_df(
        spark,
        [(1, "abcdé", "a"), (2, "<abcdè>", "b"), (3, None, None), (4, "abcdé", "d")],
    )
    deduped_df = remove_repeats(find_repeats(documents_df, 5))
    assert deduped_df.columns == documents_df.columns
    assert sorted(row[:4] for row in deduped_df.collect()) == [
        (1, "abcdé", "a", "extra"),
        (2, "<>", "b", "extra"),
        (3, None, None, "extra"),
        (4, "", "d", "extra"),
    ]


def test_empty_input_returns_no_repeats(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
