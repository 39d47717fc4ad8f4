"""Tests for tokenization, token files and sequence packing, using round trips and the tokenizers library as a reference."""

import itertools
import math
from collections import Counter, defaultdict
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from netkiln.llm.arrays import lengths_to_offsets
from netkiln.llm.packing import pack_documents, build_packed_sequences
from netkiln.llm.packing_plan import (
    best_fit_patterns,
    find_exact_fit_patterns,
    plan_sequences,
    sequences_of,
)
from netkiln.llm.patched_blocks import (
    VALUES_PER_BLOCK,
    read_block_headers,
    decode_blocks,
    encode_blocks,
)
from netkiln.llm.plans import load_word_encoder
from netkiln.llm.token_files import TokenFileReader, read_token_files, write_token_files
from netkiln.llm.tokens import TokenEncoder
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_prose

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(0, 9000),
    *(generate_prose(seed, seed) for seed in range(80)),
]
ROWS = [
    *enumerate(TEXTS, start=-4),
    (len(TEXTS), "twice"),
    (len(TEXTS), "twice"),
    (None, "no id"),
]


def encode_texts(encoder: TokenEncoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def encoder():
    return load_word_encoder(end_id=2)


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \t\v'sΣ.1́ ")),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == [[*ids_of(text), 2] for text in texts]


def test_whitespace_preserving_tokenizer_supports_only_full_text_encoding(
    tokenizer_dir,
):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = EDGE_CASE_TEXTS[1:]
    with pytest.raises(ValueError, match="white space"):
        TokenEncoder.from_file(path, end_id=0, by_words=True)
    expected = [
        [*encoding.ids, 0] for encoding in Tokenizer.from_file(path).encode_batch(texts)
    ]
    assert encode_texts(TokenEncoder.from_file(path, end_id=0), texts) == expected


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 900),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
    st.integers(0, 2**32),
)
def test_blocks_round_trip(count, bits, percentile, seed):
    rng = np.random.default_rng(seed)
    values = (
        rng.integers(0, 2**bits, count) >> rng.integers(0, bits + 1, count)
    ).astype(np.uint32)
    encoded, sizes = encode_blocks(values, percentile)
    assert np.array_equal(
        decode_blocks(encoded, lengths_to_offsets(sizes)[:-1])[:count], values
    )


def test_outliers_are_patched_without_increasing_bit_width():
    values = 40_000 + np.arange(VALUES_PER_BLOCK, dtype=np.uint32) % 8
    values[[5, 200]] = 2**32 - 1, 50_000
    encoded, (size,) = encode_blocks(values, percentile=90)
    assert (
        read_block_headers(encoded, np.array([0])).tolist() == [(40_000, 3, 2, 4)]
        and size == 7 + 3 * 32 + 2 * 5
    )


@pytest.fixture(scope="module")
def token_folder(spark, encoder, tmp_path_factory):
    def flaky_encode(texts):
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() == 1
        ):
            raise RuntimeError("a task failure made up for the test")
        return encoder.encode(texts)

    output_dir = tmp_path_factory.mktemp("tokens") / "a folder"
    write_token_files(
        make_documents_df(spark, ROWS[::-1]),
        SimpleNamespace(encode=flaky_encode),
        str(output_dir),
    )
    return output_dir


def test_rows_are_written_exactly_once_in_id_order_after_task_retry(
    spark, token_folder, ids_of
):
    token_ids = [[*ids_of(text), 2] for _, text in ROWS]
    starts = itertools.accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, start, brute_force.id_bytes(doc_tokens))
        for (doc_id, _), start, doc_tokens in zip(ROWS, starts, token_ids)
    ]
    assert (
        read_token_files(spark, str(token_folder)).orderBy("start").collect()
        == expected
    )


def test_block_index_supports_random_access_range_reads(spark, token_folder, ids_of):
    stream = [token for _, text in ROWS for token in [*ids_of(text), 2]]
    manifest = spark.read.parquet(f"{token_folder}/manifest").collect()
    assert len(manifest) > 1
    for file_name, _, n_tokens, token_offset in manifest:
        reader = TokenFileReader(
            pa.BufferReader((token_folder / file_name).read_bytes())
        )
        for start, stop in [
            (0, 0),
            (0, n_tokens),
            (n_tokens // 3, n_tokens // 2),
            (n_tokens - 1, n_tokens),
        ]:
            assert (
                reader.read(start, stop).tolist()
                == stream[token_offset + start : token_offset + stop]
            )
        with pytest.raises(IndexError):
            reader.read(0, n_tokens + 1)


def test_rejects_corrupt_files_and_existing_output(spark, encoder, token_folder):
    content = bytearray(
        max(map(Path.read_bytes, token_folder.glob("*.tokens")), key=len)
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(bytes(content[:-1])))
    # Flip one bit to simulate corruption.
    content[40] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        list(TokenFileReader(pa.BufferReader(bytes(content))).documents())
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, []), encoder, str(token_folder))


def test_empty_input_returns_no_tokens_or_pieces(spark, encoder, tmp_path):
    assert (
        write_token_files(
            make_documents_df(spark, []), encoder, str(tmp_path)
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(make_documents_df(spark, []), encoder, 64).collect() == []


def expand_packing_patterns(patterns) -> list[list[int]]:
    return sorted(
        sorted(pieces.elements())
        for pieces, num_sequences in patterns
        for _ in range(num_sequences)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(data=st.data(), capacity=st.integers(1, 40))
def test_packing_plan_assigns_every_piece_and_exact_fits_need_no_padding(
    data, capacity
):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    sequences = expand_packing_patterns(plan_sequences(counts))
    assert sorted(itertools.chain(*sequences)) == sorted(lengths) and all(
        0 < sum(seq) <= capacity for seq in sequences
    )
    assert all(
        sum(seq) == capacity
        for seq in expand_packing_patterns(find_exact_fit_patterns(counts)[0])
    )

    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining_capacities.append(capacity)
        remaining_capacities[
            remaining_capacities.index(
                min(free for free in remaining_capacities if free >= length)
            )
        ] -= length
    assert sorted(
        capacity - sum(seq)
        for seq in expand_packing_patterns(best_fit_patterns(counts))
    ) == sorted(free for free in remaining_capacities if free < capacity)
    assert len(sequences) <= sum(free < capacity for free in remaining_capacities)


def test_exact_fit_finds_single_pair_and_triple_complements_within_available_counts():
    patterns, residuals = find_exact_fit_patterns(
        np.bincount([99, 97, 3, 90, 5, 5, 72, 8, 9, 11, 60, 25], minlength=101)
    )
    assert expand_packing_patterns(patterns) == [[3, 97], [5, 5, 90], [8, 9, 11, 72]]
    assert np.flatnonzero(residuals).tolist() == [25, 60, 99]


def test_exact_fit_uses_fewer_sequences_than_best_fit_at_scale():
    counts = np.bincount([44, 44, 24, 24, 32, 32], minlength=101) * 10**10
    planned_count, best_fit_count = (
        sum(n for _, n in planner(counts))
        for planner in (plan_sequences, best_fit_patterns)
    )
    assert planned_count == 2 * 10**10 < best_fit_count


def test_exact_fits_are_repacked_only_when_pieces_fit_with_residuals():
    long_residual_counts = np.bincount([74, 25] * 4, minlength=101)
    assert expand_packing_patterns(
        find_exact_fit_patterns(long_residual_counts)[0]
    ) == [[25] * 4]
    assert (
        expand_packing_patterns(plan_sequences(long_residual_counts)) == [[25, 74]] * 4
    )

    counts = (
        np.bincount([740, 250] * 4, minlength=1001)
        + np.bincount([411, 322, 267] * 2, minlength=1001)
    ) * 10**9
    assert (
        sequences_of(plan_sequences(counts))
        == 6 * 10**9
        < sequences_of(best_fit_patterns(counts))
    )


def test_packing_is_lossless_contiguous_and_deterministic(spark, encoder, ids_of):
    documents_df = make_documents_df(spark, ROWS)
    packed_rows = (
        pack_documents(documents_df, encoder, 128)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = [
        piece
        for doc_id, text in ROWS
        for piece in brute_force.pieces(doc_id, [*ids_of(text), 2], 128)
    ]
    assert Counter(row[:5] for row in packed_rows) == Counter(expected)
    assert Counter(packed_rows) == Counter(
        pack_documents(documents_df.repartition(3), encoder, 128).collect()
    )

    tokens_by_sequence = defaultdict(list)
    text_by_id = dict(ROWS)
    for row in packed_rows:
        assert (
            row.offset == len(tokens_by_sequence[row.sequence_id]) <= 128 - row.length
        )
        tokens_by_sequence[row.sequence_id] += [*ids_of(text_by_id[row.doc_id]), 2][
            row.start : row.start + row.length
        ]
    assert (
        len(tokens_by_sequence)
        <= math.ceil(sum(row.length for row in packed_rows) / 128) + 1
    )
    sequences = build_packed_sequences(documents_df, encoder, 128).collect()
    assert {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    } == tokens_by_sequence
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences)
