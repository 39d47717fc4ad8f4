"""Exact substring deduplication (based on Lee et al. 2022) using sharded suffix arrays.

Texts are split into ``passages`` and partitioned by anchor, so identical substrings land in the same shard. Each
shard feeds its passages, batched in corpus order, into tiered ``suffix_arrays`` that compare the actual bytes.
Hashes are only used for partitioning, so the result is exact. ``suffix_index`` persists the arrays between runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm.arrays import (
    to_binary_array,
    size_bounded_slices,
    get_byte_buffer,
    concat_ranges,
    lengths_to_offsets,
    run_starts,
)
from netkiln.llm.documents import document_key, deduplicate_by_key, text_byte_length
from netkiln.llm.passages import MAX_LENGTH, split_passages
from netkiln.llm.suffix_arrays import TieredSuffixArray
from netkiln.llm.tasks import (
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    repartition_shards_round_robin,
    iter_sorted_groups,
    rebatch_by_text_size,
)
from netkiln.runtime import ship_package, task_slots

# Target amount of text whose windows are assigned to each shard.
SHARD_BYTES = 4 << 20

# Input and output schema of a shard. ``text`` is set for passages and null for spans of repeated bytes.
SHARD_SCHEMA = "shard long, doc long, start long, stop long, text binary"

_BATCH_BYTES = 160 << 10
_COMBINE_BUFFER_BYTES = 16 << 20
_ANCHOR_PREFIX_BITS = 31


def partition_and_sort_by_shard(rows: DataFrame, shards: int, *order: str) -> DataFrame:
    return (
        repartition_shards_round_robin(rows, shards)
        .drop("task")
        .sortWithinPartitions("shard", *order)
    )


def _anchor_prefixes(anchors: np.ndarray) -> np.ndarray:
    """Return the high bits of each anchor, which are enough to select passages within a document."""
    return anchors >> 63 - _ANCHOR_PREFIX_BITS


def _duplicate_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: every occurrence of a duplicated value, and all but one occurrence of each."""
    order = np.argsort(values)
    match_indices = np.flatnonzero(np.diff(values[order]) == 0)
    has_next_copy, is_redundant = np.zeros((2, len(values)), bool)
    has_next_copy[order[match_indices]] = is_redundant[order[match_indices + 1]] = True
    return has_next_copy | is_redundant, is_redundant


def _emit_anchors(length: int, shards: int, batches: Batches) -> Iterator[Columns]:
    """Emit packed (anchor, document) pairs for each shard. An anchor's lowest bit flags it as a known repeat."""

    def extract_pairs(batch: pa.RecordBatch) -> np.ndarray:
        passages = split_passages(*get_byte_buffer(batch["text"]), length)
        return np.column_stack(
            [
                passages.anchors & ~1 | passages.periodic,
                batch["doc"].to_numpy()[passages.owners],
            ]
        )

    for buffered in batch_by_size(
        map(extract_pairs, rebatch_by_text_size(batches)),
        lambda chunk: chunk.nbytes,
        _COMBINE_BUFFER_BYTES,
    ):
        pairs = np.concatenate(buffered)
        anchors = pairs[:, 0] >> 1
        is_duplicate, is_redundant = _duplicate_masks(anchors)
        pairs[:, 0] |= is_duplicate
        # One copy is enough to match documents in other tasks. Spread the rest to avoid skew from hot anchors.
        shard_ids = (
            np.where(is_redundant, np.arange(len(anchors)) >> 6, anchors) % shards
        )
        order = np.argsort(shard_ids, kind="stable")
        shard_starts = run_starts(shard_ids[order])
        yield shard_ids[order][shard_starts], to_binary_array(
            pairs[order].ravel(), 2 * np.append(shard_starts, len(order))
        )


def _filter_repeated_anchors(batches: Batches) -> Iterator[Columns]:
    for _, group in iter_sorted_groups(batches, "shard"):
        packed = np.concatenate([get_byte_buffer(batch["pairs"])[0] for batch in group])
        anchors, docs = packed.view(np.int64).reshape(-1, 2).T
        is_repeated = _duplicate_masks(anchors >> 1)[0] | (anchors & 1 > 0)
        yield docs[is_repeated], _anchor_prefixes(anchors[is_repeated])


def _find_repeated_anchors(documents: DataFrame, length: int, shards: int) -> DataFrame:
    """Return, as ``marks``, the prefixes of each ``doc``'s anchors that occur more than once in the corpus.

    Only passages with one of these anchors can contain a repeat.
    """
    # Shard assignment depends on row order, so sort to keep it deterministic across task retries.
    texts_df = documents.select(
        document_key(), text_byte_length()
    ).sortWithinPartitions("doc", "text")
    pairs_df = map_batches(
        texts_df, partial(_emit_anchors, length, shards), "shard long, pairs binary"
    )
    marks_df = map_batches(
        partition_and_sort_by_shard(pairs_df, shards),
        _filter_repeated_anchors,
        "doc long, mark int",
    )
    return (
        marks_df.repartition("doc")
        .groupBy("doc")
        .agg(F.collect_list("mark").alias("marks"))
    )


def _build_span_rows(
    docs: np.ndarray, starts: np.ndarray, stops: np.ndarray, shards: int
) -> Columns:
    """Build rows from spans sorted in corpus order, merging spans that overlap or are adjacent."""
    is_boundary = np.ones(len(docs) + 1, bool)
    is_boundary[1:-1] = (docs[1:] != docs[:-1]) | (starts[1:] > stops[:-1])
    docs = docs[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return (docs ^ starts) % shards, docs, starts, stops, pa.nulls(len(docs))


def _emit_passages(length: int, shards: int, batches: Batches) -> Iterator[Columns]:
    """Emit passages keyed by shard, filtered to the document's ``marks`` if that column is present.

    Identical passages are combined map-side: only the earliest is shuffled with its text, and the rest are emitted
    as spans. Even a passage shared by a third of the corpus therefore reaches its shard only about once per task.
    """

    def iter_passage_batches() -> Batches:
        for batch in rebatch_by_text_size(batches):
            data, offsets = get_byte_buffer(batch["text"])
            candidates = split_passages(data, offsets, length)
            if "marks" in batch.column_names:
                candidates = candidates.select(
                    np.isin(
                        _anchor_prefixes(candidates.anchors),
                        batch["marks"].flatten().to_numpy(),
                    )
                )
            for passages in map(
                candidates.select,
                size_bounded_slices(candidates.windows + length, _BATCH_BYTES),
            ):
                sizes = passages.windows + length - 1
                starts = passages.starts - offsets[passages.owners]
                texts = to_binary_array(
                    data[concat_ranges(passages.starts, sizes)],
                    lengths_to_offsets(sizes),
                )
                columns = [
                    passages.anchors % shards,
                    batch["doc"].take(passages.owners),
                    starts,
                    starts + sizes,
                    texts,
                ]
                yield pa.record_batch(
                    columns, ["shard", "doc", "start", "stop", "text"]
                )

    for buffered in batch_by_size(
        iter_passage_batches(), lambda chunk: chunk.nbytes, _COMBINE_BUFFER_BYTES
    ):
        rows = pa.concat_batches(buffered).sort_by(
            [("doc", "ascending"), ("start", "ascending")]
        )
        is_first = np.zeros(len(rows), bool)
        is_first[
            np.unique(rows["text"].dictionary_encode().indices, return_index=True)[1]
        ] = True
        yield rows.filter(is_first).columns
        yield _build_span_rows(
            *(rows[name].to_numpy()[~is_first] for name in ("doc", "start", "stop")),
            shards,
        )


def shard_passages(
    keyed_df: DataFrame, length: int, shards: int, marks_df: DataFrame | None = None
) -> DataFrame:
    """Split the output of ``deduplicate_by_key`` into passages and spans in ``SHARD_SCHEMA``.

    If ``marks_df`` is given, only passages with a marked anchor are included.
    """
    texts_df = keyed_df.select("doc", "row.text").select("doc", text_byte_length())
    candidates_df = texts_df if marks_df is None else texts_df.join(marks_df, "doc")
    return map_batches(
        candidates_df, partial(_emit_passages, length, shards), SHARD_SCHEMA
    )


def scan_shard(
    index: TieredSuffixArray, shards: int, rows: Batches
) -> Iterator[Columns]:
    """Add a shard's passages to ``index`` in batches and yield the repeated spans. Rows must be in corpus order."""

    def iter_slices() -> Batches:
        for batch in rows:
            sizes = np.diff(get_byte_buffer(batch["text"])[1])
            yield from (
                batch[row_slice]
                for row_slice in size_bounded_slices(sizes, _BATCH_BYTES // 4)
            )

    for batch in map(
        pa.concat_batches,
        batch_by_size(iter_slices(), lambda chunk: chunk["text"].nbytes, _BATCH_BYTES),
    ):
        yield batch.filter(batch["text"].is_null()).columns
        if len(passages := batch.filter(batch["text"].is_valid())):
            text, offsets = get_byte_buffer(passages["text"])
            seen = index.add(text, offsets)
            window_counts = np.diff(offsets) - index.depth + 1
            starts = concat_ranges(passages["start"].to_numpy(), window_counts)[seen]
            yield _build_span_rows(
                passages["doc"].to_numpy().repeat(window_counts)[seen],
                starts,
                starts + index.depth,
                shards,
            )


def _scan_shards_from_scratch(
    length: int, shards: int, batches: Batches
) -> Iterator[Columns]:
    for _, rows in iter_sorted_groups(batches, "shard"):
        yield from scan_shard(TieredSuffixArray(length), shards, rows)


def with_merged_spans(keyed_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return each document with its spans merged into maximal intervals.

    With starts and stops sorted independently, an interval ends wherever the i-th stop is less than the next start.
    """
    starts, stops = F.col("starts"), F.col("stops")
    endpoints_df = (
        spans_df.select("doc", "start", "stop")
        .repartition("doc")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list("stop")).alias("stops"),
        )
    )
    merged_df = endpoints_df.select(
        "doc",
        F.filter(
            starts,
            lambda start, i: F.coalesce(F.get(stops, i - 1) < start, F.lit(True)),
        ).alias("start"),
        F.filter(
            stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
        ).alias("stop"),
    )
    repeats = F.coalesce(F.arrays_zip("start", "stop"), F.array())
    return keyed_df.join(merged_df, "doc", "left").select(
        F.col("row").alias("document"), repeats.alias("repeats")
    )


def validate_length(length: int) -> None:
    if not 1 <= length <= MAX_LENGTH:
        raise ValueError(f"the length must be from 1 to {MAX_LENGTH}, not {length}")


def find_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """Return each ``document`` as a struct, with its ``repeats`` as maximal (``start``, ``stop``) byte ranges.

    A byte is repeated if it is part of a substring of ``length`` bytes that also occurs earlier, either in a document
    with a smaller ``doc_id`` or in the same document. Matches may overlap but never cross document boundaries. A
    first pass shuffles only the anchors, so passages with a unique anchor never reach the suffix arrays.

    Null, empty and short texts have no repeats, and long texts are not truncated. Rows are deduplicated by
    ``doc_id``, keeping the longest text. Rows with a null id are deduplicated by text and ordered last. Other
    columns are preserved regardless of their names, and empty input returns an empty result.
    """
    validate_length(length)
    total_bytes = documents.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    shards = max(
        task_slots(documents.sparkSession), math.ceil(total_bytes / SHARD_BYTES)
    )
    keyed_df = deduplicate_by_key(documents)
    # Both joins reuse the same exchange, so the document text is only shuffled once.
    passages_df = shard_passages(
        keyed_df, length, shards, _find_repeated_anchors(documents, length, shards)
    )
    scan_fn = partial(_scan_shards_from_scratch, length, shards)
    return with_merged_spans(
        keyed_df,
        map_batches(
            partition_and_sort_by_shard(passages_df, shards, "doc", "start"),
            scan_fn,
            SHARD_SCHEMA,
        ),
    )


def _remove_spans(
    texts: pa.Array, repeats: pa.Array, whole_characters: bool
) -> pa.Array:
    cleaned_texts = []
    for text, spans in zip(texts, repeats.to_pylist()):
        content = text.as_py()
        starts, stops = [0, *(span["stop"] for span in spans)], [
            *(span["start"] for span in spans),
            None,
        ]
        parts = (content[start:stop] for start, stop in zip(starts, stops))
        if whole_characters:
            parts = (part.decode(errors="ignore").encode() for part in parts)
        cleaned_texts.append(b"".join(parts) if spans else content)
    return pa.array(cleaned_texts, pa.binary())


def deduplicated_bytes(spark: SparkSession, whole_characters: bool = False) -> Column:
    """Return a column of the text bytes outside the repeated spans, for use on the output of ``find_repeats``.

    If ``whole_characters`` is set, characters that partially overlap a span are dropped as well.
    """

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return _remove_spans(texts, repeats, whole_characters)

    ship_package(spark)
    return remove_spans_udf(F.col("document.text").cast("binary"), "repeats")


def remove_repeats(repeats_df: DataFrame) -> DataFrame:
    """Return the documents from ``find_repeats`` with repeated spans removed from ``text``, which may become empty.

    Characters that partially overlap a span are removed too, so the text remains valid UTF-8. Null texts stay null.
    """
    text = deduplicated_bytes(repeats_df.sparkSession, whole_characters=True).cast(
        "string"
    )
    return repeats_df.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")
