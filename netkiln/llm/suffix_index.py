"""A persistent index for finding repeated substrings in a corpus that is ingested incrementally, in deliveries.

Each level of a shard's tiered suffix array is an immutable file. A delivery's passages are shuffled to their shards,
where tasks read the levels directly from storage and write only new or merged ones. The index itself is never
shuffled, and each suffix is written O(log n) times across all deliveries.
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm.documents import deduplicate_by_key
from netkiln.llm.repeats import (
    SHARD_SCHEMA,
    partition_and_sort_by_shard,
    validate_length,
    shard_passages,
    scan_shard,
    with_merged_spans,
)
from netkiln.llm.suffix_arrays import SUFFIX_DTYPE, SuffixArray, TieredSuffixArray
from netkiln.llm.tasks import Batches, Columns, map_batches, iter_sorted_groups
from netkiln.runtime import create_empty_df
from netkiln.sources import files
from netkiln.sources.commits import (
    Commit,
    append_once,
    live_commits,
    require_empty_location,
)

# Each delivery stores its repeated spans, plus one row per shard with a null ``doc`` that lists the level files.
_SHARD_INPUT_SCHEMA = f"{SHARD_SCHEMA}, levels array<string>"
_METADATA_FILE = "_index.json"

# Level file layout: text size in bytes, text, suffix offsets.
_HEADER = struct.Struct("<Q")


def _read_level(index_uri: str, file_name: str, depth: int) -> SuffixArray:
    with files.open_in_task(index_uri, file_name) as stream:
        text = stream.read(*_HEADER.unpack(stream.read(_HEADER.size)))
        return SuffixArray(
            np.frombuffer(text, np.uint8),
            np.frombuffer(stream.read(), SUFFIX_DTYPE),
            depth,
        )


def _write_level(index_uri: str, shard: int, level: SuffixArray) -> str:
    """Write a level under a unique file name, so that task attempts cannot overwrite each other's files."""
    file_name = f"levels/{shard}/{uuid.uuid4().hex}.level"
    with files.create_in_task(index_uri, file_name) as stream:
        stream.writelines(
            [
                _HEADER.pack(len(level.text)),
                level.text,
                level.suffixes.astype(SUFFIX_DTYPE, copy=False),
            ]
        )
    return file_name


def _update_shard_levels(
    index_uri: str, length: int, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Scan each shard's passages against the stored levels listed in its first row, and write any changed levels."""
    for shard, shard_batches in iter_sorted_groups(batches, "shard"):
        first_batch = next(shard_batches)
        level_files = first_batch["levels"][0].as_py() or []
        stored_levels = [
            _read_level(index_uri, file_name, length) for file_name in level_files
        ]
        index, passages = TieredSuffixArray(length, stored_levels), itertools.chain(
            [first_batch[first_batch["doc"].null_count :]], shard_batches
        )
        for spans in scan_shard(
            index, shards, (batch.drop_columns("levels") for batch in passages)
        ):
            yield *spans, pa.nulls(len(spans[0]))
        num_unchanged = sum(
            before is after for before, after in zip(stored_levels, index.levels)
        )
        level_files[num_unchanged:] = (
            _write_level(index_uri, shard, level)
            for level in index.levels[num_unchanged:]
        )
        yield [shard], [None], [None], [None], [None], [level_files]


@dataclass(frozen=True)
class SuffixIndex:
    """An index of all ``length``-byte substrings ingested so far, stored at ``location``. Supports a single writer.

    Any substring may recur later, so nothing is evicted and storage is about eight bytes per distinct byte of text.
    Allocate one shard per ``repeats.SHARD_BYTES`` of expected final corpus size.
    """

    spark: SparkSession
    location: str
    length: int
    shards: int

    @staticmethod
    def create(
        spark: SparkSession, location: str, shards: int, length: int = 100
    ) -> SuffixIndex:
        """Create a new index at ``location``, which must be empty."""
        validate_length(length)
        if shards < 1:
            raise ValueError(f"an index needs at least one shard, not {shards}")
        require_empty_location(spark, location)
        files.write_json(
            spark, f"{location}/{_METADATA_FILE}", {"length": length, "shards": shards}
        )
        return SuffixIndex(spark, location, length, shards)

    @staticmethod
    def open(spark: SparkSession, location: str) -> SuffixIndex:
        return SuffixIndex(
            spark, location, **files.read_json(spark, f"{location}/{_METADATA_FILE}")
        )

    def _levels(self, commits: list[Commit]) -> DataFrame:
        """Return the ``levels`` of each ``shard`` as of each of the given commits."""
        folders = [commit.folder for commit in commits]
        reader = self.spark.read.schema(_SHARD_INPUT_SCHEMA)
        df = (
            reader.parquet(*folders)
            if folders
            else create_empty_df(self.spark, _SHARD_INPUT_SCHEMA)
        )
        return df.filter(F.isnull("doc")).select("shard", "levels")

    def add(self, documents: DataFrame, delivery_id: int) -> DataFrame:
        """Ingest a delivery and return its ``find_repeats`` result, also matching against all earlier deliveries.

        Edge cases are handled as in ``find_repeats``. The write is atomic and idempotent: adding a delivery again
        leaves the index unchanged and returns the original result, so a rerun does not mark its own text as repeated.
        """
        current_levels_df = self._levels(live_commits(self.spark, self.location)[-1:])
        keyed_df = deduplicate_by_key(documents)
        input_df = shard_passages(keyed_df, self.length, self.shards).unionByName(
            current_levels_df, allowMissingColumns=True
        )
        update_fn = partial(
            _update_shard_levels,
            files.full_uri(self.spark, self.location),
            self.length,
            self.shards,
        )
        scanned_df = map_batches(
            partition_and_sort_by_shard(input_df, self.shards, "doc", "start"),
            update_fn,
            _SHARD_INPUT_SCHEMA,
        )
        committed_df = append_once(
            scanned_df, self.location, f"delivery{delivery_id:d}"
        )
        return with_merged_spans(keyed_df, committed_df.filter(F.isnotnull("doc")))

    def superseded_files(self) -> DataFrame:
        """Return each level ``file`` that was merged into another and is safe to delete, relative to ``location``."""
        commits = live_commits(self.spark, self.location)
        file_col = F.explode("levels").alias("file")
        return (
            self._levels(commits)
            .select(file_col)
            .subtract(self._levels(commits[-1:]).select(file_col))
        )
