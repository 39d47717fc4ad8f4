"""Mix corpus sources according to target weights and split the result into shuffled, equal-sized shards.

Each source's documents are shuffled, repeated for as many epochs as its target requires, and split into blocks with
a fixed word count, which turns the target into an exact block quota. A binary tree distributes the quotas across
shards: each node samples its left child's blocks from its own without replacement, following a multivariate
hypergeometric distribution (Sanders et al. 2018). Shards get the same mix as under a global shuffle of the blocks,
but any task can compute a shard's allocation from the seed alone. Each shard selects its blocks through a per-source
permutation, so shards never overlap, and then shuffles its own documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netkiln.functions.columns import integer_divide
from netkiln.functions.randomness import shuffle_key
from netkiln.llm.arrays import (
    bit_lengths,
    concat_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from netkiln.llm.documents import doc_id, document_key
from netkiln.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    repartition_shards_round_robin,
    with_running_total,
)
from netkiln.llm.words import WORD_PATTERN
from netkiln.runtime import materialize, create_small_df, task_slots

# Capped because every task holds the per-source target and quota vectors in memory.
MAX_SOURCES = 1_000_000

# The largest population that NumPy's hypergeometric sampler supports.
_MAX_BLOCKS = 10**9 - 1
_FEISTEL_ROUNDS = 4
# An odd multiplier for hashing: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

Source = str | None
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: float
) -> list[float]:
    """Allocate ``budget`` times the total word count to the sources in proportion to their weights.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others.
    """
    if any(weight < 0 for weight in weights) or budget < 0 or max_epochs < 0:
        raise ValueError("weights, budget and epochs must not be negative")
    words_left = Fraction(budget) * sum(sizes)
    weight_left = sum(map(Fraction, weights))
    targets = [0.0] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / Fraction(weights[source])
    ):
        weight = Fraction(weights[source])
        target = min(
            words_left * weight / weight_left, Fraction(max_epochs) * sizes[source]
        )
        words_left, weight_left, targets[source] = (
            words_left - target,
            weight_left - weight,
            float(target),
        )
    return targets


def feistel_permute(
    places: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index in ``places`` through a keyed permutation of ``range(size)``, without materializing it.

    Uses a Feistel network with the bit width rounded up to an even number, cycle walking until the result is in range.
    """
    values, sizes, keys = (array.astype(np.uint64) for array in (places, sizes, keys))
    half_widths = ((bit_lengths(sizes) + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        half_width = half_widths[pending]
        left, right = np.divmod(values[pending], np.uint64(1) << half_width)
        for round_no in range(_FEISTEL_ROUNDS):
            hashed = (
                right
                + (keys[pending] * _FEISTEL_ROUNDS + round_no + 1) * _GOLDEN_RATIO_64
            ) * _GOLDEN_RATIO_64
            left, right = right, left ^ (
                (hashed ^ hashed >> 32) * _GOLDEN_RATIO_64 >> 64 - half_width
            )
        values[pending] = left << half_width | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SplittingTree:
    """Distributes ``quotas[source]`` blocks per source across shards whose block counts differ by at most one."""

    quotas: np.ndarray
    shards: int
    seed: int

    def _blocks_before(self, shard: int) -> int:
        return int(self.quotas.sum()) * shard // self.shards

    def leaves(
        self, shard_range: range
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in ``shard_range`` with its per-source block offsets and block counts."""
        stack = [(0, self.shards, np.zeros_like(self.quotas), self.quotas)]
        while stack:
            low, high, offsets, counts = stack.pop()
            if high <= shard_range.start or low >= shard_range.stop:
                continue
            if high - low == 1:
                yield low, offsets, counts
                continue
            mid = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(
                counts, self._blocks_before(mid) - self._blocks_before(low)
            )
            stack += [
                (mid, high, offsets + left_counts, counts - left_counts),
                (low, mid, offsets, left_counts),
            ]

    def deal(self, batches: Batches) -> Iterator[Columns]:
        """Yield (shard, source, block) assignments for batches of consecutive shard ids."""
        for batch in batches:
            for shard, offsets, counts in self.leaves(
                range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            ):
                sources = lengths_to_segment_ids(counts)
                blocks = feistel_permute(
                    concat_ranges(offsets, counts),
                    self.quotas[sources],
                    self.seed * MAX_SOURCES + sources,
                )
                yield np.full(len(sources), shard), sources, blocks


def _content_hash() -> Column:
    return F.xxhash64(F.col("source").cast("string"), F.isnull("text"), "text").alias(
        "content"
    )


@dataclass(frozen=True)
class SourceMix:
    """A mix of ``documents``, with their ``sizes`` and the ``draws`` assigning each sampled ``copy`` to a ``shard``."""

    documents: DataFrame
    sizes: DataFrame
    draws: DataFrame
    n_shards: int

    def report(self) -> DataFrame:
        """Return per-document sampling statistics.

        Each row has the document's ``doc_id`` and ``size``, its ``source`` with that source's ``source_size`` and
        ``target``, and the number of words sampled from the document as ``taken``.
        """
        sampled_words = self.draws.groupBy("offset").agg(F.sum("size").alias("taken"))
        # The global word offset is a unique join key only for non-empty documents.
        non_empty = self.sizes.filter(F.col("size") > 0).join(
            sampled_words, "offset", "left"
        )
        combined = non_empty.unionByName(
            self.sizes.filter(F.col("size") == 0), allowMissingColumns=True
        )
        return combined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
            "source",
        )

    def shards(self) -> DataFrame:
        """Return one row per sampled copy: its ``shard``, shuffled in-shard ``position`` and ``document`` struct."""
        keyed = self.documents.select(
            document_key(), _content_hash(), F.struct("*").alias("document")
        )
        sampled = keyed.dropDuplicates(["doc", "content"]).join(
            self.draws, ["doc", "content"]
        )
        position = (
            F.row_number().over(
                Window.partitionBy("task", "shard").orderBy("lot", "offset", "copy")
            )
            - 1
        )
        return repartition_shards_round_robin(sampled, self.n_shards).select(
            "shard", position.alias("position"), "document"
        )


def _collect_source_sizes(doc_sizes: DataFrame) -> dict[Source, int]:
    totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix has at most {MAX_SOURCES} sources; group them more coarsely"
        )
    return dict(sorted(totals, key=lambda row: (row.source is None, row.source)))


def _assign_blocks_to_shards(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    if tree.quotas.sum() > _MAX_BLOCKS:
        raise ValueError(f"a mix has at most {_MAX_BLOCKS} blocks; use larger ones")
    shards = spark.range(
        0, tree.shards, numPartitions=max(1, min(tree.shards, task_slots(spark)))
    )
    return map_batches(shards, tree.deal, "shard long, source_no int, block long")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = 32_768,
    shard_blocks: int = 64,
    seed: int = 0,
) -> SourceMix:
    """Sample whole documents so that each ``source`` is within half a document of its target word count.

    Args:
        weights: a mapping from source to weight, with missing sources defaulting to 0; or a function that takes all
            sources, sorted by code point with null last, and returns their weights.
        budget: the size of the mix as a multiple of the corpus word count. Words are delimited by ASCII whitespace.
        max_epochs: the maximum sampled from a source, as a multiple of its size. Each epoch over a source completes
            before any of its documents is repeated.
        block_words: the number of words per block. A document of any length belongs to the block containing its
            midpoint.
        shard_blocks: the number of blocks per shard.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled. Every row counts as a
    document, including duplicates and rows without an id. Extra columns pass through ``SourceMix.shards`` regardless
    of their names. The result depends only on the input rows and the seed, and an empty input yields an empty mix.
    """
    if block_words < 1 or shard_blocks < 1:
        raise ValueError("blocks and shards must not be empty")
    spark = documents.sparkSession
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    key_columns = (
        doc_id(),
        document_key(),
        _content_hash(),
        F.col("source").cast("string"),
    )
    doc_sizes = materialize(documents.select(*key_columns, word_count.alias("size")))

    source_sizes = _collect_source_sizes(doc_sizes)
    names = list(source_sizes)
    totals = list(source_sizes.values())
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_source_targets(totals, source_weights, budget, max_epochs)
    sources = create_small_df(
        spark,
        list(
            zip(
                names,
                range(len(names)),
                lengths_to_offsets(np.array(totals, np.int64)).tolist(),
                totals,
                targets,
            )
        ),
        "name string, source_no int, source_offset long, source_size long, target double",
    )
    sort_keys = [F.asc_nulls_last("source"), shuffle_key("doc", seed), "doc", "content"]
    sizes = with_running_total(doc_sizes, sort_keys, "size", "offset")
    sizes = sizes.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name")))

    epoch = F.explode(
        F.sequence(F.lit(0), F.floor(F.col("target") / F.col("source_size")))
    )
    midpoint = (
        F.col("copy") * F.col("source_size")
        + F.col("offset")
        - F.col("source_offset")
        + integer_divide("size", 2)
    )
    sampled = (
        sizes.filter(F.col("size") > 0)
        .withColumn("copy", epoch)
        .filter(midpoint < F.col("target"))
    )
    quotas = np.ceil(np.array(targets) / block_words).astype(np.int64)
    tree = SplittingTree(quotas, math.ceil(quotas.sum() / shard_blocks), seed)
    # Force a sort-merge join: Spark's size estimate misses that each shard expands to many blocks, so it may broadcast.
    blocks = _assign_blocks_to_shards(spark, tree).hint("merge")
    draws = sampled.withColumn("block", integer_divide(midpoint, block_words)).join(
        blocks, ["source_no", "block"]
    )
    random_key = shuffle_key("offset", seed, F.col("copy") + 1).alias("lot")
    return SourceMix(
        documents,
        sizes,
        draws.select("doc", "content", "offset", "size", "copy", "shard", random_key),
        tree.shards,
    )
