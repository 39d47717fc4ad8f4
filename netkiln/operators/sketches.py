"""Single-pass estimates using mergeable sketches. Shuffle size per task is bounded regardless of input size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.runtime import materialize, task_slots

# Per-task sketches are first merged into this many buckets, so that no single task has to merge them all.
_MERGE_BUCKETS = 512

# 2^15 HyperLogLog registers give a standard error of 0.6%.
_HLL_BITS = 15

# The frequent-items sketch's error is at most this factor times the total count, divided by the number of counters.
_FREQUENT_ITEMS_ERROR = 3.5


def _merge_bucket() -> Column:
    return F.spark_partition_id() % _MERGE_BUCKETS


def distinct_ngram_estimates(
    df: DataFrame, longest: int, tokens: str = "tokens"
) -> DataFrame:
    """Return the exact n-gram ``occurrences`` and a ``distinct_estimate`` for each ``n`` up to ``longest``.

    Consecutive tokens are hashed together, so n-grams are never built as strings.
    """
    token_cols = [f"token_{offset}" for offset in range(longest)]
    shifted = df.select(
        *(
            F.slice(tokens, start, F.size(tokens)).alias(name)
            for start, name in enumerate(token_cols, 1)
        )
    )
    ngrams = shifted.withColumn("lane", _merge_bucket()).select(
        "lane", F.inline(F.arrays_zip(*token_cols))
    )

    def build_sketch(n: int) -> Column:
        ngram_hash = F.when(
            F.col(token_cols[n - 1]).isNotNull(), F.xxhash64(*token_cols[:n])
        )
        return F.struct(
            F.count(token_cols[n - 1]).alias("grams"),
            F.hll_sketch_agg(ngram_hash, _HLL_BITS).alias("sketch"),
        )

    def merge_sketches(n: int) -> Column:
        occurrences = F.zeroifnull(F.sum(f"of_{n}.grams")).alias("occurrences")
        estimate = F.hll_sketch_estimate(F.hll_union_agg(f"of_{n}.sketch")).alias(
            "distinct_estimate"
        )
        return F.struct(F.lit(n).alias("n"), occurrences, estimate)

    lengths = range(1, longest + 1)
    bucket_sketches = ngrams.groupBy("lane").agg(
        *(build_sketch(n).alias(f"of_{n}") for n in lengths)
    )
    return bucket_sketches.agg(
        F.array(*map(merge_sketches, lengths)).alias("figures")
    ).select(F.inline("figures"))


def frequent_tokens(df: DataFrame, share: float, tokens: str = "tokens") -> DataFrame:
    """Return every token that accounts for at least ``share`` of ``n_tokens``, and none below half that share.

    Top-k counts are computed per merge bucket and then summed. The sketch and the top-k truncation each add an
    error of at most ``share / 8``, so ``freq_estimate`` is off by at most ``share / 4`` of the total.
    """
    k = math.ceil(8 / share)
    num_counters = math.ceil(8 * _FREQUENT_ITEMS_ERROR / share)
    top_k = F.call_function("approx_top_k", "token", F.lit(k), F.lit(num_counters))
    occurrences = (
        df.withColumn("lane", _merge_bucket())
        .select("lane", F.explode_outer(tokens).alias("token"))
        .dropna()
    )
    buckets = materialize(
        occurrences.groupBy("lane").agg(
            top_k.alias("top"), F.count("*").alias("n_tokens")
        )
    )
    estimates = buckets.select(F.inline("top").alias("token", "freq")).groupBy("token")
    total_tokens = buckets.agg(F.sum("n_tokens")).scalar()
    candidates = estimates.agg(F.sum("freq").alias("freq_estimate")).withColumn(
        "n_tokens", total_tokens
    )
    return candidates.filter(F.col("freq_estimate") >= 0.75 * share * F.col("n_tokens"))


def percentile_estimates(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percents: Sequence[int],
    count: str,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per group and ``pct``, with the approximate percentile and the exact group size as ``count``.

    Spark merges all of a group's partial summaries in one task, so the input is coalesced to make their number
    scale with cluster size rather than data size.
    """
    percentiles = F.percentile_approx(
        value, [percent / 100 for percent in percents], math.ceil(1 / rank_error)
    )
    coalesced = df.coalesce(4 * task_slots(df.sparkSession))
    groups = coalesced.groupBy(*by).agg(
        F.count(value).alias(count), percentiles.alias(value)
    )
    exploded = groups.select(
        *by,
        count,
        F.inline(F.arrays_zip(F.lit(list(percents)), value)).alias("pct", value),
    )
    return exploded.select(*by, "pct", count, value)
