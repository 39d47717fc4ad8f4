"""Count words and labels and assign them dense indices.

A word vocabulary has the columns ``token``, ``freq`` and ``token_id``; a label vocabulary has ``label``,
``freq`` and ``label_id``. Both are kept as DataFrames, so they can scale with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.text import words
from netkiln.operators.encoding import FIRST_WORD_ID, TokenLookup
from netkiln.operators.numbering import with_row_index
from netkiln.runtime import run_concurrently, materialize

# Up to this vocabulary size, the most frequent words are selected with a per-task top-k heap instead of a full sort.
_TOP_WORDS = 100_000


def token_counts(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Return each distinct ``token`` with its occurrence count, ``freq``."""
    # A plain explode makes Spark infer a size filter, which would tokenize every text a second time.
    counts = (
        df.select(F.explode_outer(tokens).alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("freq"))
    )
    return counts.filter(F.col("token").isNotNull())


def token_and_text_counts(
    df: DataFrame, tokens: str = "tokens", name: str = "texts"
) -> DataFrame:
    """Return ``token_counts`` plus each token's document frequency. Also supports streaming DataFrames."""
    # Appending each row's distinct tokens to its token array gives both counts from one aggregation.
    combined = df.select(
        F.size(tokens).alias("length"),
        F.concat(tokens, F.array_distinct(tokens)).alias("listed"),
    )
    exploded = combined.select(
        "length", F.posexplode_outer("listed").alias("position", "token")
    )
    is_occurrence = F.col("position") < F.col("length")
    return (
        exploded.filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(
            F.count_if(is_occurrence).alias("freq"),
            F.count_if(~is_occurrence).alias(name),
        )
    )


def label_counts(df: DataFrame) -> DataFrame:
    return (
        df.filter(F.col("label").isNotNull())
        .groupBy("label")
        .agg(F.count("*").alias("freq"))
    )


def filter_rare_tokens(counts: DataFrame, min_count: int = 1) -> DataFrame:
    return counts.filter(F.col("freq") >= min_count)


def _assign_ids(counts: DataFrame, key_col: str, first_id: int) -> DataFrame:
    indexed = with_row_index(counts, [F.desc("freq"), key_col])
    return indexed.select(
        key_col,
        "freq",
        (F.col("row_index") + first_id).cast("int").alias(f"{key_col}_id"),
    )


def build_vocabulary(
    df: DataFrame,
    min_count: int = 1,
    max_size: int | None = None,
    tokens: str = "tokens",
) -> DataFrame:
    """Index tokens that occur at least ``min_count`` times, by descending frequency and then code point order."""
    counts = filter_rare_tokens(token_counts(df, tokens), min_count)
    if max_size is not None and max_size <= _TOP_WORDS:
        counts = counts.orderBy(F.desc("freq"), "token").limit(max_size)
    indexed = _assign_ids(counts, "token", FIRST_WORD_ID)
    return (
        indexed
        if max_size is None
        else indexed.filter(F.col("token_id") < FIRST_WORD_ID + max_size)
    )


def label_vocabulary(
    df: DataFrame, first_token: bool = False, label: str = "label"
) -> DataFrame:
    """Index labels from 0. With ``first_token``, each label is first reduced to its first normalized word."""
    label_expr = F.get(words(label), 0) if first_token else F.col(label)
    return _assign_ids(label_counts(df.select(label_expr.alias("label"))), "label", 0)


def build_vocabularies(
    examples: DataFrame, min_count: int = 1, max_size: int | None = None
) -> list[DataFrame]:
    """Build the word and label vocabularies from rows with ``tokens`` and ``label`` columns."""
    builders = partial(build_vocabulary, examples, min_count, max_size), partial(
        label_vocabulary, examples
    )
    return run_concurrently(examples.sparkSession, *builders)


def vocabulary_size(vocabulary: DataFrame) -> int:
    """Return the number of entries, excluding reserved IDs."""
    return vocabulary.count()


def vocabulary_changes(
    saved: DataFrame, counts: DataFrame, key_col: str = "token"
) -> DataFrame:
    """Return the vocabulary rows to upsert for the new counts. ``key_col`` is ``token`` or ``label``.

    Existing entries keep their IDs, so models trained with them stay valid. New entries get IDs after the
    highest saved ID, by descending frequency.
    """
    id_col = f"{key_col}_id"
    next_id_expr = F.coalesce(
        F.max(id_col) + 1, F.lit(FIRST_WORD_ID if key_col == "token" else 0)
    )
    ((next_id,),) = saved.agg(next_id_expr).collect()
    joined = materialize(
        counts.join(
            saved.select(key_col, id_col, F.col("freq").alias("saved_freq")),
            key_col,
            "left",
        )
    )
    updates = joined.filter(F.col(id_col).isNotNull()).withColumn(
        "freq", F.col("freq") + F.col("saved_freq")
    )
    inserts = _assign_ids(
        joined.filter(F.col(id_col).isNull()).select(key_col, "freq"), key_col, next_id
    )
    return updates.select(key_col, "freq", id_col).unionByName(inserts)


def extend_vocabulary(
    saved: DataFrame, counts: DataFrame, key_col: str = "token"
) -> DataFrame:
    """Return the full vocabulary after upserting the rows from ``vocabulary_changes``."""
    changes = vocabulary_changes(saved, counts, key_col)
    return materialize(
        saved.select(*changes.columns)
        .join(changes, key_col, "left_anti")
        .unionByName(changes)
    )


def vocabulary_coverage(
    df: DataFrame, min_counts: Sequence[int], tokens: str = "tokens"
) -> DataFrame:
    """Compute the vocabulary size, token coverage and number of fully covered rows for each minimum count."""
    counts = materialize(token_counts(df, tokens))
    # A row is fully covered if its rarest word is. Words seen once need no lookup entry, as the default is 1.
    repeated = counts.filter(F.col("freq") > 1).withColumn(
        "freq", F.least("freq", F.lit(max(min_counts))).cast("int")
    )
    min_freqs = (
        TokenLookup(repeated, "freq", 1)
        .apply(df, tokens, "freqs")
        .select(F.array_min("freqs").alias("rarest"))
    )

    def coverage_stats(min_count: int) -> Column:
        in_vocabulary = F.col("freq") >= min_count
        covered_tokens = F.zeroifnull(F.sum(F.when(in_vocabulary, F.col("freq"))))
        return F.struct(
            F.lit(min_count).alias("min_count"),
            F.count_if(in_vocabulary).alias("words"),
            covered_tokens.alias("covered_tokens"),
            F.try_divide(covered_tokens, F.sum("freq")).alias("coverage"),
            F.count_if(F.col("rarest") >= min_count).alias("full_documents"),
        )

    combined = counts.select("freq").unionByName(min_freqs, allowMissingColumns=True)
    return combined.agg(
        F.array(*map(coverage_stats, min_counts)).alias("figures")
    ).select(F.inline("figures"))
