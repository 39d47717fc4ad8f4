"""Vocabularies stored as Parquet with ``token``, ``kind`` (``word`` or ``label``), ``freq`` and ``token_index``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.operators.vocabulary import token_counts, vocabulary_changes
from netkiln.sources.commits import KeyedTable, last_commit, write_table

# Name of the entry column in the in-memory schema, by vocabulary kind.
_ENTRY_COLUMNS = {"word": "token", "label": "label"}


def _table(spark: SparkSession, location: str) -> KeyedTable:
    return KeyedTable(spark, location, ["kind", "token"])


def to_stored(vocabulary: DataFrame) -> DataFrame:
    """Convert a word or label vocabulary to the storage schema."""
    kind = "label" if "label_id" in vocabulary.columns else "word"
    entry_col = _ENTRY_COLUMNS[kind]
    return vocabulary.select(
        F.col(entry_col).alias("token"),
        F.lit(kind).alias("kind"),
        "freq",
        F.col(f"{entry_col}_id").alias("token_index"),
    )


def from_stored(stored_df: DataFrame, kind: str) -> DataFrame:
    """Filter stored rows to the word or label vocabulary and convert them to the in-memory schema."""
    entry_col = _ENTRY_COLUMNS[kind]
    filtered_df = stored_df.filter(F.col("kind") == kind)
    return filtered_df.select(
        F.col("token").alias(entry_col),
        "freq",
        F.col("token_index").alias(f"{entry_col}_id"),
    )


def save_vocabulary(
    vocabulary: DataFrame, location: str, overwrite: bool = False
) -> None:
    write_table(to_stored(vocabulary), location, overwrite)


def load_vocabulary(
    spark: SparkSession, location: str, kind: str = "word"
) -> DataFrame:
    return from_stored(_table(spark, location).read(), kind)


def merge_into_vocabulary(examples: DataFrame, location: str) -> None:
    """Upsert the words in ``examples`` (``text`` and ``tokens``) into a stored vocabulary, keeping existing indices.

    The upsert is tagged with a fingerprint of the texts alone, so merging the same corpus again is a no-op regardless
    of row order or partitioning. The fingerprint is a sum of hashes, so duplicate texts do not cancel out.
    """
    spark = examples.sparkSession
    ((count, digest),) = examples.agg(
        F.count("*"), F.sum(F.xxhash64("text").cast("decimal(28, 0)"))
    ).collect()
    tag = f"corpus.{count}.{digest}"
    if not last_commit(spark, location, tag):
        changes_df = vocabulary_changes(
            load_vocabulary(spark, location), token_counts(examples)
        )
        _table(spark, location).upsert(to_stored(changes_df), tag)
