"""Helpers for reading document tables, which have an integer ``doc_id``, a ``text`` and optional extra columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netkiln.functions.randomness import uniform_draw

_SURROGATE_KEY_OFFSET = 1 << 62


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_byte_length() -> Column:
    """Return ``text`` cast to binary, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def sanitized_text() -> Column:
    """Return ``text`` with invalid UTF-8 sequences replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def document_key() -> Column:
    """Return ``doc_id``, or if it is null, a text-hash surrogate key of at least 2**62 that sorts after real ids."""
    surrogate_key = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(
        _SURROGATE_KEY_OFFSET
    )
    return F.coalesce(F.col("doc_id").cast("long"), surrogate_key).alias("doc")


def deduplicate_by_key(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``document_key``, keeping the row with the longest text.

    Returns the key as ``doc`` and the original columns in the struct ``row``, which avoids column name collisions.
    """
    priority = F.struct(F.octet_length("text"), F.xxhash64("text"))
    keyed = documents.select(
        document_key(), F.struct("*").alias("row"), priority.alias("preference")
    )
    return keyed.groupBy("doc").agg(F.max_by("row", "preference").alias("row"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by hash and return their ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and conflicting labels
    resolve to 1. Only the sampled ids are broadcast, so no text is shuffled.
    """
    valid_labels = labels.select(doc_id(), F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    unique_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched = unique_labels.join(documents.select(doc_id()), "doc_id", "semi")
    sample_key = uniform_draw("doc_id", 0)
    # Downsample first so that each task does not send ``max_examples`` rows to the global limit.
    fraction = (1.2 * max_examples + 100) / max(matched.count(), 1)
    sampled = (
        matched.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    return documents.select(doc_id(), sanitized_text()).join(
        F.broadcast(sampled), "doc_id"
    )
