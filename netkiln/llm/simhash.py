"""Near-duplicate detection with SimHash (Charikar 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from netkiln.llm.components import connected_components
from netkiln.llm.documents import (
    doc_id,
    document_key,
    deduplicate_by_key,
    text_byte_length,
)
from netkiln.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from netkiln.llm.tasks import compute_text_metric
from netkiln.operators.joins import salted_join
from netkiln.runtime import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1

# Matches about 1 MB of text, ending on a word boundary.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = itertools.chain.from_iterable(
        match[0].lower().split() for match in _TEXT_CHUNK_PATTERN.finditer(text)
    )
    first_words = list(itertools.islice(words, shingle_words))
    word_iters = itertools.tee(itertools.chain(first_words, words), len(first_words))
    return map(
        b" ".join,
        zip(
            *(
                itertools.islice(word_iter, offset, None)
                for offset, word_iter in enumerate(word_iters)
            )
        ),
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 hash of more than half of the shingles, counting repeated shingles each
    time. Only ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    hashes = map(
        xxh64_intdigest, _iter_shingles(text, shingle_words), itertools.repeat(_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(
            itertools.islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64
        )
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _compute_fingerprints(
    documents: DataFrame, id_col: Column, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def fingerprint_batch(texts: pa.Array) -> np.ndarray:
        return np.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], np.int64
        )

    fingerprint_col = compute_text_metric(
        documents.sparkSession, text_byte_length(), fingerprint_batch, "long"
    )
    return documents.select(id_col.alias("id"), fingerprint_col.alias("fingerprint"))


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``id`` and the ``root`` of its connected component."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    roots_df = connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of every row.

    Two documents are connected if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. The search finds every such pair.
    Fingerprints are deduplicated first, so a large group of copies costs no more to search than a single document.

    Null and empty texts have fingerprint 0 and are matched like any other, and long texts are not truncated.
    Duplicate rows are preserved. Rows with a null id are still grouped, and ``component_id`` is null only if every
    id in the group is null. Other columns are ignored, and empty input returns an empty result.
    """
    fingerprints_df = materialize(
        _compute_fingerprints(documents, doc_id(), shingle_words)
    )
    components_df = materialize(_cluster_fingerprints(fingerprints_df, max_distance))
    component_ids_df = components_df.groupBy("root").agg(
        F.min("id").alias("component_id")
    )
    labeled_df = salted_join(
        components_df.drop("id"), component_ids_df, ["root"], spread_by="fingerprint"
    )
    return salted_join(
        fingerprints_df, labeled_df, ["fingerprint"], spread_by="id"
    ).select(
        F.col("id").alias("doc_id"),
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each group from ``find_near_duplicate_groups``.

    All columns are preserved and rows are deduplicated by id. A row with a null id is kept only if every id in its
    group is null.
    """
    components_df = _cluster_fingerprints(
        _compute_fingerprints(documents, document_key(), shingle_words), max_distance
    )
    representatives_df = components_df.groupBy("root").agg(F.min("id").alias("doc"))
    return (
        deduplicate_by_key(documents)
        .join(representatives_df, "doc", "semi")
        .select("row.*")
    )
