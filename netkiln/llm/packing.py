"""Pack documents into fixed-length training sequences, splitting only those that are too long (Ding et al. 2024).

Only the histogram of chunk lengths is collected to the driver, where ``packing_plan`` turns it into slots. Chunks are
numbered in length order on the cluster, and each is assigned to the slot with the same index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.llm.arrays import (
    to_binary_array,
    concat_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from netkiln.llm.documents import doc_id, sanitized_text
from netkiln.llm.packing_plan import PackingPattern, plan_sequences
from netkiln.llm.tasks import Batches, Columns, map_batches, rebatch_by_text_size
from netkiln.llm.tokens import TokenEncoder
from netkiln.operators.numbering import with_row_index
from netkiln.runtime import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _chunk_documents(
    encoder: TokenEncoder, capacity: int, with_ids: bool, batches: Batches
) -> Iterator[Columns]:
    for batch in rebatch_by_text_size(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_idx = lengths_to_segment_ids(chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        bounds = np.append(offsets[doc_idx] + chunk_idx * capacity, len(token_ids))
        checksums = [zlib.crc32(chunk) for chunk in np.split(token_ids, bounds[1:-1])]
        metadata = (
            batch["doc_id"].take(doc_idx),
            chunk_idx,
            chunk_idx * capacity,
            np.diff(bounds),
            checksums,
        )
        yield (*metadata, to_binary_array(token_ids, bounds)) if with_ids else metadata


class _SlotIndex:
    """The slots of a packing plan, numbered in length order.

    A run groups the slots of one length across all sequences of one pattern.
    """

    def __init__(self, patterns: list[PackingPattern]):
        runs, first_sequence = [], 0
        for chunks, num_sequences in patterns:
            offset = 0
            for length, count in chunks.items():
                runs.append((length, first_sequence, offset, count, num_sequences))
                offset += length * count
            first_sequence += num_sequences
        self._runs = np.array(sorted(runs), np.int64).reshape(-1, 5)
        self._firsts = lengths_to_offsets(self._runs[:, -2:].prod(axis=1))

    def locate(self, slot_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and token offset for each slot index."""
        run_idx = np.searchsorted(self._firsts, slot_idx, side="right") - 1
        length, first_sequence, offset, count, _ = self._runs[run_idx].T
        sequence_idx, position = np.divmod(slot_idx - self._firsts[run_idx], count)
        return first_sequence + sequence_idx, offset + position * length


def pack_documents(
    documents: DataFrame, encoder: TokenEncoder, capacity: int, with_ids: bool = False
) -> DataFrame:
    """Assign every document chunk to a slot in a sequence of at most ``capacity`` tokens.

    Each document is tokenized and terminated with the end token. Documents longer than the capacity are split into
    full chunks and a remainder. Each output row is one chunk, with ``doc_id``, ``piece`` (the 0-based chunk index),
    ``start`` within the document, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` within the sequence.
    Chunks in a sequence are contiguous. ``with_ids`` adds the token ``ids`` as little-endian uint32 bytes.

    A null or empty text yields only the end token. Every row is packed, including duplicates and rows with a null id.
    Chunks of equal length are assigned in id order, so the result is deterministic. Other columns are ignored, and
    empty input produces no chunks.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, not {capacity}")
    schema = f"{_CHUNK_SCHEMA}, ids binary" if with_ids else _CHUNK_SCHEMA
    chunk_batches = partial(_chunk_documents, encoder, capacity, with_ids)
    chunks_df = materialize(
        map_batches(documents.select(doc_id(), sanitized_text()), chunk_batches, schema)
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in chunks_df.groupBy("length").count().collect():
        length_counts[length] = count
    slots = _SlotIndex(plan_sequences(length_counts))

    def assign_slots(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns[:-1], *slots.locate(batch["row_index"].to_numpy())

    indexed_df = with_row_index(chunks_df, ["length", "doc_id", "piece", "ids_crc32"])
    return map_batches(
        indexed_df, assign_slots, f"{schema}, sequence_id long, offset long"
    )


def build_packed_sequences(
    documents: DataFrame, encoder: TokenEncoder, capacity: int
) -> DataFrame:
    """Assemble the chunks from ``pack_documents`` into training sequences.

    Each row has a ``sequence_id``, the ``doc_ids`` and ``lengths`` of its chunks (from which attention masks can be
    derived), and the concatenated token ``ids`` as little-endian uint32 bytes.
    """
    chunks_df = pack_documents(documents, encoder, capacity, with_ids=True)
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return chunks_df.groupBy("sequence_id").agg(
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["length"].alias("lengths"),
        F.aggregate(
            sorted_chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
