"""Store a corpus as a single stream of token ids in compact binary files that support random access for training.

File layout (all numbers are little-endian):

1. magic bytes;
2. the concatenated token ids of all documents, encoded with ``patched_blocks``;
3. block index: the start offset of each block and the end offset of the last one, 8 bytes each;
4. one record per document: id, id validity flag, token count, and CRC-32 of the tokens;
5. footer: block count and document count, 8 bytes each, followed by the magic bytes.

The ``manifest`` Parquet table lists the files and their offsets in the stream. It is written last, so a folder
without a manifest is incomplete.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm.arrays import to_binary_array, size_bounded_slices, lengths_to_offsets
from netkiln.llm.documents import doc_id, sanitized_text
from netkiln.llm.patched_blocks import VALUES_PER_BLOCK, decode_blocks, encode_blocks
from netkiln.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_text_size,
    with_running_total,
)
from netkiln.llm.tokens import TOKEN_DTYPE, TokenEncoder
from netkiln.runtime import materialize
from netkiln.sources import files
from netkiln.sources.commits import require_empty_location

_MAGIC = b"NKTOKEN1"
_FOOTER = struct.Struct("<QQ8s")
_POSITION_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8"), ("crc32", "<u4")]
)

_TOKEN_BATCH_SIZE = 1 << 20


def _compute_checksums(token_ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    return [
        zlib.crc32(token_ids[start:stop])
        for start, stop in itertools.pairwise(offsets.tolist())
    ]


class TokenFileReader:
    """Random-access reader for an open token file."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER.size
        footer = source.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < len(_MAGIC) or not footer.endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        num_blocks, num_documents, _ = _FOOTER.unpack(footer)
        records_offset = footer_offset - num_documents * _DOCUMENT_DTYPE.itemsize
        self._source = source
        self._index_at = records_offset - (num_blocks + 1) * _POSITION_DTYPE.itemsize
        self._documents = self._array(records_offset, num_documents, _DOCUMENT_DTYPE)
        self._offsets = lengths_to_offsets(self._documents["n_tokens"])

    def _array(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return this file's token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self._offsets[-1]:
            raise IndexError(
                f"{start} to {stop} is not within the file's {self._offsets[-1]} tokens"
            )
        start_block = start // VALUES_PER_BLOCK
        stop_block = -(-stop // VALUES_PER_BLOCK)
        block_offsets = self._array(
            self._index_at + start_block * _POSITION_DTYPE.itemsize,
            stop_block - start_block + 1,
            _POSITION_DTYPE,
        )
        encoded = self._array(
            block_offsets[0], block_offsets[-1] - block_offsets[0], np.dtype(np.uint8)
        )
        return decode_blocks(encoded, block_offsets[:-1] - block_offsets[0])[
            start % VALUES_PER_BLOCK :
        ][: stop - start]

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, pa.Array]]:
        """Yield batches of document ids, start offsets and token ids, verified against the stored checksums."""
        for rows in size_bounded_slices(self._documents["n_tokens"], _TOKEN_BATCH_SIZE):
            records = self._documents[rows]
            offsets = self._offsets[rows.start : rows.stop + 1]
            token_ids = self.read(offsets[0], offsets[-1])
            if (
                _compute_checksums(token_ids, offsets - offsets[0])
                != records["crc32"].tolist()
            ):
                raise ValueError("the tokens of a document do not match its checksum")
            doc_ids = pa.array(records["doc_id"].copy(), mask=~records["has_id"])
            yield doc_ids, offsets[:-1], to_binary_array(
                token_ids, offsets - offsets[0]
            )


class _TokenFileWriter:
    """Streaming token file writer that buffers only the current partial block and the index entries."""

    def __init__(self, sink: pa.NativeFile, percentile: float):
        self._sink, self._percentile = sink, percentile
        self._unfinished = np.empty(0, TOKEN_DTYPE)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []
        sink.write(_MAGIC)

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        encoded, sizes = encode_blocks(token_ids, self._percentile)
        self._sink.write(encoded)
        self._block_sizes.append(sizes)

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        fields = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            np.diff(offsets),
            _compute_checksums(token_ids, offsets),
        )
        self._documents.append(np.rec.fromarrays(fields, dtype=_DOCUMENT_DTYPE))
        pending = np.append(self._unfinished, token_ids)
        full_blocks, self._unfinished = np.split(
            pending, [len(pending) - len(pending) % VALUES_PER_BLOCK]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> tuple[int, int]:
        """Flush the last block, write the indexes and footer, and return the document and token counts."""
        self._write_blocks(self._unfinished)
        block_offsets = len(_MAGIC) + lengths_to_offsets(
            np.concatenate(self._block_sizes)
        )
        records = np.concatenate(self._documents)
        self._sink.write(
            block_offsets.astype(_POSITION_DTYPE).tobytes() + records.tobytes()
        )
        self._sink.write(_FOOTER.pack(len(block_offsets) - 1, len(records), _MAGIC))
        return len(records), int(records["n_tokens"].sum())


def _write_partition(
    encoder: TokenEncoder, folder_uri: str, percentile: float, batches: Batches
) -> Iterator[Columns]:
    text_batches = rebatch_by_text_size(batches)
    if (first_batch := next(text_batches, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():08d}.tokens"
    with files.create_in_task(folder_uri, file_name) as sink:
        writer = _TokenFileWriter(sink, percentile)
        for batch in itertools.chain([first_batch], text_batches):
            writer.add(batch["doc_id"], *encoder.encode(batch["text"]))
        num_documents, num_tokens = writer.finish()
    yield [file_name], [num_documents], [num_tokens]


def write_token_files(
    documents: DataFrame, encoder: TokenEncoder, folder: str, percentile: float = 90
) -> DataFrame:
    """Tokenize full texts, write them to an empty folder in ascending ``doc_id`` order, and return the manifest.

    One file is written per range partition, so ``spark.sql.shuffle.partitions`` controls the file count. The manifest
    lists each ``file`` with its ``n_documents``, ``n_tokens`` and ``start`` offset in the token stream.

    A null or empty text is encoded as just the end-of-text token. Every row is written: rows with the same id are
    adjacent and ordered by text hash, and rows with a null id come last. Other columns are ignored. Empty input
    returns an empty manifest.
    """
    if not 0 <= percentile <= 100:
        raise ValueError(f"the percentile must be from 0 to 100, not {percentile}")
    spark = documents.sparkSession
    require_empty_location(spark, folder)
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_df = (
        documents.select(doc_id(), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_fn = partial(
        _write_partition, encoder, files.make_folder(spark, folder), percentile
    )
    file_stats_df = map_batches(
        sorted_df.select("doc_id", sanitized_text()),
        write_fn,
        "file string, n_documents long, n_tokens long",
    )
    with_running_total(
        materialize(file_stats_df), ["file"], "n_tokens", "start"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, and token ``ids`` as little-endian uint32 bytes.

    Raises an error if a file is truncated or fails checksum verification.
    """
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    folder_uri = files.full_uri(spark, folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with files.open_in_task(f"{folder_uri}/{entry['file']}") as source:
                for doc_ids, starts, token_ids in TokenFileReader(source).documents():
                    yield doc_ids, entry["start"] + starts, token_ids

    files_df = manifest_df.select("file", "start").repartitionByRange(
        max(manifest_df.count(), 1), "file"
    )
    return map_batches(files_df, read_partition, "doc_id long, start long, ids binary")
