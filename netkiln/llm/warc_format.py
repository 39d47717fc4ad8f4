"""Read and write Zstandard-compressed web archives (WARC 1.1, ISO 28500), following the IIPC specification.

An archive may begin with a skippable frame containing a compression dictionary, which may itself be compressed. Each
record is then stored in its own frame, so it can be read independently of earlier records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for Zstandard frames, skippable frames, and the skippable frame that stores the dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = struct.Struct("<II")
_FRAME_MAGIC_BYTES = _FRAME_MAGIC.to_bytes(4, "little")

# Record requirements from the WARC standard.
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_DOUBLE_CRLF = b"\r\n\r\n"

_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_DICTIONARY_BYTES = 64 << 10
_MAX_DICTIONARY_BYTES = 16 << 20
_SAMPLE_BYTES = 2 << 10
_READ_BUFFER_BYTES = 1 << 20
# Zstandard input can expand about 30,000x, so decompress in small chunks to bound memory usage.
_DECOMPRESS_CHUNK_BYTES = 4 << 10


class ArchiveError(ValueError):
    """Raised when an archive, frame or record is malformed."""


class WarcRecord(NamedTuple):
    """A parsed record: WARC headers with lowercase names, HTTP headers (if any) and payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = [
        _SUPPORTED_VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + _DOUBLE_CRLF
        + block
        + _DOUBLE_CRLF
    )


def start_archive(
    sink: BinaryIO, records: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Write a dictionary trained on an archive's first records, and return the compressor for all its records."""
    samples = [
        record[i : i + _SAMPLE_BYTES]
        for record in records
        for i in range(0, len(record), _SAMPLE_BYTES)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        # Training fails when there is too little sample data. The dictionary is optional, so compress without one.
        return zstandard.ZstdCompressor(level, write_checksum=True)
    compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    sink.write(
        _SKIPPABLE_HEADER.pack(_DICTIONARY_MAGIC, len(compressed_dict))
        + compressed_dict
    )
    return zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def _parse_header_block(header_block: bytes) -> tuple[str, dict[str, str], bool]:
    """Return the start line, the parsed headers, and whether all header lines are well formed."""
    start_line, *lines = _LINE_FOLD_PATTERN.sub(
        " ", header_block.decode(errors="replace")
    ).split("\r\n")
    fields = [line.partition(":") for line in lines]
    headers = {
        name.lower(): value.strip(" \t") for name, colon, value in fields if colon
    }
    return start_line, headers, all(name and colon for name, colon, _ in fields)


def _validate_headers(headers: dict[str, str]) -> None:
    warc_type = headers.get("warc-type")
    required = [
        *_REQUIRED_HEADERS,
        *["warc-target-uri"] * (warc_type in _TYPES_WITH_TARGET),
        *["warc-profile"] * (warc_type == "revisit"),
    ]
    if missing := [name for name in required if not headers.get(name)]:
        raise ArchiveError(f"missing header {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(headers["warc-date"]):
        raise ArchiveError("malformed date")


def _verify_digest(headers: dict[str, str], header_name: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(header_name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise ArchiveError(f"content does not match {header_name}")


def parse_record(frame: bytes) -> WarcRecord:
    """Parse a decompressed frame, validating its version, required headers, length, terminator and digests."""
    header_block, _, body = frame.partition(_DOUBLE_CRLF)
    version, headers, well_formed = _parse_header_block(header_block)
    if version not in _SUPPORTED_VERSIONS or not well_formed:
        raise ArchiveError("malformed record header")
    _validate_headers(headers)
    block = body.removesuffix(_DOUBLE_CRLF)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise ArchiveError("record does not end where its content-length says")
    _verify_digest(headers, "warc-block-digest", block)

    http_headers, payload = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        http_header_block, _, payload = block.partition(_DOUBLE_CRLF)
        _, http_headers, _ = _parse_header_block(http_header_block)
    # The payload digest covers the complete, unchunked payload, so skip it for partial or transfer-encoded records.
    is_partial = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    if not is_partial and "transfer-encoding" not in http_headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, http_headers, payload)


class ArchiveReader:
    """Streams records from an open archive, keeping one record and a 1 MiB read buffer in memory."""

    def __init__(self, source: BinaryIO, max_record_bytes: int):
        self._source = source
        self._max_record_bytes = max_record_bytes
        self._window, self._window_at = b"", 0

    def _bytes_at(self, position: int, count: int) -> bytes:
        if (
            not self._window_at
            <= position
            <= self._window_at + len(self._window) - count
        ):
            self._source.seek(position)
            self._window, self._window_at = (
                self._source.read(max(count, _READ_BUFFER_BYTES)),
                position,
            )
        return self._window[
            position - self._window_at : position - self._window_at + count
        ]

    def _skippable_at(self, position: int) -> tuple[int, int] | None:
        """Return the magic number and end offset of the skippable frame at ``position``, or None if there is none."""
        magic, size = _SKIPPABLE_HEADER.unpack(
            self._bytes_at(position, 8).ljust(8, b"\0")
        )
        if magic not in _SKIPPABLE_MAGICS:
            return None
        end = position + _SKIPPABLE_HEADER.size + size
        if end > self._source.seek(0, 2):
            raise ArchiveError("skippable frame is cut short")
        return magic, end

    def _load_dictionary(self) -> zstandard.ZstdDecompressor:
        magic, end = self._skippable_at(0) or (None, 0)
        if magic != _DICTIONARY_MAGIC:
            return zstandard.ZstdDecompressor()
        if end > _MAX_DICTIONARY_BYTES:
            raise ArchiveError("dictionary is too large")
        content = self._bytes_at(_SKIPPABLE_HEADER.size, end - _SKIPPABLE_HEADER.size)
        if content.startswith(_FRAME_MAGIC_BYTES):
            content, _ = self._frame_at(
                _SKIPPABLE_HEADER.size,
                zstandard.ZstdDecompressor(),
                _MAX_DICTIONARY_BYTES,
            )
        try:
            return zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
            )
        except zstandard.ZstdError as error:
            raise ArchiveError(f"corrupt dictionary: {error}") from error

    def _frame_at(
        self, position: int, decompressor: zstandard.ZstdDecompressor, max_bytes: int
    ) -> tuple[bytes, int]:
        """Decompress the frame at ``position`` and return its content and end offset."""
        content = bytearray()
        try:
            decoder = decompressor.decompressobj()
            while not decoder.eof:
                if not (
                    compressed := self._bytes_at(position, _DECOMPRESS_CHUNK_BYTES)
                ):
                    raise ArchiveError("frame is cut short")
                content += decoder.decompress(compressed)
                position += len(compressed)
                if len(content) > max_bytes:
                    raise ArchiveError(f"frame holds more than {max_bytes} bytes")
        except zstandard.ZstdError as error:
            raise ArchiveError(f"corrupt frame: {error}") from error
        return bytes(content), position - len(decoder.unused_data)

    def _next_frame_after(self, position: int) -> int:
        """Scan for the next frame magic number and return its offset, or the end of the archive if none is found."""
        while len(
            chunk := self._bytes_at(position + 1, _DECOMPRESS_CHUNK_BYTES)
        ) >= len(_FRAME_MAGIC_BYTES):
            if (magic_index := chunk.find(_FRAME_MAGIC_BYTES)) >= 0:
                return position + 1 + magic_index
            position += len(chunk) - len(_FRAME_MAGIC_BYTES) + 1
        return position + 1 + len(chunk)

    def __iter__(self) -> Iterator[tuple[int, WarcRecord | ArchiveError]]:
        """The offset of each frame, with its record or its fault. After a corrupt frame, the next one is sought."""
        try:
            decompressor = self._load_dictionary()
        except ArchiveError as error:
            yield 0, error
            return
        position = 0
        while self._bytes_at(offset := position, 1):
            try:
                if skippable := self._skippable_at(offset):
                    _, position = skippable
                    continue
                frame, position = self._frame_at(
                    offset, decompressor, self._max_record_bytes
                )
                yield offset, parse_record(frame)
            except ArchiveError as error:
                yield offset, error
                if position == offset:
                    position = self._next_frame_after(offset)
