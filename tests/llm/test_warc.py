"""Test WARC round trips, externally written archives and error handling. All pages and corruption are synthetic."""

import base64
import hashlib
import io
import random
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PySparkException

from netkiln.llm.warc import resolve_page_records, read_warc, write_warc
from netkiln.llm.warc_format import (
    ArchiveError,
    ArchiveReader,
    WarcRecord,
    parse_record,
)
from netkiln.runtime import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns


def record(body: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(body).digest())
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:example:1>\r\nWARC-Date: 2025-03-01T00:00:00Z\r\n"
        b"WARC-Target-URI: https://example.com/\r\nNote: folded\r\n\tline\r\nWARC-Block-Digest: sha1:%s\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (digest, len(body), body)
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read(content: bytes, limit: int = 1 << 30) -> list[bytes | str]:
    entries = (entry for _, entry in ArchiveReader(io.BytesIO(content), limit))
    return [
        entry.payload if isinstance(entry, WarcRecord) else str(entry).partition(":")[0]
        for entry in entries
    ]


BODIES = [
    b"",
    b"a\r\n\r\nb\r\n\r\n",
    generate_prose(0, 300).encode(),
    random.Random(0).randbytes(3 << 20),
]
DICTIONARY = zstandard.train_dictionary(
    4096, [record(generate_prose(seed, 80).encode()) for seed in range(100)]
)
FRAMES = [
    zstandard.ZstdCompressor(dict_data=DICTIONARY, write_checksum=True).compress(
        record(b)
    )
    for b in BODIES
]
DICTIONARY_FRAME = make_skippable_frame(0x184D2A5D, DICTIONARY.as_bytes())


@pytest.mark.parametrize(
    "stored",
    [DICTIONARY.as_bytes(), zstandard.compress(DICTIONARY.as_bytes())],
    ids=len,
)
def test_reader_loads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(
    stored,
):
    assert (
        read(
            make_skippable_frame(0x184D2A5D, stored)
            + make_skippable_frame(0x184D2A50, b"note").join(FRAMES)
        )
        == BODIES
    )


def test_reader_accepts_archives_without_dictionary_or_records():
    assert read(b"".join(zstandard.compress(record(body)) for body in BODIES)) == BODIES
    assert read(b"") == read(DICTIONARY_FRAME) == []


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.0", b"WARC/9.9", "malformed record header"),
        (b"Note: folded", b"no colon", "malformed record header"),
        (b"warc-type", b"other", "missing header warc-type"),
        (b"WARC-Target-URI", b"other", "missing header warc-target-uri"),
        (b"2025-03-01T", b"yesterday ", "malformed date"),
        (b"Length: 4", b"Length: 3", "content-length"),
        (b"Length: 4", b"Length: four", "content-length"),
        (b"body\r\n\r\n", b"body", "content-length"),
        (
            b"body\r\n\r\n",
            b"body\r\n\r\n" + record(b"a second record"),
            "content-length",
        ),
        (b"body", b"bodY", "warc-block-digest"),
    ],
)
def test_parse_record_rejects_invalid_records(old, new, fault):
    assert parse_record(record(b"body")).headers["note"] == "folded line"
    with pytest.raises(ArchiveError, match=fault):
        parse_record(record(b"body").replace(old, new))


def test_reader_recovers_after_corrupt_frame():
    bit_flipped_frame = FRAMES[2][:50] + bytes([FRAMES[2][50] ^ 1]) + FRAMES[2][51:]
    corrupt_archive = (
        DICTIONARY_FRAME + bit_flipped_frame + FRAMES[1] + b"junk" + FRAMES[0]
    )
    assert read(corrupt_archive) == ["corrupt frame", BODIES[1], "corrupt frame", b""]
    assert read(DICTIONARY_FRAME + FRAMES[1] + FRAMES[2][:-9]) == [
        BODIES[1],
        "frame is cut short",
    ]
    assert read(DICTIONARY_FRAME + FRAMES[3] + FRAMES[1], limit=9999) == [
        "frame holds more than 9999 bytes",
        BODIES[1],
    ]


def test_reader_reports_error_when_dictionary_is_missing_or_corrupt():
    assert read(FRAMES[2]) == ["corrupt frame"]
    assert read(DICTIONARY_FRAME[:100]) == ["skippable frame is cut short"]
    assert read(make_skippable_frame(0x184D2A5D, b"not a dictionary") + FRAMES[2]) == [
        "corrupt dictionary"
    ]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id long, url string, html string")
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("netkiln.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["x" * 99, "é" * 50, "WARC/1.1\r\n\r\n" * 20] * 3,
        generate_prose(0, 50) * 9000,
    ]
    texts += [generate_prose(seed % 70, 150) for seed in range(100)] + [
        generate_prose(1, 150)
    ] * 60
    rows = [
        (page_id, f"https://example.com/{page_id}", text)
        for page_id, text in enumerate(texts, start=-2)
    ]
    rows += [rows[17], rows[-1], (None, "https://example.com/", "é" * 50)]
    archive_dir = tmp_path / "some archives"
    expected = Counter()
    for page_id, url, html in rows:
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 100 and canonical_id != page_id
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            *type_and_reference,
            url,
            html or "",
        ] += 1

    assert write_warc(make_pages_df(spark, rows[::-1]), str(archive_dir)) == len(rows)
    assert (
        Counter(
            resolve_page_records(
                read_warc(spark, str(archive_dir)), with_html=True
            ).collect()
        )
        == expected
    )
    assert {path.read_bytes()[:4] for path in archive_dir.glob("*.warc.zst")} == {
        DICTIONARY_FRAME[:4]
    }
    all_headers = [
        row.headers
        for row in read_warc(spark, str(archive_dir)).select("headers").collect()
    ]
    response_ids = {
        headers["warc-record-id"]
        for headers in all_headers
        if headers["warc-type"] == "response"
    }
    assert {
        headers["warc-refers-to"]
        for headers in all_headers
        if headers["warc-type"] == "revisit"
    } <= response_ids


def test_urls_are_sanitized_to_prevent_header_injection(spark, tmp_path):
    urls = {
        None: "about:blank",
        "": "about:blank",
        "a b\r\nWARC-Type: x/é": "a%20b%0D%0AWARC-Type:%20x/é",
    }
    write_warc(
        make_pages_df(
            spark, [(page_id, url, "page") for page_id, url in enumerate(urls)]
        ),
        str(tmp_path),
    )
    assert [
        row.url
        for row in sorted(
            resolve_page_records(read_warc(spark, str(tmp_path))).collect()
        )
    ] == list(urls.values())


def test_truncated_frame_raises_in_strict_mode_and_yields_error_row_otherwise(
    spark, tmp_path
):
    (tmp_path / "a.warc.zst").write_bytes(DICTIONARY_FRAME + FRAMES[1] + FRAMES[2][:-9])
    with pytest.raises(PySparkException, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()
    actual = (
        read_warc(spark, str(tmp_path), strict=False)
        .select("offset", "payload", "error")
        .collect()
    )
    assert actual == [
        (len(DICTIONARY_FRAME), BODIES[1], None),
        (len(DICTIONARY_FRAME + FRAMES[1]), None, "frame is cut short"),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(make_pages_df(spark, []), str(tmp_path)) == 0
    assert resolve_page_records(read_warc(spark, str(tmp_path))).collect() == []
