"""Write web pages to Zstandard-compressed WARC archives and read the archives into DataFrames."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netkiln.llm.tasks import (
    TEXT_BATCH_BYTES,
    Batches,
    Columns,
    batch_by_size,
    map_batches,
    rebatch_by_text_size,
)
from netkiln.llm.warc_format import (
    ArchiveError,
    ArchiveReader,
    WarcRecord,
    format_record,
    start_archive,
)
from netkiln.operators.joins import lookup_join, salted_join
from netkiln.runtime import materialize
from netkiln.sources import files
from netkiln.sources.commits import require_empty_location

_RECORD_SCHEMA = (
    "archive string, offset long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, error string"
)

# Standard WARC profile for a revisit record whose payload is stored in another record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PLACEHOLDER_URL = "about:blank"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")

_DICTIONARY_TRAINING_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 2 << 10


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _format_page(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_URL_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = _record_id(page["original"], page["digest"])
    http_headers = _HTTP_HEADER_TEMPLATE % len(page["text"])
    return format_record(
        headers, http_headers if is_revisit else http_headers + page["text"]
    )


def _write_partition(
    folder_uri: str, date: str, level: int, batches: Batches
) -> Iterator[Columns]:
    records = (
        _format_page(page, date)
        for batch in rebatch_by_text_size(batches)
        for page in batch.to_pylist()
    )
    if not (
        training_records := next(
            batch_by_size(records, len, _DICTIONARY_TRAINING_BYTES), None
        )
    ):
        return
    num_written = 0
    with files.create_in_task(
        folder_uri, f"part-{TaskContext.get().partitionId():08d}.warc.zst"
    ) as sink:
        compressor = start_archive(sink, training_records, level)
        for record in itertools.chain(training_records, records):
            sink.write(compressor.compress(record))
            num_written += 1
    yield ([num_written],)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    level: int = 3,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to an empty folder and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as a response, and the others as revisit records that refer to it and contain only HTTP headers. Each task
    streams to one archive, using a compression dictionary trained on its first megabyte.

    Null html is written as an empty payload. A null or empty URL becomes ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Duplicate rows each produce a record. A row with a null id can be a
    revisit but is never the target of one. Other columns are ignored, and empty input leaves an empty folder.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    require_empty_location(spark, folder)
    page_id = F.col("page_id").cast("long")
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    hashed_pages = pages.select(
        page_id, url, payload.alias("text"), F.sha2(payload, 256).alias("digest")
    )
    by_digest = hashed_pages.filter(F.length("text") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    ).filter(F.col("pages") > 1)
    annotated_pages = lookup_join(
        hashed_pages,
        originals.drop("pages"),
        ["digest"],
        spread_by="page_id",
        how="left",
    )
    annotated_pages = annotated_pages.withColumn(
        "original", F.nullif("original", "page_id")
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition, files.make_folder(spark, folder), date, level
    )
    return (
        map_batches(annotated_pages, write_partition, "records long")
        .agg(F.zeroifnull(F.sum("records")))
        .first()[0]
    )


def _read_archives(
    strict: bool, max_record_bytes: int, batches: Batches
) -> Iterator[Columns]:
    def iter_rows() -> Iterator[tuple]:
        for uri in itertools.chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with files.open_in_task(uri) as source:
                for offset, record_or_error in ArchiveReader(source, max_record_bytes):
                    if isinstance(record_or_error, WarcRecord):
                        yield uri, offset, *record_or_error, None
                    elif strict:
                        raise ArchiveError(f"{uri} at byte {offset}: {record_or_error}")
                    else:
                        yield uri, offset, None, None, None, str(record_or_error)

    for row_batch in batch_by_size(
        iter_rows(),
        lambda row: _ROW_OVERHEAD_BYTES + len(row[-2] or b""),
        TEXT_BATCH_BYTES,
    ):
        yield list(zip(*row_batch))


def read_warc(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_record_bytes: int = 1 << 30,
) -> DataFrame:
    """Read ``.warc.zst`` files under a folder recursively, one row per record. Files of any size are streamed.

    Each row has ``archive``, ``offset``, ``headers`` and ``http_headers`` with lower-case keys, and ``payload``. A
    corrupt frame or invalid record fails the job if ``strict`` is set, and otherwise produces a row with ``error``.
    """
    files_df = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    archives = files_df.select(F.col("_metadata.file_path").alias("archive"))
    return map_batches(
        archives, partial(_read_archives, strict, max_record_bytes), _RECORD_SCHEMA
    )


def resolve_page_records(records: DataFrame, with_html: bool = False) -> DataFrame:
    """Reconstruct pages from records written by ``write_warc``, joining each revisit to the response it refers to.

    The output columns are ``page_id``, the full payload's ``payload_bytes`` and hex SHA-256 ``payload_digest``,
    ``record_type``, ``refers_to`` (a revisit's original page id), ``url`` and, if ``with_html`` is set, ``html``.
    Columns taken from the response are null if that response is missing from ``records``.
    """

    def get_header(name: str) -> Column:
        return F.col("headers")[name]

    response_cols = {
        "original": get_header("page-id").try_cast("long"),
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.substring_index(get_header("warc-payload-digest"), ":", -1),
    } | ({"html": F.col("payload").cast("string")} if with_html else {})
    record_cols = {
        "page_id": response_cols["original"],
        "record_type": get_header("warc-type"),
        "url": get_header("warc-target-uri"),
        "response_id": F.coalesce(
            get_header("warc-refers-to"), get_header("warc-record-id")
        ),
    }
    pages = records.filter(
        get_header("warc-type").isin("response", "revisit")
    ).withColumns(record_cols | response_cols)
    pages = materialize(pages.select(*record_cols, *response_cols))
    is_response = F.col("record_type") == "response"
    responses = (
        pages.filter(is_response)
        .select("response_id", *response_cols)
        .dropDuplicates(["response_id"])
    )
    revisits = salted_join(
        pages.filter(~is_response).select(*record_cols),
        responses,
        ["response_id"],
        "page_id",
        "left",
    )
    resolved = revisits.unionByName(
        pages.filter(is_response).drop("original"), allowMissingColumns=True
    )
    output_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
        "url",
    )
    return resolved.select(*output_cols, *["html"] * with_html)
