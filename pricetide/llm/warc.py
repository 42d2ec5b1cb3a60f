"""Write web pages to WARC archives and read them back, one archive at a time per task."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm.arrays import BLOCK_BYTES
from pricetide.llm.warc_format import (
    Record,
    digest,
    format_record,
    gzip_member,
    read_records,
)
from pricetide.runtime import filesystem
from pricetide.runtime.scratch import materialize

RECORDS_PER_ARCHIVE = 20_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Maps each output column to the WARC header field it is read from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to_record": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "problem": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new directory at any Hadoop URI.

    The payload is the full HTML in UTF-8 (empty if null), and the ``Page-ID`` header holds the ID.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest
    ID is written as a response and the rest as revisits that refer to it. Null IDs sort last, and
    rows tied for the smallest ID are all responses. The header for a null ID or URL is omitted.
    Rows with the same ID, URL and payload are the same capture and share a record ID.
    """
    warc_date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    captures = captures.withColumn("content", unhex(sha2("payload", 256)))
    originals = materialize(
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            expr("min(struct(page_id IS NULL AS no_id, page_id, url)) AS original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )

    def encode_gzip_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                _encode_as_line(_format_capture(row.as_py(), warc_date))
                for row in batch.to_struct_array()
            ]
            yield pa.record_batch({"line": pa.array(members, pa.binary())})

    lines = captures.join(originals, "content", "left").mapInArrow(
        encode_gzip_members, "line binary"
    )
    writer = lines.select(col("line").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_archive).text(
        output_dir, "none", lineSep="\0"
    )
    file_names = filesystem.list_names(pages.sparkSession, output_dir)
    renames = {name: f"{name.removesuffix('.txt')}.warc.gz" for name in file_names}
    filesystem.move_within(pages.sparkSession, output_dir, renames)


def read_warc(
    spark: SparkSession, path: str, with_payload: bool = True, direct: bool = False
) -> DataFrame:
    """Read the ``.warc.gz`` files under a path as one row per record, with its archive and offset.

    Lengths and digests are verified. Corrupt data never fails the read and is never silently
    skipped: it produces a row with ``problem`` set. ``headers`` holds the header fields that have
    no dedicated column.

    By default Spark loads each archive, which supports any Hadoop URI but requires the archive to
    fit in task memory. With ``direct``, tasks stream archives of any size from a filesystem that
    PyArrow supports.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (file for batch in batches for file in batch.to_struct_array()):
            uri = file["path"].as_py()
            with (
                _open(uri) if direct else pa.BufferReader(file["content"].as_buffer())
            ) as archive:
                yield from _to_record_batches(uri, read_records(archive), with_payload)

    columns = ["path"] if direct else ["path", "content"]
    return files.select(columns).mapInArrow(
        read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def capture_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit.

    Each row has ``page_id``, ``url``, ``record_type``, the archive and offset, and the size and
    digest of the full payload. For a revisit, ``refers_to`` is the page ID of its response.

    ``problem`` is set for corrupt records and for revisits whose response is missing or has a
    different digest.
    """
    return _resolve_revisits(records.drop("payload"), "payload_bytes").select(
        "page_id",
        "url",
        "record_type",
        "archive",
        "offset",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "problem",
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the full ``html`` and ``problem`` for each response or revisit.

    The records must have been read with their payloads. A revisit inherits its response's HTML.
    Invalid UTF-8 bytes are replaced, and HTML written as null is restored as an empty string.
    ``html`` is null wherever ``capture_index`` reports a problem. Duplicate records produce
    duplicate rows.
    """
    html_expr = (
        "if(problem IS NULL, make_valid_utf8(CAST(payload AS STRING)), NULL) AS html"
    )
    return _resolve_revisits(records, "payload").selectExpr(
        "page_id", "url", html_expr, "problem"
    )


def _resolve_revisits(records: DataFrame, inherited_col: str) -> DataFrame:
    """Return responses, corrupt records and revisits with ``inherited_col`` from their response."""
    captures = materialize(
        records.where("record_type IN ('response', 'revisit') OR problem IS NOT NULL")
        .withColumn("page_id", expr("try_cast(headers['page-id'] AS BIGINT)"))
        .drop("headers")
    )
    responses = (
        captures.where("record_type = 'response' AND problem IS NULL")
        .groupBy(col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"), F.min(inherited_col).alias("original")
        )
    )
    revisits = (
        captures.where("record_type = 'revisit'")
        .join(responses, ["refers_to_record", "payload_digest"], "left")
        .withColumn(inherited_col, col("original"))
        .withColumn(
            "problem",
            expr("coalesce(problem, if(original IS NULL, 'no such response', NULL))"),
        )
    )
    non_revisits = captures.where("record_type IS DISTINCT FROM 'revisit'")
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _format_capture(capture: dict, warc_date: str) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(capture, capture["content"], warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": capture["url"],
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": digest(payload),
    }
    if original is None or original["page_id"] == capture["page_id"]:
        return format_record(headers, _HTTP_HEAD % len(payload) + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, capture["content"], warc_date),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": warc_date,
    }
    return format_record(headers | revisit_headers, _HTTP_HEAD % len(payload))


def _record_id(page: dict, content_hash: bytes, warc_date: str) -> str:
    """Build a deterministic record ID, so retries and revisits in other tasks get the same one."""
    capture_key = repr((page["url"], page["page_id"], content_hash, warc_date))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _encode_as_line(record: bytes) -> bytes:
    """Gzip a record and drop the final zero byte, which the writer restores as the line separator.

    Using Spark's text writer lets its commit protocol discard the output of failed tasks.
    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended.
    """
    member = gzip_member(record)
    return (member + gzip_member(b"") if member[-1] else member)[:-1]


def _open(uri: str) -> pa.NativeFile:
    """Open a file by its Hadoop URI, which is not percent-encoded."""
    fs, path = pyarrow.fs.FileSystem.from_uri(
        quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
    )
    return fs.open_input_file(path)


def _to_record_batches(
    archive_uri: str, records: Iterator[Record], with_payload: bool
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for offset, headers, payload, problem in records:
        batch_bytes += len(payload) + sum(map(len, headers.values()))
        rows.append(
            {
                "archive": archive_uri,
                "offset": offset,
                **{
                    column: headers.pop(field, None)
                    for column, field in _HEADER_COLUMNS.items()
                },
                "headers": headers,
                "payload": payload if with_payload else None,
                "payload_bytes": len(payload),
                "problem": problem,
            }
        )
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
