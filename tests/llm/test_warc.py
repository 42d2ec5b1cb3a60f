"""Tests for WARC round trips, using synthetic pages and simulated archive corruption."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime, timezone

import pytest

from pricetide.llm.warc import capture_index, read_warc, restore_pages, write_warc
from pricetide.llm.warc_format import digest, format_record, gzip_member, read_records
from tests.llm.corpus import (
    pages,
    generate_text,
    collect_row_counts,
    with_clashing_columns,
)

FAKE_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
PAGES = [
    (5, "http://a.test/5", FAKE_HEADER_PAYLOAD),
    (2, "http://a.test/2", FAKE_HEADER_PAYLOAD),
    (2, "http://a.test/2", FAKE_HEADER_PAYLOAD),
    (None, None, FAKE_HEADER_PAYLOAD),
    (3, "http://a.test/\r\nWARC-Type: forged", None),
    (4, "http://a.test/4", ""),
    (6, "http://a.test/6", generate_text(1, 50_000)),
    (7, "http://a.test/7", "a" * (1 << 24)),
    (None, "http://a.test/none", "alone"),
]


def record(block, **headers):
    return format_record({"WARC-Type": "resource", **headers}, block)


def read(data):
    return [
        (parsed.payload, parsed.problem) for parsed in read_records(io.BytesIO(data))
    ]


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("crawl") / "new archives"
    pages_df = with_clashing_columns(
        pages(spark, PAGES), "payload", "content", "original", "line"
    )
    write_warc(
        pages_df,
        str(output_dir),
        datetime(2025, 1, 2, tzinfo=timezone.utc),
        records_per_archive=2,
    )
    return output_dir


def test_revisits_reference_smallest_page_id_and_preserve_size_and_digest(
    spark, archives
):
    refers_to = [2, None, None, 2, None, 3, None, None, None]
    payloads = [(html or "").encode() for _, _, html in PAGES]
    expected = Counter(
        (
            page[0],
            "revisit" if original_id else "response",
            len(payload),
            digest(payload),
            original_id,
            None,
        )
        for page, payload, original_id in zip(PAGES, payloads, refers_to)
    )
    index_df = capture_index(read_warc(spark, str(archives), with_payload=False))
    columns = (
        "page_id",
        "record_type",
        "payload_bytes",
        "payload_digest",
        "refers_to",
        "problem",
    )
    assert collect_row_counts(index_df, *columns) == expected
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_restores_pages_from_responses_and_revisits(spark, archives):
    records_df = read_warc(spark, str(archives))
    restored_df = restore_pages(records_df).selectExpr(
        "page_id", "md5(html)", "problem"
    )
    assert collect_row_counts(restored_df) == Counter(
        (page_id, hashlib.md5((html or "").encode()).hexdigest(), None)
        for page_id, _, html in PAGES
    )
    unmatched_df = restore_pages(records_df.filter("record_type = 'revisit'"))
    assert collect_row_counts(unmatched_df, "html", "problem") == {
        (None, "no such response"): 3
    }
    assert restore_pages(records_df.filter("false")).collect() == []


@pytest.mark.parametrize("direct", [False, True])
def test_round_trip_preserves_payload_bytes(spark, archives, direct):
    responses_df = read_warc(spark, str(archives), direct=direct).filter(
        "record_type = 'response'"
    )
    actual = {row.url: bytes(row.payload) for row in responses_df.collect()}
    assert actual.pop("http://a.test/%0D%0AWARC-Type: forged") == b""
    assert actual == {url: html.encode() for _, url, html in [PAGES[1], *PAGES[6:]]}


def test_record_offsets_point_to_standard_gzip_members(spark, archives):
    for row in read_warc(spark, str(archives), with_payload=False).collect():
        data = (archives / row.archive.rpartition("/")[2]).read_bytes()
        header = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: {row.record_id}\r\n"
        assert gzip.decompress(data[row.offset :]).startswith(header.encode())
        assert row.captured_at == "2025-01-02T00:00:00Z"


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = pages(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    write_warc(pages_df, str(tmp_path / "out"), min_revisit_bytes=3)
    index_df = capture_index(read_warc(spark, str(tmp_path / "out")))
    assert sorted(collect_row_counts(index_df, "page_id", "refers_to")) == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "out"))
    assert capture_index(read_warc(spark, str(tmp_path / "out"))).collect() == []


def test_reports_revisit_with_missing_response(spark, tmp_path):
    revisit = format_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"}, b""
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip_member(revisit))
    assert (
        capture_index(read_warc(spark, str(tmp_path))).first().problem
        == "no such response"
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (record(b"text").replace(b"text", b"tExt"), "wrong block digest"),
        (
            record(b"text", **{"WARC-Payload-Digest": digest(b"other")}),
            "wrong payload digest",
        ),
        (
            record(b"text", **{"WARC-Payload-Digest": "crc:1"}),
            "unknown algorithm of payload digest",
        ),
        (record(b"text").replace(b"Length: 4", b"Length: 3"), "wrong content length"),
        (record(b"text").replace(b"Length: 4", b"Length: -4"), "wrong content length"),
        (b"something else\r\n\r\n", "not a WARC record"),
    ],
    ids=range(6),
)
def test_reports_corrupt_record_and_continues_reading(damaged, problem):
    actual = read(gzip_member(damaged) + gzip_member(record(b"next")))
    assert [actual[0][1], *actual[1:]] == [problem, (b"next", None)]


def test_reader_resumes_after_corrupt_member_and_stops_at_truncated_member():
    large_member = gzip_member(record(random.Random(1).randbytes(100_000)))
    first = gzip_member(record(b"first"))
    last = gzip_member(record(b"last"))
    actual = read(
        first + large_member[:50_000] + large_member[50_010:] + last + large_member[:-3]
    )
    assert [payload for payload, _ in actual] == [b"first", b"", b"last", b""]
    assert [bool(error) for _, error in actual] == [False, True, False, True]


def test_reads_records_from_third_party_writers():
    block_digest = f"SHA-256:{hashlib.sha256(b'one').hexdigest()}"
    folded_header_record = f"WARC/1.0\r\nwarc-block-digest:\r\n\t{block_digest}\r\ncontent-length:3\r\n\r\none\r\n\r\n"
    assert read(gzip.compress(folded_header_record.encode() + record(b"two"))) == [
        (b"one", None),
        (b"two", None),
    ]
