"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"

_GZIP_FORMAT = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_CHUNK_BYTES = 1 << 14
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH = re.compile(r"[0-9]{1,18}")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and ``problem`` is None if it is valid."""

    offset: int
    headers: dict[str, str]
    payload: bytes
    problem: str | None


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def gzip_member(content: bytes) -> bytes:
    compressor = zlib.compressobj(wbits=_GZIP_FORMAT)
    return compressor.compress(content) + compressor.flush()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest.

    Headers with null values are omitted, and control characters in values are percent-encoded.
    """
    fields = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {_CONTROL_CHARS.sub(lambda match: quote(match[0]), str(value))}"
        for name, value in fields.items()
        if value is not None
    ]
    return b"".join(
        ["\r\n".join(["WARC/1.1", *lines]).encode(), BLANK_LINE, block, BLANK_LINE]
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records in order, holding one gzip member in memory at a time.

    A byte range that can't be decompressed is reported as one record, and reading resumes after it.
    """
    offset, buffer, in_corrupt_range = 0, b"", False
    while buffer := buffer or archive.read(_CHUNK_BYTES):
        try:
            member, buffer = _inflate(archive, buffer)
        except (zlib.error, EOFError) as error:
            if not in_corrupt_range:
                yield Record(offset, {}, b"", f"damaged gzip member: {error}")
            offset, buffer, in_corrupt_range = (
                _seek_member(archive, offset + 1),
                b"",
                True,
            )
        else:
            yield from _parse_member_records(member, offset)
            offset, in_corrupt_range = archive.tell() - len(buffer), False


def _inflate(archive: BinaryIO, chunk: bytes) -> tuple[bytes, bytes]:
    """Decompress the member starting with ``chunk`` and return its content and any unused bytes."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    while chunk:
        parts.append(decompressor.decompress(chunk))
        if decompressor.eof:
            return b"".join(parts), decompressor.unused_data
        chunk = archive.read(_CHUNK_BYTES)
    raise EOFError("the archive ends inside it")


def _seek_member(archive: BinaryIO, position: int) -> int:
    """Seek to the next gzip magic number, or to EOF if there is none, and return the offset."""
    while True:
        archive.seek(position)
        chunk = archive.read(_CHUNK_BYTES)
        if _GZIP_MAGIC in chunk:
            return archive.seek(position + chunk.index(_GZIP_MAGIC))
        if len(chunk) < len(_GZIP_MAGIC):
            return archive.tell()
        position += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_member_records(member: bytes, offset: int) -> Iterator[Record]:
    """Parse a member's records (usually one). Blocks are delimited only by Content-Length."""
    start = 0
    while start < len(member):
        header_end = member.find(BLANK_LINE, start)
        if header_end < 0 or not member.startswith(b"WARC/", start):
            yield Record(offset, {}, b"", "not a WARC record")
            return
        lines = _FOLDED_LINE.sub(
            " ", member[start:header_end].decode(errors="replace")
        ).split("\r\n")
        fields = (line.partition(":") for line in lines[1:])
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        length_match = _CONTENT_LENGTH.fullmatch(headers.get("content-length", ""))
        block_start = header_end + len(BLANK_LINE)
        if not length_match or not member.startswith(
            BLANK_LINE, block_start + int(length_match[0])
        ):
            yield Record(offset, headers, b"", "wrong content length")
            return
        block = member[block_start : block_start + int(length_match[0])]
        is_http = headers.get("content-type", "").lower().startswith("application/http")
        payload = block.partition(BLANK_LINE)[2] if is_http else block
        yield Record(offset, headers, payload, _check_digests(headers, block, payload))
        start = block_start + len(block) + len(BLANK_LINE)


def _check_digests(
    headers: Mapping[str, str], block: bytes, payload: bytes
) -> str | None:
    """Verify the declared digests and return an error message, or None if they match.

    A revisit's payload digest belongs to the referenced record and is verified there.
    """
    is_revisit = headers.get("warc-type") == "revisit"
    parts = {"block": block} if is_revisit else {"block": block, "payload": payload}
    for part, content in parts.items():
        if declared_digest := headers.get(f"warc-{part}-digest"):
            algorithm, _, expected = (
                declared_digest.lower().replace("sha-", "sha").partition(":")
            )
            if algorithm not in _DIGEST_ALGORITHMS:
                return f"unknown algorithm of {part} digest"
            actual = hashlib.new(algorithm, content).digest()
            encodings = actual.hex(), base64.b32encode(actual).decode().lower().rstrip(
                "="
            )
            if expected.rstrip("=") not in encodings:
                return f"wrong {part} digest"
    return None
