"""Serialize and parse WARC 1.1 records (ISO 28500), each written as a separate gzip member."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
GZIP_WBITS = 31
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"
NO_URL = "about:blank"


class Record(NamedTuple):
    """A parsed record, with lowercased field names and the HTTP header stripped from its block."""

    fields: dict[str, str]
    payload: bytes


def record_id(key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, key).urn}>"


def sanitize_target_uri(url: str | None) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URL is safe in a header."""
    return quote(url, safe=string.punctuation) if url else NO_URL


def format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_http_header(payload_bytes: int) -> bytes:
    lines = "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + BLANK_LINE
    )


def build_compressed_record(
    fields: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    """Build a gzipped record, adding its length and block digest. Fields set to None are omitted."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = b"".join([VERSION, header.encode(), b"\r\n", block, BLANK_LINE])
    return zlib.compress(record, compression_level, GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ValueError on a truncated or corrupt record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        block = payload = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"Record {fields.get('warc-record-id')} is cut off")
        if fields.get("content-type", "").startswith("application/http"):
            payload = block.partition(BLANK_LINE)[2]
        _verify_digest(fields, "warc-block-digest", block)
        if fields.get("warc-type") == "response":
            _verify_digest(fields, "warc-payload-digest", payload)
        yield Record(fields, payload)


def _verify_digest(fields: dict[str, str], field_name: str, content: bytes) -> None:
    expected = fields.get(field_name, "")
    if expected.startswith("sha1:") and expected != format_digest(
        hashlib.sha1(content).digest()
    ):
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not match its {field_name}"
        )
