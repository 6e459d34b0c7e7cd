"""Serialize pages as WARC 1.1 records (ISO 28500) and parse records from a byte stream."""

import base64
import hashlib
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class MalformedRecordError(ValueError):
    """Raised when a WARC record is invalid or truncated."""


@dataclass(frozen=True)
class RecordHeader:
    """A record's raw header bytes and its parsed fields, keyed by lowercase name."""

    raw: bytes
    fields: dict[str, str]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def build_page_record(page: dict, collection: str, date: str) -> bytes:
    """Serialize a page (page_id, url, payload) as a response, or a revisit if it has an ``original`` (page_id, url).

    A revisit record omits the payload but keeps the HTTP header, which records the payload length.
    """
    payload = page["payload"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, collection),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, collection)
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
        fields["WARC-Refers-To-Date"] = date
    header = "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items()),
            "\r\n",
        ]
    )
    return header.encode() + block + RECORD_END


def read_header(stream: BinaryIO) -> RecordHeader | None:
    """Read the next record header, skipping leading blank lines. Returns None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) and not line.strip():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise MalformedRecordError(f"Expected a WARC version line, found {line[:20]!r}")
    raw = bytearray(line)
    while line.strip():
        line = stream.readline(_MAX_HEADER_BYTES)
        raw += line
        if not line.endswith(b"\n") or len(raw) > _MAX_HEADER_BYTES:
            raise MalformedRecordError("A header does not end")
    fields = parse_fields(raw)
    if not fields.get("content-length", "").isdecimal():
        raise MalformedRecordError("A header has no valid Content-Length")
    return RecordHeader(bytes(raw), fields)


def read_block(stream: BinaryIO, header: RecordHeader) -> Iterator[bytes]:
    """Yield the content block after a header in chunks, keeping memory bounded for records of any size."""
    remaining_bytes = int(header.fields["content-length"])
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _CHUNK_BYTES))):
            raise MalformedRecordError("A record is cut off")
        remaining_bytes -= len(chunk)
        yield chunk


def parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the first line. Indented lines continue the previous value."""
    fields, name = {}, ""
    for line in header.decode(errors="replace").split("\n")[1:]:
        if line.startswith((" ", "\t")) and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            fields[name := name.strip().lower()] = value.strip()
    return fields


def _record_id(page: dict, collection: str) -> str:
    return f"<urn:page:{quote(collection, safe='')}:{'' if page['page_id'] is None else page['page_id']}>"


def _target_uri(page: dict) -> str:
    """Percent-encode the page URL, including spaces and line breaks, to prevent header injection."""
    return quote(page["url"] or "about:blank", safe=string.punctuation)
