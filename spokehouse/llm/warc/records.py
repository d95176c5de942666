"""Serialise and parse WARC/1.1 records. Each record is gzipped separately to allow random access."""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

from spokehouse.llm.warc.zip_directory import CorruptArchiveError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LINE_END, BLANK_LINE = b"\r\n", b"\r\n\r\n"
GZIP_SIGNATURE = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 3


class Page(NamedTuple):
    """Input for one WARC record. If ``refers_to`` is set, the page is written as a revisit without its payload."""

    page_id: str | None
    url: str
    record_id: str
    refers_to: str | None
    payload_digest: str
    payload: bytes | None


class Record(NamedTuple):
    """A parsed WARC record. The digest is taken from the header as is, including its algorithm prefix."""

    record_type: str | None
    record_id: str | None
    refers_to: str | None
    page_id: str | None
    url: str | None
    captured_at: str | None
    payload_digest: str | None
    http_status: int | None
    content_type: str | None
    payload: bytes


def escape_field(value: str) -> str:
    """Percent-encode spaces and control characters, which could otherwise terminate a header or an index field."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", value)


def format_record(page: Page, captured_at: str) -> bytes:
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + BLANK_LINE
    block += b"" if page.refers_to else page.payload
    headers = {
        "WARC-Type": "revisit" if page.refers_to else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": captured_at,
        "WARC-Target-URI": escape_field(page.url),
        "WARC-Page-ID": page.page_id and escape_field(page.page_id),
        "WARC-Payload-Digest": page.payload_digest,
        "WARC-Profile": page.refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": page.refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        head.encode() + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, GZIP_WINDOW
    )


def parse_record(data: bytes) -> Record:
    """Parse a plain or gzipped record. For HTTP messages, the payload is the body with any chunked encoding removed."""
    decompressed = (
        zlib.decompress(data, GZIP_WINDOW) if data.startswith(GZIP_SIGNATURE) else data
    )
    head, _, rest = decompressed.partition(BLANK_LINE)
    version, headers = _parse_head(head)
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise CorruptArchiveError("the range holds no whole WARC record")
    payload = rest[:length]
    status = None
    content_type = headers.get("content-type")
    if payload.startswith(b"HTTP/") and (content_type or "").startswith(
        "application/http"
    ):
        http_head, _, payload = payload.partition(BLANK_LINE)
        status_line, http_headers = _parse_head(http_head)
        status_match = re.search(r" (\d{3})\b", status_line)
        content_type = http_headers.get("content-type")
        status = status_match and int(status_match[1])
        if "chunked" in http_headers.get("transfer-encoding", "").lower():
            payload = _decode_chunked_body(payload)
    header_names = (
        "type",
        "record-id",
        "refers-to",
        "page-id",
        "target-uri",
        "date",
        "payload-digest",
    )
    return Record(
        *(headers.get(f"warc-{name}") for name in header_names),
        status,
        content_type,
        payload,
    )


def _parse_head(head: bytes) -> tuple[str, dict[str, str]]:
    start_line, *lines = head.decode(errors="replace").split("\r\n")
    return start_line, {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode an HTTP body that uses chunked transfer encoding.

    Some crawlers keep the header but store an already decoded body, which is returned unchanged.
    """
    chunks = []
    offset = 0
    size_pattern = re.compile(rb"([0-9A-Fa-f]+)(;[^\r]*)?\r\n")
    while (match := size_pattern.match(body, offset)) and (size := int(match[1], 16)):
        chunks.append(body[match.end() : match.end() + size])
        offset = min(match.end() + size + len(LINE_END), len(body))
    return b"".join(chunks) if match else body
