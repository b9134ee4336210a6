"""Build and parse WARC 1.1 records (ISO 28500). Headers are deterministic and never depend on the system clock."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

# The media type of an archived HTTP response, and the WARC profile URI for identical-payload revisits.
_HTTP_RESPONSE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that RFC 3986 allows in a URI.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


@dataclass(frozen=True)
class Capture:
    """The unique key of an archived page. `fingerprint` is the hash of its payload."""

    page_id: int | None
    url: str | None
    fingerprint: str

    @property
    def target(self) -> str:
        return quote(self.url or _PLACEHOLDER_URL, safe=_URI_SAFE_CHARS)

    @property
    def record_id(self) -> str:
        return _record_id(repr((self.page_id, self.url, self.fingerprint)))


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def _build_gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Compress a record as its own gzip member so that readers can seek to any record."""
    head = _serialize_headers(
        "WARC/1.1",
        {**headers, "WARC-Block-Digest": digest(block), "Content-Length": len(block)},
    )
    return zlib.compress(head + block + _BLANK_LINE, wbits=_GZIP_WBITS)


def build_warcinfo_record(name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: starloom\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record or, if `original` is given, a revisit with the HTTP headers and digest but no payload."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": _HTTP_RESPONSE,
    }
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return _build_gzip_member(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, block)


def iter_gzip_members(chunks: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the byte offset and decompressed content of each member of a gzip stream."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    start = 0
    end = 0
    for chunk in chunks:
        end += len(chunk)
        while chunk:
            parts.append(decompressor.decompress(chunk))
            chunk = decompressor.unused_data
            if decompressor.eof:
                yield start, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                start = end - len(chunk)
    if parts:
        raise ValueError(f"the record at byte {start} is cut short")


def parse_page(record: bytes) -> dict | None:
    """Parse a response or revisit record, validating its length and digests. Return None for other record types."""
    headers, body = _parse_headers(record)
    block = body.removesuffix(_BLANK_LINE)
    if (
        len(block) != int(headers["Content-Length"])
        or digest(block) != headers["WARC-Block-Digest"]
    ):
        raise ValueError(f"the block of record {headers['WARC-Record-ID']} is damaged")
    if headers["WARC-Type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_headers(block)
    is_response = headers["WARC-Type"] == "response"
    if is_response and digest(payload) != headers["WARC-Payload-Digest"]:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": headers["WARC-Payload-Digest"],
        "payload": payload if is_response else None,
    }
