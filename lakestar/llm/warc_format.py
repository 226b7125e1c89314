"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain (RFC 9112)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

HTTP_CHUNK_BYTES = 8192

_HTTP_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked[ \t\r]*$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END_PATTERN = re.compile(rb"\r?\n")
_MAX_LINE_BYTES = 1 << 24
_MAX_BLOCK_BYTES = (1 << 31) - 1
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as it appears after ``sha1:`` in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_response(payload: bytes) -> bytes:
    """Build an HTTP response with ``payload`` as its body, using chunked transfer encoding."""
    chunks = (
        payload[start : start + HTTP_CHUNK_BYTES]
        for start in range(0, len(payload), HTTP_CHUNK_BYTES)
    )
    return b"".join(
        [
            _HTTP_RESPONSE_HEADER,
            *(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks),
            b"0\r\n\r\n",
        ]
    )


def extract_http_payload(response: bytes) -> bytes:
    """Return the response body, decoding chunked transfer encoding if present.

    Raises ``ValueError`` if the header is incomplete or the chunked encoding is malformed.
    """
    header_end = _HEADER_END_PATTERN.search(response)
    if not header_end:
        raise ValueError("unfinished HTTP head")
    position = header_end.end()
    if not _CHUNKED_ENCODING_PATTERN.search(response, 0, position):
        return response[position:]
    chunks = []
    while size_line := _CHUNK_SIZE_PATTERN.match(response, position):
        chunk_end = size_line.end() + int(size_line[1], 16)
        if chunk_end == size_line.end():
            return b"".join(chunks)
        if not (line_end := _LINE_END_PATTERN.match(response, chunk_end)):
            break
        chunks.append(response[size_line.end() : chunk_end])
        position = line_end.end()
    raise ValueError("broken chunk framing")


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting fields whose value is ``None``."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(
        b"".join([header, block, b"\r\n\r\n"]), level=1, wbits=_GZIP_WBITS
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block.

    Raises ``ValueError`` on a malformed or truncated record.
    """
    while line := stream.readline(_MAX_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        fields: dict[str, str] = {}
        name = ""
        while (
            header_line := stream.readline(_MAX_LINE_BYTES)
            .rstrip(b"\r\n")
            .decode(errors="replace")
        ):
            if header_line[0] in " \t" and fields:
                fields[name] = f"{fields[name]} {header_line.strip()}".strip()
            else:
                raw_name, _, value = header_line.partition(":")
                fields[name := raw_name.lower()] = value.strip()
        length = int(fields.get("content-length", "-1"))
        if (
            not 0 <= length <= _MAX_BLOCK_BYTES
            or len(block := stream.read(length)) < length
        ):
            raise ValueError("a record does not have its stated length")
        yield fields, block
