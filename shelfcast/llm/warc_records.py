"""Encode and decode WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

VERSION = "WARC/1.1"
HEADER_TERMINATOR = b"\r\n\r\n"
GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def compress(data: bytes, level: int = 3) -> bytes:
    return zlib.compress(data, level, GZIP_WBITS)


def decompress(member: bytes) -> bytes:
    return zlib.decompress(member, GZIP_WBITS)


def encode(headers: Mapping[str, object], payload: bytes, payload_bytes: int) -> bytes:
    """Encode an HTTP response with Content-Length `payload_bytes`, omitting headers set to None."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b" % (payload_bytes, payload)
    )
    headers = {
        **headers,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return compress(
        "\r\n".join([VERSION, *lines]).encode()
        + HEADER_TERMINATOR
        + block
        + HEADER_TERMINATOR
    )


def decode(member: bytes) -> tuple[dict[str, str], bytes]:
    """Return a record's WARC headers and HTTP payload. Raise an error if the record is corrupt."""
    raw_headers, _, body = decompress(member).partition(HEADER_TERMINATOR)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(headers["Content-Length"]) :] != HEADER_TERMINATOR
    ):
        raise ValueError(f"Not a whole WARC record: {raw_headers[:200]!r}")
    return (
        headers,
        body[
            body.index(HEADER_TERMINATOR)
            + len(HEADER_TERMINATOR) : -len(HEADER_TERMINATOR)
        ],
    )
