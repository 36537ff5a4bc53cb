"""Serialise and parse WARC 1.1 records. Each record is compressed separately to allow random access."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

from wayfeed.llm.zip_directory import CorruptArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_URL_PATTERN = re.compile(r"https?://(?:www\.)?([^/?#]*)([^#]*)")


class Record(NamedTuple):
    """A parsed WARC record: header ``fields`` keyed by lower-case name, and the payload without any HTTP header."""

    fields: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], payload: bytes) -> bytes:
    """Build a gzipped record for an HTML response. Revisits keep only the HTTP header, and null fields are omitted."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (
        payload if fields["WARC-Type"] == "response" else b""
    )
    fields = {
        **fields,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        zlib.Z_BEST_SPEED,
        GZIP_WBITS,
    )


def parse_record(raw: bytes) -> Record:
    """Parse a single gzipped or uncompressed WARC record."""
    try:
        content = (
            zlib.decompress(raw, GZIP_WBITS) if raw.startswith(b"\x1f\x8b") else raw
        )
    except zlib.error as error:
        raise CorruptArchiveError(
            f"A record cannot be decompressed: {error}"
        ) from error
    header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not length.isdecimal()
        or int(length) > len(body)
    ):
        raise CorruptArchiveError("A record has no WARC header or is cut off")
    block = body[: int(length)]
    is_http = fields.get("content-type", "").startswith("application/http")
    return Record(fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block)


def payload_digest(payload: bytes) -> str:
    """Return the payload digest in the ``sha1:<base32>`` format used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so the URL is safe to use in a header."""
    return (
        re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def surt_key(uri: str) -> str:
    """Return the SURT sort key used in indexes, e.g. ``org,example)/path`` for ``https://www.example.org/path``."""
    match = _URL_PATTERN.match(uri.lower())
    return (
        f"{','.join(reversed(match[1].split('.')))}){match[2] or '/'}" if match else uri
    )
