"""Locate ZIP members using range reads, without extracting the archive. Record layouts follow APPNOTE.TXT."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each record format is a (signature, struct layout) pair. Unused fields are skipped as padding.
_EOCD = b"PK\x05\x06", struct.Struct("<4s8xIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<4s4xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<4s36xQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<4s4xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<4s22xHH")
_ZIP64_EXTRA = 0x0001
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_CHUNK_BYTES = 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive does not conform to its format specification."""


class Member(NamedTuple):
    """A ZIP central directory entry."""

    name: str
    method: int
    size: int
    packed_size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> dict[str, Member]:
    """Parse the central directory and return its members keyed by name."""
    size, offset = _locate_directory(file)
    directory = read_range(file, offset, size)
    pos = 0
    members = {}
    while pos < size:
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = _unpack(_CENTRAL_HEADER, directory, pos)
        name_start = pos + _CENTRAL_HEADER[1].size
        extra_start = name_start + name_size
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        extra = directory[extra_start : extra_start + extra_size]
        members[name] = Member(
            name,
            method,
            *_apply_zip64_extra(
                (uncompressed_size, compressed_size, header_offset), extra
            ),
        )
        pos = extra_start + extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: Member) -> int:
    """Return a member's data offset using its local header, whose length may differ from its directory entry's."""
    fixed_size = _LOCAL_HEADER[1].size
    return (
        member.header_offset
        + fixed_size
        + sum(
            _unpack(
                _LOCAL_HEADER, read_range(file, member.header_offset, fixed_size), 0
            )
        )
    )


def read_member(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Read a member's content in chunks, decompressing it if needed."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(f"{member.name} is neither stored nor deflated")
    start = data_offset(file, member)
    end = start + member.packed_size
    chunks = (
        read_range(file, pos, min(_CHUNK_BYTES, end - pos))
        for pos in range(start, end, _CHUNK_BYTES)
    )
    return chunks if member.method == STORED else inflate(chunks, -zlib.MAX_WBITS)


def inflate(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress concatenated deflate streams."""
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def read_range(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read exactly ``size`` bytes at ``offset``, raising an error if the range is out of bounds."""
    if offset < 0 or offset + size > file.size():
        raise CorruptArchiveError(
            f"The {size} bytes from {offset} on lie outside the file"
        )
    return file.read_at(size, offset)


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's size and offset. An EOCD record is valid only if its comment ends at EOF."""
    (signature, layout), locator_size = _EOCD, _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _LONGEST_COMMENT)
    tail = read_range(file, file.size() - tail_size, tail_size)
    pos = tail_size - layout.size + 1
    while (pos := tail.rfind(signature, 0, max(pos + len(signature) - 1, 0))) >= 0:
        size, offset, comment_size = _unpack(_EOCD, tail, pos)
        if pos + layout.size + comment_size != tail_size:
            continue
        if pos >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], pos - locator_size
        ):
            (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR, tail, pos - locator_size)
            size, offset = _unpack(
                _ZIP64_EOCD, read_range(file, zip64_eocd_offset, _ZIP64_EOCD[1].size), 0
            )
        return size, offset
    raise CorruptArchiveError("The file has no ZIP end record")


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with values from the ZIP64 extra field, which stores only those values."""
    overflow_count, pos = values.count(_SEE_ZIP64), 0
    while overflow_count and pos + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, pos)
        if tag == _ZIP64_EXTRA and size >= 8 * overflow_count:
            zip64_values = iter(
                struct.unpack_from(f"<{overflow_count}Q", extra, pos + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        pos += 4 + size
    return list(values)


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int
) -> tuple[int, ...]:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise CorruptArchiveError(
            f"A record that should begin with {signature!r} is missing or cut off"
        )
    return layout.unpack_from(data, offset)[1:]
