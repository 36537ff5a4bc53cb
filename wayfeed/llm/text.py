"""Vectorized tokenization and hashing of texts stored in one UTF-8 buffer, without a Python object per word."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wayfeed.llm.arrays import GOLDEN_RATIO_64, sizes_to_bounds, mix64

OTHER, LETTER, NUMBER, SPACE = range(4)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_LONG_SPAN_BYTES = 64


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class, by Unicode category or White_Space property."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    alphabet = Texts(
        code_points.tobytes().decode("utf-32-le").encode(),
        sizes_to_bounds(_utf8_sizes(code_points)),
    )
    characters = alphabet.cut(alphabet.bounds).cast(pa.large_string())
    char_classes = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for char_class, predicate in (
        (LETTER, pc.utf8_is_alpha),
        (NUMBER, pc.utf8_is_numeric),
        (SPACE, pc.utf8_is_space),
    ):
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[0x1C:0x20] = (
        OTHER  # Arrow treats the four information separators as whitespace; Unicode does not.
    )
    return char_classes


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return 1 + (code_points >= 0x80) + (code_points >= 0x800) + (code_points >= 0x10000)


class Spans(NamedTuple):
    """Byte ranges in text order; ``bounds`` groups them by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a contiguous buffer. Text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Texts:
        """Build a batch from an Arrow string or binary array, treating nulls as empty strings."""
        if not len(strings):
            return cls(b"", np.zeros(1, np.int64))
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(content[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def data(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.raw, np.uint8)

    def kinds(self) -> np.ndarray:
        """Return the character class of each byte: ``LETTER``, ``NUMBER``, ``SPACE`` or ``OTHER``."""
        table = _character_classes()
        char_classes = np.frombuffer(
            bytearray(self.raw).translate(table[:256].tobytes()), np.uint8
        )
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        code_points = np.frombuffer(
            self.data[non_ascii_idx].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii_idx] = np.repeat(
            table[code_points], _utf8_sizes(code_points)
        )
        return char_classes

    def runs(self, mask: np.ndarray, alone: np.ndarray | None = None) -> Spans:
        """Return the maximal runs of bytes set in ``mask``, plus a single-byte span for each byte set in ``alone``."""
        is_boundary = np.ones(len(mask) + 1, bool)
        is_boundary[1:-1] = ~(mask[1:] & mask[:-1])
        is_boundary[self.bounds] = True
        in_span = mask if alone is None else mask | alone
        starts = np.flatnonzero(in_span & is_boundary[:-1])
        ends = np.flatnonzero(in_span & is_boundary[1:]) + 1
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self) -> Spans:
        """Split on ASCII whitespace and return the word spans."""
        data = self.data
        return self.runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))

    def cut(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices of the buffer between consecutive ``offsets``, which must be ascending."""
        buffers = [
            None,
            pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
            pa.py_buffer(self.raw),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def take(self, spans: Spans) -> pa.Array:
        """Return the bytes of each span."""
        offsets = np.append(np.column_stack([spans.starts, spans.ends]), len(self.raw))
        return self.cut(offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
        sizes = ends - starts
        hashes = mix64(
            (self._octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_SPAN_BYTES, 8):
            bytes_left = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    self._octets[starts[pending] + offset]
                    & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
                )
            )
            pending = pending[bytes_left > 8]
        for span_idx in pending:
            hashes[span_idx] = xxhash.xxh3_64_intdigest(
                self.raw[starts[span_idx] : ends[span_idx]]
            )
        return hashes

    def character_offsets(
        self, byte_offsets: np.ndarray, text_idx: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in the batch to code point offsets within the texts given by ``text_idx``."""
        continuation_idx = np.flatnonzero((self.data & 0xC0) == 0x80)
        text_starts = self.bounds[text_idx]
        return (
            byte_offsets
            - text_starts
            - (
                np.searchsorted(continuation_idx, byte_offsets)
                - np.searchsorted(continuation_idx, text_starts)
            )
        )

    @cached_property
    def _octets(self) -> np.ndarray:
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))
