"""Byte-level BPE encoding and decoding, vectorised with numpy.

Each task splits a batch of texts into words, concatenates the symbols of the distinct uncached words into one flat
array, and applies merges to all of them at once, looking up pair ranks by binary search over the sorted pair keys.
No shuffle is needed, and only the vocabulary is sent to the executors.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayfeed.functions import quoted
from wayfeed.llm.arrays import sizes_to_bounds, to_list_array, concat_ranges
from wayfeed.llm.frames import Columns, with_computed_columns, text_column
from wayfeed.llm.text import SPACE, Texts

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Suffixes that the byte-level pre-tokenizer keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_REMEMBERED_BYTES = 4 * 1024 * 1024


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, matching ``tokenizers`` without a template.

    Null or empty text produces an empty array. Added tokens in the text, such as ``<|endoftext|>``, map to their ids.
    Rows are encoded independently and duplicates are kept. Other columns pass through; an existing ``ids`` is replaced.
    """
    encoder = Encoder(vocabulary)
    return with_computed_columns(
        docs,
        text_column(text),
        lambda texts: {"ids": to_list_array(*encoder(Texts.of(texts)))},
        "ids ARRAY<INT>",
    )


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text of each array of token ids, including added tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. Other columns pass through; an existing ``decoded`` is replaced.
    """

    def decode_batch(id_lists: pa.ListArray) -> Columns:
        bounds = sizes_to_bounds(id_lists.value_lengths().fill_null(0).to_numpy())
        return {
            "decoded": vocabulary.spell(
                id_lists.flatten().fill_null(-1).to_numpy(), bounds
            )
        }

    return with_computed_columns(
        docs, col(quoted(ids)).cast("array<int>"), decode_batch, "decoded STRING"
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add the same columns as ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encoder = Encoder(vocabulary)

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids, bounds = encoder(Texts.of(texts))
        return {
            "ids": to_list_array(ids, bounds),
            "decoded": vocabulary.spell(ids, bounds),
        }

    return with_computed_columns(
        docs, text_column(text), round_trip_batch, "ids ARRAY<INT>, decoded STRING"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merge rules of a byte-level BPE model. A pair's key is ``left * len(spellings) + right``."""

    spellings: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    added: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, defaulting to ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        config = json.loads(file.read_bytes())
        _validate_byte_level_bpe(config)
        token_to_id = config["model"]["vocab"]
        byte_decoder = _unicode_to_bytes()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        left, right, merged = np.array(
            [(token_to_id[a], token_to_id[b], token_to_id[a + b]) for a, b in pairs]
        ).T
        added_tokens = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {token_id: token for token, token_id in added_tokens.items()}
        token_bytes = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

        ranks = np.arange(len(pairs), dtype=np.int32)
        rank_by_token = np.full(len(token_bytes), -1)
        rank_by_token[merged] = ranks
        if (np.maximum(rank_by_token[left], rank_by_token[right]) >= ranks).any():
            raise ValueError(
                "Every merge must come after the merges that make its parts"
            )
        keys = left * len(token_bytes) + right
        order = np.argsort(keys)
        byte_ids = np.array(
            [token_to_id[char] for char in sorted(byte_decoder, key=byte_decoder.get)],
            np.int32,
        )
        return cls(
            token_bytes,
            byte_ids,
            keys[order],
            ranks[order],
            merged.astype(np.int32),
            added_tokens,
        )

    @property
    def no_merge(self) -> int:
        """The sentinel rank for pairs that have no merge rule."""
        return len(self.merged_ids)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each symbol pair."""
        keys = left.astype(np.int64) * len(self.spellings) + right
        indices = np.minimum(
            np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1
        )
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], self.no_merge
        )

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """Decode each group of token ids to a string."""
        tokens = Texts.of(
            self.spellings.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
            )
        )
        return [
            raw.decode(errors="replace")
            for raw in tokens.cut(tokens.bounds[bounds]).to_pylist()
        ]


class Encoder:
    """Encodes batches of texts, keeping a bounded cache of each word's token ids across batches."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._forget()

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, along with the bounds of each text."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        word_bounds = find_word_boundaries(texts, list(self._vocabulary.added))
        words = texts.cut(word_bounds).dictionary_encode()
        cache_indices = self._learn(words.dictionary)[words.indices.to_numpy()]
        sizes = np.diff(self._bounds)[cache_indices]
        return (
            self._ids[concat_ranges(self._bounds[cache_indices], sizes)],
            sizes_to_bounds(sizes)[np.searchsorted(word_bounds, texts.bounds)],
        )

    def _forget(self) -> None:
        added_tokens = self._vocabulary.added
        self._words = pa.array(list(added_tokens), pa.large_binary())
        self._ids, self._bounds = np.array(
            list(added_tokens.values()), np.int32
        ), np.arange(len(added_tokens) + 1)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each distinct word."""
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids, bounds = apply_merges(Texts.of(uncached_words), self._vocabulary)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._bounds = np.concatenate([self._bounds, len(self._ids) + bounds[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices


def find_word_boundaries(texts: Texts, added_tokens: list[bytes]) -> np.ndarray:
    """Return the byte offsets where the byte-level pre-tokenizer splits the texts into words, including both ends.

    A word is an added token, a contraction, or a run of one character class: letters, numbers, whitespace or other.
    The last whitespace character before a run is a word of its own, unless it is a space, which joins that run.
    """
    data = texts.data
    char_classes = texts.kinds()
    added_spans = _find_added_token_spans(texts, added_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[texts.bounds] = is_hard_boundary[added_spans.ravel()] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    is_last_space = np.zeros(len(data), bool)
    is_last_space[:-1] = (
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_hard_boundary[1:-1]
    )
    is_boundary[:-1] |= is_last_space & (data < 0x80)
    multibyte_ends = np.flatnonzero(is_last_space & (data >= 0x80))
    is_boundary[multibyte_ends - np.where(data[multibyte_ends - 1] >= 0xC0, 1, 2)] = (
        True
    )
    is_boundary[1:] &= ~(is_last_space & (data == ord(" ")))

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    is_boundary[
        concat_ranges(added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1)
    ] = False
    return np.flatnonzero(is_boundary)


def apply_merges(words: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges and return the token ids of all words as a flat array, along with the bounds of each word.

    Each round merges the lowest-ranked pair of every word and drops fully merged symbols from the active set.
    """
    no_merge = vocabulary.no_merge
    max_token_length = pc.max(pc.binary_length(vocabulary.spellings)).as_py()
    symbols = vocabulary.byte_ids[words.data]
    byte_offsets = np.arange(len(symbols), dtype=np.int32)
    tokens = symbols.copy()
    is_word_end = np.zeros(len(symbols), bool)
    is_word_end[words.bounds[1:] - 1] = True
    ranks = np.where(
        is_word_end, no_merge, vocabulary.ranks(symbols, np.roll(symbols, -1))
    )

    while len(symbols):
        min_ranks = _min_nearby_rank(ranks, is_word_end, max_token_length)
        is_active = min_ranks < no_merge
        pairs = _resolve_overlapping_pairs(
            np.flatnonzero(is_active & (ranks == min_ranks)), ranks
        )
        symbols[pairs] = vocabulary.merged_ids[ranks[pairs]]
        tokens[byte_offsets[pairs]], tokens[byte_offsets[pairs + 1]] = (
            symbols[pairs],
            -1,
        )
        is_word_end[:-1] |= ~is_active[1:]
        is_word_end[pairs], is_active[pairs + 1], ranks[pairs] = (
            is_word_end[pairs + 1],
            False,
            -1,
        )

        remaining = np.flatnonzero(is_active)
        symbols = symbols[remaining]
        byte_offsets = byte_offsets[remaining]
        is_word_end = is_word_end[remaining]
        ranks = ranks[remaining]
        merged = np.flatnonzero(ranks < 0)
        ranks[merged] = no_merge
        stale = np.concatenate([merged - 1, merged])
        stale = stale[~is_word_end[stale]]
        ranks[stale] = vocabulary.ranks(symbols[stale], symbols[stale + 1])
    return tokens[tokens >= 0], sizes_to_bounds(tokens >= 0)[words.bounds]


def _min_nearby_rank(
    ranks: np.ndarray, is_word_end: np.ndarray, reach: int
) -> np.ndarray:
    """Return the minimum rank in each symbol's word, over a window of at least ``reach`` symbols on either side.

    Two pairs can only compete for a symbol if they are within the maximum token length of each other. A very long
    word can therefore merge at many positions at once, and needs no more rounds than a word of a few hundred bytes.
    """
    is_block_start = np.roll(is_word_end, 1)
    is_block_start[::reach] = True
    block_starts = np.flatnonzero(is_block_start)
    block_min = np.minimum.reduceat(ranks, block_starts)
    window_min = block_min.copy()
    continuations = np.flatnonzero(~is_word_end[block_starts - 1])
    window_min[continuations] = np.minimum(
        window_min[continuations], block_min[continuations - 1]
    )
    window_min[continuations - 1] = np.minimum(
        window_min[continuations - 1], block_min[continuations]
    )
    return np.repeat(window_min, np.diff(block_starts, append=len(ranks)))


def _resolve_overlapping_pairs(pairs: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Select every other pair in a run of overlapping equal pairs, as in ``aaaa``, if its leftmost is in ``pairs``."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pairs, prepend=-2) == 1, 0, pairs)
    )
    return pairs[
        ((pairs - run_starts) & 1 == 0) & (ranks[run_starts - 1] != ranks[run_starts])
    ]


def _find_added_token_spans(texts: Texts, added_tokens: list[bytes]) -> np.ndarray:
    """Return the start and end offsets of each added token in the texts, using leftmost-longest matching."""
    present_tokens = sorted(
        (token for token in added_tokens if token in texts.raw), key=len, reverse=True
    )
    spans = []
    if present_tokens:
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        for start, end in zip(texts.bounds[:-1], texts.bounds[1:], strict=True):
            spans += [match.span() for match in pattern.finditer(texts.raw, start, end)]
    return np.array(spans, np.int64).reshape(-1, 2)


def _unicode_to_bytes() -> dict[str, int]:
    """Map each character used in a vocabulary file to the byte it represents.

    Printable bytes other than space represent themselves. The rest are assigned code points in order from U+0100.
    """
    printable = {
        chr(byte): byte
        for byte in range(256)
        if chr(byte).isprintable() and byte != ord(" ")
    }
    non_printable = [byte for byte in range(256) if chr(byte) not in printable]
    return printable | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


def _validate_byte_level_bpe(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description.get("pre_tokenizer") or {}
    unsupported_options = [
        description.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(flag)
            for token in description["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("Only plain byte-level BPE vocabularies are supported")
