"""Tokenisation, candidate segments and span-level features for the PII model.

A token is a run of letters and digits, or one ASCII punctuation mark. An entity has at most ``MAX_TOKENS`` tokens
and ``MAX_GAPS`` gaps, lies on one line, and contains a *cue* (trigger token): a digit, an ``@`` or a bracketed "at",
a very long token, or the word after a title. Every such segment is a candidate. Span totals use prefix sums,
so the cost of a feature does not depend on the span length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from wayfeed.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    run_start_mask,
    combine_hashes,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
)
from wayfeed.llm.segment_crf import Segments
from wayfeed.llm.text import LETTER, NUMBER, OTHER, Texts

MAX_TOKENS, MAX_GAPS = 16, 4
FEATURE_BITS = 18

# Titles that usually precede a person's name.
_TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof")
_LONG_TOKEN_BYTES = 20
_LENGTH_CLASSES = np.array([1, 2, 3, 4, 5, 8, 12, 16, 20, 21, 32, 48])
_START_TOKENS_PER_BATCH = 16_384
_LOWER, _UPPER, _DIGIT = 1, 2, 4
# Character class flags for each byte, ORed together per token. Non-ASCII bytes count as lowercase.
_CHAR_CLASS_FLAGS = bytes(
    _LOWER * char.islower() + _UPPER * char.isupper() + _DIGIT * char.isdigit()
    for char in map(chr, range(128))
).ljust(256, bytes([_LOWER]))


class Tokens:
    """A tokenised batch of texts."""

    def __init__(self, texts: Texts) -> None:
        self._texts, categories = texts, texts.kinds()
        self.spans = texts.runs(
            (categories == LETTER) | (categories == NUMBER),
            alone=(categories == OTHER) & (texts.data < 0x80),
        )
        starts, ends, bounds = self.spans
        char_flags = np.frombuffer(texts.raw.translate(_CHAR_CLASS_FLAGS), np.uint8)
        self._traits = np.bitwise_or.reduceat(
            char_flags * ((categories == LETTER) | (categories == NUMBER)), starts
        )
        self._initials = texts.data[starts]
        self._sizes = ends - starts

        self._opens_line = np.zeros(len(starts) + 1, bool)
        self._opens_line[bounds] = True
        self._opens_line[
            np.searchsorted(starts, np.flatnonzero(texts.data == ord("\n")))
        ] = True
        self._after_gap = self._opens_line.copy()
        self._after_gap[1:-1] |= starts[1:] > ends[:-1]

    def with_digit_or_at(self) -> np.ndarray:
        """Return the indices of the texts that contain an ASCII digit or an ``@``."""
        token_indices = np.flatnonzero(
            (self._traits & _DIGIT > 0) | (self._initials == ord("@"))
        )
        return np.flatnonzero(
            np.diff(np.searchsorted(token_indices, self.spans.bounds))
        )

    def candidates(self) -> Iterator[Segments]:
        """Yield all candidate segments with their features, in batches of bounded size."""
        cues = self._cues()
        lookback = np.minimum(np.diff(cues, prepend=-1), MAX_TOKENS)
        start_tokens = concat_ranges(cues - lookback + 1, lookback)
        next_cues = np.repeat(cues, lookback)
        line_starts = np.flatnonzero(self._opens_line)
        gaps = np.flatnonzero(self._after_gap)
        max_ends = np.minimum(
            start_tokens + MAX_TOKENS,
            line_starts[np.searchsorted(line_starts, start_tokens, side="right")],
        )
        max_ends = np.minimum(
            max_ends,
            gaps.take(
                np.searchsorted(gaps, start_tokens, side="right") + MAX_GAPS,
                mode="clip",
            ),
        )
        counts = np.maximum(max_ends - next_cues, 0)
        for batch in np.array_split(
            np.flatnonzero(counts),
            1 + np.count_nonzero(counts) // _START_TOKENS_PER_BATCH,
        ):
            if len(batch):
                starts = np.repeat(start_tokens[batch], counts[batch])
                ends = concat_ranges(next_cues[batch] + 1, counts[batch])
                yield Segments(starts, ends, self._features(starts, ends))

    def _cues(self) -> np.ndarray:
        starts, ends, _ = self.spans
        is_cue = (self._traits & _DIGIT > 0) | (self._initials == ord("@"))
        is_cue |= (self._sizes >= _LONG_TOKEN_BYTES) & (self._traits & _UPPER > 0)
        bracketed = (
            np.flatnonzero(
                (self._initials[:-1] == ord("[")) | (self._initials[:-1] == ord("("))
            )
            + 1
        )
        is_cue[bracketed] |= np.isin(
            self._texts.hashes(starts[bracketed], ends[bracketed]),
            _hash_words("at", "AT"),
        )
        title_candidates = np.flatnonzero(
            (self._sizes <= max(map(len, _TITLES))) & (self._traits & _UPPER > 0)
        )
        name_tokens = (
            title_candidates[
                np.isin(
                    self._texts.hashes(
                        starts[title_candidates], ends[title_candidates]
                    ),
                    _hash_words(*_TITLES),
                )
            ]
            + 1
        )
        name_tokens += self._initials.take(name_tokens, mode="clip") == ord(".")
        is_cue[name_tokens[name_tokens < len(is_cue)]] = True
        return np.flatnonzero(is_cue)

    def _features(self, start_tokens: np.ndarray, end_tokens: np.ndarray) -> np.ndarray:
        """Compute hashed features from each segment's tokens and a context window of three before and two after."""
        tokens = np.sort(
            start_tokens[run_start_mask(start_tokens), None]
            + np.arange(-3, MAX_TOKENS + 2),
            axis=None,
        )
        tokens = tokens[run_start_mask(tokens)]
        first = np.searchsorted(tokens, start_tokens)
        end = np.searchsorted(tokens, end_tokens)
        line_ids = np.cumsum(self._opens_line.take(tokens, mode="clip"))
        after_gap = self._after_gap.take(tokens, mode="clip")
        tokens = tokens.clip(0, len(self._sizes) - 1)
        starts = self.spans.starts[tokens]
        sizes = self._sizes[tokens]
        char_flags = self._traits[tokens].astype(np.int64)
        first_bytes = self._initials[tokens].astype(np.int64)

        is_number = char_flags == _DIGIT
        is_word = (char_flags > 0) & (char_flags & _DIGIT == 0)
        coarse_shape = np.where(char_flags == 0, 16 + first_bytes, char_flags)
        length_bucket = np.where(
            is_number,
            np.minimum(sizes, 21),
            np.searchsorted(_LENGTH_CLASSES, sizes, side="right"),
        )
        shape = combine_hashes(
            coarse_shape,
            np.where(is_word & (sizes < _LONG_TOKEN_BYTES), 0, length_bucket),
        )
        punctuation = np.where(char_flags == 0, first_bytes, 0)
        lowercased = Texts(
            self._texts.data[concat_ranges(starts, sizes)].tobytes().lower(),
            sizes_to_bounds(sizes),
        )
        word_hashes = lowercased.hashes(lowercased.bounds[:-1], lowercased.bounds[1:])

        def sum_over_spans(values: np.ndarray) -> np.ndarray:
            prefix_sums = sizes_to_bounds(values)
            return prefix_sums[end] - prefix_sums[first]

        def hash_spans(values: np.ndarray) -> np.ndarray:
            """Hash each span's values and the gaps between them."""
            token_hashes = mix64(2 * values.astype(np.uint64) + after_gap)
            hashes_by_length = [mix64(values)]
            for shift in range(1, MAX_TOKENS):
                hashes_by_length.append(
                    hashes_by_length[-1] * GOLDEN_RATIO_64
                    + np.roll(token_hashes, -shift)
                )
            return np.stack(hashes_by_length)[end - first - 1, first]

        def get_context(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
            return np.where(line_ids[indices] == line_ids[first], values[indices], 0)

        shape_hashes = hash_spans(shape)
        punctuation_hashes = hash_spans(punctuation)
        digit_counts = sum_over_spans(sizes * is_number)
        prev_words = [
            get_context(word_hashes, first - distance) for distance in (1, 2, 3)
        ]
        left_context = combine_hashes(
            get_context(coarse_shape, first - 1) * ~after_gap[first],
            ~after_gap[first] & ~after_gap[first - 1],
        )
        right_context = combine_hashes(
            get_context(coarse_shape, end) * ~after_gap[end],
            get_context(punctuation + 1, end + 1)
            * (~after_gap[end] & ~after_gap[end + 1]),
        )
        in_octet_range = (
            sum_over_spans(is_number & _exceeds_octet_range(lowercased)) == 0
        )
        span_length_bucket = np.searchsorted(
            _LENGTH_CLASSES, sum_over_spans(sizes), side="right"
        )
        templates = [
            (np.zeros_like(first),),
            (shape_hashes,),
            (hash_spans(coarse_shape),),
            (punctuation_hashes,),
            (punctuation_hashes, in_octet_range, sum_over_spans(is_word) > 0),
            (punctuation_hashes, left_context),
            (punctuation_hashes, right_context),
            (left_context,),
            (right_context,),
            (shape[first],),
            (shape[end - 1],),
            (word_hashes[end - 1] * is_word[end - 1], punctuation[end - 2]),
            (
                self._texts.hashes(starts, starts + np.minimum(sizes, 4))[first]
                * ~is_number[first],
                span_length_bucket > 8,
            ),
            (np.minimum(digit_counts, 21), sum_over_spans(is_word) > 0),
            (
                np.clip(digit_counts, 14, 20),
                _passes_luhn(lowercased, is_number, first, end),
            ),
            (
                sum_over_spans(after_gap) - after_gap[first],
                np.minimum(sum_over_spans(is_word), 4),
                sum_over_spans(first_bytes == ord("@")),
            ),
            (span_length_bucket, end - first == 1),
            (get_context(coarse_shape, first - 1), coarse_shape[first]),
            (get_context(coarse_shape, end), coarse_shape[end - 1]),
            (prev_words[0],),
            (prev_words[0], prev_words[1]),
            (prev_words[0], prev_words[1], prev_words[2]),
        ]
        hashes = np.stack(
            [
                combine_hashes(*values, seed=template_id)
                for template_id, values in enumerate(templates, 1)
            ]
        )
        return (hashes >> (64 - FEATURE_BITS)).astype(np.int32)


def _hash_words(*words: str) -> np.ndarray:
    texts = Texts.of(pa.array(words))
    return texts.hashes(texts.bounds[:-1], texts.bounds[1:])


def _exceeds_octet_range(numbers: Texts) -> np.ndarray:
    """Return whether each text, parsed as an integer, exceeds 255 or has more than three digits."""
    sizes, value = np.diff(numbers.bounds), 0
    for offset in range(3):
        value = (
            10 * value
            + numbers.data.take(numbers.bounds[:-1] + offset, mode="clip").astype(int)
            - ord("0")
        )
    return (sizes > 3) | ((sizes == 3) & (value > 255))


def _passes_luhn(
    tokens: Texts, is_number: np.ndarray, first: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return whether the digits of each span's numeric tokens pass the Luhn check."""
    digits = tokens.data[is_number[bounds_to_group_ids(tokens.bounds)]].astype(
        np.int64
    ) - ord("0")
    doubled = 2 * digits - 9 * (digits > 4)
    is_odd_index = np.arange(len(digits)) % 2 == 1
    prefix_sums = np.stack(
        [
            sizes_to_bounds(np.where(is_odd_index, digits, doubled)),
            sizes_to_bounds(np.where(is_odd_index, doubled, digits)),
        ]
    )
    digit_offsets = sizes_to_bounds(np.diff(tokens.bounds) * is_number)
    parity = digit_offsets[end] % 2
    return (
        prefix_sums[parity, digit_offsets[end]]
        - prefix_sums[parity, digit_offsets[first]]
    ) % 10 == 0
