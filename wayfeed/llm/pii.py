"""Detect and redact PII using patterns and a semi-Markov conditional random field.

Pattern matches (``pii_patterns``) are treated as certain. The model scores whole candidate segments and predicts
boundaries and types jointly. It adds what no pattern covers: obfuscated email addresses, IPv6, national phone and id
numbers, shorter card numbers, credentials, and names after a title. Both run in one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all, xxhash64

from wayfeed.llm.frames import (
    Columns,
    with_computed_columns,
    deterministic_rand,
    text_column,
)
from wayfeed.llm.pii_examples import ENTITY_TYPES, generate_synthetic_sentences
from wayfeed.llm.pii_features import FEATURE_BITS, Tokens
from wayfeed.llm.pii_patterns import Span, find_pattern_spans
from wayfeed.llm.segment_crf import Example, SegmentCRF, Segments, viterbi_decode
from wayfeed.llm.text import Texts

_SENTENCES_PER_STEP, _EPOCHS = 100, 3
_SNIPPET_PATTERN = r"(?<!\S)\S{1,64}(?: \S{1,64}){0,11}(?!\S)"


@dataclass(frozen=True)
class PiiModel:
    """A tagger for the PII types in ``ENTITY_TYPES``."""

    crf: SegmentCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_snippets: int = 10_000,
        num_sentences: int = 5_000,
        text: str = "text",
    ) -> PiiModel:
        """Train on at most ``max_snippets`` snippets of up to twelve words sampled from the corpus, which may be empty.

        Snippets with a pattern match are used unchanged. Words from the rest provide context for synthetic entities
        and hard negatives in ``num_sentences`` additional examples, so the model learns the corpus's non-PII text.
        """
        examples, words = [], []
        for snippet in _sample_snippets(
            docs.select(text_column(text).alias("text")), max_snippets
        ):
            spans = find_pattern_spans(snippet)
            if re.search("[0-9@<>]", redacted(snippet, spans)):
                continue  # The snippet may contain an entity that no pattern labels.
            if spans:
                examples.append((snippet, spans))
            else:
                words += snippet.split()
        examples += generate_synthetic_sentences(words, num_sentences)
        Random(0).shuffle(examples)
        batches = [
            _build_example(batch) for batch in batched(examples, _SENTENCES_PER_STEP)
        ]
        return cls(
            SegmentCRF.fit(
                [batch for batch in batches if batch],
                1 << FEATURE_BITS,
                len(ENTITY_TYPES),
                _EPOCHS,
            )
        )

    def find(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``pii_spans`` with the ``kind`` and the ``start`` and ``end`` code point offsets of each PII entity.

        Spans are sorted by kind in ``ENTITY_TYPES`` order, then by start. Every pattern match is included with
        ``certain`` set; model predictions that overlap one are dropped. A null or empty text has no spans. Rows are
        processed independently. Other columns pass through; an existing ``pii_spans`` column is replaced.
        """

        def detect_batch(strings: pa.Array) -> Columns:
            rows = []
            for matched, predicted in zip(*self._spans(strings), strict=True):
                spans = sorted(
                    matched + predicted,
                    key=lambda span: (ENTITY_TYPES.index(span.kind), span.start),
                )
                predicted_set = set(predicted)
                rows.append([(*span, span not in predicted_set) for span in spans])
            return {"pii_spans": rows}

        schema = "pii_spans ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, certain: BOOLEAN>>"
        return with_computed_columns(docs, text_column(text), detect_batch, schema)

    def redact(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``redacted``, replacing each span from ``find`` with a tag such as ``[EMAIL]``. Nulls are preserved."""

        def redact_batch(strings: pa.Array) -> Columns:
            rows = zip(strings.to_pylist(), *self._spans(strings), strict=True)
            return {
                "redacted": [
                    content and redacted(content, matched + predicted)
                    for content, matched, predicted in rows
                ]
            }

        return with_computed_columns(
            docs, text_column(text, keep_null=True), redact_batch, "redacted STRING"
        )

    def _spans(self, strings: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return the pattern matches and the additional model predictions for each text."""
        texts = Texts.of(strings)
        tokens = Tokens(texts)
        matched = [[] for _ in range(len(texts))]
        predicted = [[] for _ in range(len(texts))]
        # Code point offsets never exceed a text's byte length, so the texts' regions of this mask cannot overlap.
        match_mask = np.zeros(len(texts.raw), bool)
        for doc in tokens.with_digit_or_at():
            matched[doc] = find_pattern_spans(strings[doc].as_py())
            for _, start, end in matched[doc]:
                match_mask[texts.bounds[doc] :][start:end] = True

        scored_segments = np.concatenate(
            [np.zeros((0, 4)), *map(self.crf.promising, tokens.candidates())]
        )
        starts, ends, type_ids = viterbi_decode(scored_segments).T
        for doc, start, end, type_id in zip(
            *_locate_segments(texts, tokens, starts, ends), type_ids, strict=True
        ):
            if not match_mask[texts.bounds[doc] :][start:end].any():
                predicted[doc].append(Span(ENTITY_TYPES[type_id], start, end))
        return matched, predicted


def redacted(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with its entity tag. Overlapping spans are merged under the first span's tag."""
    parts, cursor = [], 0
    for entity_type, start, end in sorted(
        spans, key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{entity_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _sample_snippets(docs: DataFrame, max_snippets: int) -> list[str]:
    sampled = docs.filter(
        deterministic_rand("text") < max_snippets / 10 / max(docs.count(), 1)
    )
    snippets = sampled.select(
        explode(regexp_extract_all("text", lit(_SNIPPET_PATTERN), 0)).alias("snippet")
    )
    return (
        snippets.distinct()
        .orderBy(xxhash64("snippet"))
        .limit(max_snippets)
        .toArrow()["snippet"]
        .to_pylist()
    )


def _locate_segments(
    texts: Texts, tokens: Tokens, starts: np.ndarray, ends: np.ndarray
) -> list[list[int]]:
    """Return each segment's document index and its start and end code point offsets within that document."""
    doc_indices = np.searchsorted(tokens.spans.bounds, starts, side="right") - 1
    byte_offsets = np.stack([tokens.spans.starts[starts], tokens.spans.ends[ends - 1]])
    return [
        doc_indices.tolist(),
        *texts.character_offsets(byte_offsets, doc_indices).tolist(),
    ]


def _build_example(sentences: Sequence[tuple[str, list[Span]]]) -> Example | None:
    texts = Texts.of(pa.array([text for text, _ in sentences]))
    tokens = Tokens(texts)
    candidate_batches = list(tokens.candidates())
    if not candidate_batches:
        return None
    segments = Segments(
        *(
            np.concatenate(field, axis=-1)
            for field in zip(*candidate_batches, strict=True)
        )
    )
    labels = {
        (doc, *span[1:]): ENTITY_TYPES.index(span.kind)
        for doc, (_, spans) in enumerate(sentences)
        for span in spans
    }
    locations = zip(
        *_locate_segments(texts, tokens, segments.firsts, segments.ends), strict=True
    )
    return Example(
        segments,
        tokens.spans.bounds,
        np.array([labels.get(location, -1) for location in locations]),
    )
