"""Word-level language identification for code-switched text, using a linear-chain conditional random field.

Each document has a single label, so training concatenates runs of words from documents in different languages to
learn the transitions. A word's features are its prefixes and suffixes, its byte trigrams, the word itself, and the
set of languages whose lexicon contains it. Inference is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from wayfeed.functions import alias_columns, quoted
from wayfeed.llm.arrays import (
    sizes_to_bounds,
    run_start_mask,
    combine_hashes,
    group_sums,
    to_list_array,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
)
from wayfeed.llm.chain_crf import SequenceBatch, ChainCRF
from wayfeed.llm.frames import (
    SLICE_BYTES,
    Columns,
    with_computed_columns,
    deterministic_rand,
    map_slices,
    text_column,
)
from wayfeed.llm.text import LETTER, Spans, Texts

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 18
_AFFIX_BYTES = (1, 2, 3, 4)
_LEXICON_WORDS = 300
# Scripts without spaces produce very long runs of letters, which are split into words of about this size.
_WORD_BYTES = 48
_RUN_WORDS = 16
_RUNS_PER_SEQUENCE = 8
_RUNS_PER_STEP = 256
_EPOCHS = 2
_MIN_STEPS = 40


@dataclass(frozen=True)
class LanguageModel:
    """A language identifier. ``lexicon`` maps a word's hash to a hash of the languages in which it is frequent."""

    languages: Sequence[str]
    lexicon: pd.Series
    crf: ChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        sample_runs: int = 16_000,
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> LanguageModel:
        """Train on rows with a language label and at least one letter. With no such rows, every prediction is ``und``.

        Training uses at most ``sample_runs`` runs of up to 16 words, sampled from throughout the documents
        and balanced across languages as far as the data allows.
        """
        train_df = docs.select(
            text_column(text_col).alias("text"),
            col(quoted(lang_col)).cast("string").alias("lang"),
        )
        runs = _sample_runs(train_df.where("lang IS NOT NULL"), sample_runs)
        languages = sorted(runs["lang"].unique().to_pylist()) or [UNDETERMINED]
        labels = pc.index_in(runs["lang"], pa.array(languages)).to_numpy()
        words = _WordBatch.of(Texts.of(runs["run"].combine_chunks()))
        lexicon = _build_lexicon(words, labels)
        crf = ChainCRF.fit(
            _mixed_language_batches(words.chain(lexicon), labels),
            1 << _FEATURE_BITS,
            len(languages),
        )
        return cls(languages, lexicon, crf)

    def label(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred``, the language with the largest expected fraction of words in each full text.

        ``score`` is that fraction, and ties are broken alphabetically. ``lang_spans`` lists the monolingual spans as
        code point offsets. Null texts and texts without letters get ``und``, score 0 and no spans. Rows are processed
        independently. Existing columns are preserved unless an output column has the same name.
        """
        schema = "lang_pred STRING, score DOUBLE, lang_spans ARRAY<STRUCT<start: LONG, end: LONG, lang: STRING>>"
        # Memory per word grows with the number of languages, so scale the slice size down accordingly.
        return with_computed_columns(
            docs,
            text_column(text_col),
            self._label,
            schema,
            SLICE_BYTES // (1 + len(self.languages) // 8),
        )

    def _label(self, strings: pa.Array) -> Columns:
        texts = Texts.of(strings)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        words = _WordBatch.of(texts)
        marginals = self.crf.marginals(words.chain(self.lexicon))
        word_counts = np.diff(words.spans.bounds)
        scores = (
            group_sums(marginals.astype(float), words.spans.bounds)
            / np.maximum(word_counts, 1)[:, None]
        )
        predicted = lang_codes.take(
            np.where(word_counts > 0, scores.argmax(axis=1), len(self.languages))
        )

        doc_indices = bounds_to_group_ids(words.spans.bounds)
        labels = marginals.argmax(axis=1)
        is_span_start = run_start_mask(doc_indices, labels)
        first_words = np.flatnonzero(is_span_start)
        last_words = np.flatnonzero(np.roll(is_span_start, -1))
        byte_offsets = np.stack(
            [words.spans.starts[first_words], words.spans.ends[last_words]]
        )
        starts, ends = texts.character_offsets(byte_offsets, doc_indices[first_words])
        spans = pa.StructArray.from_arrays(
            [starts, ends, lang_codes.take(labels[first_words])],
            ["start", "end", "lang"],
        )
        return {
            "lang_pred": predicted,
            "score": pc.if_else(
                pc.equal(predicted, UNDETERMINED), 0.0, scores.max(axis=1).clip(0, 1)
            ),
            "lang_spans": to_list_array(
                spans, np.searchsorted(first_words, words.spans.bounds)
            ),
        }


@dataclass(frozen=True)
class _WordBatch:
    """The dictionary-encoded words of a batch. ``kinds[i]`` indexes the lowercase form of word ``i`` in ``distinct``."""

    spans: Spans
    kinds: np.ndarray
    distinct: Texts

    @classmethod
    def of(cls, texts: Texts) -> _WordBatch:
        spans = _find_letter_runs(texts)
        encoded = texts.take(spans).dictionary_encode()
        return cls(
            spans,
            encoded.indices.to_numpy(),
            Texts.of(pc.utf8_lower(encoded.dictionary.cast(pa.string()))),
        )

    @property
    def hashes(self) -> np.ndarray:
        return self.distinct.hashes(self.distinct.bounds[:-1], self.distinct.bounds[1:])

    def chain(self, lexicon: pd.Series) -> SequenceBatch:
        """Build a CRF input batch with hashed features for each word."""
        words, hashes = self.distinct, self.hashes
        starts, ends = words.bounds[:-1], words.bounds[1:]
        templates = [hashes, lexicon.reindex(hashes, fill_value=0).to_numpy()]
        for size in _AFFIX_BYTES:
            templates.append(words.hashes(starts, np.minimum(starts + size, ends)))
            templates.append(words.hashes(np.maximum(ends - size, starts), ends))
        trigram_counts = np.maximum(ends - starts - 2, 0)
        bounds = sizes_to_bounds(trigram_counts + len(templates))
        features = np.empty(bounds[-1], np.uint64)
        offsets = concat_ranges(starts, trigram_counts)
        features[concat_ranges(bounds[:-1] + len(templates), trigram_counts)] = (
            words.hashes(offsets, offsets + 3)
        )
        for template_id, values in enumerate(templates):
            features[bounds[:-1] + template_id] = combine_hashes(
                values, seed=template_id
            )
        return SequenceBatch(
            self.kinds,
            self.spans.bounds,
            (features >> (64 - _FEATURE_BITS)).view(np.int64),
            bounds,
        )


def _find_letter_runs(texts: Texts) -> Spans:
    runs = texts.runs(texts.kinds() == LETTER)
    word_counts = np.maximum((runs.ends - runs.starts) // _WORD_BYTES, 1)
    if (word_counts == 1).all():
        return runs
    bounds = sizes_to_bounds(word_counts)
    starts = np.repeat(runs.starts, word_counts) + _WORD_BYTES * concat_ranges(
        0, word_counts
    )
    while (is_continuation_byte := (texts.data[starts] & 0xC0) == 0x80).any():
        starts -= is_continuation_byte
    ends = np.roll(starts, -1)
    ends[bounds[1:] - 1] = runs.ends
    return Spans(starts, ends, bounds[runs.bounds])


def _sample_runs(df: DataFrame, max_runs: int) -> pa.Table:
    """Sample runs of words, stratified by language. Documents are sampled first to avoid tokenizing all of them."""
    lang_counts = df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).toArrow()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages are supported")
    quota = max_runs // max(len(lang_counts), 1)
    with_counts_df = df.join(
        broadcast(df.sparkSession.createDataFrame(lang_counts)), "lang"
    )

    def split_into_runs(batch: pa.RecordBatch) -> Columns:
        texts = Texts.of(batch["text"])
        words = _find_letter_runs(texts)
        run_starts = np.flatnonzero(
            concat_ranges(0, np.diff(words.bounds)) % _RUN_WORDS == 0
        )
        runs = to_list_array(
            texts.take(words).cast(pa.string()),
            np.append(run_starts, len(words.starts)),
        )
        return {
            "lang": batch["lang"].take(bounds_to_group_ids(words.bounds)[run_starts]),
            "run": pc.binary_join(runs, " "),
        }

    sampled_df = with_counts_df.where(
        deterministic_rand("text") < quota / col("count")
    ).select("lang", "text")
    runs_df = map_slices(sampled_df, split_into_runs, "lang STRING, run STRING").select(
        "*", *alias_columns(lot="xxhash64(run)")
    )
    # Two-stage top-k: salting spreads each language across tasks in the first stage, bounding the input to the second.
    for num_salts in (64, 1):
        rank_sql = f"row_number() OVER (PARTITION BY lang, pmod(lot, {num_salts}) ORDER BY lot)"
        runs_df = runs_df.withColumn("place", expr(rank_sql)).where(
            col("place") <= min(quota, 2 * quota // num_salts + 8)
        )
    return runs_df.toArrow().sort_by([("lot", "ascending"), ("lang", "ascending")])


def _build_lexicon(words: _WordBatch, labels: np.ndarray) -> pd.Series:
    occurrences = pd.DataFrame(
        {
            "word": words.hashes[words.kinds],
            "code": mix64(labels + 1)[bounds_to_group_ids(words.spans.bounds)],
        }
    )
    counts = occurrences.value_counts()
    frequent_words = (
        counts[counts > 2].reset_index().groupby("code").head(_LEXICON_WORDS)
    )
    return frequent_words.groupby("word")["code"].sum()


def _mixed_language_batches(
    runs: SequenceBatch, labels: np.ndarray
) -> Iterator[tuple[SequenceBatch, np.ndarray]]:
    """Yield training batches in which each sequence concatenates randomly truncated runs sampled from any language."""
    rng = np.random.default_rng(0)
    for _ in range(
        max(_EPOCHS * len(labels) // _RUNS_PER_STEP, _MIN_STEPS) if len(labels) else 0
    ):
        run_ids = rng.integers(len(labels), size=_RUNS_PER_STEP)
        lengths = np.minimum(
            np.diff(runs.bounds)[run_ids], rng.integers(1, 2 * _RUN_WORDS, len(run_ids))
        )
        word_ids, unique_words = pd.factorize(
            runs.kinds[concat_ranges(runs.bounds[run_ids], lengths)]
        )
        sizes = np.diff(runs.feature_bounds)[unique_words]
        features = runs.features[
            concat_ranges(runs.feature_bounds[unique_words], sizes)
        ]
        seq_bounds = sizes_to_bounds(lengths)[::_RUNS_PER_SEQUENCE]
        yield SequenceBatch(
            word_ids, seq_bounds, features, sizes_to_bounds(sizes)
        ), np.repeat(labels[run_ids], lengths)
