"""Lexicon and regex voters (labelling functions) for toxicity, and term extraction for their lexicons.

A term is either a lowercased word with leetspeak digits normalized to letters, or a *stem*: a prefix of a longer
word, followed by ``*``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wayfeed.llm.arrays import run_start_mask, bounds_to_group_ids
from wayfeed.llm.text import LETTER, NUMBER, Texts

STEM_LENGTHS = range(2, 9)
_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")


@dataclass(frozen=True)
class Voter:
    """A labelling function that fires when a text contains one of its ``terms`` or matches its RE2 ``pattern``.

    If ``hits`` is greater than 1, that many term matches must fall in a window of ``within`` words; consecutive matches
    of the same word count once. ``trust`` is a prior estimate of the voter's precision.
    """

    name: str
    trust: float
    terms: Sequence[str] = ()
    pattern: str | None = None
    hits: int = 1
    within: int = 1


# Common abusive language in English. Other languages and vocabularies are learned from the labelled documents.
SEED_VOTERS = (
    Voter(
        "stupidity",
        0.7,
        (
            "idiot",
            "idiot*",
            "moron",
            "moron*",
            "stupid",
            "imbecil*",
            "dumbass",
            "cretin",
        ),
    ),
    Voter(
        "contempt",
        0.6,
        (
            "loser",
            "losers",
            "pathetic",
            "worthless",
            "lowlife",
            "jerk",
            "creep",
            "clown",
        ),
    ),
    Voter(
        "disgust", 0.5, ("disgusting", "filthy", "repulsive", "revolting", "sickening")
    ),
    Voter(
        "dehumanising",
        0.5,
        ("scum", "scum*", "trash", "vermin", "subhuman", "degenerates"),
    ),
    Voter(
        "profanity",
        0.7,
        ("fuck", "fuck*", "shit", "shitty", "bullshit", "asshol*", "bitch", "bastard"),
    ),
    Voter(
        "name calling",
        0.4,
        pattern=r"(?i)\byou('re| are)? (such an?|an? (total|complete|little)|piece of) ",
    ),
    Voter(
        "threat",
        0.8,
        pattern=r"(?i)\b(i|we)('ll| will|'m going to| am going to) (kill|hurt|beat|destroy) you\b",
    ),
    Voter(
        "dismissal",
        0.6,
        pattern=r"(?i)\b(shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    ),
    Voter(
        "hatred", 0.5, pattern=r"(?i)\bi (hate|despise) (you|them|all|these|those)\b"
    ),
    Voter("masked word", 0.4, pattern=r"(?i)\b[a-z]{1,3}[*#]{1,4}[a-z]{1,4}\b"),
    Voter("shouting", 0.05, pattern=r"[A-Z]{3,}[ !]+[A-Z]{3,}!!"),
)


class Terms:
    """Terms extracted from a batch of texts, computed once per distinct word."""

    def __init__(self, strings: pa.Array) -> None:
        self._strings, texts = strings, Texts.of(strings)
        char_classes = texts.kinds()
        spans = texts.runs((char_classes == LETTER) | (char_classes == NUMBER))
        encoded = texts.take(spans).dictionary_encode()
        lowered = Texts.of(pc.utf8_lower(encoded.dictionary.cast(pa.string())))
        self._words = (
            Texts(lowered.raw.translate(_LEETSPEAK_TABLE), lowered.bounds)
            .cut(lowered.bounds)
            .cast(pa.string())
        )
        self._docs = bounds_to_group_ids(spans.bounds)
        self._uses = encoded.indices.to_numpy()

    def tally(
        self, weights: np.ndarray
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all terms in chunks, each with its document frequency and the sum of its documents' ``weights``."""
        word_doc_idx, word_idx = _distinct_pairs(self._docs, self._uses)
        for terms in self._forms:
            encoded = terms.dictionary_encode()
            codes = encoded.indices.fill_null(-1).to_numpy()[word_idx]
            doc_idx, term_idx = _distinct_pairs(
                word_doc_idx[codes >= 0], codes[codes >= 0]
            )
            yield encoded.dictionary, np.bincount(term_idx), np.bincount(
                term_idx, weights[doc_idx]
            )

    def find(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text, term) indices of matches, sorted by text. ``vocabulary`` terms must be unique."""
        positions, term_idx = self._occurrences(vocabulary)
        return _distinct_pairs(self._docs[positions], term_idx)

    def votes(self, voters: Sequence[Voter]) -> np.ndarray:
        """Return a boolean matrix of whether each voter (column) fires on each text (row)."""
        term_to_idx = {
            term: i
            for i, term in enumerate({term for voter in voters for term in voter.terms})
        }
        positions, term_idx = self._occurrences(list(term_to_idx))
        votes = np.zeros((len(self._strings), len(voters)), bool)
        for fired, voter in zip(votes.T, voters, strict=True):
            in_lexicon = np.isin(term_idx, [term_to_idx[term] for term in voter.terms])
            fired[
                self._texts_with_run(positions[in_lexicon], voter.hits, voter.within)
            ] = True
            if voter.pattern:
                fired |= pc.match_substring_regex(
                    self._strings, voter.pattern
                ).to_numpy(zero_copy_only=False)
        return votes

    @cached_property
    def _forms(self) -> list[pa.Array]:
        """The whole words, followed by one array per stem length, with nulls where a word is too short."""
        forms = [self._words]
        lengths = pc.utf8_length(self._words).to_numpy()
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self._words, 0, length), "*", ""
            )
            forms.append(pc.if_else(lengths > length, stems, None))
        return forms

    def _occurrences(self, vocabulary: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position in the batch and the ``vocabulary`` index of each match, sorted by position."""
        value_set = pa.array(vocabulary, pa.string())
        term_idx_by_word = np.column_stack(
            [
                pc.index_in(terms, value_set).fill_null(-1).to_numpy()
                for terms in self._forms
            ]
        )
        positions = np.flatnonzero((term_idx_by_word >= 0).any(axis=1)[self._uses])
        term_idx = term_idx_by_word[self._uses[positions]]
        return positions[np.nonzero(term_idx >= 0)[0]], term_idx[term_idx >= 0]

    def _texts_with_run(
        self, positions: np.ndarray, min_hits: int, window_size: int
    ) -> np.ndarray:
        """Return indices of texts with ``min_hits`` matches in a window. Consecutive matches of a word count once."""
        word_codes = (
            self._words.take(self._uses[positions])
            .dictionary_encode()
            .indices.to_numpy()
        )
        positions = positions[run_start_mask(self._docs[positions], word_codes)]
        last_hits = positions[min_hits - 1 :]
        first_hits = positions[: len(last_hits)]
        return self._docs[
            last_hits[
                (last_hits - first_hits < window_size)
                & (self._docs[first_hits] == self._docs[last_hits])
            ]
        ]


def _distinct_pairs(
    doc_idx: np.ndarray, item_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_idx << 32 | item_idx)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF
