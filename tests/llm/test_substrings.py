"""Tests for the FM-index and substring deduplication against brute-force implementations."""

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_texts,
    random_text,
    words,
)
from tests.support import collect_sorted_rows
from wayfeed.llm.arrays import sizes_to_bounds
from wayfeed.llm.fm_index import FMIndex, WaveletTree
from wayfeed.llm.substrings import remove_repeats

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sequences_strategy(max_symbol):
    return st.lists(st.lists(st.integers(1, max_symbol), max_size=25), max_size=5)


def flatten_groups(groups):
    return np.array(
        [symbol for group in groups for symbol in group], np.int32
    ), sizes_to_bounds(list(map(len, groups)))


def reference_remove_repeats(texts, window_size):
    seen, results = set(), []
    for text in texts:
        tokens, removed = WORD_PATTERN.findall(text or ""), set()
        for start in range(len(tokens) - window_size + 1):
            window = tuple(tokens[start : start + window_size])
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        results.append(
            (
                len(tokens),
                len(removed),
                [word for pos, word in enumerate(tokens) if pos not in removed],
            )
        )
    return dict(enumerate(results))


def outcome(result):
    rows = collect_by_id(
        result.select("doc_id", "n_words", "n_removed", "kept_text"),
        "n_words",
        "n_removed",
        "kept_text",
    )
    return {
        doc_id: (n_words, n_removed, WORD_PATTERN.findall(text or ""))
        for doc_id, (n_words, n_removed, text) in rows.items()
    }


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(0).integers(0, 11, 128)
    query_symbols, positions = np.divmod(np.arange(11 * 129), 129)
    ranks = [
        (symbols < symbol).sum() + (symbols[:pos] == symbol).sum()
        for symbol, pos in zip(query_symbols, positions, strict=True)
    ]
    assert WaveletTree(symbols).sorted_place(query_symbols, positions).tolist() == ranks


@settings(deadline=None, database=None, max_examples=300)
@given(
    sequences_strategy(3), sequences_strategy(5), st.integers(1, 9), st.integers(1, 2)
)
def test_matching_statistics_match_brute_force(indexed, unindexed, depth, min_count):
    def count_occurrences(ngram):
        return sum(
            text[start : start + len(ngram)] == ngram
            for text in indexed
            for start in range(len(text))
        )

    queries = unindexed + indexed
    ngrams = [
        text[start : start + depth] for text in queries for start in range(len(text))
    ]
    expected = [
        sum(
            count_occurrences(ngram[: size + 1]) >= min_count
            for size in range(len(ngram))
        )
        for ngram in ngrams
    ]
    actual = FMIndex(*flatten_groups(indexed), depth).matching_statistics(
        *flatten_groups(queries), min_count
    )
    assert actual.lengths.tolist() == expected
    full_matches = {
        (tuple(ngram), row)
        for ngram, row, size in zip(ngrams, actual.rows, expected, strict=True)
        if size == depth
    }
    assert (
        len(full_matches)
        == len({ngram for ngram, _ in full_matches})
        == len({row for _, row in full_matches})
    )


def test_index_is_smaller_than_suffix_array_plus_text():
    symbols = np.random.default_rng(1).integers(1, 4000, 60_000, np.int32)
    assert (
        FMIndex(symbols, np.arange(0, 60_001, 30), 20).nbytes < 0.6 * 2 * symbols.nbytes
    )


@pytest.mark.parametrize(
    ("size", "shard_passages"), [(20, 20_000), (20, 20), (5, 200), (1, 50)]
)
def test_removes_exactly_the_repeated_windows(spark, size, shard_passages):
    rng = Random(size)
    passages = [words(rng, length) for length in (12, 19, 20, 21, 60)] + [
        ["ha"] * 45,
        words(rng, 5) * 6,
    ]
    texts = []
    for _ in range(150):
        parts = [
            rng.choice([words(rng, rng.randrange(30)), rng.choice(passages)])
            for _ in range(4)
        ]
        texts.append(
            "".join(
                word + rng.choice(" " * 9 + "\n\t\x0b")
                for part in parts
                for word in part
            )
        )
    texts += [texts[3]] * 75 + [texts[4].upper(), texts[5].replace(" ", " ", 1)]
    rng.shuffle(texts)
    assert outcome(
        remove_repeats(documents(spark, enumerate(texts)), size, shard_passages)
    ) == reference_remove_repeats(texts, size)


def test_handles_edge_case_and_very_long_texts(spark, nothing_is_small):
    texts = edge_case_texts()
    texts.append(random_text(Random(5), 50) + " " + texts[7][-900:])
    docs = documents(spark, enumerate(texts))
    result = remove_repeats(docs)
    assert outcome(result) == reference_remove_repeats(texts, 20)
    assert set(result.columns) == {*docs.columns, "n_removed", "removed"}


def test_preserves_whitespace_and_handles_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b\tc y\na b c \n"),
        (3, None),
        (4, " a b c "),
        (None, "a b c"),
    ]
    assert collect_sorted_rows(
        remove_repeats(documents(spark, rows), 3), "doc_id", "kept_text", "removed"
    ) == [
        (None, "a b c", []),
        *[(1, "a b c", [])] * 2,
        (2, " x\n\ny", [(1, 4), (5, 8)]),
        (3, None, []),
        (4, " ", [(0, 3)]),
    ]
    assert remove_repeats(documents(spark, [])).collect() == []
