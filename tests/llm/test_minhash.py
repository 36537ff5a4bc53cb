"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_texts,
    random_text,
    reference_components,
    words,
)
from tests.support import collect_sorted_rows
from wayfeed.llm import minhash
from wayfeed.llm.shingles import ShingleSets


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def brute_force_groups(texts):
    shingle_sets = [shingles(text) for text in texts]
    pairs = combinations(
        [doc_id for doc_id, shingle_set in enumerate(shingle_sets) if shingle_set], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 7 * len(shingle_sets[a] & shingle_sets[b])
        >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    component_ids = reference_components(range(len(texts)), edges)
    return {
        doc_id: (
            len(shingle_set),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, shingle_set in enumerate(shingle_sets)
    }


def groups(spark, texts):
    groups_df = minhash.near_duplicate_groups(documents(spark, enumerate(texts)))
    return collect_by_id(groups_df, "n_shingles", "component_id", "kept")


def apply_random_edits(rng, original, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"new{rng.random()}"
    return edited


def crowd(rng, original, count):
    return [
        " ".join(apply_random_edits(rng, original, rng.randrange(8)))
        for _ in range(count)
    ]


def test_minhash_estimates_jaccard_with_few_lsh_false_negatives():
    rng = Random(0)
    base_docs = [words(rng, 84) for _ in range(300)]
    texts = [
        " ".join(part)
        for base_doc in base_docs
        for part in (base_doc[:74], base_doc[10:])
    ]
    signatures = ShingleSets.of(pa.array(texts), 5).minhashes(72)
    matches = signatures[:, ::2] == signatures[:, 1::2]
    assert matches.mean() == pytest.approx(0.75, abs=0.01)
    assert matches.reshape(24, 3, -1).all(axis=1).sum(axis=0).min() >= 2
    assert minhash.Banding().miss_probability(0.75) < 5e-5


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    rng = Random(1)
    base = words(rng, 84)
    other = words(rng, 84)
    chain = words(rng, 400)
    texts = [" ".join(text) for text in (base[:74], base[10:], other[:74], other[11:])]
    texts += [" ".join(chain[start : start + 100]) for start in range(300, -1, -10)]
    texts += [
        "A b",
        "a\nB",
        "a b c",
        "É",
        "é",
        "one two three four five",
        "x " * 5,
        "x " * 50,
        *edge_case_texts(),
    ]
    actual = groups(spark, texts)
    assert [actual[doc_id][1] for doc_id in (0, 1, 2, 3, 34)] == [0, 0, 2, 3, 4]
    assert actual == brute_force_groups(texts)


@pytest.mark.parametrize("pairs_per_entry", [8, 0])
def test_large_clusters_and_shared_passage_match_brute_force(
    spark, monkeypatch, pairs_per_entry
):
    monkeypatch.setattr(minhash, "_PAIRS_PER_ENTRY", pairs_per_entry)
    rng = Random(2)
    base, passage = words(rng, 150), words(rng, 60)
    texts = [
        text
        for num_edits in (0, 3, 6)
        for text in crowd(rng, apply_random_edits(rng, base, num_edits), 120)
    ]
    texts += [" ".join(passage + words(rng, rng.randrange(5, 60))) for _ in range(200)]
    rng.shuffle(texts)
    assert groups(spark, texts) == brute_force_groups(texts)


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    original_verify = minhash._LinkSearch._verified
    pair_counts = []

    def count_and_verify(search, pairs):
        pair_counts.append(pairs.count())
        return original_verify(search, pairs)

    monkeypatch.setattr(minhash._LinkSearch, "_verified", count_and_verify)
    rng = Random(3)
    passage = random_text(rng, 60)
    groups(
        spark,
        crowd(rng, words(rng, 150), 1500)
        + [f"{passage} {random_text(rng, 30)}" for _ in range(1500)],
    )
    assert sum(pair_counts) < 10 * 3000


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark, nothing_is_small):
    text = random_text(Random(4), 100)
    other = random_text(Random(5), 100)
    rows = [
        (2, text),
        (2, text),
        (3, text + " end"),
        (None, text),
        (4, None),
        (5, None),
        (6, other),
        (7, other),
    ]
    docs = documents(spark, rows)
    deduped_df = minhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 2, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert minhash.drop_near_duplicates(documents(spark, [])).collect() == []
