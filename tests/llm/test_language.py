"""Tests for the linear-chain CRF against brute-force enumeration, and language identification on held-out text."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    documents,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from wayfeed.llm import chain_crf
from wayfeed.llm.chain_crf import SequenceBatch, ChainCRF
from wayfeed.llm.language import LanguageModel


@pytest.mark.parametrize("lane_length", [2, 96])
def test_marginals_match_brute_force_regardless_of_chunking(monkeypatch, lane_length):
    monkeypatch.setattr(chain_crf, "_LANE_LENGTH", lane_length)
    rng = np.random.default_rng(0)
    bounds = np.array([0, 7, 7, 8, 13])
    crf = ChainCRF(rng.normal(size=(13, 3)), 3 * rng.normal(size=(3, 3)))
    expected = np.zeros((13, 3))
    for start, end in pairwise(bounds):
        for labels in product(range(3), repeat=end - start):
            indices = np.arange(start, end), np.array(labels, int)
            expected[indices] += np.exp(
                crf.weights[indices].sum()
                + sum(crf.transitions[pair] for pair in pairwise(labels))
            )
    actual = crf.marginals(
        SequenceBatch(np.arange(13), bounds, np.arange(13), np.arange(14))
    )
    assert actual == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True), abs=1e-6
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on imbalanced synthetic languages, the rarest making up about 0.33% of the rows."""
    rng = Random(1)
    rows = [
        (random_text(rng, 60, language), language)
        for language in ["aa"] * 1000 + ["bb"] * 200 + ["cc"] * 4
    ]
    rows += [(None, "aa"), ("123", "dd"), (random_text(rng, 9), None)]
    return LanguageModel.fit(
        with_conflicting_columns(spark.createDataFrame(rows, ["text", "lang"])),
        sample_runs=900,
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rng, languages = Random(2), list(SYLLABLES) * 30
    labelled_df = model.label(
        documents(
            spark,
            enumerate(random_text(rng, 8, language).upper() for language in languages),
        )
    )
    assert collect_by_id(labelled_df, "lang_pred") == dict(enumerate(languages))


def test_locates_language_switch_in_long_text(spark, model):
    rng = Random(3)
    first = random_text(rng, 3000, "cc")
    second = random_text(rng, 9000, "bb")
    (row,) = model.label(documents(spark, [(1, f"{first} — {second}.")])).collect()
    assert (row.lang_pred, row.score) == ("bb", pytest.approx(0.75, abs=0.02))
    assert row.lang_spans == [
        (0, len(first), "cc"),
        (len(first) + 3, len(first) + 3 + len(second), "bb"),
    ]
    assert (model.crf.transitions.argmax(axis=1) == np.arange(3)).all()


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*edge_case_texts(), "語" * 500]
    predictions = collect_by_id(
        model.label(documents(spark, enumerate(texts))), "lang_pred", "score"
    )
    for doc_id, text in enumerate(texts):
        language, score = predictions[doc_id]
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            language in SYLLABLES and 0 < score <= 1
            if has_letter
            else (language, score) == ("und", 0)
        )
    assert model.label(documents(spark, [])).collect() == []
    assert collect_by_id(model.label(documents(spark, [(1, None)])), "lang_spans") == {
        1: []
    }


def test_empty_training_set_predicts_undetermined(spark):
    model = LanguageModel.fit(spark.createDataFrame([], "text STRING, lang STRING"))
    assert collect_by_id(
        model.label(documents(spark, [(1, "words")])), "lang_pred", "score"
    ) == {1: ("und", 0)}
