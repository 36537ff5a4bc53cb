"""Tests for the label model and the toxicity classifier. All abusive texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
    words,
)
from wayfeed.llm.label_model import LabelModel
from wayfeed.llm.toxicity import ToxicityModel
from wayfeed.llm.voters import SEED_VOTERS, Terms, Voter


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    rates = np.array([[0.02, 0.1, 0.05, 0.2, 0.1, 0.3], [0.7, 0.8, 0.6, 0.9, 0.7, 0.3]])
    true_labels = rng.random(60_000) < 0.25
    votes = rng.random((len(true_labels), 6)) < rates[true_labels.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.full(7, 0.2)
    )

    assert model.prior == pytest.approx(0.25, abs=0.03)
    assert model.firing_rates[:, :6] == pytest.approx(rates, abs=0.06)
    assert model.parents[6] == 3 or model.parents[3] == 6
    assert model.correlations[:, 3, 6].min() > 0.8
    assert np.count_nonzero(model.parents != np.arange(7)) == 1
    assert model.posterior(np.isin(np.arange(7), [3, 6])[None])[0] < 0.1
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.94


def test_voters_normalise_case_and_leetspeak_and_respect_word_boundaries():
    texts = ["You 1D1OTS!", "shut up, f**k", "a classic oxymoron about trashcans", ""]
    fired = [
        {voter.name for voter in np.array(SEED_VOTERS)[row]}
        for row in Terms(pa.array(texts)).votes(SEED_VOTERS)
    ]
    assert fired == [{"stupidity"}, {"dismissal", "masked word"}, set(), set()]


def test_burst_voter_requires_distinct_nearby_words_in_one_text():
    burst_voter = Voter("burst", 0.5, ("zorg*", "zorgs", "blorf"), hits=2, within=4)
    texts = [
        "zorgs a b blorf",
        "zorgs a b c blorf",
        "Zorgs zorgs ZORGS",
        "a zorgs",
        "blorf a",
        "zorga zorgb",
        "",
    ]
    assert np.flatnonzero(Terms(pa.array(texts)).votes([burst_voter])).tolist() == [
        0,
        5,
    ]
    assert not Terms(pa.array(["", "?"])).votes([burst_voter]).any()


def make_toxic_text(rng, insults, length=40):
    tokens = words(rng, length) + insults
    rng.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a half-labelled corpus where every tenth document has a synthetic stem that no voter matches."""
    rng = Random(1)
    texts = [
        make_toxic_text(rng, [f"zorg{word}" for word in words(rng, 2 * (n % 10 == 0))])
        for n in range(1000)
    ]
    labels = [
        *((n, int(n % 10 == 0)) for n in range(500)),
        (0, 1),
        (600, None),
        (None, 1),
        (5000, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(labels, "doc_id LONG, toxic INT")
    )
    return ToxicityModel.fit(
        documents(spark, [*enumerate(texts), (None, "x"), (3, None)]),
        labels,
        sample_rows=400,
    )


def test_unseen_forms_of_learned_stem_are_toxic_even_in_long_text(spark, model):
    rng = Random(2)
    toxic = [
        make_toxic_text(rng, ["Zorgix"]),
        random_text(rng, 100_000) + " zorgs",
        make_toxic_text(rng, ["stupid", "scum"]),
    ]
    clean = [*edge_case_texts(), *(random_text(rng, 80) for _ in range(100))]
    scores = collect_by_id(
        model.score(documents(spark, enumerate(toxic + clean))), "score"
    )
    assert [doc_id for doc_id, score in sorted(scores.items()) if score >= 0.5] == [
        0,
        1,
        2,
    ]
    assert 0 < scores[3] == scores[4] == min(scores.values())


def test_classifier_learns_terms_cooccurring_with_voter_matches_without_labels(spark):
    rng = Random(3)
    seed_terms = ["idiot", "loser", "scum", "disgusting"]
    texts = [
        make_toxic_text(rng, [*rng.sample(seed_terms, 3), "blorf"] * (n % 5 == 0))
        for n in range(1000)
    ]
    model = ToxicityModel.fit(documents(spark, enumerate(texts)))
    scores = collect_by_id(
        model.score(
            documents(spark, enumerate(["what a blorf", "what a day", "idiot"]))
        ),
        "score",
    )
    assert "blorf" in model.terms
    assert scores[2] > 0.5 > scores[0] > 2 * scores[1]


def test_near_duplicates_do_not_dominate_vocabulary(spark):
    rng = Random(4)
    texts = [
        make_toxic_text(rng, [f"zorg{word}" for word in words(rng, 2 * (n % 10 == 0))])
        for n in range(600)
    ]
    shared_text = f"{random_text(rng, 400, 'bb')} zorga zorgb"
    texts += [f"{shared_text} {random_text(rng, 3)}" for _ in range(300)]
    labels = spark.createDataFrame(
        [(n, int("zorg" in text)) for n, text in enumerate(texts)],
        "doc_id LONG, toxic INT",
    )
    model = ToxicityModel.fit(
        documents(spark, enumerate(texts)), labels, vocabulary_size=100
    )
    eval_texts = [
        make_toxic_text(rng, ["zorgix", "zorgs"]),
        random_text(rng, 400, "bb"),
    ]
    scores = collect_by_id(
        model.score(documents(spark, enumerate(eval_texts))), "score"
    )
    assert scores[0] > 0.5 > scores[1]


def test_model_fit_on_empty_corpus_scores_clean_text_as_non_toxic(spark):
    model = ToxicityModel.fit(
        documents(spark, []), spark.createDataFrame([], "doc_id LONG, toxic INT")
    )
    assert model.score(documents(spark, [])).collect() == []
    assert (
        collect_by_id(model.score(documents(spark, [(1, "good morning")])), "score")[1]
        < 0.5
    )
