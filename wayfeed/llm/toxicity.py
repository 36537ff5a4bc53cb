"""Toxicity scoring with weak supervision (Ratner et al., "Data Programming", 2016).

1. Lexicons learned from the labelled documents, if any, are added to the hand-written voters (labelling functions).
2. All voters are applied to every training document. A label model is fitted to the vote pattern counts to
   estimate the voters' accuracies and dependencies.
3. A linear classifier is trained on the label model's posteriors. It uses words and stems as features alongside
   the votes, so it also picks up terms that no voter lists.

Scoring is one pass without a shuffle. Training collects only vote patterns, a bounded vocabulary and a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when, xxhash64

from wayfeed.functions import alias_columns
from wayfeed.llm.arrays import sizes_to_bounds, to_list_array, bounds_to_group_ids
from wayfeed.llm.frames import (
    Columns,
    with_computed_columns,
    deterministic_rand,
    id_column,
    map_stream,
    store,
    text_column,
)
from wayfeed.llm.label_model import LabelModel, sigmoid
from wayfeed.llm.shingles import ShingleSets
from wayfeed.llm.voters import SEED_VOTERS, Terms, Voter
from wayfeed.operators.joins import lookup_join
from wayfeed.sources.filesystem import HadoopDirectory

MAX_VOTERS = 62
# Minimum precision and log-likelihood ratio against the base rate for a term to enter a learned lexicon.
_LEXICON_PRECISION = 0.6
_LEXICON_EVIDENCE = 10.0
# (hits, window size in words). Any long text contains a flagged word by chance, but rarely several close together.
_BURST_THRESHOLDS = ((2, 50), (3, 150), (4, 300))
_SHINGLE_WORDS, _COPY_HASHES = 5, 3
_L1_PENALTY, _L2_PENALTY = 0.1, 0.1
_PRIOR_ROWS_PER_VOTER = 8
_VOTE_DROPOUT = 0.1
_DESCENT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier. ``weights`` holds the coefficients for ``voters``, then those for ``terms``."""

    voters: Sequence[Voter]
    label_model: LabelModel
    terms: Sequence[str]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Sequence[Voter] = SEED_VOTERS,
        sample_rows: int = 30_000,
        vocabulary_size: int = 4_000,
        doc_id: str = "doc_id",
        text: str = "text",
    ) -> ToxicityModel:
        """Fit the model on ``docs``, using the ``toxic`` column (0 or 1) of ``labels`` for the ids it covers.

        The label model is fitted on all documents. The lexicons and the classifier are each fitted on at most
        ``sample_rows`` whole documents, after approximate near-duplicate removal, and select from the
        ``vocabulary_size`` most predictive terms. Null labels are ignored, and an id with several labels is toxic
        if any of them is positive. With no training documents, all scores are low.
        """
        train_df = _join_labels(
            docs.select(
                id_column(doc_id).alias("doc_id"), text_column(text).alias("text")
            ),
            labels,
            doc_id,
        )
        counts = train_df.agg(
            *alias_columns(rows="count(*)", marked="count(mark)")
        ).first()
        with HadoopDirectory.scratch(docs.sparkSession) as scratch_dir:
            labelled_df = _deduplicate_sample(
                _sample(
                    train_df.filter("mark IS NOT NULL"), counts.marked, sample_rows
                ),
                scratch_dir,
            )
            voters = (
                *voters,
                *_learn_lexicons(
                    labelled_df.withColumn("target", col("mark")), vocabulary_size
                ),
            )
            if len(voters) > MAX_VOTERS:
                raise ValueError(
                    f"At most {MAX_VOTERS} voters are supported, learnt ones included"
                )
            label_model = _fit_label_model(train_df, voters)

            def compute_posterior(texts: pa.Array) -> Columns:
                return {"posterior": label_model.posterior(Terms(texts).votes(voters))}

            sample_df = _deduplicate_sample(
                _sample(train_df, counts.rows, sample_rows), scratch_dir
            )
            sample_df = with_computed_columns(
                sample_df, col("text"), compute_posterior, "posterior DOUBLE"
            )
            sample_df = store(
                sample_df.select(
                    "text", "mark", *alias_columns(target="coalesce(mark, posterior)")
                ),
                scratch_dir,
            )
            terms = _select_toxic_terms(sample_df, vocabulary_size)["term"].to_pylist()
            matrix = _build_feature_matrix(sample_df, voters, terms)
        weights, bias = _fit_classifier(
            *_add_voter_prior_rows(*matrix, label_model.precisions),
            len(voters) + len(terms),
        )
        nonzero_idx = np.flatnonzero(weights[len(voters) :])
        weights = np.concatenate(
            [weights[: len(voters)], weights[len(voters) + nonzero_idx]]
        )
        return cls(voters, label_model, [terms[i] for i in nonzero_idx], weights, bias)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that each text as a whole is toxic.

        Null and empty texts get the minimum score, like any text with no toxic features. Rows are scored independently,
        so identical texts get the same score. Other columns pass through; an existing ``score`` column is replaced.
        """

        def score_batch(texts: pa.Array) -> Columns:
            row_idx, feature_idx = _features(texts, self.voters, self.terms)
            return {
                "score": sigmoid(
                    self.bias
                    + np.bincount(row_idx, self.weights[feature_idx], len(texts))
                )
            }

        return with_computed_columns(
            docs, text_column(text), score_batch, "score DOUBLE"
        )


def _join_labels(df: DataFrame, labels: DataFrame | None, doc_id: str) -> DataFrame:
    if labels is None:
        return df.withColumn("mark", lit(None).cast("double"))
    doc_labels_df = labels.groupBy(id_column(doc_id).alias("doc_id")).agg(
        *alias_columns(mark="double(max(int(toxic) != 0))")
    )
    return lookup_join(df, doc_labels_df, ["doc_id"], "left")


def _sample(df: DataFrame, row_count: int, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by document id, keeping one row per id."""
    if row_count > max_rows:
        sample_keys_df = (
            df.select(deterministic_rand("doc_id").alias("lot"))
            .orderBy("lot")
            .limit(max_rows)
        )
        df = df.filter(
            deterministic_rand("doc_id") <= sample_keys_df.agg(F.max("lot")).first()[0]
        )
    return df.groupBy("doc_id", "mark").agg(*alias_columns(text="max(text)"))


def _deduplicate_sample(sample_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Materialize the sample and deduplicate rows that share a label and any of their MinHash values.

    Otherwise, every word of a heavily duplicated toxic text would look predictive and displace the real toxic terms.
    """

    def compute_minhashes(texts: pa.Array) -> Columns:
        signatures = ShingleSets.of(texts, _SHINGLE_WORDS).minhashes(_COPY_HASHES)
        return {
            "minhashes": to_list_array(
                signatures.T.ravel().astype(np.int64),
                _COPY_HASHES * np.arange(len(texts) + 1),
            )
        }

    hashed_df = with_computed_columns(
        sample_df, col("text"), compute_minhashes, "minhashes ARRAY<LONG>"
    )
    hashed_df = store(hashed_df.withColumn("lot", xxhash64("doc_id")), scratch_dir)
    deduped_df = hashed_df.select("lot", "mark", "minhashes")
    for i in range(_COPY_HASHES):
        deduped_df = deduped_df.groupBy("mark", col("minhashes")[i]).agg(
            *alias_columns(first="min(struct(lot, mark, minhashes))")
        )
        deduped_df = deduped_df.select("first.*")
    return lookup_join(hashed_df, deduped_df.select("lot"), ["lot"], "semi").select(
        "text", "mark"
    )


def _select_toxic_terms(sample_df: DataFrame, max_terms: int) -> pa.Table:
    """Return the terms most associated with toxicity, with their total (``docs``) and ``toxic`` document counts."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for terms, doc_counts, toxic_counts in Terms(batch["text"]).tally(
                batch["target"].to_numpy()
            ):
                yield {"term": terms, "docs": doc_counts, "toxic": toxic_counts}

    return (
        map_stream(
            sample_df.select("text", "target"),
            count_terms,
            "term STRING, docs LONG, toxic DOUBLE",
        )
        .groupBy("term")
        .agg(*alias_columns(docs="sum(docs)", toxic="round(sum(toxic), 6)"))
        .filter("toxic > 1.5 AND toxic > docs / 2")
        .orderBy(desc(expr("2 * toxic - docs")), "term")
        .limit(max_terms)
        .toArrow()
    )


def _features(
    texts: pa.Array, voters: Sequence[Voter], vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, feature) indices of active features, sorted by row. Voters are indexed before terms."""
    terms = Terms(texts)
    (vote_rows, voter_idx), (term_rows, term_idx) = np.nonzero(
        terms.votes(voters)
    ), terms.find(vocabulary)
    row_idx = np.concatenate([vote_rows, term_rows])
    feature_idx = np.concatenate([voter_idx, len(voters) + term_idx])
    order = np.argsort(row_idx, kind="stable")
    return row_idx[order], feature_idx[order]


def _build_feature_matrix(
    sample_df: DataFrame, voters: Sequence[Voter], terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sample as a sparse matrix of (row, feature) indices, along with each row's target.

    Vote features are dropped from a fraction of the unlabelled rows. Without this dropout, the votes would fully
    explain the soft labels derived from them, leaving no signal for the term weights.
    """

    def extract_features(texts: pa.Array) -> Columns:
        row_idx, feature_idx = _features(texts, voters, terms)
        return {
            "features": to_list_array(
                feature_idx.astype(np.int32),
                np.searchsorted(row_idx, np.arange(len(texts) + 1)),
            )
        }

    drop_votes = col("mark").isNull() & (deterministic_rand("text") < _VOTE_DROPOUT)
    masked_features = when(
        drop_votes, F.filter("features", lambda feature: feature >= len(voters))
    ).otherwise(col("features"))
    features_df = with_computed_columns(
        sample_df, col("text"), extract_features, "features ARRAY<INT>"
    )
    table = features_df.select("target", masked_features.alias("features")).toArrow()
    features = table["features"].combine_chunks()
    row_idx = bounds_to_group_ids(sizes_to_bounds(features.value_lengths().to_numpy()))
    return row_idx, features.flatten().to_numpy(), table["target"].to_numpy()


def _learn_lexicons(labelled_df: DataFrame, vocabulary_size: int) -> list[Voter]:
    """Learn lexicons by greedy set cover of the toxic rows: one of all terms, one of words and one per stem length.

    A set cover omits redundant terms, so additional voters use every qualifying term but fire only on bursts.
    """
    terms = _select_toxic_terms(labelled_df, vocabulary_size)["term"].to_pylist()
    row_idx, term_idx, targets = _build_feature_matrix(labelled_df, (), terms)
    false_pos = np.bincount(term_idx, 1 - targets[row_idx], len(terms))
    n_negatives = np.count_nonzero(targets == 0)

    def score_terms(is_toxic: np.ndarray) -> np.ndarray:
        if not (n_negatives and is_toxic.any()):
            return np.zeros(len(terms))
        true_pos = np.bincount(term_idx, is_toxic[row_idx], len(terms))
        precision = (true_pos + 1e-9) / (true_pos + false_pos + 2e-9)
        base_rate = is_toxic.sum() / (is_toxic.sum() + n_negatives)
        log_likelihood_ratio = true_pos * np.log(
            precision / base_rate
        ) + false_pos * np.log((1 - precision) / (1 - base_rate))
        return log_likelihood_ratio * (precision >= _LEXICON_PRECISION)

    def greedy_set_cover(mask: np.ndarray) -> Iterator[str]:
        uncovered = targets > 0
        while (scores := score_terms(uncovered) * mask).max(
            initial=0
        ) >= _LEXICON_EVIDENCE:
            yield terms[scores.argmax()]
            uncovered[row_idx[term_idx == scores.argmax()]] = False

    forms = np.array(
        [
            f"stems of {len(term) - 1}" if term.endswith("*") else "words"
            for term in terms
        ],
        str,
    )
    candidate_masks = {
        "terms": np.ones(len(terms), bool),
        **{form: forms == form for form in np.unique(forms)},
    }
    lexicons = {
        f"learnt {name}": tuple(greedy_set_cover(mask))
        for name, mask in candidate_masks.items()
    }
    burst_terms = tuple(compress(terms, score_terms(targets > 0) >= _LEXICON_EVIDENCE))
    voters = [
        Voter(name, _LEXICON_PRECISION, lexicon) for name, lexicon in lexicons.items()
    ]
    voters += [
        Voter(
            f"burst of {n}", _LEXICON_PRECISION, burst_terms, hits=n, within=window_size
        )
        for n, window_size in _BURST_THRESHOLDS
    ]
    return [voter for voter in voters if voter.terms]


def _fit_label_model(df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    voter_bits = 1 << np.arange(len(voters))
    votes_df = with_computed_columns(
        df,
        col("text"),
        lambda texts: {"votes": Terms(texts).votes(voters) @ voter_bits},
        "votes LONG",
    )
    patterns = (
        votes_df.groupBy("votes", "mark")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("mark", "ascending")])
    )
    votes, labels, counts = (column.to_numpy() for column in patterns.columns)
    return LabelModel.fit(
        votes[:, None] & voter_bits > 0,
        counts,
        labels,
        np.array([voter.trust for voter in voters]),
    )


def _add_voter_prior_rows(
    row_idx: np.ndarray,
    feature_idx: np.ndarray,
    targets: np.ndarray,
    precisions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add pseudo-observations in which a single voter fires, with its precision from the label model as the target.

    Without this prior, voters that always fire together in a small sample would split one weight between them.
    """
    voter_idx = np.repeat(np.arange(len(precisions)), _PRIOR_ROWS_PER_VOTER)
    prior_rows = len(targets) + np.arange(len(voter_idx))
    return (
        np.concatenate([row_idx, prior_rows]),
        np.concatenate([feature_idx, voter_idx]),
        np.concatenate([targets, precisions[voter_idx]]),
    )


def _fit_classifier(
    row_idx: np.ndarray, feature_idx: np.ndarray, targets: np.ndarray, n_features: int
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on soft targets by accelerated projected gradient descent with per-weight step sizes.

    Weights are sparse and non-negative, so benign words neither inflate a long text's score nor offset toxic terms.
    """
    # Add negative rows with no features to keep the bias finite, and model the bias as a constant feature.
    targets = np.append(targets, np.zeros(_PRIOR_ROWS_PER_VOTER))
    row_idx = np.concatenate([row_idx, np.arange(len(targets))])
    feature_idx = np.concatenate([feature_idx, np.full(len(targets), n_features)])
    step_sizes = 4 / (
        1 + np.bincount(feature_idx, np.bincount(row_idx)[row_idx], n_features + 1)
    )
    is_weight = np.arange(n_features + 1) < n_features
    weights = lookahead = np.zeros(n_features + 1)
    for step in range(_DESCENT_STEPS):
        errors = sigmoid(np.bincount(row_idx, lookahead[feature_idx])) - targets
        gradient = np.bincount(
            feature_idx, errors[row_idx], n_features + 1
        ) + is_weight * (_L1_PENALTY + _L2_PENALTY * lookahead)
        new_weights = np.maximum(
            lookahead - step_sizes * gradient, np.where(is_weight, 0, -np.inf)
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights[:-1], float(weights[-1])
