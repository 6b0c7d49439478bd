"""Train a span classifier from votes, without labelled data (Dawid and Skene, 1979; Ratner et al., 2016).

Spark counts each combination of kind, votes and features across the corpus. These counts are
sufficient statistics for the fit, and the number of combinations is independent of corpus size.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, map_from_arrays, transform, when

from tillroll.llm.logistic import Features, fit_logistic, sigmoid
from tillroll.llm.pii.candidates import CERTAIN_KINDS, KINDS
from tillroll.llm.pii.labelers import (
    LABELERS,
    CANDIDATE_FEATURES,
    regex_form,
    label_candidates,
)

# Prior for each labeler: a pseudo-count of votes and the fraction of them that are correct.
_PRIOR_VOTES, _PRIOR_RELIABILITY = 20, 0.85
# Assume every labeler is better than chance but not perfect.
_RELIABILITY_RANGE = (0.55, 0.99)
_ITERATIONS = 500
_L2_PENALTY = 2.0
_KIND_NAMES = [kind.name for kind in KINDS]


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation, from rows of votes weighted by ``counts``.

    The E-step computes each candidate's PII probability from the votes. The M-step uses those
    probabilities to update each labeler's expected fraction of correct votes.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_ITERATIONS):
        pii_probs = sigmoid(votes @ _logit(reliabilities))
        correct_votes = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        previous = reliabilities
        reliabilities = np.clip(
            (correct_votes + _PRIOR_VOTES * _PRIOR_RELIABILITY) / total_votes,
            *_RELIABILITY_RANGE
        )
        if np.abs(reliabilities - previous).max() < 1e-6:
            break
    return reliabilities


def _dot(values: Column, weights: list[float]) -> Column:
    return sum(values[idx] * weight for idx, weight in enumerate(weights))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression classifier for PII candidates, with the labeler reliabilities used to train it."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]
    kind_weights: list[float]

    @classmethod
    def fit(cls, docs: DataFrame) -> "SpanClassifier":
        """Fit on the candidates in the ``text`` column. Candidates with no votes are treated as non-PII.

        The weights are regularized towards the weighted majority vote, and equal it on empty input.
        """
        candidates = docs.select(inline(label_candidates(col("text"))))
        rows = sorted(candidates.groupBy("votes", "traits", "kind").count().collect())
        votes = np.array([row.votes for row in rows], float).reshape(-1, len(LABELERS))
        candidate_features = np.array([row.traits for row in rows], float).reshape(
            -1, len(CANDIDATE_FEATURES)
        )
        kind_one_hot = np.eye(len(KINDS))[[_KIND_NAMES.index(row.kind) for row in rows]]
        counts = np.array([row["count"] for row in rows], float)

        reliabilities = estimate_reliabilities(votes, counts)
        soft_labels = sigmoid(votes @ _logit(reliabilities)) * votes.any(axis=1)
        prior_weights = np.pad(
            _logit(reliabilities), (0, len(CANDIDATE_FEATURES) + len(KINDS))
        )
        features = Features.of(np.hstack((votes, candidate_features, kind_one_hot)))
        weights = fit_logistic(
            features, soft_labels, counts, _L2_PENALTY, prior_weights
        )
        reliability_by_name = {
            labeler.__name__: reliability
            for labeler, reliability in zip(
                LABELERS, reliabilities.tolist(), strict=True
            )
        }
        return cls(
            reliability_by_name,
            *(part.tolist() for part in np.split(weights, [len(LABELERS), -len(KINDS)]))
        )

    def spans(self, text: Column, threshold: float = 0.6) -> Column:
        """Return PII spans as an array of (``kind``, ``start``, ``end``), ordered by kind and then by start offset.

        Includes well-formed candidates of ``CERTAIN_KINDS``, and candidates of other kinds with probability
        at or above ``threshold``. Spans of different kinds may overlap. Null text has no spans.
        """

        def is_pii(candidate: Column) -> Column:
            kind = candidate["kind"]
            votes = candidate["votes"]
            score = _dot(votes, self.vote_weights) + _dot(
                candidate["traits"], self.trait_weights
            )
            bias = map_from_arrays(lit(_KIND_NAMES), lit(self.kind_weights))[kind]
            format_check = when(
                kind.isin(CERTAIN_KINDS), votes[LABELERS.index(regex_form)] > 0
            )
            return format_check.otherwise(score + bias >= float(_logit(threshold)))

        return transform(
            F.filter(label_candidates(text), is_pii),
            lambda span: span.dropFields("votes", "traits"),
        )
