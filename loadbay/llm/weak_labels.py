"""Weak supervision from labelers that vote positive (1), negative (-1) or abstain (0).

A label model estimates each labeler's accuracy from their agreement and assigns each example a soft label.
A logistic classifier trained on those labels can then also use features that no labeler covers.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from loadbay.llm.additive_model import sigmoid

# Prior accuracy of each labeler, and its weight in pseudo-votes. This smooths the estimate for labelers
# that rarely overlap with others and so have little evidence.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.5, 0.98)
# Clip class priors so that a highly imbalanced group cannot outweigh the votes on its minority class.
CLASS_PRIOR_RANGE = (0.1, 0.9)
TOLERANCE = 1e-7

N_HASH_BUCKETS = 1 << 18
TRAINING_STEPS = 300
STEP_SIZE = 0.5
WEIGHT_PENALTY = 1.0


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


class LabelModel(NamedTuple):
    """Each labeler's accuracy when it does not abstain, and each group's positive class prior."""

    reliabilities: np.ndarray
    shares: np.ndarray

    def probability(self, votes: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the probability that each example is positive, assuming independent labeler errors."""
        return sigmoid(
            _log_odds(self.shares)[groups] + votes @ _log_odds(self.reliabilities)
        )


def fit_label_model(
    votes: np.ndarray, groups: np.ndarray, counts: np.ndarray, n_groups: int
) -> LabelModel:
    """Run expectation-maximization to convergence, given example `counts` per group and vote pattern."""
    model = LabelModel(
        np.full(votes.shape[1], PRIOR_RELIABILITY), np.full(n_groups, 0.5)
    )
    while True:
        positives = counts * model.probability(votes, groups)
        n_correct = positives @ (votes > 0) + (counts - positives) @ (votes < 0)
        n_votes = counts @ (votes != 0)
        reliabilities = (n_correct + PRIOR_RELIABILITY * PRIOR_VOTES) / (
            n_votes + PRIOR_VOTES
        )
        priors = (np.bincount(groups, positives, n_groups) + 1) / (
            np.bincount(groups, counts, n_groups) + 2
        )
        previous = model
        model = LabelModel(
            reliabilities.clip(*RELIABILITY_RANGE), priors.clip(*CLASS_PRIOR_RANGE)
        )
        if np.abs(np.concatenate(model) - np.concatenate(previous)).max() < TOLERANCE:
            return model


class Classifier(NamedTuple):
    """Logistic regression on labeler votes and hashed features."""

    vote_weights: np.ndarray
    feature_weights: dict[int, float]

    def accepts(self, votes: Sequence[int], features: Sequence[int]) -> bool:
        """Return whether the predicted probability of the positive class exceeds 0.5."""
        return (
            self.vote_weights @ votes
            + sum(self.feature_weights.get(bucket, 0.0) for bucket in features)
            > 0
        )


def fit_classifier(
    label_model: LabelModel, votes: np.ndarray, groups: np.ndarray, features: np.ndarray
) -> Classifier:
    """Train a classifier on soft labels, given one row of `votes` and one of hashed `features` per example.

    Each example is also used with its votes masked, so the features alone can classify examples where all
    labelers abstain. Vote weights are regularized toward the log-odds of the estimated reliabilities, which
    therefore still apply to labelers that never vote in the training data.
    """
    buckets, columns = np.unique(features, return_inverse=True)
    targets = label_model.probability(votes, groups)
    n_labelers = votes.shape[1]
    prior_weights = np.concatenate(
        [_log_odds(label_model.reliabilities), np.zeros(len(buckets))]
    )
    weights = prior_weights.copy()
    sq_gradient_sum = np.full(len(prior_weights), 1e-8)
    for _ in range(TRAINING_STEPS):
        feature_logits = weights[n_labelers:][columns].sum(axis=1)
        errors = sigmoid(feature_logits + votes @ weights[:n_labelers]) - targets
        combined_errors = np.repeat(
            errors + sigmoid(feature_logits) - targets, features.shape[1]
        )
        gradient = np.concatenate(
            [
                errors @ votes,
                np.bincount(columns.ravel(), combined_errors, len(buckets)),
            ]
        )
        gradient += WEIGHT_PENALTY * (weights - prior_weights)
        sq_gradient_sum += gradient**2
        weights -= STEP_SIZE * gradient / np.sqrt(sq_gradient_sum)
    return Classifier(
        weights[:n_labelers], dict(zip(buckets.tolist(), weights[n_labelers:].tolist()))
    )
