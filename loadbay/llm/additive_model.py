"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of lookup table entries: one table per feature and one per selected feature pair, each
indexed by feature bins. Tables are learned by cyclic boosting, which fits a shallow tree to the residuals for
each term in round-robin order. Each table can be inspected or plotted independently.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_BINS = 256
# Number of adjacent bins of each feature merged into one bin in an interaction table.
BINS_PER_PAIR_BIN = 8
N_PAIRS = 8
FEATURE_CYCLES = 40
PAIR_CYCLES = 40
LEARNING_RATE = 0.1
LEAF_PENALTY = 0.02
# Step limit in log-odds. Without it, one wrong label in a high-confidence leaf would cause a huge Newton step.
MAX_STEP = 4.0

Term = tuple[int, ...]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class AdditiveModel:
    """A model with bin `edges` for each feature and a lookup table for each term (a feature or feature pair)."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of `features`."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[self.cells(term, bins)]
        return sigmoid(log_odds)

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        """Return each row's bin index, as one array per feature."""
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def shape(self, term: Term) -> tuple[int, ...]:
        """Return the shape of a term's lookup table."""
        return tuple(
            len(self.edges[feature]) // _bins_per_cell(term) + 1 for feature in term
        )

    def cells(self, term: Term, bins: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's index into a term's flattened lookup table."""
        return np.ravel_multi_index(
            [bins[feature] // _bins_per_cell(term) for feature in term],
            self.shape(term),
        )


def _bins_per_cell(term: Term) -> int:
    return 1 if len(term) == 1 else BINS_PER_PAIR_BIN


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return midpoints of adjacent values as edges. If too many, pick half at quantiles, half in the widest gaps."""
    unique_values, counts = np.unique(values, return_counts=True)
    midpoints = (unique_values[1:] + unique_values[:-1]) / 2
    if len(midpoints) < MAX_BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        np.cumsum(counts)[:-2], np.linspace(0, len(values), MAX_BINS // 2 - 1)
    )
    return midpoints[
        np.union1d(
            quantile_indices,
            np.argsort(np.diff(unique_values), kind="stable")[-MAX_BINS // 2 :],
        )
    ]


def _leaf_sums(histogram: np.ndarray) -> np.ndarray:
    """Compute the per-leaf histogram sums for every combination of one split per axis."""
    leaves = [histogram]
    for axis in range(histogram.ndim):
        cumulative_sums = [leaf.cumsum(axis) for leaf in leaves]
        leaves = [
            child
            for sums in cumulative_sums
            for child in (sums, sums.take([-1], axis) - sums)
        ]
    return np.stack(leaves)


def _fit_shallow_tree(
    cell_indices: np.ndarray,
    shape: tuple[int, ...],
    labels: np.ndarray,
    probabilities: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the best tree with one split per feature. Return its table of Newton steps and its gain (loss reduction)."""
    gradient, hessian = (
        _leaf_sums(np.bincount(cell_indices, weights, np.prod(shape)).reshape(shape))
        for weights in (labels - probabilities, probabilities * (1 - probabilities))
    )
    steps = (gradient / (hessian + LEAF_PENALTY)).clip(-MAX_STEP, MAX_STEP)
    gains = (steps * gradient - steps**2 * (hessian + LEAF_PENALTY) / 2).sum(axis=0)
    best_splits = np.unravel_index(gains.argmax(), shape)
    leaf_indices = [
        (np.arange(size) > split).astype(int) for size, split in zip(shape, best_splits)
    ]
    return (
        steps[:, *best_splits].reshape([2] * len(shape))[np.ix_(*leaf_indices)],
        gains[best_splits],
    )


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, n_pairs: int = N_PAIRS
) -> AdditiveModel:
    """Fit the main effects, then the `n_pairs` pairwise interactions with the highest gain on the residuals.

    With no training rows, the model predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = AdditiveModel(
        [_compute_bin_edges(values) for values in features.T], intercept, {}
    )
    bins, log_odds = model.bins(features), np.full(len(labels), intercept)

    def boost(terms: Sequence[Term], n_cycles: int) -> None:
        nonlocal log_odds
        cell_indices = {term: model.cells(term, bins) for term in terms}
        for _, term in itertools.product(range(n_cycles), terms):
            step = (
                LEARNING_RATE
                * _fit_shallow_tree(
                    cell_indices[term], model.shape(term), labels, sigmoid(log_odds)
                )[0]
            )
            model.tables[term] = model.tables.get(term, 0) + step
            log_odds += step.ravel()[cell_indices[term]]

    boost([(feature,) for feature in range(len(bins))], FEATURE_CYCLES)
    probabilities = sigmoid(log_odds)
    gains = {
        pair: _fit_shallow_tree(
            model.cells(pair, bins), model.shape(pair), labels, probabilities
        )[1]
        for pair in itertools.combinations(range(len(bins)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[:n_pairs], PAIR_CYCLES)
    return model
