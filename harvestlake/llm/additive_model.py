"""A generalised additive model with pairwise interactions, trained with cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Shallow trees are fitted to the logistic loss one feature at a time, in round-robin order.
A tree over one binned feature is a step function, so a feature's trees sum to one lookup table.
The pairs that best explain the residuals are then boosted the same way, with coarser bins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np

BOOSTING_ROUNDS = 60
MAX_INTERACTIONS = 8

_BINS, _PAIR_BINS = 256, 16
_MAX_LEAVES = 3
_LEARNING_RATE = 0.05
_L2_PENALTY = 2.0

Term = tuple[int, ...]


class AdditiveModel(NamedTuple):
    """Models log odds as an intercept plus one table lookup per term (a feature or feature pair)."""

    intercept: float
    edges: Sequence[np.ndarray]
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.take(_flat_bin_indices(bins, term))
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = BOOSTING_ROUNDS,
    interactions: int = MAX_INTERACTIONS,
) -> AdditiveModel:
    """Fit the model to labels in [0, 1]. Empty input gives a model that always predicts 0.5."""
    if not len(labels):
        return AdditiveModel(0.0, [], {})
    edges = [_quantile_edges(values) for values in features.T]
    bins = _bin_features(features, edges)
    intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def compute_derivatives() -> tuple[np.ndarray, np.ndarray]:
        predicted = _sigmoid(log_odds)
        return labels - predicted, predicted * (1 - predicted)

    def boost(
        terms: Sequence[Term], fit_tree: Callable[[np.ndarray], np.ndarray]
    ) -> None:
        bin_indices = {term: _flat_bin_indices(bins, term) for term in terms}
        for term in [*terms] * num_rounds:
            update = _LEARNING_RATE * fit_tree(
                _build_gradient_histogram(
                    term, bin_indices[term], compute_derivatives()
                )
            )
            tables[term] = tables.get(term, 0) + update
            log_odds[:] += update.take(bin_indices[term])

    boost([(feature,) for feature in range(len(bins))], _fit_main_effect_tree)
    derivatives = compute_derivatives()
    pair_gains = {
        pair: _interaction_split_gains(
            _build_gradient_histogram(pair, _flat_bin_indices(bins, pair), derivatives)
        ).max()
        for pair in combinations(range(len(bins)), 2)
    }
    boost(
        sorted(pair_gains, key=pair_gains.get, reverse=True)[:interactions],
        _fit_interaction_tree,
    )
    return AdditiveModel(intercept, edges, tables)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _quantile_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value.

    Duplicate edges are kept so that bin indices reflect rank and coarser bins stay balanced too.
    """
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
    next_values = distinct.take(
        np.searchsorted(distinct, quantiles, side="right"), mode="clip"
    )
    return (quantiles + next_values) / 2


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _flat_bin_indices(bins: Sequence[np.ndarray], term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    first, second = (bins[feature] // (_BINS // _PAIR_BINS) for feature in term)
    return first * _PAIR_BINS + second


def _build_gradient_histogram(
    term: Term, bin_indices: np.ndarray, derivatives: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the per-bin sums of residuals and Hessians, stacked along the first axis."""
    shape = (_BINS,) if len(term) == 1 else (_PAIR_BINS, _PAIR_BINS)
    sums = [np.bincount(bin_indices, values, np.prod(shape)) for values in derivatives]
    return np.reshape(sums, (2, *shape))


def _leaf_value(sums: np.ndarray) -> float:
    return sums[0].sum() / (sums[1].sum() + _L2_PENALTY)


def _leaf_gain(totals: np.ndarray) -> np.ndarray:
    return totals[0] ** 2 / (totals[1] + _L2_PENALTY)


def _fit_main_effect_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a single-feature tree with best-first splitting and return its value for each bin."""
    boundaries = [0, _BINS]
    while len(boundaries) <= _MAX_LEAVES:
        gains = np.full(_BINS, -np.inf)
        for low, high in pairwise(boundaries):
            cumulative = sums[:, low:high].cumsum(axis=1)
            left = cumulative[:, :-1]
            total = cumulative[:, -1:]
            child_gains = _leaf_gain(left) + _leaf_gain(total - left)
            gains[low + 1 : high] = child_gains - _leaf_gain(total)
        boundaries = sorted([*boundaries, int(gains.argmax())])
    values = [_leaf_value(sums[:, low:high]) for low, high in pairwise(boundaries)]
    return np.repeat(values, np.diff(boundaries))


def _interaction_split_gains(sums: np.ndarray) -> np.ndarray:
    """Return the gain from splitting a feature pair's histogram after each row and column."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    return sum(map(_leaf_gain, quadrants))


def _fit_interaction_tree(sums: np.ndarray) -> np.ndarray:
    """Fit a tree that splits each feature of a pair once and return its value for each bin."""
    split_row, split_column = divmod(
        int(_interaction_split_gains(sums).argmax()), _PAIR_BINS
    )
    values = np.empty(sums.shape[1:])
    for rows in slice(split_row + 1), slice(split_row + 1, None):
        for columns in slice(split_column + 1), slice(split_column + 1, None):
            values[rows, columns] = _leaf_value(sums[:, rows, columns])
    return values
