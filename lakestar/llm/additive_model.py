"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup table entries: one table per feature and one per selected feature pair. Cyclic
boosting adds a shallow tree, scaled by a small learning rate, to each table in turn, so that correlated features share
their effect and each table can be interpreted as a shape function.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

FEATURE_BINS = 128
PAIR_BINS = 16
LEARNING_RATE = 0.05
# Added to each leaf's Hessian to shrink updates for leaves with few samples.
L2_PENALTY = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` of log-odds with one axis for each of ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        return np.ravel_multi_index(
            [np.searchsorted(edges, samples[:, i]) for i, edges in axes],
            self.table.shape,
        )


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted binary classifier whose size depends only on the number of features and bins."""

    intercept: float
    terms: tuple[Term, ...]

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return _logistic(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_rounds: int = 60,
    pairs: int = 8,
    prior: float = 0.5,
) -> AdditiveModel:
    """Fit the main effects by boosting, then the ``pairs`` interactions that best explain the residuals.

    ``prior`` acts as one pseudo-observation, so it is the predicted probability when the training set is empty.
    """
    base_rate = (labels.sum() + prior) / (len(labels) + 1)
    intercept = float(np.log(base_rate / (1 - base_rate)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    nonconstant = [
        feature
        for feature in range(samples.shape[1])
        if np.ptp(samples[:, feature]) > 0
    ]

    main_effects = [
        _init_term({feature: _compute_bin_edges(samples[:, feature], FEATURE_BINS)})
        for feature in nonconstant
    ]
    _boost(main_effects, samples, labels, log_odds, num_rounds)

    def compute_gain(term: Term) -> float:
        gradient, curvature = _compute_histograms(
            term, term.cells(samples), labels, log_odds
        )
        return float((_fit_quadrant_tree(gradient, curvature) * gradient).sum())

    coarse_edges = {
        feature: _compute_bin_edges(samples[:, feature], PAIR_BINS)
        for feature in nonconstant
    }
    candidates = [
        _init_term(dict(pair)) for pair in combinations(coarse_edges.items(), 2)
    ]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[:pairs]
    _boost(interactions, samples, labels, log_odds, num_rounds)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two adjacent distinct values."""
    unique_values = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(unique_values, quantiles), len(unique_values) - 2)
    )
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _init_term(edges: dict[int, np.ndarray]) -> Term:
    return Term(
        tuple(edges),
        tuple(edges.values()),
        np.zeros([len(axis) + 1 for axis in edges.values()]),
    )


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    num_rounds: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and ``log_odds`` in place."""
    term_bins = [(term, term.cells(samples)) for term in terms]
    for _ in range(num_rounds):
        for term, bin_ids in term_bins:
            fit_tree = (
                _fit_interval_tree if term.table.ndim == 1 else _fit_quadrant_tree
            )
            step = LEARNING_RATE * fit_tree(
                *_compute_histograms(term, bin_ids, labels, log_odds)
            )
            term.table[...] += step
            log_odds += step.ravel()[bin_ids]


def _compute_histograms(
    term: Term, bin_ids: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
) -> list[np.ndarray]:
    """Sum the gradient and curvature (negative Hessian) of the log-likelihood per bin."""
    probs = _logistic(log_odds)
    derivatives = labels - probs, probs * (1 - probs)
    return [
        np.bincount(bin_ids, values, term.table.size).reshape(term.table.shape)
        for values in derivatives
    ]


def _fit_interval_tree(
    gradient: np.ndarray, curvature: np.ndarray, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree over one feature's bins and return the Newton step of each bin's leaf."""
    if not depth or len(gradient) == 1:
        return np.full(len(gradient), gradient.sum() / (curvature.sum() + L2_PENALTY))

    def sum_left_right(values: np.ndarray) -> np.ndarray:
        cumsum = values.cumsum()
        return np.stack([cumsum[:-1], cumsum[-1] - cumsum[:-1]])

    split_index = (
        sum_left_right(gradient) ** 2 / (sum_left_right(curvature) + L2_PENALTY)
    ).sum(axis=0).argmax() + 1
    children = slice(split_index), slice(split_index, None)
    return np.concatenate(
        [
            _fit_interval_tree(gradient[child], curvature[child], depth - 1)
            for child in children
        ]
    )


def _fit_quadrant_tree(gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Like ``_fit_interval_tree``, with one split per axis, chosen jointly since each alone may have no gain."""

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        cumsum = values.cumsum(axis=0).cumsum(axis=1)
        top_left = cumsum[:-1, :-1]
        top = cumsum[:-1, -1:]
        left = cumsum[-1:, :-1]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                cumsum[-1, -1] - top - left + top_left,
            ]
        )

    gradient_sums = sum_quadrants(gradient)
    steps = gradient_sums / (sum_quadrants(curvature) + L2_PENALTY)
    gains = (steps * gradient_sums).sum(axis=0)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    row_indices, col_indices = np.indices(gradient.shape)
    return steps[:, split_row, split_col][
        2 * (row_indices > split_row) + (col_indices > split_col)
    ]
