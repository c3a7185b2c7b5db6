"""A generalized additive model with pairwise interactions, fitted by cyclic boosting.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Each shallow tree uses one feature or feature pair, so a term's trees sum to one small
lookup table over its bins. A score is the sum of one entry from each table.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# Added to each leaf's Hessian so that a few rows cannot produce an extreme leaf value.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning, tree size, interaction count and the boosting schedule."""

    bins: int = 32
    leaves: int = 3
    cycles: int = 60
    pairs: int = 6
    pair_cycles: int = 30
    learning_rate: float = 0.1


@dataclass(frozen=True)
class AdditiveModel:
    """Bin edges for each feature and a log-odds table for each term (feature or feature pair)."""

    intercept: float
    borders: list[np.ndarray]
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.borders, features.T)
        ]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of `features`."""
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Boost the main effects cyclically, then the feature pairs that best explain the residuals.

    Labels must be between 0 and 1. With no training rows, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    model = AdditiveModel(
        intercept,
        [_compute_bin_edges(column, config.bins) for column in features.T],
        {},
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def assign_cells(term: tuple[int, ...]) -> tuple[np.ndarray, tuple[int, ...]]:
        shape = tuple(len(model.borders[feature]) + 1 for feature in term)
        return np.ravel_multi_index([bins[feature] for feature in term], shape), shape

    def build_histogram(cells: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
        """Sum the negative gradient and the Hessian of the loss per cell."""
        predicted = _sigmoid(log_odds)
        weights = (labels - predicted, predicted * (1 - predicted))
        return np.stack(
            [np.bincount(cells, w, np.prod(shape)).reshape(shape) for w in weights]
        )

    def boost(terms: list[tuple[int, ...]], cycles: int) -> None:
        layouts = {term: assign_cells(term) for term in terms}
        for _ in range(cycles):
            for term, (cells, shape) in layouts.items():
                hist = build_histogram(cells, shape)
                tree = (
                    _fit_feature_tree(hist, config.leaves)
                    if len(term) == 1
                    else _fit_interaction_tree(hist)[1]
                )
                update = config.learning_rate * tree
                model.tables[term] = model.tables.get(term, 0) + update
                np.add(log_odds, update.ravel()[cells], out=log_odds)

    nonconstant_features = [
        feature for feature, edges in enumerate(model.borders) if len(edges)
    ]
    boost([(feature,) for feature in nonconstant_features], config.cycles)
    gains = {
        pair: _fit_interaction_tree(build_histogram(*assign_cells(pair)))[0]
        for pair in combinations(nonconstant_features, 2)
    }
    boost(
        sorted(gains, key=gains.get, reverse=True)[: config.pairs], config.pair_cycles
    )
    return model


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Place bin edges between values: half by quantile, half equal-width to cover sparse tails."""
    values = np.unique(column)
    if len(values) < 2:
        return values[:0]
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    targets = np.r_[
        np.quantile(column, fractions), values[0] + fractions * np.ptp(values)
    ]
    upper_idx = np.unique(
        np.clip(np.searchsorted(values, targets, "right"), 1, len(values) - 1)
    )
    return (values[upper_idx - 1] + values[upper_idx]) / 2


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_REGULARIZATION)


def _leaf_score(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_feature_tree(hist: np.ndarray, max_leaves: int) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return its value for each bin."""
    cumulative = np.concatenate([np.zeros((2, 1)), hist.cumsum(axis=1)], axis=1)
    splits = [0, hist.shape[1]]
    for _ in range(min(max_leaves, hist.shape[1]) - 1):
        gains = np.full(hist.shape[1], -np.inf)
        for start, end in pairwise(splits):
            total = cumulative[:, [end]] - cumulative[:, [start]]
            left = cumulative[:, start + 1 : end] - cumulative[:, [start]]
            gains[start + 1 : end] = (
                _leaf_score(left) + _leaf_score(total - left) - _leaf_score(total)
            )
        splits = sorted([*splits, int(gains.argmax())])
    return np.repeat(_leaf_value(np.diff(cumulative[:, splits])), np.diff(splits))


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features; return its gain and cell values."""
    cumulative = hist.cumsum(axis=1).cumsum(axis=2)
    top_left = cumulative[:, :-1, :-1]
    total = cumulative[:, -1:, -1:]
    top_right = cumulative[:, :-1, -1:] - top_left
    bottom_left = cumulative[:, -1:, :-1] - top_left
    leaf_sums = np.stack(
        [top_left, top_right, bottom_left, total - top_left - top_right - bottom_left],
        axis=1,
    )
    gains = _leaf_score(leaf_sums).sum(axis=0) - _leaf_score(total)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(hist.shape[1:])
    quadrant = 2 * (rows > row) + (columns > column)
    return (
        float(gains[row, column]),
        _leaf_value(leaf_sums[:, :, row, column])[quadrant],
    )
