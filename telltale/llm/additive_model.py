"""A generalised additive classifier with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013)."""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np

from telltale.llm.training import sigmoid


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for cyclic gradient boosting.

    Each cycle adds one tree per term, with ``depth`` levels for a single feature or four quadrants for
    a pair. ``ridge`` is the L2 penalty, which shrinks leaves with few samples.
    """

    cycles: int = 80
    pair_cycles: int = 30
    pairs: int = 6
    depth: int = 2
    rate: float = 0.1
    ridge: float = 1.0
    bins: int = 64
    pair_bins: int = 16


@dataclass
class Term:
    """A lookup ``table`` of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass
class AdditiveModel:
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        targets: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "AdditiveModel":
        """Fit the main effects by cyclic boosting, then the pairwise interactions that best explain the residuals.

        Targets must be between 0 and 1. With no training samples, the model always predicts 0.5.
        """
        intercept = float(np.log((targets.sum() + 0.5) / ((1 - targets).sum() + 0.5)))
        if not len(samples):
            return cls(intercept, [])
        logits = np.full(len(samples), intercept)
        main_effects = _init_terms(samples, 1, params.bins)
        _boost_terms(main_effects, samples, targets, logits, params.cycles, params)

        def compute_gain(term: Term) -> float:
            residuals, weights = _compute_histograms(
                term, term.cells(samples), targets, logits
            )
            return float(
                (_fit_quadrants(residuals, weights, params.ridge) * residuals).sum()
            )

        interactions = sorted(
            _init_terms(samples, 2, params.pair_bins), key=compute_gain, reverse=True
        )[: params.pairs]
        _boost_terms(interactions, samples, targets, logits, params.pair_cycles, params)
        return cls(intercept, main_effects + interactions)

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability, summing the log-odds from one table lookup per term."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(samples)]
        return sigmoid(logits)


def _init_terms(samples: np.ndarray, order: int, n_bins: int) -> list[Term]:
    # Quantile bins give resolution in dense regions, and equal-width bins in the gaps between classes.
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    edges = [
        np.unique(
            [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
        )
        for values in samples.T
    ]
    return [
        Term(
            features,
            tuple(edges[i] for i in features),
            np.zeros([len(edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _boost_terms(
    terms: list[Term],
    samples: np.ndarray,
    targets: np.ndarray,
    logits: np.ndarray,
    n_cycles: int,
    params: BoostingParams,
) -> None:
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(n_cycles):
        for term, cells in zip(terms, cells_by_term):
            fit_learner = (
                _fit_quadrants
                if len(term.features) == 2
                else partial(_fit_tree, depth=params.depth)
            )
            step = params.rate * fit_learner(
                *_compute_histograms(term, cells, targets, logits), ridge=params.ridge
            )
            term.table += step
            logits += step.ravel()[cells]


def _compute_histograms(
    term: Term, cells: np.ndarray, targets: np.ndarray, logits: np.ndarray
) -> list[np.ndarray]:
    probs = sigmoid(logits)
    histograms = (
        np.bincount(cells, values, term.table.size)
        for values in (targets - probs, probs * (1 - probs))
    )
    return [histogram.reshape(term.table.shape) for histogram in histograms]


def _fit_tree(
    residuals: np.ndarray, weights: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    left = np.cumsum(residuals)[:-1]
    left_weight = np.cumsum(weights)[:-1]
    right = residuals.sum() - left
    right_weight = weights.sum() - left_weight
    gains = left**2 / (left_weight + ridge) + right**2 / (right_weight + ridge)
    leaf_value = residuals.sum() / (weights.sum() + ridge)
    if not depth or gains.max(initial=0) <= leaf_value * residuals.sum():
        return np.full(len(residuals), leaf_value)
    # Splits across empty bins have equal gain; pick the middle one for the widest margin.
    best_splits = np.flatnonzero(gains == gains.max())
    children = zip(
        *(
            np.split(values, [best_splits[len(best_splits) // 2] + 1])
            for values in (residuals, weights)
        )
    )
    return np.concatenate([_fit_tree(*child, depth - 1, ridge) for child in children])


def _fit_quadrants(
    residuals: np.ndarray, weights: np.ndarray, ridge: float
) -> np.ndarray:
    """Return the Newton step for each cell of a feature pair.

    The two splits are chosen jointly because each may have no gain on its own.
    """

    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        cumulative = values.cumsum(axis=0).cumsum(axis=1)
        row_totals = cumulative[:, -1:]
        col_totals = cumulative[-1:, :]
        return np.array(
            [
                [cumulative, row_totals - cumulative],
                [
                    col_totals - cumulative,
                    cumulative[-1, -1] - row_totals - col_totals + cumulative,
                ],
            ]
        )

    residual_sums = sum_quadrants(residuals)
    steps = residual_sums / (sum_quadrants(weights) + ridge)
    row_split, column_split = np.unravel_index(
        (residual_sums * steps).sum(axis=(0, 1)).argmax(), residuals.shape
    )
    row, column = np.indices(residuals.shape)
    return steps[
        (row > row_split).astype(int),
        (column > column_split).astype(int),
        row_split,
        column_split,
    ]
