"""Gradient-boosted trees with isotonic calibration, for binary classification on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_NUM_FOLDS = 4


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. A split needs `min_leaf_rows` in each child and must reduce log loss by `min_gain`."""

    trees: int = 50
    depth: int = 3
    learning_rate: float = 0.25
    l2: float = 1.0
    min_leaf_rows: int = 3
    min_gain: float = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees in heap order. A row goes right if its feature exceeds the node's threshold."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, params: BoostingParams
    ) -> BoostedTrees:
        """Fit trees sequentially, minimizing log loss with Newton boosting."""
        bin_edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins, trees = np.full(len(labels), prior), []
        for _ in range(params.trees):
            probabilities = 1 / (1 + np.exp(-margins))
            residuals, hessians = labels - probabilities, probabilities * (
                1 - probabilities
            )
            nodes, splits = np.zeros(len(labels), np.int64), []
            for level in range(params.depth):
                split_features, split_bins = _find_best_splits(
                    bins, nodes, 2**level, residuals, hessians, params
                )
                nodes = 2 * nodes + (
                    bins[split_features[nodes], np.arange(len(nodes))]
                    > split_bins[nodes]
                )
                splits.append((split_features, bin_edges[split_features, split_bins]))
            residual_sums, hessian_sums = (
                np.bincount(nodes, values, 2**params.depth)
                for values in (residuals, hessians)
            )
            leaf_values = (
                params.learning_rate * residual_sums / (hessian_sums + params.l2)
            )
            margins += leaf_values[nodes]
            trees.append((*map(np.concatenate, zip(*splits)), leaf_values))
            if not nodes.any():
                break
        return cls(prior, *map(np.array, zip(*trees)))

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class."""
        log_odds = np.full(len(samples), self.prior)
        row_indices = np.arange(len(samples))
        leaf_count = self.leaves.shape[1]
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.zeros(len(samples), np.int64)
            for _ in range(leaf_count.bit_length() - 1):
                nodes = (
                    2 * nodes
                    + 1
                    + (samples[row_indices, features[nodes]] > thresholds[nodes])
                )
            log_odds += leaf_values[nodes - (leaf_count - 1)]
        return log_odds


@dataclass(frozen=True)
class CalibratedTrees:
    """One boosted ensemble per cross-validation fold, with isotonic calibration fitted on the out-of-fold margins."""

    forests: list[BoostedTrees]
    knots: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, params: BoostingParams
    ) -> CalibratedTrees:
        """Fit and calibrate the ensembles. Single-class data always predicts that label, and empty data predicts 0."""
        if len(set(labels.tolist())) < 2:
            return cls([], np.zeros(1), np.array([labels.max(initial=0)], float))
        folds = np.argsort(np.argsort(labels, kind="stable")) % _NUM_FOLDS
        ensembles = []
        out_of_fold_margins = np.zeros(len(labels))
        for fold in range(_NUM_FOLDS):
            ensembles.append(
                BoostedTrees.fit(samples[folds != fold], labels[folds != fold], params)
            )
            out_of_fold_margins[folds == fold] = ensembles[-1].margins(
                samples[folds == fold]
            )
        return cls(ensembles, *fit_isotonic_regression(out_of_fold_margins, labels))

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of the positive class."""
        margins = [ensemble.margins(samples) for ensemble in self.forests] or [
            np.zeros(len(samples))
        ]
        return np.interp(margins, self.knots, self.chances).mean(axis=0)


def fit_isotonic_regression(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing function with the pool adjacent violators algorithm; return its knots and their values."""
    unique_margins, group_ids = np.unique(margins, return_inverse=True)
    pools = []
    for margin, positives, count in zip(
        unique_margins, np.bincount(group_ids, labels), np.bincount(group_ids)
    ):
        start = margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            start, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((start, margin, positives, count))
    probability_by_knot = {
        knot: positives / count
        for start, end, positives, count in pools
        for knot in (start, end)
    }
    return np.array(list(probability_by_knot)), np.array(
        list(probability_by_knot.values())
    )


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return bin edges sampled evenly from the midpoints between distinct values, padded with infinity."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _NUM_BINS - 1)).astype(
            int
        )
    ]
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split feature and last left-side bin. All bins go left if no split reaches `min_gain`."""
    flat_bins = nodes * _NUM_BINS + bins
    histograms = np.array(
        [
            [
                np.bincount(indices, values, num_nodes * _NUM_BINS)
                for indices in flat_bins
            ]
            for values in (residuals, hessians, None)
        ]
    )
    left = (
        histograms.reshape(3, len(bins), num_nodes, _NUM_BINS)
        .transpose(0, 2, 1, 3)
        .cumsum(axis=3)
    )
    parent = left[..., -1:]
    right = parent - left

    def leaf_score(stats: np.ndarray) -> np.ndarray:
        return stats[0] ** 2 / (stats[1] + params.l2) / 2

    is_valid_split = np.minimum(left[2], right[2]) >= params.min_leaf_rows
    gains = np.where(
        is_valid_split,
        leaf_score(left) + leaf_score(right) - leaf_score(parent),
        -np.inf,
    ).reshape(num_nodes, -1)
    # Round the gains so that ties are broken by feature order rather than floating-point summation order.
    split_features, split_bins = np.divmod(gains.round(6).argmax(axis=1), _NUM_BINS)
    return split_features, np.where(
        gains.max(axis=1) >= params.min_gain, split_bins, _NUM_BINS - 1
    )
