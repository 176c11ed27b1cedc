"""Gradient-boosted oblivious trees for binary classification, with Platt calibration."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from edgewalk.llm.ordinal import minimize, sigmoid

_SPLITS_PER_FEATURE = 31
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, in which all nodes at a level share the same split.

    Attributes:
        columns: the index of the split feature for each level of each tree.
        cuts: the split threshold for each level of each tree.
        leaves: each tree's log-odds contributions, indexed by the bitmask of split outcomes.
        calibration: the slope and intercept that map the raw margin to calibrated log-odds.
    """

    columns: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    calibration: tuple[float, float] = (1.0, 0.0)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        *,
        trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.3,
    ) -> BoostedTrees:
        """Fit trees sequentially, each as a Newton step on the ensemble's logistic loss."""
        quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE)
        bin_edges = [
            np.unique(np.quantile(np.unique(column), quantiles, method="lower"))
            for column in features.T
        ]
        bins = [
            edges.searchsorted(column) for edges, column in zip(bin_edges, features.T)
        ]
        margins, fitted_trees = np.zeros(len(labels)), []
        for _ in range(trees):
            probs = sigmoid(margins)
            residuals = labels - probs
            hessians = probs * (1 - probs)
            splits, leaf_ids = _grow_tree(bins, residuals, hessians, depth)
            residual_sums = np.bincount(leaf_ids, residuals, 1 << depth)
            leaf_values = (
                learning_rate
                * residual_sums
                / (np.bincount(leaf_ids, hessians, 1 << depth) + _LEAF_PENALTY)
            )
            margins += leaf_values[leaf_ids]
            thresholds = [bin_edges[column][split_bin] for column, split_bin in splits]
            fitted_trees.append(
                ([column for column, _ in splits], thresholds, leaf_values)
            )
        return cls(*map(np.array, zip(*fitted_trees)))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Return a copy of the model calibrated on held-out data (Platt, 1999)."""
        design_matrix = np.stack([self._margins(features), np.ones(len(labels))])
        num_pos = labels.sum()
        num_neg = len(labels) - num_pos
        targets = np.where(labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = params @ design_matrix
            gradient = (design_matrix * (sigmoid(logits) - targets)).mean(axis=1)
            return np.mean(np.logaddexp(0, logits) - targets * logits), gradient

        return replace(self, calibration=tuple(minimize(loss, np.array([1.0, 0.0]))))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        slope, intercept = self.calibration
        return sigmoid(slope * self._margins(features) + intercept)

    def _margins(self, features: np.ndarray) -> np.ndarray:
        bit_weights = 1 << np.arange(self.columns.shape[1])
        trees = zip(self.columns, self.cuts, self.leaves)
        return sum(
            leaves[(features[:, columns] > thresholds) @ bit_weights]
            for columns, thresholds, leaves in trees
        )


def _grow_tree(
    bins: list[np.ndarray], residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Return the best ``(feature, bin)`` split for each level and the leaf index of each row."""
    splits, leaf_ids = [], np.zeros(len(residuals), int)
    for level in range(depth):
        gains = [
            _split_gains(leaf_ids, feature_bins, residuals, hessians)
            for feature_bins in bins
        ]
        column = np.argmax([gain.max() for gain in gains])
        split_bin = gains[column].argmax()
        splits.append((column, split_bin))
        leaf_ids += (bins[column] > split_bin) << level
    return splits, leaf_ids


def _split_gains(
    leaf_ids: np.ndarray, bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> np.ndarray:
    """Score a split after each bin of one feature, summed over all current leaves."""
    num_leaves = leaf_ids.max() + 1
    num_bins = bins.max() + 1
    hist_indices = leaf_ids * num_bins + bins

    def cumsum_by_bin(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(hist_indices, values, num_leaves * num_bins)
            .reshape(num_leaves, num_bins)
            .cumsum(axis=1)
        )

    def score(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return (np.square(residual_sums) / (hessian_sums + _LEAF_PENALTY)).sum(axis=0)

    residual_sums = cumsum_by_bin(residuals)
    hessian_sums = cumsum_by_bin(hessians)
    return score(residual_sums, hessian_sums) + score(
        residual_sums[:, -1:] - residual_sums, hessian_sums[:, -1:] - hessian_sums
    )
