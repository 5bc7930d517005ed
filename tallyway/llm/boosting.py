"""Gradient-boosted trees for binary classification, small enough to serialize with a task and score on executors."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tallyway.session import register_module_by_value

register_module_by_value(__name__)

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node 1 is the root, and node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample. ``inputs`` has shape ``(n_features, n_samples)``."""
        n_leaves = self.leaves.shape[1]
        n_samples = inputs.shape[1]
        values = inputs.T.ravel()
        offsets = np.arange(n_samples) * len(inputs)
        scores = np.zeros(n_samples)
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(n_samples, np.intp)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    values[offsets + features[nodes]] > thresholds[nodes]
                )
            scores += leaves[nodes - n_leaves]
        return scores

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 40,
        depth: int = 6,
        rate: float = 0.4,
    ) -> Self:
        """Fit by Newton boosting on the logistic loss, choosing splits from histograms of quantile-binned features."""
        bin_edges = np.array([_compute_bin_edges(values) for values in inputs])
        bins = np.array(
            [np.searchsorted(edges, values) for edges, values in zip(bin_edges, inputs)]
        )
        shape = (n_trees, 2**depth)
        sample_indices = np.arange(len(labels))
        scores = np.zeros(len(labels))
        model = cls(
            np.zeros(shape, np.intp), np.zeros(shape, np.float32), np.zeros(shape)
        )
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            probs = 1 / (1 + np.exp(-scores))
            residuals = labels - probs
            hessians = probs * (1 - probs)
            nodes = np.zeros(len(labels), np.intp)
            for level in range(depth):
                width = 2**level
                feature, split_bin = _find_best_splits(
                    bins + nodes * BINS, residuals, hessians, width
                )
                features[width : 2 * width], thresholds[width : 2 * width] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                nodes = 2 * nodes + (
                    bins[feature[nodes], sample_indices] > split_bin[nodes]
                )
            leaves[:] = (
                rate
                * np.bincount(nodes, residuals, len(leaves))
                / (np.bincount(nodes, hessians, len(leaves)) + 1)
            )
            scores += leaves[nodes]
        return model


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges. The last is infinite, so splitting on it sends all samples to the left child."""
    return np.append(
        np.quantile(np.unique(values), np.linspace(0, 1, BINS - 1), method="lower"),
        np.float32("inf"),
    )


def _find_best_splits(
    bin_ids: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, n_nodes: int
) -> tuple[np.ndarray, ...]:
    """Return the feature and bin with the highest split gain for each node in a tree level."""
    cum_grad, cum_hess = (
        np.array([np.bincount(ids, weights, n_nodes * BINS) for ids in bin_ids])
        .reshape(-1, n_nodes, BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    gain = cum_grad**2 / (cum_hess + 1) + (cum_grad[..., -1:] - cum_grad) ** 2 / (
        cum_hess[..., -1:] - cum_hess + 1
    )
    return np.divmod(gain.transpose(1, 0, 2).reshape(n_nodes, -1).argmax(axis=1), BINS)
