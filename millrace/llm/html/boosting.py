"""Gradient-boosted trees for binary classification.

The trees are oblivious: all nodes at a level share the same split. Each split outcome is one bit of
the leaf index, so scoring needs only a few vectorized comparisons and no branching.
"""

from dataclasses import dataclass

import numpy as np

from millrace.llm.logistic import sigmoid

NUM_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of trees, each with a feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, examples: np.ndarray) -> np.ndarray:
        """Return positive-class log-odds for `examples` of shape (num_features, num_examples)."""
        margins = np.zeros(examples.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(examples.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (examples[feature] > threshold)
            margins += leaf_values.take(leaf_ids)
        return margins


def fit_trees(
    examples: np.ndarray,
    labels: np.ndarray,
    trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
    examples_per_tree: int = 15_000,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based split finding."""
    edges = np.array([_bin_edges(values) for values in examples])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, examples)], np.uint8)
    rng = np.random.default_rng(0)
    margins, ensemble = np.zeros(len(labels)), []
    for _ in range(trees):
        scores = sigmoid(margins)
        grad, hess = scores - labels, scores * (1 - scores)
        # Sample high-gradient examples for split finding, and reweight them to avoid bias.
        sample_probs = np.minimum(
            examples_per_tree * np.abs(grad) / (np.abs(grad).sum() + 1e-9), 1
        )
        sample = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        weighted = (
            grad[sample] / sample_probs[sample],
            hess[sample] / sample_probs[sample],
        )
        sample_bins = bins.take(sample, axis=1)

        leaf_ids, features, thresholds = np.zeros(len(labels), np.intp), [], []
        for level in range(depth):
            feature, edge = _find_best_split(
                sample_bins, leaf_ids[sample], 1 << level, *weighted
            )
            leaf_ids += leaf_ids + (bins[feature] > edge)
            features.append(feature)
            thresholds.append(edges[feature, edge])
        grad_sum, hess_sum = (
            np.bincount(leaf_ids, stat, 1 << depth) for stat in (grad, hess)
        )
        values = -learning_rate * grad_sum / (hess_sum + 1)
        margins += values[leaf_ids]
        ensemble.append((features, thresholds, values))
    return BoostedTrees(*map(np.array, zip(*ensemble)))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    distinct = np.unique(values)
    quantile_input = distinct if len(distinct) < NUM_BINS else values
    return np.quantile(quantile_input, np.linspace(0, 1, NUM_BINS)[:-1], method="lower")


def _find_best_split(
    bins: np.ndarray,
    leaf_ids: np.ndarray,
    n_leaves: int,
    grad: np.ndarray,
    hess: np.ndarray,
) -> tuple[int, int]:
    """Return the feature and bin edge with the highest total split gain across all leaves."""
    gains = []
    for feature_bins in bins:
        cells = leaf_ids * NUM_BINS + feature_bins
        cum_grad, cum_hess = (
            np.bincount(cells, stat, n_leaves * NUM_BINS)
            .reshape(n_leaves, NUM_BINS)
            .cumsum(axis=1)
            for stat in (grad, hess)
        )
        left = cum_grad**2 / (cum_hess + 1)
        right = (cum_grad[:, -1:] - cum_grad) ** 2 / (cum_hess[:, -1:] - cum_hess + 1)
        gains.append((left + right).sum(axis=0)[:-1])
    return divmod(int(np.argmax(gains)), NUM_BINS - 1)
