"""Gradient-boosted trees for binary classification, fitted on a bounded sample and scored with Spark built-ins.

Trees are complete and stored in heap layout, so a model is just a few arrays. One compact expression traverses any
number of trees. It can also score array elements, which with Spark ML would require exploding and regrouping rows.
"""

import json
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_TREES_SCHEMA = "array<struct<features: array<int>, thresholds: array<double>, leaves: array<double>>>"
_N_BINS = 32
# L2 regularization shrinks the values of leaves with a small Hessian sum.
_L2_PENALTY = 1.0


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to a margin, with a linear calibration from margin to log-odds."""

    trees: list[dict[str, list]]
    depth: int
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the raw margin for each row."""
        margins = np.zeros(len(features))
        rows = np.arange(len(features))
        for tree in self.trees:
            nodes = np.zeros(len(features), int)
            for _ in range(self.depth):
                is_above = features[rows, np.take(tree["features"], nodes)] > np.take(
                    tree["thresholds"], nodes
                )
                nodes = 2 * nodes + 1 + is_above
            margins += np.take(tree["leaves"], nodes - len(tree["features"]))
        return margins

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return _sigmoid(self.slope * self.margins(features) + self.intercept)

    def probability(self, features: Column) -> Column:
        """Build the probability expression. ``features`` should be an array<double> column or lambda variable."""

        def get_leaf_value(tree: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return (
                    2 * node
                    + 1
                    + (
                        features[tree["features"][node]] > tree["thresholds"][node]
                    ).cast("int")
                )

            node = F.aggregate(F.array_repeat(F.lit(0), self.depth), F.lit(0), descend)
            return tree["leaves"][node - F.size(tree["features"])]

        trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_SCHEMA)
        margin = F.aggregate(
            trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
        )
        return 0.5 + 0.5 * F.tanh((self.slope * margin + self.intercept) / 2)

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        """Return a copy calibrated on held-out rows by Platt scaling (Platt, 1999), using damped Newton steps."""
        n_positive = labels.sum()
        n_negative = (~labels).sum()
        targets = np.where(
            labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        design = np.column_stack([self.margins(features), np.ones(len(labels))])
        coefs = np.zeros(2)
        for _ in range(50):
            predicted = _sigmoid(design @ coefs)
            hessian = design.T * (predicted * (1 - predicted)) @ design + np.eye(2)
            coefs -= np.linalg.solve(hessian, design.T @ (predicted - targets))
        return replace(self, slope=float(coefs[0]), intercept=float(coefs[1]))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, growing each tree level-wise from feature histograms."""
    n_rows, n_features = features.shape
    quantiles = np.linspace(0, 1, _N_BINS)
    bin_edges = np.array(
        [
            np.quantile(np.unique(column), quantiles, method="lower")
            for column in features.T
        ]
    )
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    margins, trees = np.zeros(n_rows), []
    for _ in range(n_trees):
        predicted = _sigmoid(margins)
        derivatives = (labels - predicted, predicted * (1 - predicted))
        nodes, tree = np.zeros(n_rows, int), {"features": [], "thresholds": []}
        for level in range(depth):
            shape = (2**level, n_features, _N_BINS)
            hist_indices = (
                (nodes[:, None] * n_features + np.arange(n_features)) * _N_BINS + bins
            ).ravel()
            neg_grad, hess = (
                np.bincount(hist_indices, values.repeat(n_features), np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for values in derivatives
            )
            gain = neg_grad**2 / (hess + _L2_PENALTY) + (
                neg_grad[..., -1:] - neg_grad
            ) ** 2 / (hess[..., -1:] - hess + _L2_PENALTY)
            split_feature, split_bin = np.divmod(
                gain.reshape(2**level, -1).argmax(axis=1), _N_BINS
            )
            tree["features"] += split_feature.tolist()
            tree["thresholds"] += bin_edges[split_feature, split_bin].tolist()
            nodes = 2 * nodes + (
                bins[np.arange(n_rows), split_feature[nodes]] > split_bin[nodes]
            )
        neg_grad, hess = (
            np.bincount(nodes, values, 2**depth) for values in derivatives
        )
        leaves = learning_rate * neg_grad / (hess + _L2_PENALTY)
        margins += leaves[nodes]
        trees.append({**tree, "leaves": leaves.tolist()})
    return BoostedTrees(trees, depth)
