"""Fitted Spark ML tree ensembles as plain data structures, for evaluation in SQL or NumPy."""

import re
from typing import NamedTuple

import numpy as np
from pyspark.ml import Model

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class Split(NamedTuple):
    feature: int
    limit: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | float


def extract_trees(model: Model) -> list[Tree]:
    """Extract the trees of an ensemble over continuous features, scaling each tree's leaves by its weight."""
    node_matches = _NODE_PATTERN.finditer(model.toDebugString)

    def parse_node(weight: float) -> Tree:
        feature, threshold, prediction = next(node_matches).groups()
        if prediction:
            return weight * float(prediction)
        return Split(
            int(feature), float(threshold), parse_node(weight), parse_node(weight)
        )

    return [parse_node(weight) for weight in model.treeWeights]


def tree_to_sql(tree: Tree, features_expr: str) -> str:
    """Build a SQL expression for a tree's prediction, given a SQL expression for the feature array."""
    if isinstance(tree, float):
        return f"{tree!r}D"
    branches = tree_to_sql(tree.at_most, features_expr), tree_to_sql(
        tree.above, features_expr
    )
    return (
        f"IF({features_expr}[{tree.feature}] <= {tree.limit!r}D, {', '.join(branches)})"
    )


def total(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Sum the tree predictions for each sample. ``features`` has shape (n_features, n_samples)."""
    sums = np.zeros(features.shape[1])
    all_indices = np.arange(features.shape[1])
    stack = [(tree, all_indices) for tree in trees]
    while stack:
        tree, indices = stack.pop()
        if isinstance(tree, float):
            sums[indices] += tree
        elif len(indices):
            left_mask = features[tree.feature][indices] <= tree.limit
            stack += [
                (tree.at_most, indices[left_mask]),
                (tree.above, indices[~left_mask]),
            ]
    return sums
