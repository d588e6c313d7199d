"""A small classification tree (CART), evaluated in Spark as nested ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """An internal node. Rows with ``feature <= threshold`` go to ``below``. Leaves are bools."""

    feature: str
    threshold: float
    below: Split | bool
    above: Split | bool


Tree = Split | bool


def fit_tree(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    max_depth: int,
    first: str | None = None,
) -> Tree:
    """Fit a tree by minimizing Gini impurity at each split.

    Ties go to the earlier feature, and a tied leaf predicts True. Splits on the feature ``first``
    are exhausted before any other feature is used, so each of its values gets its own subtree.
    """
    splits = {
        name: split
        for name, values in features.items()
        if (split := _find_best_split(values, labels))
    }
    if max_depth == 0 or not splits or labels.all() or not labels.any():
        return bool(2 * labels.sum() >= len(labels))
    feature = (
        first
        if first in splits
        else min(splits, key=lambda name: round(splits[name][0], 9))
    )
    _, threshold = splits[feature]

    def fit_subtree(mask: np.ndarray) -> Tree:
        subset = {name: values[mask] for name, values in features.items()}
        return fit_tree(subset, labels[mask], max_depth - 1, first)

    below = fit_subtree(features[feature] <= threshold)
    above = fit_subtree(features[feature] > threshold)
    return below if below == above else Split(feature, threshold, below, above)


def _find_best_split(
    values: np.ndarray, labels: np.ndarray
) -> tuple[float, float] | None:
    """Return ``(impurity, threshold)`` for the best split, or None if no split is possible."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_below = np.flatnonzero(np.diff(values)) + 1
    if not len(n_below):
        return None
    pos_below = cum_positives[n_below - 1]
    pos_above = cum_positives[-1] - pos_below
    n_above = len(values) - n_below
    impurity = (
        pos_below * (n_below - pos_below) / n_below
        + pos_above * (n_above - pos_above) / n_above
    )
    split_idx = n_below[impurity.argmin()]
    return float(impurity.min()), float(values[split_idx - 1] + values[split_idx]) / 2


def tree_to_column(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Compile the tree into a column expression that returns its prediction."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_below = features[tree.feature] <= tree.threshold
    return F.when(is_below, tree_to_column(tree.below, features)).otherwise(
        tree_to_column(tree.above, features)
    )
