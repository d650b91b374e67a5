"""A small decision tree classifier, trained in memory and applied as a column expression."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Split(NamedTuple):
    """A node that sends rows with ``feature <= threshold`` to ``low``. Leaves are predictions."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def fit_tree(
    samples: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    max_depth: int,
) -> Split | bool:
    """Fit a tree greedily by Gini impurity. Ties favor the earlier feature, or true in a leaf."""
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = [_find_best_split(column, labels) for column in samples.T]
    best_feature = min(range(len(feature_names)), key=lambda i: splits[i][0])
    impurity, threshold = splits[best_feature]
    if impurity == np.inf:
        return majority_label
    is_low = samples[:, best_feature] <= threshold
    low, high = (
        fit_tree(samples[mask], labels[mask], feature_names, max_depth - 1)
        for mask in (is_low, ~is_low)
    )
    return (
        low if low == high else Split(feature_names[best_feature], threshold, low, high)
    )


def apply_tree(tree: Split | bool, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as an expression over the feature columns."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    low = apply_tree(tree.low, features)
    high = apply_tree(tree.high, features)
    return F.when(features[tree.feature] <= tree.threshold, low).otherwise(high)


def _find_best_split(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return a feature's lowest weighted Gini impurity and the threshold that achieves it."""
    distinct_values, bin_ids = np.unique(values, return_inverse=True)
    if len(distinct_values) < 2:
        return np.inf, 0.0
    low_counts = np.cumsum(np.bincount(bin_ids))[:-1]
    low_positives = np.cumsum(np.bincount(bin_ids, labels))[:-1]
    high_counts = len(labels) - low_counts
    high_positives = labels.sum() - low_positives
    impurity = low_positives * (1 - low_positives / low_counts) + high_positives * (
        1 - high_positives / high_counts
    )
    best_index = impurity.argmin()
    return round(float(impurity[best_index]), 9), float(
        distinct_values[best_index : best_index + 2].mean()
    )
