"""Gradient boosted trees small enough to become a Spark expression.

Trees are fitted on a bounded table of examples and applied as nested conditions over named numbers, so scoring runs
where the data is.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TREES = 25
DEPTH = 3
RATE = 0.3
#: Thresholds tried for each feature, at most.
BINS = 24
MIN_WEIGHT = 1.0
RIDGE = 1.0


class Split(NamedTuple):
    feature: int
    threshold: float
    below: Split | float
    above: Split | float


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + RIDGE)


def _grow(values: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int) -> Split | float:
    """A tree over the examples, or the step that lowers their loss if no split gains anything."""
    step = float(-RATE * gradient.sum() / (weight.sum() + RIDGE))
    best, found = 1e-6, None
    for feature in range(values.shape[1] if depth else 0):
        column = values[:, feature]
        edges = np.unique(np.quantile(column, np.linspace(0, 1, BINS + 2)[1:-1], method="lower")) if len(column) else []
        for threshold in edges:
            above = column > threshold
            w = weight[above].sum()
            if min(w, weight.sum() - w) < MIN_WEIGHT:
                continue
            g = gradient[above].sum()
            gain = _gain(g, w) + _gain(gradient.sum() - g, weight.sum() - w) - _gain(gradient.sum(), weight.sum())
            if gain > best:
                best, found = gain, (feature, float(threshold), above)
    if found is None:
        return step
    feature, threshold, above = found
    sides = (_grow(values[side], gradient[side], weight[side], depth - 1) for side in (~above, above))
    return Split(feature, threshold, *sides)


def _steps(tree: Split | float, values: np.ndarray) -> np.ndarray:
    if not isinstance(tree, Split):
        return np.full(len(values), tree)
    return np.where(values[:, tree.feature] > tree.threshold, _steps(tree.above, values), _steps(tree.below, values))


def fit(values: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> list[Split | float]:
    """Trees whose sum is the log odds of a true label."""
    chance = (labels.sum() + 1) / (len(labels) + 2)
    model: list[Split | float] = [float(np.log(chance / (1 - chance)))]
    total = np.full(len(labels), model[0])
    for _ in range(trees):
        chances = 1 / (1 + np.exp(-total))
        model.append(_grow(values, chances - labels, chances * (1 - chances), depth))
        total += _steps(model[-1], values)
    return model


def score(model: list[Split | float], values: np.ndarray) -> np.ndarray:
    """The log odds of each example."""
    return sum(_steps(tree, values) for tree in model)


def expression(model: list[Split | float], features: list[Column]) -> Column:
    """The log odds as a Spark expression over the features."""

    def branch(tree: Split | float) -> Column:
        if not isinstance(tree, Split):
            return F.lit(tree)
        return F.when(features[tree.feature] > tree.threshold, branch(tree.above)).otherwise(branch(tree.below))

    total = F.lit(0.0)
    for tree in model:
        total = total + branch(tree)
    return total
