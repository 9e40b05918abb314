"""Exact Shapley values of boosted trees, leaf by leaf."""

from __future__ import annotations

from math import factorial

import numpy as np

from cohortspark.operators.boosting import BoostedTrees, Tree


def leaf_paths(tree: Tree) -> list[tuple[float, dict[int, list[float]]]]:
    """Each leaf's value and, for every feature on its path, the range (low, high] that leads there and the share of training rows
    that go there at the feature's nodes."""
    found, open_ = [], [(0, {})]
    while open_:
        node, path = open_.pop()
        if tree.left[node] == node:
            found.append((tree.value[node], path))
            continue
        feature, cut = tree.feature[node], tree.cut[node]
        low, high, share = path.get(feature, (-np.inf, np.inf, 1.0))
        for child, limits in ((tree.left[node], (low, min(high, cut))), (tree.right[node], (max(low, cut), high))):
            open_.append((child, path | {feature: [*limits, share * tree.rows[child] / tree.rows[node]]}))
    return found


def mean_margin(model: BoostedTrees) -> float:
    """The mean log odds of the rows that the trees were grown on, as their leaves' shares tell it."""
    return model.start + sum(value * np.prod([share for _, _, share in path.values()]) for tree in model.trees for value, path in leaf_paths(tree))


def shapley_values(model: BoostedTrees, values: np.ndarray) -> np.ndarray:
    """For each row and feature, its share in the row's log odds against mean_margin.

    A leaf's value counts as far as its path is followed: a known feature follows it or not, an unknown one does with the share of
    training rows that do. The mean gain of a feature over all orders in which features become known has a closed form: the
    coefficients of the product of (share + follows * t) over the other features say what sets of each size add.
    """
    values = np.where(np.isnan(values), model.fills, values)
    total = np.zeros(values.shape)
    for tree in model.trees:
        for value, path in leaf_paths(tree):
            m = len(path)
            follows = {f: ((values[:, f] > low) & (values[:, f] <= high)).astype(float) for f, (low, high, _) in path.items()}
            for feature, (_, _, share) in path.items():
                sets = np.zeros((m, len(values)))
                sets[0] = 1
                for other in path.keys() - {feature}:
                    sets[1:] = path[other][2] * sets[1:] + follows[other] * sets[:-1]
                    sets[0] *= path[other][2]
                weights = [factorial(k) * factorial(m - 1 - k) / factorial(m) for k in range(m)]
                total[:, feature] += value * (follows[feature] - share) * (np.array(weights) @ sets)
    return total
