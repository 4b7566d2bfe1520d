"""Gradient-boosted decision trees for yes-or-no labels, in numpy.

All trees are complete binary trees of one depth, stored side by side in node arrays, so scoring
walks every row down all trees one level at a time. A feature can be bound to a direction: raising
it then never lowers (1) or never raises (-1) the score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

TREES = 40
DEPTH = 3
#: Places at which a feature's values can be split, at most.
SPLITS = 64
LEARNING_RATE = 0.3
#: Pulls leaves with little evidence towards 0.
SHRINKAGE = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Node arrays of shape (trees, nodes). Node k continues at 2k + 1, or at 2k + 2 above its threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance, 0 to 1, that each row's label is 1."""
        trees, inner = self.features.shape
        if not trees:
            return np.full(len(rows), 1 / (1 + np.exp(-self.bias)))
        first, row = np.arange(trees) * inner, np.arange(len(rows))[:, None]
        features, thresholds = self.features.reshape(-1), self.thresholds.reshape(-1)
        node = np.zeros((len(rows), trees), np.int64)
        while node.size and node[0, 0] < inner:
            at = first + node
            node = 2 * node + 1 + (rows[row, features[at]] > thresholds[at])
        odds = self.leaves[np.arange(trees), node - inner].sum(axis=1) + self.bias
        return 1 / (1 + np.exp(-odds))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return -gradient / (weight + SHRINKAGE)


def _best_split(bins: np.ndarray, gradient, weight, directions: np.ndarray, low: float, high: float) -> tuple:
    """(feature, bin, left value, right value) of the split with the largest gain, or None."""
    features, slots = bins.shape[1], SPLITS + 1
    flat = (bins + np.arange(features) * slots).reshape(-1)
    sums = [
        np.bincount(flat, np.repeat(part, features), features * slots).reshape(features, slots).cumsum(axis=1)
        for part in (gradient, weight)
    ]
    (left_g, left_w), (all_g, all_w) = (part[:, :-1] for part in sums), (part[:, -1:] for part in sums)
    left = np.clip(_leaf(left_g, left_w), low, high)
    right = np.clip(_leaf(all_g - left_g, all_w - left_w), low, high)
    whole = np.clip(_leaf(all_g, all_w), low, high)

    def loss(value, g, w):
        return g * value + (w + SHRINKAGE) * value * value / 2

    gain = loss(whole, all_g, all_w) - loss(left, left_g, left_w) - loss(right, all_g - left_g, all_w - left_w)
    gain[(right - left) * directions[:, None] < 0] = 0
    feature, place = np.unravel_index(int(gain.argmax()), gain.shape)
    if gain[feature, place] <= 1e-9:
        return None
    return int(feature), int(place), float(left[feature, place]), float(right[feature, place])


def fit(rows: np.ndarray, labels: np.ndarray, directions: Sequence[int]) -> BoostedTrees:
    """Train on ``rows`` with labels 0 and 1; ``directions`` binds each feature to 1, -1 or neither (0).

    Without rows of both labels there are no trees and every score is the share of label 1 (0.5
    without any row).
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    odds = np.full(len(labels), np.log(share / (1 - share)))
    inner, bound = 2**DEPTH - 1, np.asarray(directions)
    trees = TREES if 0 < labels.sum() < len(labels) else 0
    features = np.zeros((trees, inner), np.int64)
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    bias = float(np.log(share / (1 - share)))
    if not trees:
        return BoostedTrees(features, thresholds, leaves, bias)
    edges = np.quantile(rows, np.linspace(0, 1, SPLITS + 2)[1:-1], axis=0, method="lower")
    bins = np.stack([np.searchsorted(edges[:, place], rows[:, place]) for place in range(rows.shape[1])], axis=1)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        gradient, weight = chance - labels, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        # Value of each node and the range in which the values below it must stay.
        start = float(_leaf(gradient.sum(), weight.sum()))
        known = {0: (start, -np.inf, np.inf)}
        for at in range(inner):
            value, low, high = known[at]
            inside = node == at
            split = _best_split(bins[inside], gradient[inside], weight[inside], bound, low, high) if inside.any() else None
            if split is None:
                known[2 * at + 1] = known[2 * at + 2] = known[at]
                node[inside] = 2 * at + 1
                continue
            feature, place, left, right = split
            features[tree, at], thresholds[tree, at] = feature, edges[place, feature]
            middle = (left + right) / 2
            ranges = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}[int(bound[feature])]
            known[2 * at + 1], known[2 * at + 2] = (left, *ranges[:2]), (right, *ranges[2:])
            node[inside] = 2 * at + 1 + (bins[inside, feature] > place)
        leaves[tree] = LEARNING_RATE * np.array([known[inner + leaf][0] for leaf in range(inner + 1)])
        odds += leaves[tree, node - inner]
    return BoostedTrees(features, thresholds, leaves, bias)
