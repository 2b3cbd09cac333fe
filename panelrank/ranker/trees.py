"""Array-backed binary decision trees and histogram-based tree growth."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from panelrank.ranker.settings import BoostingSettings

# Indices into a histogram's first axis: negative gradient sum, Hessian sum and row count.
PULL, CURVATURE, ROWS = SUMS = range(3)


@dataclass(frozen=True)
class Tree:
    """A decision tree in which node i routes a row to node 2i + 1 if feature <= threshold, else to 2i + 2.

    ``nodes`` holds the IDs of the internal nodes in ascending order. Any child not in ``nodes``
    is a leaf. The leaf arrays are also ordered by node ID.
    """

    nodes: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaf_values: np.ndarray
    leaf_counts: np.ndarray

    @classmethod
    def single_leaf(cls) -> "Tree":
        """Create a tree with no splits that predicts 0 for every row."""
        return cls(
            *np.zeros((2, 0), int),
            np.zeros(0, np.uint8),
            np.zeros(0),
            np.zeros(1),
            np.zeros(1, int),
        )

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return int(self.nodes.max(initial=-1) + 1).bit_length()

    @cached_property
    def leaf_nodes(self) -> np.ndarray:
        """The node IDs of the leaves, in ascending order."""
        return np.array(_leaf_nodes(self.nodes.tolist()))

    def leaves(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row. ``feature_matrix`` has shape (n_features, n_rows)."""
        indices = np.zeros(feature_matrix.shape[1], np.min_scalar_type(len(self.nodes)))
        if self._is_symmetric:
            for node in 2 ** np.arange(self.depth) - 1:
                indices += indices + (
                    feature_matrix[self.features[node]] > self.thresholds[node]
                ).view(np.uint8)
            return indices.astype(int)
        node_masks = {0: np.ones(len(indices), bool)}
        for node, feature, threshold in zip(
            self.nodes.tolist(), self.features, self.thresholds, strict=True
        ):
            mask = node_masks.pop(node)
            right_mask = mask & (feature_matrix[feature] > threshold)
            node_masks[2 * node + 1], node_masks[2 * node + 2] = (
                mask ^ right_mask,
                right_mask,
            )
        for leaf_index, node in enumerate(sorted(node_masks)):
            indices += node_masks[node].view(np.uint8) * indices.dtype.type(leaf_index)
        return indices.astype(int)

    def predict(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.leaf_values[self.leaves(feature_matrix)]

    @cached_property
    def _is_symmetric(self) -> bool:
        level_sizes = 2 ** np.arange(self.depth)
        if len(self.nodes) < level_sizes.sum():
            return False
        starts = np.repeat(level_sizes - 1, level_sizes)
        return bool(
            np.all(
                (self.features == self.features[starts])
                & (self.thresholds == self.thresholds[starts])
            )
        )


# Aggregates the ``SUMS`` by leaf, feature and bin for the given leaves of a tree, in one pass over the data.
HistogramFn = Callable[[Tree, Sequence[int]], np.ndarray]


class _Split(NamedTuple):
    gain: float
    feature: int
    bin: int
    left: np.ndarray
    right: np.ndarray


def grow_tree(histogram_fn: HistogramFn, settings: BoostingSettings) -> Tree:
    """Grow a tree level-wise if it is symmetric, otherwise leaf-wise (highest gain first).

    Naive leaf-wise growth needs one pass over the data per leaf. Instead, each pass speculatively
    computes child histograms for every split selected from the gains known so far. Once no
    unevaluated leaf can change that selection, the tree is identical to the greedy one. Only the
    smaller child is aggregated; its sibling is derived by histogram subtraction.
    """
    tree, splits, hists = Tree.single_leaf(), {}, {}
    new_hists = {0: histogram_fn(tree, [0])[:, 0]}
    while True:
        hists |= new_hists
        splits |= zip(
            new_hists,
            _best_splits(np.stack(list(new_hists.values()), axis=1), settings),
            strict=True,
        )
        if settings.symmetric_depth:
            selected, expandable = list(splits), range(
                min(len(splits), 2 ** (settings.symmetric_depth - 1) - 1)
            )
        else:
            selected = _best_first_split_order(splits, settings)
            expandable = selected[: settings.max_leaves - 2]
        tree = _build_tree({node: splits[node] for node in sorted(selected)}, settings)
        parents = [node for node in expandable if 2 * node + 1 not in hists]
        if not parents:
            return tree
        smaller = [
            2 * node + 1 + int(splits[node].right[ROWS] < splits[node].left[ROWS])
            for node in parents
        ]
        new_hists = {}
        for parent, child, hist in zip(
            parents, smaller, histogram_fn(tree, smaller).swapaxes(0, 1), strict=True
        ):
            new_hists |= {child: hist, 4 * parent + 3 - child: hists[parent] - hist}


def _best_splits(histograms: np.ndarray, settings: BoostingSettings) -> list[_Split]:
    """Find the best split for each leaf. A leaf with no valid split gets the last bin, so all its rows go left."""
    left = histograms.cumsum(axis=-1)
    total = left[..., -1:]
    right = total - left

    def leaf_gain(sums: np.ndarray) -> np.ndarray:
        return sums[PULL] ** 2 / (sums[CURVATURE] + settings.leaf_penalty)

    gains = leaf_gain(left) + leaf_gain(right) - leaf_gain(total)
    gains[np.minimum(left[ROWS], right[ROWS]) < settings.min_leaf_rows] = -np.inf
    # Casting to float32 removes rounding noise from Spark's summation order, so ties break deterministically.
    scores = (
        gains.sum(axis=0, keepdims=True) if settings.symmetric_depth else gains
    ).astype(np.float32)
    no_split = (0, gains.shape[-1] - 1)
    best = [
        (
            np.unravel_index(s.argmax(), s.shape)
            if s.max() > settings.min_gain
            else no_split
        )
        for s in scores
    ]
    return [
        _Split(
            max(gains[leaf, *split_idx], 0),
            *split_idx,
            left[:, leaf, *split_idx],
            right[:, leaf, *split_idx],
        )
        for leaf, split_idx in enumerate(
            best * len(gains) if settings.symmetric_depth else best
        )
    ]


def _best_first_split_order(
    splits: Mapping[int, _Split], settings: BoostingSettings
) -> list[int]:
    """Return the nodes to split in best-first order, considering only those whose gains are known."""
    selected, leaves = [], [0]
    while leaves and len(selected) < settings.max_leaves - 1:
        leaves.remove(
            node := max(leaves, key=lambda leaf: np.float32(splits[leaf].gain))
        )
        if splits[node].gain > settings.min_gain:
            selected.append(node)
            leaves += [
                child for child in (2 * node + 1, 2 * node + 2) if child in splits
            ]
    return selected


def _build_tree(splits: Mapping[int, _Split], settings: BoostingSettings) -> Tree:
    """Build a tree from ``splits``. Leaf values are Newton steps scaled by the learning rate."""
    if not splits:
        return Tree.single_leaf()
    gains, features, bins, _, _ = zip(*splits.values(), strict=True)
    sides = ((splits[(leaf - 1) // 2], leaf % 2) for leaf in _leaf_nodes(list(splits)))
    sums = np.array(
        [split.left if is_left else split.right for split, is_left in sides]
    ).T
    steps = (
        settings.learning_rate * sums[PULL] / (sums[CURVATURE] + settings.leaf_penalty)
    )
    arrays = (
        list(splits),
        features,
        np.array(bins, np.uint8),
        np.array(gains, float),
        steps,
        sums[ROWS].astype(int),
    )
    return Tree(*map(np.asarray, arrays))


def _leaf_nodes(nodes: list[int]) -> list[int]:
    return sorted(
        {0, *(2 * node + side for node in nodes for side in (1, 2))}.difference(nodes)
    )
