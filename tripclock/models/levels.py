"""Grow a tree level-wise on a large table, with one histogram aggregation per level.

Only the smaller of two siblings is aggregated; the other's histogram is derived by subtraction from the parent's.
MLlib aggregates both, on much wider rows, but has lower job startup overhead, so it is used for small tables.
"""

import math
from collections.abc import Sequence
from typing import Protocol

import numpy as np

from tripclock.models.binned import BinnedRows
from tripclock.models.trees import LEAF, Tree

MIN_ROWS = 200_000

_MAX_LEVEL_CELLS = 2**23
_MAX_BINS = 2**16


class TreeParams(Protocol):
    """Hyperparameters shared by random forests and boosted models."""

    max_depth: int
    min_leaf_rows: int
    feature_share: float
    max_bins: int


def can_grow_level_wise(
    count: int, features: Sequence[str], params: TreeParams
) -> bool:
    """Return whether the table is large and a level's histograms fit in memory. MLlib batches wider levels."""
    num_cells = 2 ** (params.max_depth - 1) * len(features) * params.max_bins
    return (
        count >= MIN_ROWS
        and num_cells <= _MAX_LEVEL_CELLS
        and params.max_bins <= _MAX_BINS
    )


def grow_tree(
    rows: BinnedRows, params: TreeParams, sample_probs: Sequence[float], seed: int
) -> Tree:
    """Grow a tree by greedily minimizing squared error. Leaf values are sample means; covers are sample counts."""
    starts = rows.bins.starts
    rng = np.random.default_rng(seed)
    num_features = len(starts) - 1
    label_scale = rows.bins.label_steps
    cell_features = np.repeat(np.arange(num_features), np.diff(starts))
    cell_thresholds = np.concatenate(
        [[*thresholds, np.inf] for thresholds in rows.bins.thresholds]
    )
    feature_mask = np.arange(num_features) < math.ceil(
        params.feature_share * num_features
    )

    level = np.zeros(1, np.intp)
    histograms = rows.histograms(
        _build_leaves(np.ones((2, 1), np.int64), label_scale), level, sample_probs, seed
    )
    totals = histograms[:, :, : starts[1]].sum(axis=2)
    tree = _build_leaves(totals, label_scale)
    for depth in range(1, params.max_depth + 1):
        eligible = rng.permuted(np.tile(feature_mask, (len(level), 1)), axis=1)
        split_nodes, cell, left = _find_best_splits(
            histograms, totals, cell_features, eligible, max(params.min_leaf_rows, 1)
        )
        if not split_nodes.size:
            break
        parents = level[split_nodes]
        level = len(tree.feature) + np.arange(2 * split_nodes.size)
        totals = np.hstack([left, totals[:, split_nodes] - left])
        tree = Tree(
            *map(
                np.concatenate,
                zip(
                    vars(tree).values(),
                    vars(_build_leaves(totals, label_scale)).values(),
                ),
            )
        )
        tree.feature[parents], tree.threshold[parents], tree.value[parents] = (
            cell_features[cell],
            cell_thresholds[cell],
            0,
        )
        tree.left[parents], tree.right[parents] = level.reshape(2, -1)
        if depth < params.max_depth:
            siblings = np.arange(len(level)).reshape(2, -1)
            smaller_first = np.where(
                np.less_equal(*totals[0, siblings]), siblings, siblings[::-1]
            ).ravel()
            level = level[smaller_first]
            totals = totals[:, smaller_first]
            smaller_histograms = rows.histograms(
                tree, level[: split_nodes.size], sample_probs, seed
            )
            histograms = np.hstack(
                [
                    smaller_histograms,
                    histograms.take(split_nodes, axis=1) - smaller_histograms,
                ]
            )
    return tree


def _build_leaves(totals: np.ndarray, label_scale: float) -> Tree:
    """Build unconnected leaf nodes from sample counts and quantized label sums."""
    counts, sums = totals
    feature, left, right = np.full((3, len(counts)), LEAF, np.int32)
    return Tree(
        feature,
        np.zeros(len(counts)),
        left,
        right,
        sums / label_scale / np.maximum(counts, 1),
        counts,
    )


def _find_best_splits(
    histograms: np.ndarray,
    totals: np.ndarray,
    cell_features: np.ndarray,
    eligible: np.ndarray,
    min_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the nodes with positive gain, each split's last left cell and its left totals. Ties go to the first cell."""
    nonempty = np.flatnonzero(histograms[0] > 0)
    node, cell = np.divmod(nonempty, len(cell_features))
    group = node * eligible.shape[1] + cell_features[cell]
    # Each feature's bins sum to the node's totals. The cumulative sum may overflow, but differences stay correct.
    group_totals = np.repeat(totals, eligible.shape[1], axis=1)
    preceding_totals = group_totals.cumsum(axis=1) - group_totals
    left = histograms.reshape(2, -1).take(nonempty, axis=1).cumsum(
        axis=1
    ) - preceding_totals.take(group, axis=1)
    right = totals.take(node, axis=1) - left
    mean_diff = left[1] / left[0] - right[1] / np.maximum(right[0], 1)
    is_valid = eligible.take(group) & (np.minimum(left[0], right[0]) >= min_rows)

    gains = np.zeros(histograms.shape[1:])
    gains.ravel()[nonempty] = mean_diff**2 * left[0] * right[0] * is_valid
    split_nodes = np.flatnonzero(gains.max(axis=1) > 0)
    best_cells = gains.argmax(axis=1)[split_nodes]
    return (
        split_nodes,
        best_cells,
        left[:, nonempty.searchsorted(split_nodes * len(cell_features) + best_cells)],
    )
