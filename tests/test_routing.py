"""Tests for routing binned rows to tree leaves."""

import numpy as np
import pytest

from tripclock.models import binned
from tripclock.models.trees import LEAF, Tree

BINS = binned.Bins(("few", "many"), (np.arange(23.0), np.arange(264.0)), 1.0)


def make_random_tree(rng: np.random.Generator, splits: int) -> Tree:
    nodes = np.arange(2 * splits + 1)
    feature, left, right = np.where(
        nodes < splits,
        [rng.integers(0, 2, len(nodes)), 2 * nodes + 1, 2 * nodes + 2],
        LEAF,
    )
    threshold = rng.integers(0, np.where(feature == 1, 264, 23)).astype(float)
    return Tree(
        feature,
        threshold,
        left,
        right,
        rng.normal(size=len(nodes)),
        np.zeros_like(nodes),
    )


@pytest.mark.parametrize(
    ("splits", "by_bitmaps"),
    [(0, True), (1, True), (200, True), (700, True), (800, False)],
)
def test_bitmap_routing_supports_deep_trees_and_matches_tree_traversal(
    monkeypatch, splits, by_bitmaps
):
    rng = np.random.default_rng(splits)
    original_select = binned._select
    calls = []
    monkeypatch.setattr(
        binned, "_select", lambda *args: calls.append(1) or original_select(*args)
    )
    tree = make_random_tree(rng, splits)
    columns = [
        rng.integers(0, 24, 1_003, np.uint8),
        rng.integers(0, 265, 1_003, np.uint16),
    ]
    _, _, residuals = binned._subtract_tree_predictions(
        [(BINS.tests_of(tree), tree.value)], (columns, None, np.zeros(1_003))
    )
    assert np.array_equal(residuals, -tree.predict(np.array(columns, dtype=float)))
    assert len(calls) == by_bitmaps
