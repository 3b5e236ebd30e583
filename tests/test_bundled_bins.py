"""Check that bundling several features' bins into one code preserves tree predictions and histograms."""

import numpy as np
import pytest

from tripclock.models import binned
from tripclock.models.trees import LEAF, Tree

SIZES = (234, 6, 24, 7, 8, 8, 264, 264, 8, 2, 2, 1)
BINS = binned.Bins(
    tuple("abcdefghijkl"), tuple(np.arange(size - 1.0) for size in SIZES), 1.0
)
ROWS = 3_001


def make_random_case(num_splits: int) -> tuple[Tree, np.ndarray, binned.Block]:
    rng = np.random.default_rng(num_splits)
    node_ids = np.arange(2 * num_splits + 1)
    split_features = rng.integers(0, len(SIZES) - 1, len(node_ids))
    feature, left, right = np.where(
        node_ids < num_splits,
        [split_features, 2 * node_ids + 1, 2 * node_ids + 2],
        LEAF,
    )
    threshold = rng.integers(0, np.array(SIZES)[split_features] - 1).astype(float)
    tree = Tree(
        feature,
        threshold,
        left,
        right,
        rng.normal(size=len(node_ids)),
        np.zeros_like(node_ids),
    )
    bins = np.array([rng.integers(0, size, ROWS) for size in SIZES])
    codes = list(
        map(
            np.ndarray.astype,
            binned._encode_bundles(BINS.layout, bins),
            binned._get_column_dtypes(BINS.layout),
        )
    )
    return tree, bins, (codes, None, rng.integers(-99, 99, ROWS).astype(float))


@pytest.mark.parametrize("splits", [0, 7, 8, 63, 64, 255, 800])
def test_bundled_features_use_eight_bytes_per_row_and_preserve_predictions(splits):
    tree, bins, block = make_random_case(splits)
    assert sum(code.nbytes for code in block[0]) == 8 * ROWS
    _, _, residuals = binned._subtract_tree_predictions(
        [(BINS.tests_of(tree), tree.value)], block
    )
    assert np.array_equal(residuals, block[-1] - tree.predict(bins.astype(float)))


def test_unbundled_histograms_match_per_feature_histograms():
    _, bins, (codes, _, labels) = make_random_case(0)
    bundled = [
        np.bincount(code, labels, width)
        for code, width in zip(codes, binned._get_histogram_widths(BINS.layout, True))
    ]
    expected = [
        np.bincount(feature_bins, labels, size)
        for feature_bins, size in zip(bins, SIZES)
    ]
    actual = binned._unbundle_histograms(
        BINS.layout, np.concatenate(bundled)[None, None]
    )
    assert np.array_equal(actual.ravel(), np.concatenate(expected))
