"""Tests that packed aggregation of sample counts and labels per tree level matches exact integer sums."""

import math
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest

from tests.test_bundled_bins import BINS, ROWS, SIZES, make_random_case
from tripclock.models import binned
from tripclock.models.trees import LEAF


@pytest.mark.parametrize("splits", [0, 1, 15, 16, 800])
@pytest.mark.parametrize("chances", [[1.0], [0.8], binned.BOOTSTRAP])
@pytest.mark.parametrize("cells_per_row", [0, math.inf])
def test_task_flushes_exact_totals_when_packed_accumulators_are_full(
    monkeypatch, splits, chances, cells_per_row
):
    tree, bins, (codes, _, _) = make_random_case(splits)
    tree.cover[:] = 1
    rng, properties = np.random.default_rng(1), {}
    row_hashes = rng.integers(0, 2**32, ROWS, np.uint32)
    labels = rng.integers(-(2**46), 2**48, ROWS)
    chunks = np.array_split(np.arange(ROWS), 7)
    blocks = [
        (
            [code[chunk] for code in codes],
            row_hashes[chunk],
            labels[chunk].astype(float),
        )
        for chunk in chunks
    ]
    context = SimpleNamespace(
        setLocalProperty=properties.__setitem__, getLocalProperty=properties.get
    )
    monkeypatch.setattr(binned, "TaskContext", SimpleNamespace(get=lambda: context))
    monkeypatch.setattr(binned, "_MAX_PAIRED_DRAWS", 600)
    monkeypatch.setattr(binned, "_MAX_CELLS_PER_ROW", cells_per_row)
    rows = Mock(bins=BINS, _spark=Mock(sparkContext=context), _count=ROWS, _tasks=1)
    rows._add_up = lambda _, size: binned._totals(
        size, binned._aggregate_level([], blocks)
    )

    leaves = tree.leaves(bins.astype(float))
    nodes = np.intersect1d(leaves, np.flatnonzero(tree.feature == LEAF))[::2]
    counts = binned._compute_sample_counts(
        [round(prob * 2**32) for prob in chances], 5, row_hashes
    ).astype(np.int64)
    expected = np.zeros((2, len(tree.feature), sum(SIZES)), np.int64)
    for offset, feature_bins in zip(BINS.starts, bins):
        np.add.at(expected[0], (leaves, offset + feature_bins), counts)
        np.add.at(expected[1], (leaves, offset + feature_bins), counts * labels)
    assert np.array_equal(
        binned.BinnedRows.histograms(rows, tree, nodes, chances, 5), expected[:, nodes]
    )


def test_packing_is_lossless_at_max_sample_count():
    max_count = binned._MAX_PAIRED_DRAWS
    label = 2**39 - 1
    packed = binned._pack_counts_and_labels(
        np.ones(max_count, np.uint8), np.full(max_count, float(label)), 1.0
    )
    _, counts, sums = binned._unpack_counts_and_labels(packed.cumsum()[-1:])
    assert (counts.tolist(), sums.tolist()) == ([max_count], [max_count * label])
