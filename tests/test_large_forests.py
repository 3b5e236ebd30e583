"""Tests for histogram-based forest training on large tables. Every table is treated as large here."""

from dataclasses import replace

import numpy as np
import pytest

from tests.builders import make_arrow_table, generate_trips
from tripclock.models import binned, mllib
from tripclock.models.binned import BinnedRows, Bins


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(
        make_arrow_table("trip_features", generate_trips(1_200))
    )


def compute_split_gain(
    labels: np.ndarray, left_mask: np.ndarray, min_rows: int
) -> float:
    if min(left_mask.sum(), (~left_mask).sum()) < min_rows:
        return 0.0
    return labels.var() * len(labels) - sum(
        labels[mask].var() * mask.sum() for mask in (left_mask, ~left_mask)
    )


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees():
    thresholds = [round(prob * 2**32) for prob in binned.BOOTSTRAP]
    row_hashes = np.arange(200_000, dtype=np.uint32)
    first, second = (
        binned._compute_sample_counts(thresholds, mllib.derive_seed(42, i), row_hashes)
        for i in (0, 1)
    )
    assert [first.mean(), first.var(), (first == 0).mean()] == pytest.approx(
        [1, 1, 1 / np.e], abs=0.02
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.02
