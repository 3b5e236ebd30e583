"""Early stopping for boosted models, based on the validation loss per round."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from tripclock.batches import sum_over_batches
from tripclock.models.trees import Tree

PATIENCE = 50

LOSS_FUNCTIONS = {"absolute": np.abs, "squared": np.square}


class EarlyStoppingResult(NamedTuple):
    """The best round, the last round evaluated, and whether early stopping was triggered."""

    best_round: int
    last_round: int
    out_of_patience: bool


def compute_loss_curve(
    df: DataFrame,
    features: Sequence[str],
    residual: Column,
    trees: Sequence[Tree],
    loss: str = "absolute",
) -> list[float]:
    """Compute the mean loss after subtracting each successive tree's prediction from ``residual``.

    Runs in a single scan. Returns an empty list if ``df`` is empty.
    """
    loss_fn = LOSS_FUNCTIONS[loss]

    def sum_batch_losses(matrix: np.ndarray) -> np.ndarray:
        feature_matrix = matrix[:-1]
        residuals = matrix[-1]
        batch_totals = [len(residuals)]
        for tree in trees:
            residuals = residuals - tree.predict(feature_matrix)
            batch_totals.append(loss_fn(residuals).sum())
        return np.array(batch_totals)

    input_df = df.select(*features, residual.alias("residual"))
    row_count, *loss_sums = sum_over_batches(input_df, sum_batch_losses, len(trees) + 1)
    return [float(total / row_count) for total in loss_sums] if row_count else []


def find_stopping_round(
    losses: Sequence[float], patience: int = PATIENCE
) -> EarlyStoppingResult:
    """Find the best round, stopping after ``patience`` rounds without a strictly lower loss."""
    best_round = 0
    for current_round, loss in enumerate(losses):
        if loss < losses[best_round]:
            best_round = current_round
        if current_round - best_round >= patience:
            return EarlyStoppingResult(best_round, current_round, True)
    return EarlyStoppingResult(best_round, len(losses) - 1, False)
