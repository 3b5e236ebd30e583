"""Exact Shapley values for tree models, marginalizing absent features by node cover.

These are the path-dependent TreeSHAP values of Lundberg, Erion and Lee (2018). A leaf's weight in
the value of a coalition is a product over the features on its path. A feature in the coalition
contributes 1 if the row satisfies the path's splits on it and 0 otherwise; any other feature
contributes its cover fraction along the path. A leaf's Shapley values therefore depend only on
which of those few features have a split that the row does not match. They are precomputed in one
lookup table per leaf, shared by all rows in a batch.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from tripclock.batches import as_matrix
from tripclock.models.model import Model
from tripclock.models.trees import LEAF, Tree, sum_tree_predictions

_MAX_FEATURES = 16
_EXPLANATION_TYPE = "struct<attributions: array<double>, model_output: double>"

# Process Arrow batches in groups to amortize the fixed cost of building the leaf lookup tables.
_BATCHES_AT_ONCE = 6

# Gauss-Legendre points and weights on [0, 1]. Rule n // 2 is exact for a path of n features.
_QUADRATURE = [
    ((points[:, None, None] + 1) / 2, weights / 2)
    for points, weights in map(
        np.polynomial.legendre.leggauss, range(1, _MAX_FEATURES // 2 + 2)
    )
]


def base_value(model: Model) -> float:
    """Return the expected model output, with all features marginalized out."""
    return model.base_score + sum(tree.mean_value() for tree in model.trees)


def build_explanations_column(models: Sequence[Model]) -> Column:
    """Build a struct column with one field per model (``m0``, ``m1``, ...) using a single Python UDF.

    Each field holds the row's ``attributions``, in that model's feature order and output units, and
    the ``model_output`` that they must sum to together with the base value.
    """
    if any(
        model.coefficients or len(model.features) > _MAX_FEATURES for model in models
    ):
        raise ValueError(
            f"attributions need tree models with at most {_MAX_FEATURES} features"
        )
    fields = [f"m{index}" for index in range(len(models))]
    input_cols = dict.fromkeys(name for model in models for name in model.features)

    @arrow_udf(", ".join(f"{name} {_EXPLANATION_TYPE}" for name in fields))
    def explain_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        while group := list(itertools.islice(batches, _BATCHES_AT_ONCE)):
            rows = pa.concat_arrays(group)
            yield pa.StructArray.from_arrays(
                [_explain_rows(model, rows) for model in models], fields
            )

    return explain_batches(expr(f"struct({', '.join(input_cols)})"))


def _explain_rows(model: Model, rows: pa.StructArray) -> pa.StructArray:
    matrix = as_matrix([rows.field(name) for name in model.features])
    shap_values = np.zeros_like(matrix)
    for tree in model.trees:
        _add_tree_attributions(shap_values, tree, matrix)
    offsets = np.arange(0, shap_values.size + 1, len(matrix), dtype=np.int32)
    attributions = pa.ListArray.from_arrays(offsets, shap_values.ravel(order="F"))
    output = model.base_score + sum_tree_predictions(model.trees, matrix)
    return pa.StructArray.from_arrays(
        [attributions, pa.array(output)], ["attributions", "model_output"]
    )


def _add_tree_attributions(
    shap_values: np.ndarray, tree: Tree, matrix: np.ndarray
) -> None:
    """Add a tree's attributions in place, computing them once per group of rows with identical split outcomes."""
    is_internal = tree.feature != LEAF
    splits = sorted(set(zip(tree.feature[is_internal], tree.threshold[is_internal])))
    group_ids = np.zeros(matrix.shape[1], dtype=np.intp)
    for start in range(0, len(splits), 32):
        split_bits = np.zeros(len(group_ids), dtype=np.uint32)
        for feature, threshold in splits[start : start + 32]:
            split_bits = split_bits << 1 | (matrix[feature] > threshold)
        group_ids, _ = pd.factorize(group_ids << 32 | split_bits)
    representative_rows = np.empty(group_ids.max(initial=-1) + 1, dtype=np.intp)
    representative_rows[group_ids] = np.arange(len(group_ids))
    group_attributions = _compute_tree_attributions(
        tree, matrix.take(representative_rows, axis=1)
    )
    for feature in np.unique(tree.feature[is_internal]):
        shap_values[feature] += group_attributions[feature][group_ids]


def _compute_tree_attributions(tree: Tree, matrix: np.ndarray) -> np.ndarray:
    """Compute attributions depth-first, tracking per-feature cover fractions and a per-row mismatch bitmask."""
    shap_values = np.zeros_like(matrix)
    stack = [(0, {}, np.zeros(matrix.shape[1], dtype=np.uint16))]
    while stack:
        node, cover_fractions, mismatch_mask = stack.pop()
        feature = tree.feature[node]
        if feature == LEAF:
            table = (
                _build_leaf_shapley_table(list(cover_fractions.values()))
                * tree.value[node]
            )
            pattern = mismatch_mask.astype(np.intp)
            for feature_index, values_by_pattern in zip(cover_fractions, table):
                shap_values[feature_index] += values_by_pattern[pattern]
            continue
        cover_fractions = cover_fractions | {feature: cover_fractions.get(feature, 1.0)}
        bit = np.uint16(1 << list(cover_fractions).index(feature))
        goes_right = (matrix[feature] > tree.threshold[node]) * bit
        for child, mismatch_bit in (
            (tree.left[node], goes_right),
            (tree.right[node], goes_right ^ bit),
        ):
            child_fraction = (
                cover_fractions[feature] * tree.cover[child] / tree.cover[node]
            )
            stack.append(
                (
                    child,
                    cover_fractions | {feature: child_fraction},
                    mismatch_mask | mismatch_bit,
                )
            )
    return shap_values


def _build_leaf_shapley_table(cover_fractions: Sequence[float]) -> np.ndarray:
    """Build the Shapley lookup table for a leaf of value 1, indexed by path feature and mismatch bitmask.

    By Owen's formula, a feature's value is its marginal contribution integrated over the probability t
    that each other feature is in the coalition.
    """
    points, weights = _QUADRATURE[len(cover_fractions) // 2]
    fractions = np.array(cover_fractions)[:, None]
    matches_path = 1 - (
        np.arange(1 << len(cover_fractions)) >> np.arange(len(cover_fractions))[:, None]
        & 1
    )
    factors = fractions + points * (matches_path - fractions)
    leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
    return (matches_path - fractions) * np.einsum(
        "t,tfp->fp", weights, leave_one_out_products
    )
