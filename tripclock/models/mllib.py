"""Train trees with MLlib's distributed estimators and convert them to this library's format."""

import math
import re
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from tripclock.batches import as_matrix, sum_over_batches
from tripclock.functions.numeric import feature_array
from tripclock.models.scoring import broadcast_trees
from tripclock.models.trees import LEAF, Tree
from tripclock.settings import TARGET
from tripclock.sources.folders import checkpoint

# Enough thresholds to separate any two of 265 zone ids.
MAX_BINS = 265

_FEW_PARTITIONS = 4
_MIN_PARTITION_ROWS = 10_000
_MAX_PARTITION_ROWS = 250_000

# Labels are quantized to this many steps per unit. Their sums are then exact in any order, so equally
# good splits stay tied and training is deterministic.
_LABEL_STEPS = 2**14

# Values for the dummy points that the first boosted tree fits. Powers of two keep their sums and means exact.
_DECOY_FEATURE = -(2.0**200)
_DECOY_LABEL = 2.0**200
_DECOY_WEIGHT = 2.0**-100
_DECOYS_PER_SAMPLE = 30
_IDS_PER_PARTITION = 2**33

Ensemble = RandomForestRegressionModel | GBTRegressionModel

_NODE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def to_labelled_points(
    rows: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    """Convert rows to MLlib's input format. Vector size metadata saves each fit from reading rows to infer it."""
    metadata = {"ml_attr": {"num_attrs": len(features)}}
    vector = array_to_vector(feature_array(features)).alias(
        "features", metadata=metadata
    )
    return rows.select(vector, label.alias("label"))


def to_feature_columns(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Expand the feature vector into one column per feature, keeping ``label``."""
    arrays_df = points.select(vector_to_array("features").alias("x"), "label")
    return arrays_df.selectExpr(
        *[f"x[{index}] AS {name}" for index, name in enumerate(features)], "label"
    )


def subtract_tree_predictions(points: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    """Subtract predictions from the labels one tree at a time, so batching trees does not affect the result."""
    get_trees = broadcast_trees(trees)

    @arrow_udf("double")
    def compute_residuals(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(
            vectors.flatten().to_numpy().reshape(len(vectors), -1).T
        )
        (residuals,) = as_matrix([labels])
        for tree in get_trees():
            residuals -= tree.predict(columns)
        return pa.array(residuals)

    return points.withColumn(
        "label", compute_residuals(vector_to_array("features"), "label")
    )


def with_leaf_index(points: DataFrame, tree: RandomForestRegressionModel) -> DataFrame:
    """Add each point's ``leaf`` index in a single-tree forest. Leaves are numbered in node order."""
    leaf_df = tree.setLeafCol("leaf").transform(points)
    return leaf_df.select(
        "features", "label", vector_to_array("leaf")[0].cast("int").alias("leaf")
    )


def aggregate_by_leaf(leaf_df: DataFrame) -> np.ndarray:
    """Return row counts and label sums as a (2, leaves) array. The tree must have been trained on these points."""
    return np.array(
        sorted(
            leaf_df.groupBy("leaf").agg(expr("count(*)"), expr("sum(label)")).collect()
        )
    ).T[1:]


def subtract_leaf_values(leaf_df: DataFrame, values: np.ndarray) -> DataFrame:
    """Subtract each point's leaf value from its label."""
    literals = ", ".join(f"{value!r}D" for value in values.tolist())
    return leaf_df.selectExpr("features", f"label - array({literals})[leaf] AS label")


def lay_out(
    rows: DataFrame,
    features: Sequence[str],
    label: Column,
    count: int,
    boosting_params: Mapping | None = None,
) -> DataFrame:
    """Repartition and sort ``count`` training rows by ``trip_id``, and checkpoint them as labelled points.

    MLlib samples rows by position. Deterministic partitioning makes a fit independent of the file layout
    and the cluster, and lets a lost executor's partitions be recomputed identically. Every partition
    sends a histogram per tree node, so the partition count stays low until the row count requires more.

    If ``boosting_params`` is given, the result includes the dummy points that :func:`fit_boosted_trees` needs.
    """
    min_partitions = min(math.ceil(count / _MIN_PARTITION_ROWS), _FEW_PARTITIONS)
    partitioned_df = rows.repartition(
        max(math.ceil(count / _MAX_PARTITION_ROWS), min_partitions, 2), "trip_id"
    )
    points = to_labelled_points(
        partitioned_df.sortWithinPartitions("trip_id"), features, label
    )
    return checkpoint(
        _with_dummy_points(points, boosting_params) if boosting_params else points
    )


def _with_dummy_points(points: DataFrame, params: Mapping) -> DataFrame:
    """Add a ``weight`` column, and enough dummy points to fill a leaf and appear in MLlib's binning sample.

    They are interleaved with the real points, as a separate partition would cost two tasks per level of every tree.
    """
    sample_size = max(params["maxBins"] ** 2, 10_000)
    num_copies = math.ceil(
        _DECOYS_PER_SAMPLE
        * (1 + params["minInstancesPerNode"] / 10)
        / params["subsamplingRate"]
    )
    row_index = monotonically_increasing_id() % _IDS_PER_PARTITION
    marked_df = points.withColumn(
        "copies", when(row_index % sample_size == 0, num_copies).otherwise(0)
    )
    exploded_df = marked_df.withColumn("copy", explode(sequence(lit(0), "copies")))

    metadata = points.schema["features"].metadata
    is_dummy = col("copy") > 0
    dummy_vector = array_to_vector(
        array_repeat(lit(_DECOY_FEATURE), metadata["ml_attr"]["num_attrs"])
    )
    return exploded_df.select(
        when(is_dummy, dummy_vector)
        .otherwise(col("features"))
        .alias("features", metadata=metadata),
        when(is_dummy, _DECOY_LABEL).otherwise(col("label")).alias("label"),
        when(is_dummy, _DECOY_WEIGHT).otherwise(1.0).alias("weight"),
    )


def drop_dummy_points(points: DataFrame) -> DataFrame:
    """Drop the dummy points and the ``weight`` column, restoring the layout used to fit single trees."""
    return points.filter("weight = 1").drop("weight")


def derive_seed(seed: int, step: int) -> int:
    """Derive an independent seed per step. MLlib adds the partition index, so nearby seeds would collide."""
    return int(np.random.SeedSequence([seed, step]).generate_state(1)[0])


def fit_ensemble(
    points: DataFrame, estimator_cls: type = RandomForestRegressor, **params: object
) -> Ensemble:
    """Fit an MLlib ensemble. Defaults to a random forest, which grows all its trees in the same passes."""
    quantized_df = points.withColumn(
        "label", expr(f"rint(label * {_LABEL_STEPS}) / {_LABEL_STEPS}")
    )
    return estimator_cls(**params).fit(quantized_df)


def fit_boosted_trees(
    points: DataFrame, num_rounds: int, learning_rate: float, **params: object
) -> list[Tree]:
    """Run ``num_rounds`` of gradient boosting and return the trees, each scaled by ``learning_rate``.

    ``GBTRegressor`` bins and caches the points once for all rounds, but applies no shrinkage to its first tree.
    That tree is therefore made to fit a few dummy points and is discarded. Their features lie below all real
    values, and their label is so large that the tree only isolates them and predicts 0 elsewhere. Their weight
    is too small to affect a later tree's values, though they count towards the size of its leftmost leaf.

    Returns an empty list if the first tree did more than isolate the dummy points. This happens when none of
    its sampled features has low enough cardinality to have a threshold just above them.
    """
    # MLlib fits twice the residual, and the dummy points take up a bin.
    params |= {
        "maxIter": num_rounds + 1,
        "stepSize": learning_rate / 2,
        "maxBins": params["maxBins"] + 1,
        "weightCol": "weight",
    }
    first_tree, *trees = trees_of(fit_ensemble(points, GBTRegressor, **params))
    dummy_leaves = first_tree.left[first_tree.threshold < _DECOY_FEATURE / 4]
    fits_only_dummies = (
        set(np.flatnonzero(first_tree.value)) == set(dummy_leaves)
        and first_tree.value.max() == _DECOY_LABEL
    )
    return (
        [tree.scaled(learning_rate / 2) for tree in trees] if fits_only_dummies else []
    )


def compute_leaf_totals(
    trees: Sequence[Tree],
    trips: DataFrame,
    features: Sequence[str],
    value_expr: str = TARGET,
) -> list[np.ndarray]:
    """Return each tree's leaf trip counts and ``value_expr`` sums as a (2, nodes) array, using a single scan."""

    def aggregate_batch(matrix: np.ndarray) -> np.ndarray:
        per_tree = []
        for tree in trees:
            leaves = tree.leaves(matrix[:-1])
            per_tree.append(
                [
                    np.bincount(leaves, weights, len(tree.value))
                    for weights in (None, matrix[-1])
                ]
            )
        return np.hstack(per_tree).ravel()

    ends = np.cumsum([len(tree.value) for tree in trees])
    totals = sum_over_batches(
        trips.selectExpr(*features, value_expr), aggregate_batch, 2 * ends[-1]
    )
    return np.split(totals.reshape(2, -1), ends[:-1], axis=1)


def trees_of(ensemble: Ensemble) -> list[Tree]:
    """Extract the ensemble's unweighted trees, with ``cover`` not yet populated.

    The model's debug string, which lists nodes in preorder, is PySpark's only public view of the tree structure.
    """
    tree_dumps = ensemble.toDebugString.split("  Tree ")[1:]
    trees = [_tree_from_preorder(_NODE_LINE.findall(dump)) for dump in tree_dumps]
    if sum(len(tree.feature) for tree in trees) != ensemble.totalNumNodes:
        raise RuntimeError(
            "this Spark version describes its trees in an unknown format"
        )
    return trees


def _tree_from_preorder(nodes: Sequence[tuple[str, str, str]]) -> Tree:
    feature = np.array(
        [int(split_feature or LEAF) for split_feature, _, _ in nodes], dtype=np.int32
    )
    left, right = np.full((2, len(nodes)), LEAF, dtype=np.int32)
    parent_stack = []
    for index, (split_feature, _, _) in enumerate(nodes):
        if split_feature:
            left[index] = index + 1
            parent_stack.append(index)
        elif parent_stack:
            right[parent_stack.pop()] = index + 1
    threshold = np.array([float(text or 0) for _, text, _ in nodes])
    value = np.array([float(text or 0) for _, _, text in nodes])
    return Tree(
        feature, threshold, left, right, value, np.zeros(len(nodes), dtype=np.int64)
    )
