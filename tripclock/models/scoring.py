"""Column expressions for model predictions. Scoring is a narrow transformation with no shuffle."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tripclock.batches import as_matrix
from tripclock.frames import require_columns
from tripclock.functions.numeric import clip, log_target
from tripclock.models.model import Model
from tripclock.models.trees import Tree, sum_tree_predictions


def require_features(trips: DataFrame, model: Model) -> None:
    """Raise an error if any of the model's feature columns is missing."""
    require_columns(trips, model.features, f"model {model.name}")


def broadcast_trees(trees: Sequence[Tree]) -> Callable[[], list[Tree]]:
    """Broadcast a model's trees and return a function that retrieves them within a task.

    Trees are serialized as plain arrays, so executors do not need the package installed. Model size is
    validated separately.
    """
    broadcast = SparkContext.getOrCreate().broadcast([vars(tree) for tree in trees])
    return lambda: [Tree(**arrays) for arrays in broadcast.value]


def tree_sum(trees: Sequence[Tree], features: Sequence[str]) -> Column:
    """Return the sum of the tree predictions for each row, or null if a feature is missing.

    Thousands of nested ``CASE`` branches exceed the JVM's compilation limits, so the trees are traversed
    with NumPy, one Arrow batch at a time.
    """
    get_trees = broadcast_trees(trees)

    @arrow_udf("double")
    def walk_trees(*columns: pa.Array) -> pa.Array:
        matrix = as_matrix(columns)
        return pa.array(
            sum_tree_predictions(get_trees(), matrix), mask=np.isnan(matrix).any(axis=0)
        )

    return walk_trees(*features)


def model_output(model: Model) -> Column:
    """Return the raw model output, which is in log space for a log-target model."""
    terms = [
        f"{float(w)!r}D * {name}" for w, name in zip(model.coefficients, model.features)
    ]
    output = expr(" + ".join([f"{float(model.base_score)!r}D", *terms]))
    return output + tree_sum(model.trees, model.features) if model.trees else output


def output_to_minutes(output: Column, model: Model) -> Column:
    """Convert raw output to minutes, inverting the log transform and clipping if the model specifies them."""
    minutes = log_target(output, inverse=True) if model.log_transform else output
    return clip(minutes, *model.clip_to) if model.clip_to else minutes


def predicted_minutes(model: Model) -> Column:
    """Return the predicted duration in minutes, resolving feature columns by name."""
    return output_to_minutes(model_output(model), model)


def first_missing_feature(model: Model) -> Column:
    """Return the name of the first null feature in each row, or null if all are present."""
    cases = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in model.features)
    return expr(f"CASE {cases} END")
