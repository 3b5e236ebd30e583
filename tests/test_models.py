"""Tests for training, scoring, explaining and persisting individual models."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests import builders
from tests.builders import (
    DEEP_TREE,
    STUMPS,
    make_arrow_table,
    make_featured_trip,
    make_model_tables,
    make_saved_model,
)
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tripclock.functions.numeric import feature_array
from tripclock.models import mllib, store
from tripclock.models.scoring import predicted_minutes, tree_sum
from tripclock.models.stopping import EarlyStoppingResult, find_stopping_round
from tripclock.operators import explanations
from tripclock.operators.evaluation import evaluate_models
from tripclock.operators.splitting import TimeSplit
from tripclock.plans import evaluate, explain
from tripclock.settings import FEATURES, TARGET
from tripclock.sources import folders


@pytest.fixture(scope="module")
def split(spark) -> TimeSplit:
    return TimeSplit.of(
        spark.createDataFrame(
            make_arrow_table("trip_features", builders.generate_trips(1_200))
        )
    )


def as_arrays(trips) -> tuple[np.ndarray, np.ndarray]:
    table = trips.orderBy("trip_id").toArrow()
    return np.array([table[name] for name in FEATURES], dtype=float), np.array(
        table[TARGET]
    )


def collect_predictions(trips, model) -> list[float]:
    return [
        row[0]
        for row in trips.orderBy("trip_id").select(predicted_minutes(model)).collect()
    ]


def test_converted_trees_match_mllib_predictions(split):
    points = mllib.to_labelled_points(split.train, FEATURES, col(TARGET) / 1e4 - 0.001)
    ensemble = mllib.fit_ensemble(points, numTrees=3, maxDepth=7, seed=1)
    scored = ensemble.transform(
        split.val.withColumn("features", array_to_vector(feature_array(FEATURES)))
    )
    abs_diff = F.abs(
        col("prediction") - tree_sum(mllib.trees_of(ensemble), FEATURES) / 3
    )
    assert scored.select(F.max(abs_diff)).first()[0] < 1e-15


def test_training_partition_count_is_independent_of_core_count(
    spark, split, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1000)
    points = mllib.lay_out(split.train, FEATURES, col(TARGET), count=2_000_000)
    assert points.rdd.getNumPartitions() == 8


def test_early_stopping_rule():
    assert find_stopping_round([3, 2, 2, 2, 1], patience=2) == EarlyStoppingResult(
        1, 3, True
    )
    assert find_stopping_round([3, 2, 2, 1, 5], patience=2) == EarlyStoppingResult(
        3, 4, False
    )
    assert find_stopping_round([], patience=2).last_round == -1


def expected_tree_value(tree, node: int, row: np.ndarray, coalition: set[int]) -> float:
    feature = tree.feature[node]
    children = (tree.left[node], tree.right[node])
    if feature < 0:
        return tree.value[node]
    if feature in coalition:
        return expected_tree_value(
            tree, children[int(row[feature] > tree.threshold[node])], row, coalition
        )
    return (
        sum(
            tree.cover[child] * expected_tree_value(tree, child, row, coalition)
            for child in children
        )
        / tree.cover[node]
    )


def shapley_by_enumeration(model, row: np.ndarray) -> np.ndarray:
    values = np.zeros(len(row))
    for tree in model.trees:
        features = set(tree.feature[tree.feature >= 0])
        for feature, size in itertools.product(features, range(len(features))):
            weight = 1 / (len(features) * math.comb(len(features) - 1, size))
            for coalition in map(
                set, itertools.combinations(features - {feature}, size)
            ):
                gain = expected_tree_value(
                    tree, 0, row, coalition | {feature}
                ) - expected_tree_value(tree, 0, row, coalition)
                values[feature] += weight * gain
    return values


def test_attributions_stay_aligned_with_rows_across_batches(spark, tables):
    model = store.load_current_champion(spark, tables(**make_model_tables()))
    trips = spark.range(75_000, numPartitions=1).selectExpr(
        *[f"id % 19 AS {name}" for name in FEATURES]
    )
    explained = explanations.explain(trips, model)
    expected = "base_value = 16.75 AND abs(attributions[0] - IF(trip_distance <= 4, -4, 12)) < 1e-12"
    assert explained.filter(f"{expected} AND attributions[1] = 0").count() == 75_000
    with pytest.raises(ArithmeticError):
        explanations.require_additive(explained.withColumn("base_value", lit(16.0)))


def test_samples_include_all_rows_of_small_test_week(spark, awkward_dir):
    sampled = explain.sampled_importance(spark, awkward_dir).drop("sample_trips")
    assert_same_rows(
        collect_rows(sampled),
        collect_rows(explain.global_importance(spark, awkward_dir)),
    )
    outputs = collect_by_key(
        explain.trip_attributions(spark, awkward_dir), "trip_id", "model_output"
    )
    assert (
        collect_by_key(
            evaluate.predicted_actual_sample(spark, awkward_dir),
            "trip_id",
            "predicted_min",
        )
        == outputs
    )
    assert evaluate.predicted_actual_sample(spark, awkward_dir, size=20).count() == 20


def test_exemplars_fall_back_to_first_two_test_trips(spark, tables):
    first = make_featured_trip()
    second = make_featured_trip()
    for trips, expected in ([first, second], ["short_city", "airport"]), (
        [first],
        ["short_city"],
    ):
        steps = explain.exemplar_waterfalls(
            spark, tables(trip_features=trips, **make_model_tables())
        )
        actual = collect_by_key(steps.filter("step_no = 12"), "trip_id", "exemplar")
        assert actual == {trip["trip_id"]: name for trip, name in zip(trips, expected)}


def test_failed_promotion_keeps_previous_champion(spark, tables, out_dir, monkeypatch):
    saved_models = make_saved_model("old", "champion", STUMPS), make_saved_model(
        "new", "challenger", [DEEP_TREE]
    )
    data_dir = tables(**make_model_tables(*saved_models))
    old_model, new_model = store.read_saved_models(spark, data_dir)
    champion_store = store.get_champion_store(spark, out_dir)
    store.promote(champion_store, old_model)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "publish_text", lambda *_: 1 / 0)
        store.promote(champion_store, new_model)
    assert (champion_store.load().name, len(champion_store.load().trees)) == ("old", 4)
    store.promote(champion_store, new_model)
    assert store.load_current_champion(spark, data_dir, out_dir).name == "new"
