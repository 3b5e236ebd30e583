"""Tests for the model training, comparison and promotion jobs, using small model settings."""

import json
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.builders import (
    JULY_START,
    ZONES,
    make_arrow_table,
    make_featured_trip,
    make_model_tables,
    make_raw_trip,
    make_saved_model,
    generate_trips,
)
from tests.comparing import collect_by_key
from tripclock.frames import MissingColumnsError
from tripclock.models.model import Model
from tripclock.operators.splitting import EmptySplitError
from tripclock.operators.target_encoding import encode_zones
from tripclock.plans import evaluate, monitor, score, train
from tripclock.plans.inputs import read_split
from tripclock.settings import TARGET
from tripclock.training import search
from tripclock.training.search import SearchSettings
from tripclock.training.selection import CandidateModels

NO_TREES = CandidateModels(
    random_forest=None, boosted_raw=None, boosted_log=None, boosted_compact=None
)
TRIPS = generate_trips(900)


def mae(rows: list[dict], column: str = "predicted_min") -> float:
    return np.mean([abs(row["actual_min"] - row[column]) for row in rows])


def mean_absolute_deviation(rows: list[dict]) -> float:
    minutes = np.array([row["actual_min"] for row in rows])
    return np.abs(minutes - minutes.mean()).mean()


def generate_raw_trips(count: int, days: int, **overrides) -> list[dict]:
    return [
        make_raw_trip(
            t["pickup_datetime"],
            60 * t[TARGET],
            trip_distance=t["trip_distance"],
            **overrides,
        )
        for t in generate_trips(count, datetime(2023, 1, 1), days)
    ]


def test_trip_at_cutoff_is_assigned_to_earlier_split(spark, tables):
    offsets = [
        timedelta(days=days, microseconds=micros)
        for days in (0, 7)
        for micros in (0, 1)
    ]
    trips = [
        make_featured_trip(JULY_START + offset)
        for offset in [*offsets, timedelta(days=14)]
    ]
    split_names = collect_by_key(
        train.split_feature_matrix(spark, tables(trip_features=trips)),
        "trip_id",
        "split_name",
    )
    assert [split_names[trip["trip_id"]] for trip in trips] == [
        "train",
        "val",
        "val",
        "test",
        "test",
    ]


@pytest.mark.parametrize(
    "job",
    [
        train.standardize_features,
        train.fit_mean_baseline,
        train.fit_linear_model,
        train.fit_random_forest,
        train.fit_boosted_trees,
        train.fit_leafwise_regularized,
        train.fit_with_zone_encoding,
    ],
)
def test_empty_split_raises(spark, tables, job):
    with pytest.raises(EmptySplitError, match="train"):
        job(spark, tables(trip_features=[make_featured_trip()]))


def test_missing_feature_is_skipped_but_missing_timestamp_or_model_input_raises(
    spark, tables
):
    table = make_arrow_table("trip_features", TRIPS)
    incomplete_table = table.drop_columns("do_borough_id")
    with pytest.warns(UserWarning, match="do_borough_id"):
        matrix_df = train.split_feature_matrix(
            spark, tables(trip_features=incomplete_table)
        )
    assert len(matrix_df.first().feature_values) == 11
    with pytest.raises(MissingColumnsError, match="pickup_datetime"):
        train.split_feature_matrix(
            spark, tables(trip_features=table.drop_columns("pickup_datetime"))
        )
    with pytest.raises(MissingColumnsError, match="do_borough_id"):
        score.score_trips_batch(
            spark, tables(live_trips=incomplete_table, **make_model_tables())
        )


@pytest.mark.parametrize(
    ("max_trials", "expected"), [(None, [0, 50, 100, 150, 200, 250]), (3, [0, 50, 100])]
)
def test_search_stops_at_time_budget_or_max_trials(
    spark, tables, monkeypatch, max_trials, expected
):
    start_times = []

    def fake_fit_trees(split, features, settings, name):
        assert settings == search.sample_hyperparameters(len(start_times))
        start_times.append(search.monotonic())
        return Model(name, "mean", (), base_score=len(start_times))

    monkeypatch.setattr(search, "monotonic", lambda: 50 * len(start_times))
    monkeypatch.setattr(search, "fit_trees", fake_fit_trees)
    settings = SearchSettings(max_trials=max_trials, parallel_trials=1)
    models = search.search_models(
        read_split(spark, tables(trip_features=TRIPS)), (), settings
    )
    assert start_times == expected and models[0].name == f"trial_{len(expected) - 1}"


@pytest.mark.parametrize(
    "job",
    [
        evaluate.record_run_history,
        score.score_trips_batch,
        monitor.weekly_retrain_decision,
    ],
)
def test_rerun_adds_no_rows(spark, awkward_dir, out_dir, job):
    assert (
        job(spark, awkward_dir, out_dir).count()
        == job(spark, awkward_dir, out_dir).count()
        > 0
    )


@pytest.mark.parametrize(
    ("shifted_features", "minutes", "reason"),
    [(3, 33.0, "none"), (4, 33.0, "drift"), (0, 33.5, "mae"), (4, 33.5, "both")],
)
def test_retraining_thresholds_are_exclusive(
    spark, tables, shifted_features, minutes, reason
):
    champion = make_saved_model(
        "flat",
        "champion",
        [(10.0, 1)],
        val_metrics={"mae": 20.0, "rmse": 1.0, "r2": 0.0},
    )
    feature_names = ["trip_distance", "ratecodeid", "pulocationid", "dolocationid"]
    overrides = dict.fromkeys(feature_names[:shifted_features], 5)
    live_trips = [
        make_featured_trip(JULY_START + timedelta(weeks=5), minutes, **overrides)
    ]
    data_dir = tables(
        trip_features=[make_featured_trip()],
        live_trips=live_trips,
        **make_model_tables(champion),
    )
    assert monitor.weekly_retrain_decision(spark, data_dir).first().reason == reason
