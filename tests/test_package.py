"""Tests for packaging the champion model and its feature engineering as a Spark ML pipeline."""

import json
import subprocess
import sys
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from tests.builders import (
    NAN,
    STUMPS,
    ZONES,
    make_arrow_table,
    make_model_tables,
    make_raw_trip,
    make_saved_model,
)
from tests.comparing import collect_by_key
from tripclock.frames import MissingColumnsError
from tripclock.models import store
from tripclock.models.package import package_model
from tripclock.plans import score
from tripclock.settings import FEATURES
from tripclock.sources.tables import read_zones

TREES = [
    *STUMPS,
    ("is_rush_hour", 0.5, (0.0, 75), (100.0, 25)),
    ("do_borough_id", 2.5, (0.0, 75), (0.5, 25)),
]

# (trip, missing feature, predicted minutes), assuming noon is the only rush hour.
CASES = [
    (make_raw_trip(datetime(2023, 1, 10, 8)), None, 10),
    (
        make_raw_trip(dolocationid=3, trip_distance=9999.0, seconds=-5),
        None,
        26 + 8 + 100 + 0.5,
    ),
    (make_raw_trip(None), "is_rush_hour", None),
    (make_raw_trip(trip_distance=NAN, passenger_count=None), "passenger_count", None),
    (make_raw_trip(pulocationid=7), "pu_borough_id", None),
    (make_raw_trip(dolocationid=999), "do_borough_id", None),
]
EXPECTED = [[trip["trip_id"], missing, minutes] for trip, missing, minutes in CASES]


@pytest.fixture
def data(tables) -> str:
    champion = make_saved_model(
        "stumps", "champion", TREES, features=list(FEATURES[::-1])
    )
    return tables(
        raw_trips=[trip for trip, *_ in CASES],
        zone_lookup=ZONES,
        **make_model_tables(champion),
    )


@pytest.fixture
def package(spark, data) -> PipelineModel:
    return package_model(
        store.load_current_champion(spark, data), read_zones(spark, data)
    )


def test_package_reproduces_predictions_in_new_session_without_source_tables(
    spark, data, out_dir
):
    assert (
        sorted(
            map(
                list,
                score.score_with_packaged_model(spark, data, out_dir, [12]).collect(),
            )
        )
        == EXPECTED
    )
    script = f"""
import json
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
scored = PipelineModel.load("{out_dir}/package/v000001").transform(spark.read.parquet("{data}/raw_trips.parquet"))
print(json.dumps(sorted(scored.select("trip_id", "missing_feature", "predicted_min").collect())))
"""
    for name in ("zone_lookup", "saved_models", "model_nodes"):
        Path(data, f"{name}.parquet").write_bytes(b"")
    root = Path(__file__).parents[1]
    result = subprocess.run(
        [sys.executable, "-c", script],
        cwd=root,
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert json.loads(result.stdout.splitlines()[-1]) == EXPECTED


def test_package_round_trips_as_nested_pipeline_stage(spark, package, out_dir):
    feature_stage, model_stage = package.stages
    feature_stage.set(feature_stage.pickupCol, "booked_for")
    model_stage.set(model_stage.predictionCol, "minutes")
    preprocess = SQLTransformer(
        statement="SELECT *, tpep_pickup_datetime AS booked_for, 'mine' AS row FROM __THIS__"
    )
    postprocess = SQLTransformer(
        statement="SELECT trip_id, row, 60 * minutes AS seconds FROM __THIS__"
    )
    PipelineModel([preprocess, package, postprocess]).save(out_dir)
    trips = spark.createDataFrame(
        make_arrow_table("raw_trips", [make_raw_trip(trip_id=1)])
    )
    loaded = PipelineModel.load(out_dir)
    assert loaded.transform(trips).collect() == [(1, "mine", 600)]
    assert loaded.stages[1].stages[1].model.version == model_stage.model.version


def test_package_ignores_extra_columns_and_reports_missing_inputs(spark, package):
    trips = spark.createDataFrame(
        make_arrow_table("raw_trips", [make_raw_trip(trip_id=1)])
    )
    conflicting = trips.selectExpr(
        "*",
        "1 AS is_rush_hour",
        "'Airports' AS pu_service_zone",
        "0 AS pickup_datetime",
    )
    row = collect_by_key(package.transform(conflicting), "trip_id")[1]
    assert (row["predicted_min"], row["is_rush_hour"], row["pu_service_zone"]) == (
        10,
        0,
        "Airports",
    )
    with pytest.raises(MissingColumnsError, match="ratecodeid"):
        package.transform(trips.drop("ratecodeid"))
