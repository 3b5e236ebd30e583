"""Batch scoring jobs that use the champion model."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from tripclock.models.package import package_model
from tripclock.models.scoring import (
    first_missing_feature,
    predicted_minutes,
    require_features,
)
from tripclock.models.store import load_current_champion
from tripclock.models.succession import champion_before
from tripclock.operators.cleaning import deduplicate_trips
from tripclock.operators.features import derive_features
from tripclock.operators.monitoring import with_degradation
from tripclock.plans.inputs import read_clean
from tripclock.settings import RUSH_HOURS, TARGET, CleaningLimits, MonitorSettings
from tripclock.sources.folders import VersionedDirectory, join_path, resolve_output_dir
from tripclock.sources.results import append_new
from tripclock.sources.tables import read_live_trips, read_trips, read_zones


def score_trips_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Score deduplicated live trips with the champion and quarantine trips with missing features.

    Predictions are written to ``trip_predictions/``. Incomplete trips are written to ``unscored_trips/``
    with all columns and the missing feature's name. Both are partitioned by model version, and a rerun
    with the same champion appends only new trips. ``before`` selects the champion serving before that time.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    champion = champion_before(spark, data_dir, out_dir, before)
    live_df = read_live_trips(spark, data_dir)
    require_features(live_df, champion)
    model_name = lit(champion.name).alias("model_name")
    missing_feature = first_missing_feature(champion)
    complete_df, incomplete_df = (
        deduplicate_trips(live_df.filter(cond))
        for cond in (missing_feature.isNull(), missing_feature.isNotNull())
    )
    predictions_df = complete_df.select(
        "trip_id", model_name, predicted_minutes(champion).alias("predicted_min")
    )
    quarantine_df = incomplete_df.select(
        "*", model_name, missing_feature.alias("missing_feature")
    )
    partition_dir = f"model_version={champion.version}"
    scored_df = append_new(
        predictions_df, join_path(out_dir, "trip_predictions", partition_dir), "trip_id"
    )
    rejected_df = append_new(
        quarantine_df, join_path(out_dir, "unscored_trips", partition_dir), "trip_id"
    )
    outcome_expr = "IF(missing_feature IS NULL, 'scored', 'rejected') AS outcome"
    return scored_df.unionByName(rejected_df, allowMissingColumns=True).selectExpr(
        "trip_id", "model_name", outcome_expr, "missing_feature", "predicted_min"
    )


def score_raw_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CleaningLimits = CleaningLimits(),
    monitor: MonitorSettings = MonitorSettings(),
    before: datetime | None = None,
) -> DataFrame:
    """Evaluate the champion on each month of raw data, using the borough encoding it was trained with."""
    champion = champion_before(spark, data_dir, out_dir, before)
    champion.require_numbering()
    clean_df = read_clean(spark, data_dir, limits)
    zones_df = read_zones(spark, data_dir)
    abs_error = F.abs(col(TARGET) - predicted_minutes(champion))
    errors_df = derive_features(clean_df, zones_df, champion.boroughs).select(
        "file_month",
        when(first_missing_feature(champion).isNull(), abs_error).alias("error"),
    )
    monthly_metrics_df = errors_df.groupBy("file_month").agg(
        count("*").alias("clean_trips"),
        count("error").alias("scored_trips"),
        avg("error").alias("mae"),
    )
    return with_degradation(monthly_metrics_df, champion.val_metrics.mae, monitor)


def score_with_packaged_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rush_hours: Sequence[int] = RUSH_HOURS,
) -> DataFrame:
    """Package the champion and its feature derivation as a pipeline, then reload it and score all raw trips.

    The pipeline is saved as a new version of ``package/``; ``PipelineModel.load`` needs no other table.
    Trips are not cleaned. A trip with a missing feature gets that feature's name instead of a prediction.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    versioned_dir = VersionedDirectory(spark, join_path(out_dir, "package"))
    version_path = versioned_dir.next_folder()
    champion = load_current_champion(spark, data_dir, out_dir)
    package_model(champion, read_zones(spark, data_dir), rush_hours).save(version_path)
    versioned_dir.finish(version_path)
    raw_df = read_trips(spark, data_dir).withColumnRenamed(
        "pickup_datetime", "tpep_pickup_datetime"
    )
    return (
        PipelineModel.load(version_path)
        .transform(raw_df)
        .select("trip_id", "missing_feature", "predicted_min")
    )
