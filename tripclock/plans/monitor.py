"""Batch monitoring of live trips against the training baseline and the champion model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, weekday

from tripclock.functions import clock
from tripclock.models.store import load_current_champion
from tripclock.operators import monitoring
from tripclock.operators.cleaning import deduplicate_trips
from tripclock.operators.drift import drift_scores, value_counts
from tripclock.operators.evaluation import aggregate_errors, with_residuals
from tripclock.operators.quantiles import describe
from tripclock.plans.inputs import read_labelled_live
from tripclock.settings import FEATURES, MonitorSettings
from tripclock.sources.folders import checkpoint_all, join_path, resolve_output_dir
from tripclock.sources.schemas import read_with_schema
from tripclock.sources.stages import overwrite_partitions
from tripclock.sources.tables import read_live_trips, read_trip_features


def feature_drift_report(
    spark: SparkSession, data_dir: str, monitor: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Measure each live feature's drift from the training month and flag dataset-level drift."""
    live_trips = read_labelled_live(spark, data_dir)
    baseline = read_trip_features(spark, data_dir)
    counts = checkpoint_all(value_counts(live_trips, []), value_counts(baseline, []))
    return monitoring.feature_drift(*counts, monitor)


def daily_drift_share(
    spark: SparkSession, data_dir: str, monitor: MonitorSettings = MonitorSettings()
) -> DataFrame:
    """Report daily feature drift against the same weekday in training. Does not require labels."""
    return monitoring.drift_by_period(
        *_compute_daily_value_counts(spark, data_dir),
        ["pickup_date"],
        ["weekday"],
        monitor
    )


def daily_drift_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift scores per feature, to reveal trends before they cross the threshold."""
    return drift_scores(
        *_compute_daily_value_counts(spark, data_dir), ["pickup_date"], ["weekday"]
    )


def daily_mae_degradation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    monitor: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Compare the champion's daily MAE on live trips with its validation MAE."""
    champion = load_current_champion(spark, data_dir, out_dir)
    scored = with_residuals(read_labelled_live(spark, data_dir), champion)
    daily_errors = aggregate_errors(
        scored, clock.calendar_date(col("pickup_datetime")).alias("pickup_date")
    )
    daily_mae = daily_errors.drop("mean_residual").withColumn(
        "reference_mae", lit(champion.val_metrics.mae)
    )
    return monitoring.with_degradation(daily_mae, col("reference_mae"), monitor)


def weekly_retrain_decision(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    monitor: MonitorSettings = MonitorSettings(),
) -> DataFrame:
    """Record a retraining decision and its reason for each week of live trips.

    Returns the log in ``weekly_decisions/``. A rerun overwrites only the weekly partitions it covers.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    week_start = clock.week_start(col("pickup_datetime"))
    live_trips = read_labelled_live(spark, data_dir).withColumn(
        "week_start", week_start
    )
    counts = checkpoint_all(
        monitoring.tally_trips(
            live_trips, load_current_champion(spark, data_dir, out_dir), ["week_start"]
        ),
        value_counts(read_trip_features(spark, data_dir), []),
    )
    decisions = monitoring.retrain_decisions(
        *counts, ["week_start"], settings=monitor
    ).select(
        "week_start",
        "trips",
        "drifted_features",
        "degradation_pct",
        "retrain",
        "reason",
    )
    path = join_path(out_dir, "weekly_decisions")
    overwrite_partitions(decisions, path, "week_start")
    return read_with_schema(spark, dict(decisions.dtypes), path)


def report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise reporting latency per week, in minutes since pickup.

    This shows how long late-arriving data can change a monitoring window after it has ended.
    """
    pickup = col("pickup_datetime")
    delay = clock.duration_minutes(clock.duration_seconds(pickup, col("reported_at")))
    reports = deduplicate_trips(read_live_trips(spark, data_dir)).withColumns(
        {"week_start": clock.week_start(pickup), "delay": delay}
    )
    statistics = {
        "trips": "count",
        "median_min": 0.5,
        "p95_min": 0.95,
        "p99_min": 0.99,
        "longest_min": "max",
    }
    return describe(reports, ["week_start"], "delay", statistics)


def _compute_daily_value_counts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Count feature values per day for complete live trips, and per weekday for training trips."""
    pickup = col("pickup_datetime")
    calendar_columns = {
        "pickup_date": clock.calendar_date(pickup),
        "weekday": weekday(pickup),
    }
    live_trips = deduplicate_trips(
        read_live_trips(spark, data_dir).dropna(subset=list(FEATURES))
    )
    return checkpoint_all(
        value_counts(
            live_trips.withColumns(calendar_columns), ["pickup_date", "weekday"]
        ),
        value_counts(
            read_trip_features(spark, data_dir).withColumns(calendar_columns),
            ["weekday"],
        ),
    )
