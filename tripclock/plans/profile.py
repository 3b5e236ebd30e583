"""Exploratory profiles of the trips, one table per job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclock.functions.clock import timestamp_ntz_literal
from tripclock.operators import profiles
from tripclock.operators.features import get_available_features, with_calendar
from tripclock.operators.quantiles import estimate_quantiles
from tripclock.plans.inputs import read_clean, read_enriched
from tripclock.settings import TARGET, CleaningLimits
from tripclock.sources.tables import read_trip_features, read_trips, read_zones


def pickup_time_summary(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Summarise each file's pickup times, to confirm that its month is covered evenly."""
    return profiles.pickup_time_summary(
        read_clean(spark, data_dir, limits, through="month")
    )


def measure_percentiles(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compute tail percentiles of duration, distance and fare, to choose outlier limits."""
    return profiles.measure_percentiles(read_trips(spark, data_dir), limits)


def duration_by_flag(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compare trip duration by store-and-forward flag and by airport flag."""
    return profiles.duration_by_flag(read_enriched(spark, data_dir, limits))


def code_frequencies(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count trips by passengers, rate, store-and-forward flag, vendor, payment, borough and service zone."""
    return profiles.code_frequencies(
        read_trips(spark, data_dir), read_zones(spark, data_dir), limits
    )


def duration_ranges(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count trips in eight duration buckets, to show how many rows each duration limit would drop."""
    return profiles.duration_ranges(read_trips(spark, data_dir), limits)


def measure_histograms(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compute the histograms of duration, distance, zero-distance duration and fare."""
    return profiles.measure_histograms(read_trips(spark, data_dir), limits)


def segment_histograms(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compute duration histograms per vendor and per airport flag, each with its own bins."""
    return profiles.segment_histograms(read_enriched(spark, data_dir, limits))


def duration_box_stats(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compute box-plot statistics of duration per rate code and per pickup borough."""
    return profiles.duration_box_stats(read_enriched(spark, data_dir, limits))


def scatter_samples(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Draw deterministic fixed-size samples for plotting duration against distance, fare and hour."""
    return profiles.scatter_samples(read_clean(spark, data_dir, limits))


def rate_code_stats(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compare trip volume and duration statistics across rate codes."""
    return profiles.rate_code_stats(read_clean(spark, data_dir, limits))


def duration_by_group(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Summarise duration by each candidate feature, to guide feature selection."""
    return profiles.duration_by_group(read_clean(spark, data_dir, limits))


def pickup_borough_stats(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compare volume and duration across pickup boroughs, to set the model's geographic scope."""
    return profiles.pickup_borough_stats(read_enriched(spark, data_dir, limits))


def volume_by_time(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count trips per hour of day, per weekday and per calendar date."""
    return profiles.volume_by_time(read_clean(spark, data_dir, limits))


def hour_weekday_medians(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compute the median duration per weekday and hour, to show congestion patterns."""
    return profiles.hour_weekday_medians(read_clean(spark, data_dir, limits))


def airport_hourly_medians(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compare the hourly median duration of airport and non-airport trips."""
    return profiles.airport_hourly_medians(read_enriched(spark, data_dir, limits))


def learn_rush_hours(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Derive each month's six slowest hours and compare them with the fixed rush hours."""
    return profiles.find_slowest_hours(read_clean(spark, data_dir, limits))


def correlation_matrix(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compute the correlation matrix of candidate features and duration, to find redundant features."""
    return profiles.correlation_matrix(
        read_clean(spark, data_dir, limits), read_zones(spark, data_dir)
    )


def feature_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every feature and the label of the model-ready table before training."""
    trips = read_trip_features(spark, data_dir)
    min_ts, max_ts = trips.agg(
        F.min("pickup_datetime"), F.max("pickup_datetime")
    ).first()
    summary = profiles.summarise_columns(
        trips, [*get_available_features(trips), TARGET]
    )
    return summary.withColumns(
        {
            "first_pickup": timestamp_ntz_literal(min_ts),
            "last_pickup": timestamp_ntz_literal(max_ts),
        }
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by their correlation with trip duration."""
    trips = read_trip_features(spark, data_dir)
    return profiles.target_correlations(trips, get_available_features(trips))


def approx_monthly_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate monthly percentiles of duration, distance and fare to within ``rank_error``."""
    interim_trips = read_clean(
        spark, data_dir, CleaningLimits(), through="negative_duration"
    )
    unpivoted = interim_trips.unpivot(
        "file_month", [TARGET, "trip_distance", "fare_amount"], "measure_name", "amount"
    )
    group_keys = ["file_month", "measure_name"]
    return estimate_quantiles(
        unpivoted, group_keys, "amount", profiles.TAIL_QUANTILES, rank_error
    )


def approx_zone_hour_quartiles(
    spark: SparkSession,
    data_dir: str,
    rank_error: float = 0.01,
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Estimate duration quartiles per pickup zone and hour. Scales to high-volume zones."""
    trips_with_zone = with_calendar(read_clean(spark, data_dir, limits)).filter(
        "pulocationid IS NOT NULL"
    )
    quartiles = {"q1_min": 0.25, "median_min": 0.5, "q3_min": 0.75}
    estimates = estimate_quantiles(
        trips_with_zone, ["pulocationid", "pickup_hour"], TARGET, quartiles, rank_error
    )
    return estimates.withColumnRenamed("value_count", "trips")
