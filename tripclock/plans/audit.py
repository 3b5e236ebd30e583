"""Data-quality audits of the raw trips. They report issues without dropping any data."""

from pyspark.sql import DataFrame, SparkSession

from tripclock.operators import quality, zones
from tripclock.plans.inputs import read_clean, read_enriched
from tripclock.settings import CleaningLimits
from tripclock.sources.tables import read_trips, read_zones


def null_audit(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Report which columns of the interim trips have missing values, and how many."""
    return quality.null_audit(
        read_clean(spark, data_dir, limits, through="negative_duration")
    )


def null_block_profile(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Profile null passenger counts by payment type and vendor to show whether they are systematic."""
    return quality.null_block_profile(
        read_clean(spark, data_dir, limits, through="negative_duration")
    )


def duplicate_counts(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count exact and logical duplicates in each monthly file."""
    return quality.duplicate_counts(
        read_clean(spark, data_dir, limits, through="null_block")
    )


def logical_duplicate_groups(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """List duplicate groups by pickup time, zone and distance; one distinct record means exact duplicates."""
    trips = read_clean(spark, data_dir, limits, through="null_block")
    return quality.find_duplicate_groups(trips).filter("trips > 1")


def threshold_counts(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count suspicious durations, distances, passenger counts and fares across the cleaning steps."""
    return quality.threshold_counts(read_trips(spark, data_dir), limits)


def cleaning_funnel(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Report how many raw rows each cleaning rule removes, and how many remain."""
    return quality.cleaning_funnel(
        read_trips(spark, data_dir), read_zones(spark, data_dir), limits
    )


def out_of_month_audit(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count each file's trips by pickup month to detect late-arriving records and invalid timestamps."""
    return quality.out_of_month_audit(read_trips(spark, data_dir), limits)


def unmatched_zones(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count the clean trips with no pickup or dropoff borough, broken down by cause."""
    return zones.unmatched_zones(read_enriched(spark, data_dir, limits))


def borough_numbering(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Report each borough's id and trip counts, including trips lost as dropoff-only boroughs have no id."""
    return zones.count_trips_by_borough(read_enriched(spark, data_dir, limits))


def shortest_trip_per_month(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Return the full record with the minimum (usually negative) duration in each monthly file."""
    return quality.shortest_trips(read_clean(spark, data_dir, limits, through="month"))
