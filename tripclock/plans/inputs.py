"""Input readers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from tripclock.operators import cleaning
from tripclock.operators.splitting import TimeSplit
from tripclock.operators.zones import enrich_zones
from tripclock.settings import CleaningLimits
from tripclock.sources.tables import (
    read_live_trips,
    read_trip_features,
    read_trips,
    read_zones,
)


def read_clean(
    spark: SparkSession,
    data_dir: str,
    limits: CleaningLimits,
    through: str = cleaning.RULES[-1],
) -> DataFrame:
    """Read the raw trips that pass the cleaning rules up to and including ``through``."""
    trips = read_trips(
        spark, data_dir, where=cleaning.pushdown_predicate(limits, through)
    )
    return cleaning.clean_trips(trips, limits, through)


def read_enriched(
    spark: SparkSession, data_dir: str, limits: CleaningLimits
) -> DataFrame:
    """Read the clean trips, enriched with boroughs, service zones and the airport flag."""
    return enrich_zones(
        read_clean(spark, data_dir, limits), read_zones(spark, data_dir)
    )


def read_split(spark: SparkSession, data_dir: str) -> TimeSplit:
    """Read the feature table and split it chronologically."""
    return TimeSplit.of(read_trip_features(spark, data_dir))


def read_labelled_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the live trips that have complete features and a valid duration."""
    return cleaning.deduplicate_trips(
        cleaning.filter_labelled_reports(read_live_trips(spark, data_dir))
    )
