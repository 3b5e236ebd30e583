"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory under ``data_dir``.

Two tables are also accepted in their published format: trips as a ``<name>/`` directory of monthly files,
and zones as ``zone_lookup.csv``.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from tripclock.frames import require_columns
from tripclock.sources import schemas
from tripclock.sources.folders import exists, join_path
from tripclock.sources.monthly_files import read_monthly_files
from tripclock.sources.zone_csv import blank_to_null, read_zone_csv

PROCESSED_STAGE = "processed"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named Parquet table."""
    return join_path(data_dir, f"{name}.parquet")


def find_input(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve an input's path, trying Parquet, then CSV, then a plain directory."""
    for suffix in (".parquet", ".csv", ""):
        if exists(spark, path := join_path(data_dir, name + suffix)):
            return path
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def read_trips(
    spark: SparkSession,
    data_dir: str,
    name: str = "raw_trips",
    where: Column | str = "true",
) -> DataFrame:
    """Read monthly trip records, normalizing column names and types across source layouts.

    For a Parquet table, ``where`` is applied to the raw data, so it can be pushed down but may encounter NaN.
    """
    path = find_input(spark, data_dir, name)
    if path.endswith(".parquet"):
        return schemas.conform_trips(spark.read.parquet(path).filter(where))
    return read_monthly_files(spark, path).filter(where)


def read_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip feature table. Missing feature columns are not added.

    Falls back to the processed stage if the table does not exist, so one job's output directory
    can be the next job's ``data_dir``.
    """
    path = table_path(data_dir, "trip_features")
    stage_path = join_path(data_dir, PROCESSED_STAGE)
    use_stage = not exists(spark, path) and exists(spark, stage_path)
    return _read_feature_table(
        spark, stage_path if use_stage else path, schemas.TRIP_FEATURES
    )


def read_live_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed of completed trips, including duplicates and missing data."""
    return _read_feature_table(
        spark, table_path(data_dir, "live_trips"), schemas.LIVE_TRIPS
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone dimension, replacing missing-value placeholders with null."""
    path = find_input(spark, data_dir, "zone_lookup")
    if path.endswith(".parquet"):
        return blank_to_null(schemas.read_with_schema(spark, schemas.ZONES, path))
    return read_zone_csv(spark, path)


def read_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holiday calendar, which may contain duplicate dates."""
    return schemas.read_with_schema(
        spark, schemas.HOLIDAYS, table_path(data_dir, "holiday_calendar")
    )


def _read_feature_table(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    trips = schemas.normalize_columns(spark.read.parquet(path))
    require_columns(trips, ("trip_id", "pickup_datetime"), f"reading {path}")
    return schemas.conform(trips, schema, add_absent=False)
