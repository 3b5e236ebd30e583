"""Data preparation jobs that transform raw trip files into model-ready tables."""

import json
import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
    year,
)

from tripclock.frames import collect_small, distinct_values
from tripclock.functions.clock import duration_minutes
from tripclock.operators import cleaning, features
from tripclock.operators.quantiles import filter_by_quantile
from tripclock.operators.zones import get_pickup_boroughs
from tripclock.plans.inputs import read_clean, read_enriched
from tripclock.settings import RUSH_HOURS, TARGET, CleaningLimits
from tripclock.sources import schemas, tables
from tripclock.sources.boroughs import save_numbering, saved_numbering
from tripclock.sources.folders import (
    VersionedDirectory,
    join_path,
    resolve_output_dir,
    read_text,
    fingerprint_path,
)
from tripclock.sources.history import TripHistory
from tripclock.sources.monthly_files import require_months
from tripclock.sources.stages import MonthlyStage, replace_partitions
from tripclock.sources.zone_csv import read_zone_csv, require_unique_ids, write_zone_csv

log = logging.getLogger(__name__)

LAYOUT_TABLES = {"current": "raw_trips", "legacy": "legacy_trips"}
VALIDATED = "validated"
VALIDATION_PARTS = ("interim", "negative_durations", "rejected")


def interim_stage(
    spark: SparkSession, out_dir: str, part: str = "interim"
) -> MonthlyStage:
    """Return the stage for validated trips (duration in seconds), or another of :data:`VALIDATION_PARTS`."""
    return MonthlyStage(
        spark, join_path(out_dir, VALIDATED, f"part={part}"), schemas.INTERIM_TRIPS
    )


def processed_stage(spark: SparkSession, out_dir: str) -> MonthlyStage:
    """Return the stage for model-ready trips."""
    return MonthlyStage(
        spark, join_path(out_dir, tables.PROCESSED_STAGE), schemas.PROCESSED_TRIPS
    )


def filter_by_months(trips: DataFrame, months: Sequence[str]) -> DataFrame:
    """Return the rows whose ``file_month`` is in ``months``."""
    return trips.filter(col("file_month").isin(list(months)))


def with_validation_part(trips: DataFrame, limits: CleaningLimits) -> DataFrame:
    """Select the interim columns and add ``part``, marking out-of-month or null-timestamp trips as rejected."""
    interim, negative, rejected = VALIDATION_PARTS
    in_month = cleaning.rule_condition("month", limits)
    non_negative = cleaning.rule_condition("negative_duration")
    part = (
        when(in_month & non_negative, interim)
        .when(in_month & ~non_negative, negative)
        .otherwise(rejected)
    )
    return (
        cleaning.with_duration(trips)
        .selectExpr(*schemas.INTERIM_TRIPS)
        .withColumn("part", part)
    )


def write_interim(
    trips: DataFrame, months: Sequence[str] | None, out_dir: str, limits: CleaningLimits
) -> int:
    """Overwrite the interim partitions for ``months`` (all input months if None) and return their row count.

    The same pass writes negative-duration trips and other rejected trips to separate partitions.
    """
    observation = Observation()
    count_exprs = [
        count_if(col("part") == name).alias(name) for name in VALIDATION_PARTS
    ]
    replace_partitions(
        with_validation_part(trips, limits).observe(
            observation, collect_set("file_month").alias("months"), *count_exprs
        ),
        join_path(out_dir, VALIDATED),
        {"part": VALIDATION_PARTS, "file_month": months},
    )
    log.info("validated trips by part: %s", observation.get)
    months = observation.get["months"] if months is None else months
    interim_stage(trips.sparkSession, out_dir).verify(
        months, observation.get["interim"]
    )
    return observation.get["interim"]


def write_processed(
    trips: DataFrame,
    zones: DataFrame,
    months: Sequence[str],
    out_dir: str,
    limits: CleaningLimits,
    rush_hours: Sequence[int] = RUSH_HOURS,
    boroughs: Sequence[str] | None = None,
) -> tuple[int, list[str]]:
    """Overwrite the processed partitions for ``months``; return their row count and borough encoding.

    The encoding is saved as a new version under ``boroughs/``. If the table contains other months,
    it must match the encoding they were written with.
    """
    spark = trips.sparkSession
    # Unique join keys guarantee that the left join preserves the trip count.
    require_unique_ids(zones)
    cleaned_trips = cleaning.clean_trips(trips, limits)
    stage = processed_stage(spark, out_dir)
    encoding = list(boroughs or get_pickup_boroughs(cleaned_trips, zones))
    other_months = sorted(set(stage.months()) - set(months))
    if other_months and (saved_encoding := saved_numbering(spark, out_dir)):
        if not (
            encoding == saved_encoding
            if boroughs
            else set(encoding) <= set(saved_encoding)
        ):
            raise ValueError(
                f"the stored months {', '.join(other_months)} number the boroughs {saved_encoding}, but these trips need"
                f" {encoding}; process all months together"
            )
        encoding = saved_encoding
    processed_trips = features.drop_incomplete_rows(
        features.derive_features(cleaned_trips, zones, encoding, rush_hours)
    )
    row_count = stage.replace(processed_trips, months)
    save_numbering(spark, out_dir, encoding, months)
    return row_count, encoding


def ingest_raw_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Validate the monthly trip files and write the interim table with each trip's duration.

    A trip is valid if it starts within its file's month and has a non-negative duration.
    A rerun overwrites only the months present in the input.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    write_interim(tables.read_trips(spark, data_dir), None, out_dir, limits)
    return interim_stage(spark, out_dir).read()


def build_processed_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CleaningLimits = CleaningLimits(),
    rush_hours: Sequence[int] = RUSH_HOURS,
    boroughs: Sequence[str] | None = None,
) -> DataFrame:
    """Clean the raw trips, derive the twelve features and write the model-ready table.

    By default, the borough encoding is derived from the input's pickups. Months added to an existing
    table reuse its encoding, and a pickup borough missing from that encoding raises an error.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    months = distinct_values(tables.read_trips(spark, data_dir), "file_month")
    trips = tables.read_trips(
        spark, data_dir, where=cleaning.pushdown_predicate(limits)
    )
    write_processed(
        trips,
        tables.read_zones(spark, data_dir),
        months,
        out_dir,
        limits,
        rush_hours,
        boroughs,
    )
    return processed_stage(spark, out_dir).read()


def process_without_zones(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Build model-ready trips without a zone lookup, producing ten features instead of twelve."""
    trip_features = features.derive_features(
        read_clean(spark, data_dir, limits), zones=None
    )
    return features.drop_incomplete_rows(trip_features).drop("file_month")


def enrich_trip_zones(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Enrich each clean trip with its pickup and dropoff boroughs and service zones."""
    return read_enriched(spark, data_dir, limits).select(
        "trip_id",
        "pu_borough",
        "pu_service_zone",
        "do_borough",
        "do_service_zone",
        "is_airport_trip",
    )


def load_zone_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the zone lookup as quoted CSV, reload it with typed columns and count zones per borough."""
    path = VersionedDirectory(
        spark, join_path(resolve_output_dir(spark, out_dir), "zone_export")
    ).next_folder()
    write_zone_csv(spark.read.parquet(tables.table_path(data_dir, "zone_lookup")), path)
    zone_count_expr = (
        "nullif(count(borough) OVER (PARTITION BY borough), 0) AS zones_in_borough"
    )
    return read_zone_csv(spark, path).selectExpr("*", zone_count_expr)


def read_requested_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[str] = (),
) -> DataFrame:
    """Write the raw trips partitioned by month, then summarise the requested months.

    ``months`` defaults to the earliest and latest source months; a month that is not stored raises an
    error. A rerun writes only new or changed months and skips the scan if the source is unchanged.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    source_path = tables.table_path(data_dir, "raw_trips")
    raw_trips = spark.read.parquet(source_path)
    stage = MonthlyStage(spark, join_path(out_dir, "raw"), dict(raw_trips.dtypes))
    manifests = VersionedDirectory(
        spark, join_path(out_dir, "raw_receipts"), "receipt.json"
    )
    source_months = _write_changed_months(
        raw_trips, fingerprint_path(spark, source_path), stage, manifests
    )
    requested_trips = schemas.conform_trips(
        stage.read(months or source_months[:1] + source_months[-1:])
    )
    month_start = col("file_month").cast("date")
    return requested_trips.groupBy(
        year(month_start).alias("file_year"), F.month(month_start).alias("month_no")
    ).agg(
        count("*").alias("trips"),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def replace_one_month(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
    new_limits: CleaningLimits = CleaningLimits(max_miles=30),
) -> DataFrame:
    """Rebuild one monthly partition of the clean trips with new limits, and summarise every month.

    Missing partitions are backfilled first, using the default limits. ``month`` defaults to the
    latest source month. Existing partitions for other months are left unchanged.
    """
    stage = MonthlyStage(
        spark,
        join_path(resolve_output_dir(spark, out_dir), "clean"),
        schemas.INTERIM_TRIPS,
    )
    trips = tables.read_trips(spark, data_dir)
    source_months = distinct_values(trips, "file_month")
    missing_months = sorted(set(source_months) - set(stage.months()))
    months_to_rebuild = (
        require_months([month], source_months, data_dir)
        if month
        else source_months[-1:]
    )
    stage.replace(
        cleaning.clean_trips(filter_by_months(trips, missing_months)), missing_months
    )
    stage.replace(
        cleaning.clean_trips(filter_by_months(trips, months_to_rebuild), new_limits),
        months_to_rebuild,
    )

    stored_trips = stage.read()
    return stored_trips.groupBy("file_month").agg(
        col("file_month").isin(months_to_rebuild).alias("rebuilt"),
        count("*").alias("trips"),
        count_distinct("trip_id").alias("distinct_trips"),
        F.max("trip_distance").alias("max_distance"),
        F.sum(duration_minutes(col("trip_duration"))).alias("total_minutes"),
    )


def union_schema_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Union trips with the legacy and current schemas into one typed interim table."""
    current, legacy = (
        tables.read_trips(spark, data_dir, table_name).withColumn("layout", lit(layout))
        for layout, table_name in LAYOUT_TABLES.items()
    )
    trips = current.unionByName(legacy)
    path = join_path(resolve_output_dir(spark, out_dir), "interim_all_layouts")
    stage = MonthlyStage(spark, path, {"layout": "string", **schemas.INTERIM_TRIPS})
    stage.replace(
        cleaning.filter_interim_trips(trips), distinct_values(trips, "file_month")
    )
    return stage.read()


def quarantine_rejected_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Quarantine rejected records with all their columns, and report the first rule each one fails."""
    rejection_schema = {"first_rule": "string", "rules_broken": "int", TARGET: "double"}
    path = join_path(resolve_output_dir(spark, out_dir), "quarantine")
    stage = MonthlyStage(spark, path, {**schemas.TRIPS, **rejection_schema})
    trips = tables.read_trips(spark, data_dir)
    stage.replace(
        cleaning.get_rejected_trips(trips, limits), distinct_values(trips, "file_month")
    )
    return stage.read().select("trip_id", "file_month", *rejection_schema)


def tag_quality_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tag trips as flex-fare, unknown-rate or standard, and write them partitioned by segment."""
    path = join_path(resolve_output_dir(spark, out_dir), "segments")
    trips = tables.read_trips(spark, data_dir)
    tagged_trips = cleaning.with_quality_segment(
        cleaning.filter_interim_trips(trips)
    ).drop("trip_duration")
    partition_spec = {
        "segment_name": cleaning.SEGMENTS,
        "file_month": distinct_values(trips, "file_month"),
    }
    replace_partitions(tagged_trips, path, partition_spec)
    stored_trips = schemas.read_with_schema(spark, dict(tagged_trips.dtypes), path)
    return stored_trips.select("trip_id", "file_month", "segment_name", TARGET)


def filter_by_percentile(
    spark: SparkSession,
    data_dir: str,
    quantile: float = 0.995,
    limits: CleaningLimits = CleaningLimits(max_minutes=math.inf, max_miles=math.inf),
) -> DataFrame:
    """Remove duration and distance outliers using per-month quantiles instead of fixed upper limits."""
    trips = read_clean(spark, data_dir, limits)
    limit_columns = {TARGET: "duration_limit", "trip_distance": "distance_limit"}
    filtered_trips = filter_by_quantile(trips, ["file_month"], limit_columns, quantile)
    return filtered_trips.select(
        "trip_id", "file_month", *limit_columns, *limit_columns.values()
    )


def flag_holiday_trips(
    spark: SparkSession, data_dir: str, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Flag each clean trip whose pickup date is in the holiday calendar."""
    holidays = tables.read_holidays(spark, data_dir)
    flagged_trips = features.with_holiday_flag(
        read_clean(spark, data_dir, limits), holidays
    )
    return flagged_trips.select("trip_id", "pickup_date", "is_holiday", TARGET)


def merge_live_into_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Upsert valid live trips, including corrections, into the history table used for retraining."""
    history = TripHistory(
        spark, join_path(resolve_output_dir(spark, out_dir), "history")
    )
    history.start_from(tables.read_trip_features(spark, data_dir))
    labelled_trips = cleaning.filter_labelled_reports(
        tables.read_live_trips(spark, data_dir), limits
    )
    valid_trips = cleaning.filter_by_rules(
        labelled_trips, ["distance", "passengers"], limits
    )
    history.merge(cleaning.deduplicate_trips(valid_trips))
    return history.read()


def _write_changed_months(
    raw_trips: DataFrame, files: str, stage: MonthlyStage, manifests: VersionedDirectory
) -> list[str]:
    """Write new or changed months and return all source months.

    A manifest records the source fingerprint (``files``) and a digest for each stored month.
    """
    latest_dir = manifests.latest()
    manifest = (
        json.loads(read_text(stage.spark, join_path(latest_dir, manifests.seal)))
        if latest_dir
        else {"digests": {}}
    )
    if manifest.get("files") == files:
        return manifest["months"]
    row_hash = xxhash64(*raw_trips.columns, *map(isnull, raw_trips.columns)).cast(
        "decimal(38, 0)"
    )
    hash_sums = (
        raw_trips.groupBy("file_month").agg(F.sum(row_hash).cast("string")).dropna()
    )
    digests = dict(zip(*collect_small(hash_sums, "months").to_pydict().values()))
    changed_months = [
        month
        for month, digest in digests.items()
        if manifest["digests"].get(month) != digest
    ]
    # Invalidate changed months in the manifest first, so an interrupted write cannot leave them marked as current.
    unchanged_digests = {
        month: digest
        for month, digest in manifest["digests"].items()
        if month not in changed_months
    }
    manifests.finish(
        manifests.next_folder(), json.dumps({"digests": unchanged_digests})
    )
    stage.replace(filter_by_months(raw_trips, changed_months), changed_months)
    manifest = {
        "files": files,
        "months": sorted(digests),
        "digests": unchanged_digests | digests,
    }
    manifests.finish(manifests.next_folder(), json.dumps(manifest))
    return manifest["months"]
