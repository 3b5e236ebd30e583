"""Ingest trip files as they arrive, in the current or legacy layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripclock.frames import distinct_values
from tripclock.functions.clock import calendar_date
from tripclock.operators.cleaning import ACCEPTED, clean_trips, with_outcome
from tripclock.operators.zones import get_pickup_boroughs
from tripclock.plans import prepare
from tripclock.session import UNSORTED_WRITES_CONF, default_conf
from tripclock.settings import CleaningLimits
from tripclock.sources.boroughs import saved_numbering
from tripclock.sources.folders import exists, join_path, resolve_output_dir
from tripclock.sources.monthly_files import list_files_by_month
from tripclock.sources.schemas import TRIP_RECORD, read_with_schema
from tripclock.sources.stages import MonthlyStage, read_or_empty
from tripclock.sources.tables import find_input, read_zones
from tripclock.streaming import runtime
from tripclock.streaming.landing import ingest_trip_files
from tripclock.streaming.runtime import StreamSettings

_LANDED = {
    "layout": "string",
    "file_month": "string",
    "outcome": "string",
    **TRIP_RECORD,
    "trip_duration": "double",
}


def ingest_trip_file_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Append incoming trip files to the interim table exactly once and return its daily aggregates.

    A file may contain any trips if it has ``trip_id`` and ``file_month``; otherwise its name must include
    its month. Rejected rows are written to sibling partitions of ``part=interim`` in the same pass.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    validated_path = join_path(out_dir, prepare.VALIDATED)

    def append_batch(batch: DataFrame, _: int) -> None:
        validated = prepare.with_validation_part(batch, limits)
        if exists(spark, validated_path):
            # Anti-join on existing ids to make batch replays idempotent. The id range filter enables data skipping.
            min_id, max_id = batch.agg(F.min("trip_id"), F.max("trip_id")).first()
            existing_ids = read_with_schema(
                batch.sparkSession, {"trip_id": "bigint"}, validated_path
            )
            validated = validated.join(
                existing_ids.filter(col("trip_id").between(min_id, max_id)),
                "trip_id",
                "left_anti",
            )
        with default_conf(batch.sparkSession, UNSORTED_WRITES_CONF):
            validated.write.parquet(
                validated_path, mode="append", partitionBy=["part", "file_month"]
            )

    landing_path = find_input(spark, data_dir, "raw_trips")
    ingest_trip_files(
        spark, landing_path, append_batch, join_path(out_dir, "ingest_stream"), stream
    )

    interim = prepare.interim_stage(spark, out_dir).read()
    return interim.groupBy(
        calendar_date(col("pickup_datetime")).alias("pickup_date")
    ).agg(
        count("*").alias("trips"),
        F.sum("trip_duration").alias("total_seconds"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def process_published_files_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Incrementally update the interim and processed tables as ``*YYYY-MM.parquet`` files arrive.

    Files are read from ``landing_dir``, by default ``raw_trips/`` under ``data_dir``. All months share one
    borough encoding. Earlier months are rebuilt from the interim table only when a file introduces a
    new pickup borough. Returns the processed trips.
    """
    out_dir, landing_path = resolve_output_dir(
        spark, out_dir
    ), landing_dir or join_path(data_dir, "raw_trips")
    interim = prepare.interim_stage(spark, out_dir)
    zones = read_zones(spark, data_dir)

    def process_batch(batch: DataFrame, _: int) -> None:
        list_files_by_month(spark, landing_path)
        months = distinct_values(batch, "file_month")
        prepare.write_interim(batch, months, out_dir, limits)
        known_boroughs = saved_numbering(spark, out_dir) or []
        batch_boroughs = get_pickup_boroughs(
            clean_trips(prepare.filter_by_months(interim.read(), months), limits), zones
        )
        if not set(batch_boroughs) <= set(known_boroughs):
            known_boroughs = sorted({*known_boroughs, *batch_boroughs})
            months = sorted({*months, *interim.months()})
        trips = prepare.filter_by_months(interim.read(), months)
        prepare.write_processed(
            trips, zones, months, out_dir, limits, boroughs=known_boroughs
        )

    ingest_trip_files(
        spark, landing_path, process_batch, join_path(out_dir, "file_stream"), stream
    )
    return prepare.processed_stage(spark, out_dir).read().drop("trip_id")


def ingest_mixed_layouts_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    landing_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Ingest files in legacy and current layouts into one table, recording each row's validation outcome.

    Reads ``*YYYY-MM.parquet`` files from ``landing_dir``, by default ``raw_trips/`` under ``data_dir``.
    A month may span several files, and records are not deduplicated. Returns each stored record with its
    ``layout`` and its ``outcome``: 'accepted' or the rejection reason.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    landing_path = landing_dir or join_path(data_dir, "raw_trips")
    records_path = join_path(out_dir, "landed")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        runtime.write_batch(
            with_outcome(batch, limits).select(*_LANDED),
            records_path,
            batch_id,
            "outcome",
            "file_month",
        )

    ingest_trip_files(
        spark, landing_path, append_batch, join_path(out_dir, "landing_stream"), stream
    )
    return read_or_empty(spark, _LANDED, records_path)


def get_ingest_stage(
    spark: SparkSession, out_dir: str, outcome: str = ACCEPTED
) -> MonthlyStage:
    """Return the interim stage of :func:`ingest_mixed_layouts_stream`, or the stage for one rejection reason."""
    schema = {name: dtype for name, dtype in _LANDED.items() if name != "outcome"}
    return MonthlyStage(
        spark, join_path(out_dir, "landed", f"outcome={outcome}"), schema
    )
