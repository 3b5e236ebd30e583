"""Job that generates the full exploratory data analysis report."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripclock.frames import create_local_df
from tripclock.operators import profiles, quality
from tripclock.operators.cleaning import clean_trips
from tripclock.operators.zones import enrich_zones, unmatched_zones
from tripclock.session import map_concurrently
from tripclock.settings import TARGET, CleaningLimits
from tripclock.sources.folders import VersionedDirectory, join_path, resolve_output_dir
from tripclock.sources.results import write_reports, write_table
from tripclock.sources.tables import read_trips, read_zones

_PROFILED_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "trip_duration",
    TARGET,
    "trip_distance",
    "fare_amount",
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
    "is_airport_trip",
    "pulocationid",
    "pu_borough",
    "pu_zone_listed",
    "dolocationid",
    "do_borough",
    "do_zone_listed",
)
_INDEX = "section string, report_name string, row_count bigint, column_names string"
_LONGEST_PRINTED = 150


def trip_profile_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limits: CleaningLimits = CleaningLimits(),
) -> DataFrame:
    """Write all audits and profiles to a new version of ``profile/`` and return their index.

    Each report is written as a Parquet table and rendered in ``report.md``. The index lists each
    report's ``section``, ``report_name``, ``row_count`` and ``column_names``.

    Most reports use the cleaned, zone-enriched trips, so these are materialized once as
    ``clean_trips``. The reports then run concurrently, each reading only the columns it needs.
    """
    versioned_dir = VersionedDirectory(
        spark, join_path(resolve_output_dir(spark, out_dir), "profile"), "report.md"
    )
    version_path = versioned_dir.next_folder()
    trips_df = read_trips(spark, data_dir)
    zones_df = read_zones(spark, data_dir)
    in_month_df, interim_df, null_filtered_df = (
        clean_trips(trips_df, limits, last_step)
        for last_step in ("month", "negative_duration", "null_block")
    )
    enriched_df = enrich_zones(clean_trips(trips_df, limits), zones_df)
    clean_df = write_table(
        enriched_df.selectExpr(*_PROFILED_COLUMNS),
        join_path(version_path, "clean_trips"),
    )
    report_builders = {
        "audits/out_of_month": partial(quality.out_of_month_audit, trips_df, limits),
        "audits/shortest_trips": partial(quality.shortest_trips, in_month_df),
        "audits/missing_values": partial(quality.null_audit, interim_df),
        "audits/missing_block": partial(quality.null_block_profile, interim_df),
        "audits/duplicates": partial(quality.duplicate_counts, null_filtered_df),
        "audits/suspicious_values": partial(quality.threshold_counts, trips_df, limits),
        "audits/unmatched_zones": partial(unmatched_zones, clean_df),
        "audits/cleaning_funnel": partial(
            quality.cleaning_funnel, trips_df, zones_df, limits
        ),
        "distributions/percentiles": partial(
            profiles.measure_percentiles, trips_df, limits
        ),
        "distributions/duration_ranges": partial(
            profiles.duration_ranges, trips_df, limits
        ),
        "distributions/histograms": partial(
            profiles.measure_histograms, trips_df, limits
        ),
        "distributions/segment_histograms": partial(
            profiles.segment_histograms, clean_df
        ),
        "distributions/box_plots": partial(profiles.duration_box_stats, clean_df),
        "distributions/scatter_samples": partial(profiles.scatter_samples, clean_df),
        "codes/frequencies": partial(
            profiles.code_frequencies, trips_df, zones_df, limits
        ),
        "codes/rate_types": partial(profiles.rate_code_stats, clean_df),
        "codes/vendors": partial(profiles.vendor_stats, clean_df),
        "codes/duration_by_flag": partial(profiles.duration_by_flag, clean_df),
        "codes/duration_by_group": partial(profiles.duration_by_group, clean_df),
        "time/pickup_times": partial(profiles.pickup_time_summary, in_month_df),
        "time/volume": partial(profiles.volume_by_time, clean_df),
        "time/hour_weekday_medians": partial(profiles.hour_weekday_medians, clean_df),
        "places/boroughs": partial(profiles.pickup_borough_stats, clean_df),
        "places/airport_hours": partial(profiles.airport_hourly_medians, clean_df),
        "correlations/matrix": partial(profiles.correlation_matrix, clean_df, zones_df),
    }
    reports = write_reports(spark, version_path, report_builders)
    counts, sections = zip(
        *map_concurrently(
            spark, lambda name: _render_report_section(name, reports[name]), reports
        )
    )
    versioned_dir.finish(version_path, "\n".join(["# Trip profile\n", *sections]))
    index_rows = [
        (*name.split("/"), n, ", ".join(reports[name].columns))
        for name, n in zip(reports, counts)
    ]
    return create_local_df(spark, index_rows, _INDEX)


def _render_report_section(name: str, report_df: DataFrame) -> tuple[int, str]:
    """Return a report's row count and Markdown section. Long reports are chart data, so their rows are omitted."""
    rows = report_df.orderBy(*report_df.columns[:2]).head(_LONGEST_PRINTED + 1)
    if len(rows) > _LONGEST_PRINTED:
        row_count = report_df.count()
        return row_count, f"## {name}\n\n{row_count:,} rows; see the Parquet table.\n"
    table = [
        report_df.columns,
        ["---"] * len(report_df.columns),
        *[map(_format_cell, row) for row in rows],
    ]
    return len(rows), f"## {name}\n\n" + "".join(
        f"| {' | '.join(cells)} |\n" for cells in table
    )


def _format_cell(value: object) -> str:
    if value is None:
        return ""
    return (
        f"{value:.6g}"
        if isinstance(value, float)
        else " ".join(str(value).replace("|", "/").split())
    )
