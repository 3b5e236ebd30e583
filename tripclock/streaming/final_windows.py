"""Finalize each monitoring window once, so that alerts are immutable and state stays bounded.

:mod:`~tripclock.streaming.watch` updates a window for every late report, so it has to retain every trip.
Here a window accepts reports until its *deadline* (window end plus a grace period) and closes when the feed reaches it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, struct, when, window

from tripclock.functions.clock import as_utc_timestamp, window_start
from tripclock.models.succession import Champions
from tripclock.operators.cleaning import filter_labelled_reports, deduplicate_trips
from tripclock.settings import MonitorSettings
from tripclock.sources.folders import checkpoint, join_path, resolve_output_dir
from tripclock.sources.schemas import LIVE_TRIPS
from tripclock.sources.stages import read_or_empty
from tripclock.sources.tables import read_trip_features
from tripclock.streaming import runtime
from tripclock.streaming.runtime import StreamSettings
from tripclock.streaming.watch import DRIFT_LOG, Watcher

_FOLDER = "final_windows"


def close_monitor_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stream: StreamSettings = StreamSettings(),
    monitor: MonitorSettings = MonitorSettings(),
    grace_hours: float = 6.0,
) -> DataFrame:
    """Evaluate each window once, using trips reported before its deadline, and append it to the drift log.

    A window closes on the first valid report at or after its deadline. Late reports are excluded from all
    metrics and stored separately; see :func:`read_late_reports`. Files must arrive in report-time order,
    though rows within a micro-batch may be unordered. A report that was sent on time but arrives
    after its window has closed is out of order and is dropped by the watermark.
    """
    if grace_hours < 0:
        raise ValueError("grace_hours must not be negative")
    out_dir = resolve_output_dir(spark, out_dir)
    grace_period = timedelta(seconds=round(3600 * grace_hours))
    stream_dir = join_path(out_dir, _FOLDER)
    champions = Champions(spark, data_dir, out_dir)
    watcher = Watcher(
        stream_dir, champions.shelf, read_trip_features(spark, data_dir), monitor
    )
    reports = filter_labelled_reports(runtime.read_report_feed(spark, data_dir, stream))

    def evaluate_batch(trips: DataFrame, batch_id: int) -> None:
        champion_history = champions.for_batch(stream_dir, batch_id)
        window_results = watcher.judge(
            checkpoint(watcher.tally(trips, champion_history)), champion_history
        )
        runtime.write_batch(
            window_results.select(*DRIFT_LOG),
            join_path(stream_dir, "drift_log"),
            batch_id,
        )

    def write_late_batch(late_reports: DataFrame, batch_id: int) -> None:
        runtime.write_batch(
            late_reports, join_path(stream_dir, "late", "reports"), batch_id
        )

    def run_window_stream() -> None:
        runtime.run_stateful_stream(
            emit_closed_window_trips(reports, monitor.window_hours, grace_period),
            evaluate_batch,
            stream_dir,
            stream,
        )

    def run_late_report_stream() -> None:
        late_reports = reports.filter(~_is_on_time(monitor.window_hours, grace_period))
        runtime.run_stream(
            late_reports, write_late_batch, join_path(stream_dir, "late"), stream
        )

    runtime.run_streams(
        spark, [run_window_stream, run_late_report_stream], stream_dir, stream
    )
    return read_or_empty(spark, DRIFT_LOG, join_path(stream_dir, "drift_log")).drop(
        "reason", "drifted_names"
    )


def emit_closed_window_trips(
    reports: DataFrame, window_hours: int, grace_period: timedelta
) -> DataFrame:
    """Return a stream that emits a window's deduplicated on-time trips together when the window closes.

    Windows are assigned by pickup time but closed by report time. Each report therefore also produces a
    timestamp-only *heartbeat*. Only heartbeats advance the watermark, so a bad pickup time cannot close a window.
    State holds one row per trip in the open windows. It is keyed by trip, so a window is not a hot key, and
    duplicates are combined before the shuffle.
    """
    report_time, pickup_time = (
        as_utc_timestamp(col(name)).alias("event_time")
        for name in ("reported_at", "pickup_datetime")
    )
    heartbeats = reports.select(report_time)
    trips = reports.filter(_is_on_time(window_hours, grace_period)).select(
        "*", pickup_time
    )
    # A plain filter would be pushed down and drop the heartbeats before they advance the watermark.
    drop_heartbeats_expr = inline(
        when(col("reported_at").isNotNull(), array(struct(*reports.columns)))
    )
    return (
        heartbeats.withWatermark(
            "event_time", f"{grace_period.total_seconds():.0f} seconds"
        )
        .unionByName(trips, allowMissingColumns=True)
        .groupBy(window("event_time", f"{window_hours} hours"), *reports.columns)
        .count()
        .select(drop_heartbeats_expr)
    )


def read_late_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the deduplicated reports that missed their window's deadline."""
    return deduplicate_trips(
        read_or_empty(spark, LIVE_TRIPS, join_path(out_dir, _FOLDER, "late", "reports"))
    )


def _is_on_time(window_hours: int, grace_period: timedelta) -> Column:
    start = window_start(col("pickup_datetime"), window_hours)
    return col("reported_at") < start + (timedelta(hours=window_hours) + grace_period)
