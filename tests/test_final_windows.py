"""Tests for streaming window finalization: deadlines, late reports, restarts and state size."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import make_featured_trip, write_feed_file, make_model_tables
from tests.comparing import assert_matches_sql, collect_by_key
from tripclock.session import default_conf
from tripclock.streaming import runtime
from tripclock.streaming.final_windows import (
    close_monitor_windows_stream,
    read_late_reports,
)
from tripclock.streaming.results_sql import CLOSE_MONITOR_WINDOWS_STREAM

# Daylight saving time starts on this date in the test session's time zone.
MIDNIGHT = datetime(2023, 3, 12)
HOUR = timedelta(hours=1)
INSTANT = timedelta(microseconds=1)


def make_trip_report(
    pickup_offset: timedelta, report_offset: timedelta, minutes: float | None = 12.0
) -> dict:
    return make_featured_trip(
        MIDNIGHT + pickup_offset, minutes, reported_at=MIDNIGHT + report_offset
    )


def test_window_closes_at_deadline_and_is_immutable(spark, tables, out_dir):
    data_dir = tables(trip_features=[make_featured_trip()], **make_model_tables())

    def process_reports(*reports: dict) -> list[tuple]:
        write_feed_file(data_dir, "live_trips", list(reports))
        windows_df = close_monitor_windows_stream(
            spark, data_dir, out_dir, grace_hours=2
        )
        return sorted(
            windows_df.select("window_start", "trips", "mae", "retrain").collect()
        )

    def read_state_trip_ids() -> set[int]:
        state_df = spark.read.format("statestore").load(
            f"{out_dir}/final_windows/progress"
        )
        return {row.key.trip_id for row in state_df.collect()} - {None}

    early = make_trip_report(2.5 * HOUR, 3 * HOUR)
    just_in_time = make_trip_report(6 * HOUR - INSTANT, 8 * HOUR - INSTANT, 14.0)
    clock_skewed = make_trip_report(500 * HOUR, 4 * HOUR)
    null_duration = make_trip_report(HOUR, 9 * HOUR, None)
    second_window_report = make_trip_report(6 * HOUR, 7 * HOUR, 30.0)
    assert (
        process_reports(
            early,
            early,
            clock_skewed,
            second_window_report,
            just_in_time,
            null_duration,
        )
        == []
    )

    late = make_trip_report(HOUR, 8 * HOUR, 100.0)
    assert process_reports(just_in_time, late) == [(MIDNIGHT, 2, 3, False)]
    log_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(out_dir, "final_windows/drift_log").rglob("*.parquet")
    }

    third_window_report = make_trip_report(13 * HOUR, 14 * HOUR)
    assert process_reports(late, third_window_report) == [
        (MIDNIGHT, 2, 3, False),
        (MIDNIGHT + 6 * HOUR, 1, 20, True),
    ]
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in log_mtimes.items())
    assert collect_by_key(read_late_reports(spark, out_dir), "trip_id").keys() == {
        late["trip_id"]
    }
    with default_conf(spark, runtime.STATE_DEFAULTS):
        assert read_state_trip_ids() == {
            clock_skewed["trip_id"],
            third_window_report["trip_id"],
        }


def test_restarted_stream_matches_batch(
    spark, awkward_dir, tmp_path, out_dir, stop_before_commit
):
    data_dir = str(tmp_path / "data")
    shutil.copytree(awkward_dir, data_dir, ignore=lambda *_: ["live_trips.parquet"])
    reports = (
        pq.read_table(f"{awkward_dir}/live_trips.parquet")
        .sort_by("reported_at")
        .to_pylist()
    )
    write_feed_file(data_dir, "live_trips", reports[: len(reports) // 2])
    assert close_monitor_windows_stream(spark, data_dir, out_dir).count()
    write_feed_file(data_dir, "live_trips", reports[len(reports) // 2 - 1 :])
    stop_before_commit(close_monitor_windows_stream, spark, data_dir, out_dir)
    assert_matches_sql(
        close_monitor_windows_stream(spark, data_dir, out_dir),
        CLOSE_MONITOR_WINDOWS_STREAM,
        data_dir,
    )
