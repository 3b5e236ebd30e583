"""Tests for ingesting trip files with legacy and current schemas in a single stream."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import ZONES, make_arrow_table, make_raw_trip
from tests.comparing import assert_same_rows, collect_rows
from tripclock.plans import prepare
from tripclock.streaming import ingest
from tripclock.streaming.runtime import StreamSettings


def make_current_table(*records: dict) -> pa.Table:
    return make_arrow_table("raw_trips", list(records)).drop_columns(
        ["trip_id", "file_month"]
    )


def make_legacy_table(*trip_times: tuple[str, str]) -> pa.Table:
    records = [
        make_raw_trip() | {"pickup_datetime": pickup, "dropoff_datetime": dropoff}
        for pickup, dropoff in trip_times
    ]
    return make_arrow_table("legacy_trips", records).drop_columns(
        ["trip_id", "file_month"]
    )


def publish(data_dir: str, file_name: str, table: pa.Table) -> None:
    Path(data_dir, "raw_trips").mkdir(exist_ok=True)
    pq.write_table(table, Path(data_dir, "raw_trips", file_name))


NOVEMBER_TRIP_TIMES = ("2018-11-05 08:00:00", "2018-11-05 08:10:00")


def test_stream_matches_batch_for_legacy_file(spark, tables, tmp_path):
    data_dir = tables(zone_lookup=ZONES)
    ingest_dir = str(tmp_path / "first")
    processed_dir = str(tmp_path / "second")
    publish(
        data_dir,
        "rides_2018-11.parquet",
        make_legacy_table(
            NOVEMBER_TRIP_TIMES, NOVEMBER_TRIP_TIMES, ("junk", NOVEMBER_TRIP_TIMES[1])
        ),
    )
    publish(data_dir, "rides_2023-01.parquet", make_current_table(make_raw_trip()))
    assert sorted(
        day.trips
        for day in ingest.ingest_trip_file_stream(spark, data_dir, ingest_dir).collect()
    ) == [1, 2]
    streamed_df = prepare.interim_stage(spark, ingest_dir).read()
    assert_same_rows(
        collect_rows(streamed_df),
        collect_rows(prepare.ingest_raw_trips(spark, data_dir)),
    )
    processed_rows = collect_rows(
        ingest.process_published_files_stream(spark, data_dir, processed_dir)
    )
    assert len(processed_rows) == 3
    assert_same_rows(
        processed_rows,
        collect_rows(prepare.build_processed_trips(spark, data_dir).drop("trip_id")),
    )


def test_records_are_ingested_exactly_once_across_restart(
    spark, tables, out_dir, stop_before_commit
):
    data_dir = tables()
    job = ingest.ingest_mixed_layouts_stream
    out_of_month = make_raw_trip(datetime(2023, 2, 1), seconds=-1)
    negative_duration = make_raw_trip(seconds=-0.5)
    publish(
        data_dir,
        "b_2023-01.parquet",
        make_current_table(
            make_raw_trip(),
            make_raw_trip(),
            out_of_month,
            negative_duration,
            make_raw_trip(datetime(2023, 1, 1)),
        ),
    )
    job(spark, data_dir, out_dir)
    publish(
        data_dir,
        "a_2018-11.parquet",
        make_legacy_table(
            NOVEMBER_TRIP_TIMES,
            ("2018-11-31 08:00:00", NOVEMBER_TRIP_TIMES[1]),
            (NOVEMBER_TRIP_TIMES[0], ""),
        ),
    )
    publish(
        data_dir,
        "second [old] 100%_2023-01.parquet",
        make_legacy_table(("2023-01-10 12:00:00", "2023-01-10 12:10:00")),
    )
    publish(data_dir, "empty_2023-02.parquet", make_current_table())
    stop_before_commit(
        job, spark, data_dir, out_dir, stream=StreamSettings(files_per_batch=2)
    )

    records_df = job(spark, data_dir, out_dir).select(
        "layout", "file_month", "outcome", "trip_duration", "airport_fee"
    )
    assert Counter(map(tuple, records_df.collect())) == {
        ("current", "2023-01", "accepted", 600, 0): 2,
        ("current", "2023-01", "other_month", -1, 0): 1,
        ("current", "2023-01", "other_month", 600, 0): 1,
        ("current", "2023-01", "negative_duration", -0.5, 0): 1,
        ("legacy", "2018-11", "accepted", 600, None): 1,
        ("legacy", "2018-11", "missing_time", None, None): 2,
        ("legacy", "2023-01", "accepted", 600, None): 1,
    }
    interim_stage = ingest.get_ingest_stage(spark, out_dir)
    assert (
        interim_stage.months() == ["2018-11", "2023-01"]
        and interim_stage.read(["2023-01"]).count() == 3
    )


@pytest.mark.parametrize(
    ("name", "dropped", "complaint"),
    [
        (
            "rides_2023-02.parquet",
            ["tpep_pickup_datetime"],
            "rides_2023-02.parquet needs .* pickup_datetime",
        ),
        ("rides_2023-13.parquet", [], "rides_2023-13.parquet holds no month"),
    ],
)
def test_invalid_file_fails_stream_with_file_name_in_error(
    spark, tables, out_dir, name, dropped, complaint
):
    data_dir = tables()
    publish(data_dir, "rides_2023-01.parquet", make_current_table(make_raw_trip()))
    publish(data_dir, name, make_current_table(make_raw_trip()).drop_columns(dropped))
    with pytest.raises(StreamingQueryException, match=complaint):
        ingest.ingest_mixed_layouts_stream(spark, data_dir, out_dir)
    assert not Path(out_dir, "landed").exists()
