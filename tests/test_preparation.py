"""Tests for cleaning rules, feature engineering and persisted pipeline stages."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    AUGUST_START,
    NAN,
    ZONES,
    make_arrow_table,
    make_featured_trip,
    make_raw_trip,
)
from tests.comparing import collect_by_key, collect_rows
from tripclock.frames import MissingColumnsError
from tripclock.plans import prepare
from tripclock.settings import CleaningLimits
from tripclock.sources.monthly_files import MonthUnavailableError, read_monthly_files

JANUARY, FEBRUARY, MARCH = (datetime(2023, month, 10) for month in (1, 2, 3))


def get_parquet_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_cleaning_rule_boundaries(spark, tables):
    cases = [
        (make_raw_trip(datetime(2023, 1, 1)), "month"),
        (make_raw_trip(datetime(2023, 1, 1, 0, 0, 0, 1)), None),
        (make_raw_trip(datetime(2023, 2, 1), file_month="2023-01"), "month"),
        (make_raw_trip(file_month="unknown"), "month"),
        (make_raw_trip(seconds=-1), "negative_duration"),
        (make_raw_trip(passenger_count=NAN), "null_block"),
        (make_raw_trip(payment_type=0, fare_amount=-5.0, ratecodeid=99), None),
        *[(make_raw_trip(seconds=seconds), "duration") for seconds in (0, 59, 7201)],
        *[(make_raw_trip(seconds=seconds), None) for seconds in (60, 7200)],
        *[
            (make_raw_trip(trip_distance=miles), "distance")
            for miles in (0.0, 50.01, NAN)
        ],
        *[(make_raw_trip(trip_distance=miles), None) for miles in (0.01, 50.0)],
        *[(make_raw_trip(passenger_count=count), "passengers") for count in (0, 7)],
        (make_raw_trip(passenger_count=6), None),
    ]
    rejected = prepare.quarantine_rejected_trips(
        spark, tables(raw_trips=[trip for trip, _ in cases])
    )
    assert collect_by_key(rejected, "trip_id", "first_rule") == {
        t["trip_id"]: rule for t, rule in cases if rule
    }


def test_limits_rush_hours_and_borough_encoding_are_configurable(
    spark, tables, out_dir
):
    midnight_trip = make_raw_trip(
        datetime(2023, 1, 1), trip_distance=70.0, dolocationid=7
    )
    data_dir = tables(raw_trips=[midnight_trip], zone_lookup=ZONES)
    limits = CleaningLimits(max_miles=100, keep_month_start=True)
    processed = prepare.build_processed_trips(
        spark, data_dir, out_dir, limits, [0], ["Isle", "Centre"]
    )
    (row,) = collect_rows(processed)
    assert (row["is_rush_hour"], row["pu_borough_id"], row["do_borough_id"]) == (
        1,
        1,
        0,
    )


def test_borough_encoding_is_derived_from_pickups_and_saved(spark, tables, out_dir):
    trips = [make_raw_trip(pulocationid=zone) for zone in (1, 3, 4, 8)] + [
        make_raw_trip(dolocationid=7)
    ]
    processed = prepare.build_processed_trips(
        spark, tables(raw_trips=trips, zone_lookup=ZONES), out_dir
    )
    assert collect_by_key(processed, "pulocationid", "pu_borough_id") == {
        1: 0,
        4: 1,
        8: 2,
        3: 3,
    }
    saved = json.loads(Path(out_dir, "boroughs/v000001/numbering.json").read_text())
    assert saved == {
        "boroughs": ["Centre", "Zed", "centre ", "Évora"],
        "months": ["2023-01"],
    }


def test_incremental_load_reuses_saved_borough_encoding(spark, tables, out_dir):
    def process_month(pickup: datetime, *zones: int):
        trips = [
            make_raw_trip(pickup, pulocationid=zone, dolocationid=zone)
            for zone in zones
        ]
        return prepare.build_processed_trips(
            spark, tables(raw_trips=trips, zone_lookup=ZONES), out_dir
        )

    process_month(JANUARY, 1, 4)
    assert sorted(
        process_month(FEBRUARY, 4).select("pulocationid", "pu_borough_id").collect()
    ) == [(1, 0), (4, 1), (4, 1)]
    with pytest.raises(ValueError, match="Évora.*process all months together"):
        process_month(MARCH, 3)


def test_rerun_overwrites_only_partitions_present_in_input(spark, tables, out_dir):
    january = make_raw_trip(JANUARY)
    negative_trip = make_raw_trip(JANUARY, seconds=-5)
    initial_trips = [
        january,
        negative_trip,
        make_raw_trip(FEBRUARY),
        make_raw_trip(MARCH),
    ]
    prepare.ingest_raw_trips(spark, tables(raw_trips=initial_trips), out_dir)
    original_mtimes = get_parquet_mtimes(
        f"{out_dir}/validated/part=interim/file_month=2023-01"
    )

    february = make_raw_trip(FEBRUARY)
    rerun_dir = tables(raw_trips=[february, make_raw_trip(None, file_month="2023-03")])
    for _ in range(2):
        interim = prepare.ingest_raw_trips(spark, rerun_dir, out_dir)
        assert collect_by_key(interim, "trip_id").keys() == {
            january["trip_id"],
            february["trip_id"],
        }
    assert (
        get_parquet_mtimes(f"{out_dir}/validated/part=interim/file_month=2023-01")
        == original_mtimes
    )
    negative_durations = prepare.interim_stage(
        spark, out_dir, "negative_durations"
    ).read()
    assert collect_by_key(negative_durations, "trip_id", "trip_duration") == {
        negative_trip["trip_id"]: -5
    }


def test_rebuilt_month_can_be_empty(spark, tables, out_dir):
    data_dir = tables(
        raw_trips=[
            make_raw_trip(JANUARY, trip_distance=40.0),
            make_raw_trip(MARCH, trip_distance=40.0),
        ]
    )
    assert collect_by_key(
        prepare.replace_one_month(spark, data_dir, out_dir), "file_month", "trips"
    ) == {"2023-01": 1}
    original_mtimes = get_parquet_mtimes(f"{out_dir}/clean/file_month=2023-01")
    assert collect_by_key(
        prepare.replace_one_month(spark, data_dir, out_dir), "file_month", "trips"
    ) == {"2023-01": 1}
    assert get_parquet_mtimes(f"{out_dir}/clean/file_month=2023-01") == original_mtimes


def test_rerun_clears_segment_with_no_remaining_trips(spark, tables, out_dir):
    trip = make_raw_trip(payment_type=0, ratecodeid=99)
    prepare.tag_quality_segments(spark, tables(raw_trips=[trip]), out_dir)
    assert (
        spark.read.parquet(f"{out_dir}/segments/segment_name=flex_fare")
        .first()
        .fare_amount
        == 10
    )
    corrected = prepare.tag_quality_segments(
        spark, tables(raw_trips=[trip | {"payment_type": 1}]), out_dir
    )
    assert collect_by_key(corrected, "trip_id", "segment_name") == {
        trip["trip_id"]: "unknown_rate"
    }


def test_only_requested_months_are_read(spark, tables, out_dir):
    data_dir = tables(
        raw_trips=[make_raw_trip(pickup) for pickup in (JANUARY, FEBRUARY, MARCH)]
    )
    summary = prepare.read_requested_months(
        spark, data_dir, out_dir, ["2023-02", "2023-02"]
    )
    assert collect_by_key(summary, "month_no", "trips") == {2: 1}
    assert all("file_month=2023-02" in path for path in summary.inputFiles())
    with pytest.raises(MonthUnavailableError, match="2023-04"):
        prepare.read_requested_months(spark, data_dir, out_dir, ["2023-01", "2023-04"])


def test_verification_detects_missing_rows_and_columns(spark, tables, out_dir):
    prepare.ingest_raw_trips(spark, tables(raw_trips=[make_raw_trip()]), out_dir)
    stage = prepare.interim_stage(spark, out_dir)
    with pytest.raises(ValueError, match="1 rows instead of 2"):
        stage.verify(["2023-01"], 2)
    spark.range(1).write.parquet(f"{stage.path}/file_month=2023-02")
    with pytest.raises(ValueError, match="columns"):
        stage.verify(["2023-02"], 1)


def test_files_without_pickup_column_are_rejected(spark, tables):
    without_pickup = make_arrow_table("raw_trips", [make_raw_trip()]).drop_columns(
        "tpep_pickup_datetime"
    )
    with pytest.raises(MissingColumnsError, match="pickup_datetime"):
        prepare.ingest_raw_trips(spark, tables(raw_trips=without_pickup))
    with pytest.raises(MissingColumnsError, match="pickup_datetime"):
        prepare.union_schema_versions(
            spark, tables(raw_trips=[make_raw_trip()], legacy_trips=without_pickup)
        )


@pytest.mark.parametrize(
    ("zone_id", "complaint"), [(1, "repeats zone id 1"), (None, "without an id")]
)
def test_zone_lookup_with_duplicate_or_null_id_is_rejected(
    spark, tables, zone_id, complaint
):
    data_dir = tables(
        raw_trips=[make_raw_trip()],
        zone_lookup=[*ZONES, ZONES[0] | {"locationid": zone_id}],
    )
    for job in (prepare.load_zone_lookup, prepare.build_processed_trips):
        with pytest.raises(ValueError, match=complaint):
            job(spark, data_dir)


def test_processing_without_zones_warns(spark, tables):
    with pytest.warns(UserWarning, match="borough features are skipped"):
        processed = prepare.process_without_zones(
            spark, tables(raw_trips=[make_raw_trip(dolocationid=999)])
        )
    assert processed.first().dolocationid == 999


def test_reads_monthly_files_and_zone_csv_in_published_format(spark, tmp_path):
    (tmp_path / "raw_trips").mkdir()
    for month, pickup, vendor_type in (
        ("2023-01", JANUARY, pa.int64()),
        ("2023-02", FEBRUARY, pa.int32()),
    ):
        records = make_arrow_table(
            "raw_trips", [make_raw_trip(pickup)] * 2
        ).drop_columns(["trip_id", "file_month"])
        records = records.set_column(
            0, "VendorID", records["vendorid"].cast(vendor_type)
        )
        pq.write_table(records, tmp_path / "raw_trips" / f"rides_{month}.parquet")
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"A","x, y","Airports"',
        '2,"A","z","N/A"',
    ]
    (tmp_path / "zone_lookup.csv").write_bytes("\r\n".join([*lines, ""]).encode())

    processed = prepare.build_processed_trips(spark, str(tmp_path))
    ids = [month * 10**12 + row for month in (202301, 202302) for row in (0, 1)]
    assert collect_by_key(processed, "trip_id", "is_airport_trip") == dict.fromkeys(
        ids, 1
    )
    with pytest.raises(MonthUnavailableError, match="2022-12"):
        read_monthly_files(spark, str(tmp_path / "raw_trips"), ["2022-12"])


def test_upsert_moves_corrected_trip_without_rewriting_other_partitions(
    spark, tables, out_dir
):
    june = make_featured_trip(datetime(2022, 6, 5))
    july = make_featured_trip()
    new = make_featured_trip(AUGUST_START)
    live_trips = [
        july | {"pickup_datetime": AUGUST_START},
        new,
        new,
        june | {"trip_distance": 0.0},
    ]
    data_dir = tables(trip_features=[june, july], live_trips=live_trips)
    ids = [trip["trip_id"] for trip in (june, july, new)]

    merged = prepare.merge_live_into_history(spark, data_dir, out_dir)
    assert collect_by_key(merged, "trip_id", "merge_action") == dict(
        zip(ids, ["kept", "updated", "inserted"])
    )
    assert {
        Path(path).parent.parent.name
        for path in merged.inputFiles()
        if "2022-06" in path
    } == {"v000001"}
    rerun = prepare.merge_live_into_history(spark, data_dir, out_dir)
    assert collect_by_key(rerun.drop("merge_action"), "trip_id") == collect_by_key(
        merged.drop("merge_action"), "trip_id"
    )
