"""Tests that streaming jobs match batch results regardless of arrival order, including across restarts."""

import random
import shutil
import time
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    ZONES,
    make_arrow_table,
    write_feed_file,
    make_raw_trip,
    generate_trips,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tripclock.plans import prepare
from tripclock.streaming import ingest, results_sql

FEEDS = ("raw_trips", "live_trips", "prediction_requests")


@pytest.fixture
def deliver_half(awkward_dir, tmp_path):
    """Provide a function that writes one of two random halves of each edge-case feed and returns the data directory."""
    data_dir = tmp_path / "data"
    shutil.copytree(
        awkward_dir, data_dir, ignore=lambda *_: [f"{name}.parquet" for name in FEEDS]
    )
    feeds = {
        name: pq.read_table(f"{awkward_dir}/{name}.parquet").to_pylist()
        for name in FEEDS
    }
    for rows in feeds.values():
        random.Random(5).shuffle(rows)

    def write_half(half: int) -> str:
        for name, rows in feeds.items():
            write_feed_file(data_dir, name, rows[half::2])
        return str(data_dir)

    return write_half


@pytest.mark.parametrize(
    "job",
    [
        ingest.ingest_trip_file_stream,
    ],
)
def test_restarted_stream_matches_batch(
    spark, deliver_half, stop_before_commit, out_dir, job
):
    job(spark, deliver_half(0), out_dir)
    data_dir = deliver_half(1)
    stop_before_commit(job, spark, data_dir, out_dir)
    assert_matches_sql(
        job(spark, data_dir, out_dir),
        getattr(results_sql, job.__name__.upper()),
        data_dir,
    )


def publish(data_dir: str, filename: str, records: list[dict]) -> None:
    Path(data_dir, "raw_trips").mkdir(exist_ok=True)
    table = make_arrow_table("raw_trips", records).drop_columns(
        ["trip_id", "file_month"]
    )
    pq.write_table(table, f"{data_dir}/raw_trips/{filename}")


def test_stream_and_batch_ingest_produce_same_interim_table(spark, tables, out_dir):
    data_dir = tables()
    publish(
        data_dir,
        "rides_2023-01.parquet",
        [make_raw_trip(), make_raw_trip(), make_raw_trip(datetime(2023, 2, 1, 8))],
    )
    assert ingest.ingest_trip_file_stream(spark, data_dir, out_dir).first().trips == 2
    stream_output = prepare.interim_stage(spark, out_dir).read()
    assert_same_rows(
        collect_rows(stream_output),
        collect_rows(prepare.ingest_raw_trips(spark, data_dir)),
    )
    assert prepare.interim_stage(spark, out_dir, "rejected").read().count() == 1

    publish(data_dir, "rides_latest.parquet", [make_raw_trip()])
    with pytest.raises(
        StreamingQueryException, match="rides_latest.parquet holds no month"
    ):
        ingest.ingest_trip_file_stream(spark, data_dir, out_dir)


def test_earlier_months_are_reencoded_only_for_new_borough(
    spark, tables, out_dir, stop_before_commit
):
    data_dir = tables(zone_lookup=ZONES)
    job = ingest.process_published_files_stream

    def publish_month(month: int, *routes: tuple[int, int]) -> None:
        records = [
            make_raw_trip(datetime(2023, month, 9), pulocationid=pu, dolocationid=do)
            for pu, do in routes
        ]
        publish(data_dir, f"rides_2023-0{month}.parquet", records)

    def collect_borough_ids() -> list:
        return sorted(
            job(spark, data_dir, out_dir)
            .select("file_month", "pu_borough_id", "do_borough_id")
            .collect()
        )

    publish_month(1, (4, 4), (4, 1))
    assert collect_borough_ids() == [("2023-01", 0, 0)]
    january_files = set(Path(out_dir, "processed/file_month=2023-01").iterdir())
    publish_month(2, (4, 4))
    assert collect_borough_ids() == [("2023-01", 0, 0), ("2023-02", 0, 0)]
    assert set(Path(out_dir, "processed/file_month=2023-01").iterdir()) == january_files
    publish_month(3, (1, 4))
    stop_before_commit(job, spark, data_dir, out_dir)
    assert collect_borough_ids() == [
        ("2023-01", 1, 0),
        ("2023-01", 1, 1),
        ("2023-02", 1, 1),
        ("2023-03", 0, 1),
    ]
