"""Tests for query plan properties and safeguards that only matter at scale or on a cluster."""

import contextlib
import io
import pickle
import re
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from tests.builders import make_model_tables, make_raw_trip, generate_trips
from tripclock import frames
from tripclock.models import shapley, store
from tripclock.plans import audit, evaluate, prepare, profile
from tripclock.session import default_conf
from tripclock.sources import folders

_COALESCE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.enabled"


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_plan_operators(df) -> str:
    return get_query_plan(df).split("\n\n")[0]


@pytest.mark.parametrize(
    "job",
    [
        prepare.enrich_trip_zones,
        prepare.flag_holiday_trips,
        prepare.filter_by_percentile,
    ],
)
def test_lookups_use_broadcast_join_without_shuffle(spark, awkward_dir, job):
    operators = get_plan_operators(job(spark, awkward_dir))
    assert "BroadcastHashJoin" in operators and " Exchange" not in operators


@pytest.mark.parametrize(
    "job", [audit.cleaning_funnel, audit.threshold_counts, profile.code_frequencies]
)
def test_multi_stage_reports_scan_once(spark, awkward_dir, job):
    assert get_plan_operators(job(spark, awkward_dir)).count("Scan parquet") == 1


def test_cleaning_prunes_columns_and_computes_duration_once(spark, awkward_dir):
    plan = get_query_plan(profile.volume_by_time(spark, awkward_dir))
    assert "fare_amount" not in plan and plan.count("decimal(18,6)") == 1


def test_split_cutoff_is_pushed_down_and_trips_are_scored_once(spark, awkward_dir):
    leaderboard = evaluate.model_leaderboard(spark, awkward_dir)
    assert "GreaterThan(pickup_datetime" in get_query_plan(leaderboard)
    assert get_plan_operators(leaderboard).count("ArrowEvalPython") == 1


def test_correlations_scan_once_without_python_udfs(spark, awkward_dir):
    operators = get_plan_operators(profile.target_correlations(spark, awkward_dir))
    assert (
        operators.count("Scan parquet") == 1
        and "Python" not in operators
        and "Arrow" not in operators
    )


def test_cleaning_range_filters_are_pushed_down(spark, awkward_dir):
    with default_conf(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filters = re.search(
            "PushedFilters: .*",
            get_query_plan(profile.volume_by_time(spark, awkward_dir)),
        )[0]
    assert (
        "LessThanOrEqual(trip_distance,50.0)" in filters
        and "GreaterThanOrEqual(passenger_count,1.0)" in filters
    )


def test_quantile_sketches_preserve_scan_parallelism(spark, awkward_dir):
    assert "Coalesce" not in get_plan_operators(
        profile.approx_monthly_percentiles(spark, awkward_dir)
    )


def test_ingest_discovers_input_months_during_write(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.delattr(prepare, "distinct_values")
    january = make_raw_trip()
    march = make_raw_trip(datetime(2023, 3, 10))
    prepare.ingest_raw_trips(spark, tables(raw_trips=[january, march]), out_dir)
    # Re-ingesting March with no valid trips must clear only that partition.
    rejected = march | {"tpep_pickup_datetime": None}
    interim = prepare.ingest_raw_trips(spark, tables(raw_trips=[rejected]), out_dir)
    assert [row.trip_id for row in interim.collect()] == [january["trip_id"]]
    assert prepare.ingest_raw_trips(spark, tables(raw_trips=[]), out_dir).count() == 1


def test_only_new_or_changed_raw_partitions_are_written(spark, tables, out_dir):
    january = make_raw_trip()
    march = make_raw_trip(datetime(2023, 3, 10))

    def list_files(input_dir: str) -> list[str]:
        return sorted(
            prepare.read_requested_months(spark, input_dir, out_dir).inputFiles()
        )

    data_dir = tables(raw_trips=[january, march])
    initial = list_files(data_dir)
    rerun = list_files(data_dir)
    corrected = list_files(tables(raw_trips=[january, march | {"extra": 1.0}]))
    assert (
        initial == rerun and corrected[0] == initial[0] and corrected[1] != initial[1]
    )


def test_broadcast_and_collect_respect_row_limit(spark):
    df = spark.range(11)
    assert frames.broadcast_if_small(df, max_rows=10) is df
    assert "LocalTableScan" in get_plan_operators(
        frames.broadcast_if_small(df, max_rows=11)
    )
    with pytest.raises(ValueError, match="at most 10 ids"):
        frames.collect_small(df, "ids", max_rows=10)


def test_temporary_conf_is_restored_after_last_context_exits(spark):
    defaults = {_COALESCE_PARTITIONS: "false", "spark.sql.shuffle.partitions": "3"}
    first_context = contextlib.ExitStack()
    first_context.enter_context(default_conf(spark, defaults))
    with default_conf(spark, defaults):
        first_context.close()
        assert [spark.conf.get(key, None) for key in defaults] == ["false", "8"]
    assert [spark.conf.get(key, None) for key in defaults] == [None, "8"]


def test_scratch_output_uses_configured_checkpoint_dir(spark):
    assert folders.resolve_output_dir(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_task_code_unpickles_without_importing_package(spark, tables):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("tripclock")
            return super().find_class(module, name)

    model = store.load_current_champion(spark, tables(**make_model_tables()))
    func, loaded_model = RestrictedUnpickler(
        io.BytesIO(cloudpickle.dumps((shapley.base_value, model)))
    ).load()
    assert func(loaded_model) == 16.75
