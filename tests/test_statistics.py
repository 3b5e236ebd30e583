"""Tests that statistical operators match NumPy and pandas, and that approximations stay within error bounds."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.comparing import (
    assert_matches_sql,
    collect_by_key,
    run_duckdb_query,
    collect_rows,
)
from tripclock.frames import create_local_df
from tripclock.operators import running
from tripclock.operators.correlation import correlate, lower_triangle_pairs
from tripclock.operators.histograms import compute_histogram
from tripclock.operators.quantiles import (
    compute_box_stats,
    describe,
    compute_bucketed_quantiles,
)
from tripclock.operators.sampling import sample_exactly
from tripclock.plans import audit_sql, profile, profile_sql, report
from tripclock.plans.shared_sql import TRIPS_CTE

QUANTILES = {"least": 0.0, "low": 0.01, "median": 0.5, "high": 0.995, "greatest": 1.0}
NUMBERS = st.lists(
    st.integers(-3, 3).map(float) | st.floats(-1e4, 1e4, width=32),
    min_size=1,
    max_size=40,
)
REPORT_STATEMENTS = {
    "unmatched_zones": audit_sql.UNMATCHED_ZONES,
    "cleaning_funnel": audit_sql.CLEANING_FUNNEL,
    "box_plots": profile_sql.DURATION_BOX_STATS,
    "duration_by_group": profile_sql.DURATION_BY_GROUP,
    "matrix": profile_sql.CORRELATION_MATRIX,
}


@pytest.fixture(params=["whole groups", "bucket by bucket"])
def either_way(request, monkeypatch):
    """Run a test with both running-total strategies: one window per group, and bucketed."""
    if request.param == "bucket by bucket":
        monkeypatch.setattr(running, "MAX_WINDOW_ROWS", 0)


def make_grouped_df(spark, groups: dict):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return create_local_df(spark, rows, "key string, x double")


def test_describe_matches_numpy(spark, either_way):
    rng = random.Random(1)
    groups = {
        "hot": [5.0] * 900
        + [rng.lognormvariate(0, 3) * rng.choice([-1, 1]) for _ in range(600)],
        "dense": [1e6 + rng.random() for _ in range(200)],
        None: [1.0, 2.0, 4.0, 10.0, None],
        "single": [-0.0],
    }
    statistics = {"n": "count", "mean": "mean", "stddev": "stddev", **QUANTILES}
    actual = collect_by_key(
        describe(make_grouped_df(spark, groups), ["key"], "x", statistics), "key"
    )
    for key, values in groups.items():
        values = [value for value in values if value is not None]
        expected = {name: np.quantile(values, prob) for name, prob in QUANTILES.items()}
        expected |= {"n": len(values), "mean": np.mean(values)}
        if len(values) > 1:
            expected["stddev"] = np.std(values, ddof=1)
        group_stats = {
            name: actual[key][name]
            for name in statistics
            if actual[key][name] is not None
        }
        assert group_stats == pytest.approx(expected, rel=1e-9)


def test_bucketed_quantiles_match_numpy_across_bucket_boundaries(spark, either_way):
    rng = random.Random(4)
    skewed_values = [7] * 100 + [rng.randrange(-999, 10**4) for _ in range(200)]
    groups = {"many": skewed_values, "two": [-5, 2_000], "one": [3]}
    df = make_grouped_df(
        spark, {key: [*values, None] for key, values in groups.items()}
    )
    actual = collect_by_key(
        compute_bucketed_quantiles(df, ["key"], "x", QUANTILES, bucket_width=100), "key"
    )
    for key, values in groups.items():
        quantiles = np.quantile(values, list(QUANTILES.values()))
        expected = [len(values), min(values), max(values), sum(values), *quantiles]
        assert [
            float(stat) for stat in list(actual[key].values())[1:]
        ] == pytest.approx(expected)


def test_describe_returns_zero_count_for_all_null_input(spark, either_way):
    summary = describe(
        make_grouped_df(spark, {"a": [None]}), [], "x", {"n": "count", "median": 0.5}
    )
    assert collect_rows(summary) == [{"n": 0, "median": None}]


def test_whiskers_never_end_inside_the_box(spark):
    df = make_grouped_df(
        spark, {"a": [1.0, 1.0, 1.0, 100.0], "b": [0.0, 3.0, 4.0, 5.0, 8.0]}
    )
    boxes = compute_box_stats(df, ["key"], "x").collect()
    actual = {
        box.key: (box.whisker_low, box.whisker_high, box.outliers) for box in boxes
    }
    assert actual == {"a": (1.0, 25.75, 1), "b": (0.0, 8.0, 0)}


@settings(max_examples=6, deadline=None, derandomize=True)
@given(values=st.lists(st.integers(-500, 500).map(float), min_size=1, max_size=60))
@example(values=[3.0, 3.0])
def test_histogram_matches_numpy(spark, values):
    actual = collect_by_key(
        compute_histogram(make_grouped_df(spark, {"a": [*values, None]}), [], "x", 8),
        "bin_no",
    )
    counts, edges = np.histogram(values, 8)
    assert [actual[bin_no]["trips"] for bin_no in range(8)] == counts.tolist()
    assert [actual[bin_no]["bin_start"] for bin_no in range(8)] == pytest.approx(
        edges[:-1]
    )


def test_correlation_matches_pandas_with_nulls_constants_and_large_offsets(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.normal(size=90), "constant": 0.1, "absent": np.nan})
    pdf["far"] = 1e7 + pdf["a"] + rng.normal(size=90)
    pdf["patchy"] = np.where(rng.random(90) < 0.4, np.nan, -pdf["a"] ** 3)
    pdf["constant_where_shared"] = np.where(pdf["patchy"].isna(), pdf["a"], 0.3)
    df = spark.createDataFrame(pdf).replace(math.nan, None).repartition(5)
    actual = collect_rows(correlate(df, lower_triangle_pairs(list(pdf))))
    expected = pdf.corr()
    assert len(actual) == 15
    for row in actual:
        pair = [row["row_name"], row["column_name"]]
        expected_r = expected.loc[tuple(pair)]
        assert row["pair_count"] == len(pdf[pair].dropna())
        assert row["pearson_r"] == (
            None if math.isnan(expected_r) else pytest.approx(expected_r, rel=1e-7)
        ), pair


def test_samples_are_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id AS trip_id", "IF(id < 7, 'few', 'many') AS kind"
    )
    sample = collect_by_key(sample_exactly(df, 1_000, ["kind"]), "trip_id", "kind")
    assert Counter(sample.values()) == {"few": 7, "many": 1_000}
    assert abs(np.mean(list(sample)) - 15_000) < 5 * 30_000 / math.sqrt(12 * 1_000)
    assert (
        collect_by_key(
            sample_exactly(df.repartition(3), 1_000, ["kind"]), "trip_id", "kind"
        )
        == sample
    )
    assert (
        collect_by_key(sample_exactly(df, 1_000, ["kind"], seed=1), "trip_id", "kind")
        != sample
    )


def test_scatter_samples_include_all_eligible_trips_of_small_table(spark, awkward_dir):
    clean_trips = run_duckdb_query(f"WITH {TRIPS_CTE} FROM clean", awkward_dir)
    expected = {("overall", trip["trip_id"]) for trip in clean_trips}
    expected |= {
        ("distance", trip["trip_id"])
        for trip in clean_trips
        if trip["trip_distance"] <= 30
    }
    expected |= {
        ("fare", trip["trip_id"])
        for trip in clean_trips
        if 0 < (trip["fare_amount"] or 0) <= 100
    }
    actual = (
        profile.scatter_samples(spark, awkward_dir)
        .select("sample_name", "trip_id")
        .collect()
    )
    assert sorted(actual) == sorted(expected)


def test_scatter_samples_have_expected_sizes_on_large_table(spark, data_root):
    sizes = (
        profile.scatter_samples(spark, str(data_root / "sf0.1"))
        .groupBy("sample_name")
        .count()
    )
    assert dict(sizes.collect()) == {
        "distance": 30_000,
        "fare": 30_000,
        "overall": 40_000,
    }


def assert_within_rank_error(
    values: list[float], estimates: dict[float, float], rank_error: float
) -> None:
    values, tolerance = np.array(values), rank_error + 1 / len(values)
    for prob, estimate in estimates.items():
        assert np.mean(values < estimate) <= prob + tolerance
        assert np.mean(values <= estimate) >= prob - tolerance


def test_approx_monthly_percentiles_are_within_rank_error(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    list_aggs = "list(COLUMNS(['trip_duration_min', 'trip_distance', 'fare_amount']))"
    months = run_duckdb_query(
        f"WITH {TRIPS_CTE} SELECT file_month, {list_aggs} FROM interim GROUP BY ALL",
        data_dir,
    )
    actual = collect_rows(profile.approx_monthly_percentiles(spark, data_dir))
    assert len(actual) == 3 * len(months)
    for row in actual:
        month = next(
            month for month in months if month["file_month"] == row["file_month"]
        )
        values = [value for value in month[row["measure_name"]] if value is not None]
        assert row["value_count"] == len(values)
        estimates = {
            float(f"0.{name[1:]}"): value
            for name, value in row.items()
            if name.startswith("p")
        }
        assert_within_rank_error(values, estimates, 0.0005)


def test_approx_zone_hour_quartiles_are_within_rank_error(spark, awkward_dir):
    sql = f"""WITH {TRIPS_CTE} SELECT pulocationid, pickup_hour, list(trip_duration_min) AS minutes
        FROM clean WHERE pulocationid IS NOT NULL GROUP BY ALL"""
    groups = {
        (g["pulocationid"], g["pickup_hour"]): g["minutes"]
        for g in run_duckdb_query(sql, awkward_dir)
    }
    for row in collect_rows(profile.approx_zone_hour_quartiles(spark, awkward_dir)):
        values = groups.pop((row["pulocationid"], row["pickup_hour"]))
        assert row["trips"] == len(values)
        estimates = {0.25: row["q1_min"], 0.5: row["median_min"], 0.75: row["q3_min"]}
        assert_within_rank_error(values, estimates, 0.01)
    assert not groups


def test_saved_report_matches_individual_job_results(spark, awkward_dir, out_dir):
    index = collect_by_key(
        report.trip_profile_report(spark, awkward_dir, out_dir), "report_name"
    )
    assert len(index) == 25 and all(entry["row_count"] for entry in index.values())
    report_dir = Path(out_dir, "profile", "v000001")
    assert all(
        row in (report_dir / "report.md").read_text()
        for row in ("| 7 | incomplete |", "| CMT |")
    )
    for name, sql in REPORT_STATEMENTS.items():
        stored = spark.read.parquet(str(report_dir / index[name]["section"] / name))
        assert_matches_sql(stored, sql, awkward_dir)
