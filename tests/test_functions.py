"""Tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit
from tripclock.frames import create_local_df
from tripclock.functions import clock, numeric
from tripclock.functions.labels import RATE_LABELS, decode_labels
from tripclock.settings import MonitorSettings


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a single-column expression to a list of values."""

    def evaluate_expr(expr_fn, values, data_type="double"):
        df = create_local_df(spark, [[value] for value in values], f"x {data_type}")
        return [row[0] for row in df.select(expr_fn(col("x"))).collect()]

    return evaluate_expr


def test_duration_ignores_dst_transition(evaluate):
    start = datetime(2023, 3, 12, 1, 30)
    ends = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12, 3, 30, 0, 1),
        datetime(1923, 3, 12, 1, 30),
    ]
    actual = evaluate(
        lambda end: clock.duration_seconds(clock.timestamp_ntz_literal(start), end),
        ends,
        "timestamp_ntz",
    )
    assert actual == [(end - start).total_seconds() for end in ends]


def test_windows_align_to_midnight_and_weeks_start_on_monday(evaluate):
    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12, 6),
        datetime(2023, 3, 13, 23, 59),
    ]
    window_starts = evaluate(
        lambda ts: clock.window_start(ts, 6), timestamps, "timestamp_ntz"
    )
    assert window_starts == [
        datetime(2023, 3, 12),
        datetime(2023, 3, 12, 6),
        datetime(2023, 3, 13, 18),
    ]
    week_starts = evaluate(clock.week_start, timestamps, "timestamp_ntz")
    assert week_starts == [date(2023, 3, 6), date(2023, 3, 6), date(2023, 3, 13)]


def test_window_hours_must_divide_24():
    with pytest.raises(ValueError, match="divide 24"):
        MonitorSettings(window_hours=5)


def test_clip_preserves_nulls(evaluate):
    assert evaluate(lambda x: numeric.clip(x, 1, 120), [0.5, 7.0, 500.0, None]) == [
        1,
        7,
        120,
        None,
    ]


def test_bucketize_includes_lower_bound_and_excludes_upper_bound(evaluate):
    actual = evaluate(
        lambda x: numeric.bucketize(x, [0, 1, 120]),
        [-0.1, 0.0, 1.0, 119.9, 120.0, 1e9, None],
    )
    assert actual == [None, 0, 1, 1, 2, 2, None]


def test_percent_change_from_zero_is_null(evaluate):
    assert evaluate(lambda base: numeric.pct_change(lit(23.0), base), [20.0, 0.0]) == [
        15.0,
        None,
    ]


def test_log_target_round_trip(evaluate):
    actual = evaluate(
        lambda x: numeric.log_target(numeric.log_target(x), inverse=True), [1.0, 120.0]
    )
    assert actual == pytest.approx([1.0, 120.0])


def test_unknown_codes_get_the_default_label(evaluate):
    actual = evaluate(
        lambda code: decode_labels(code, RATE_LABELS, "Other"), [2.0, 7.0, None]
    )
    assert actual == ["JFK flat", "Other", "Other"]
