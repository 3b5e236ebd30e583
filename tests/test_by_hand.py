"""Check jobs against hand-computed results on small inputs, covering ties, nulls and boundary values."""

import math
from datetime import date, datetime, timedelta

from tests.builders import (
    AUGUST_START,
    JULY_START,
    NAN,
    ZONES,
    make_featured_trip,
    make_model_tables,
    make_raw_trip,
    make_saved_model,
)
from tests.comparing import assert_same_rows, collect_by_key, collect_rows
from tripclock.plans import (
    audit,
    evaluate,
    explain,
    monitor,
    prepare,
    profile,
    score,
    train,
)

NOON = datetime(2023, 1, 10, 12)
FEBRUARY = datetime(2023, 2, 10, 12)
VAL_DAY = JULY_START + timedelta(days=20)
TEST_DAY = JULY_START + timedelta(days=28)


def assert_rows(df, *expected):
    assert_same_rows(
        collect_rows(df), [dict(zip(df.columns, row, strict=True)) for row in expected]
    )


def test_cleaning_funnel_counts_each_row_under_first_failed_rule(spark, tables):
    trips = [
        make_raw_trip(datetime(2023, 1, 1), seconds=-5),
        make_raw_trip(None),
        make_raw_trip(seconds=-1, passenger_count=None),
        make_raw_trip(passenger_count=NAN, trip_distance=0.0),
        make_raw_trip(trip_distance=None, passenger_count=7),
        make_raw_trip(passenger_count=0, pulocationid=7),
        make_raw_trip(dolocationid=7),
        make_raw_trip(ratecodeid=NAN, pulocationid=3),
        make_raw_trip(dolocationid=3),
        make_raw_trip(seconds=7200, trip_distance=50.0),
    ]
    assert_rows(
        audit.cleaning_funnel(spark, tables(raw_trips=trips, zone_lookup=ZONES)),
        (1, "month", 2, 8, 80.0),
        (2, "negative_duration", 1, 7, 70.0),
        (3, "null_block", 1, 6, 60.0),
        (4, "duration", 0, 6, 60.0),
        (5, "distance", 1, 5, 50.0),
        (6, "passengers", 1, 4, 40.0),
        (7, "incomplete", 2, 2, 20.0),
    )


def test_threshold_counts_use_strict_comparisons_on_remaining_rows(spark, tables):
    trips = [make_raw_trip(seconds=seconds) for seconds in (-1, 0, 7201)] + [
        make_raw_trip(seconds=5, passenger_count=NAN)
    ]
    trips += [
        make_raw_trip(seconds=60, trip_distance=miles)
        for miles in (0.0, 100.0, 100.5, NAN)
    ]
    trips += [
        make_raw_trip(seconds=7200, passenger_count=count, fare_amount=-1.0)
        for count in (0, 7)
    ]
    trips += [
        make_raw_trip(trip_distance=50.0, fare_amount=fare)
        for fare in (-0.5, 0.0, 200.0, NAN)
    ]
    assert_rows(
        audit.threshold_counts(spark, tables(raw_trips=trips)),
        ("duration_negative", 14, 1, 100 / 14),
        ("duration_under_1", 12, 1, 100 / 12),
        ("duration_over_120", 12, 1, 100 / 12),
        ("distance_zero", 10, 1, 10.0),
        ("distance_over_50", 10, 2, 20.0),
        ("distance_over_100", 10, 1, 10.0),
        ("passengers_zero", 6, 1, 100 / 6),
        ("passengers_over_6", 6, 1, 100 / 6),
        ("fare_negative", 4, 1, 25.0),
        ("fare_zero", 4, 1, 25.0),
        ("fare_over_200", 4, 0, 0.0),
    )


def test_null_audit_counts_nan_but_not_empty_strings(spark, tables):
    trips = [
        make_raw_trip(tip_amount=NAN, vendorid=None),
        make_raw_trip(tip_amount=None, extra=NAN),
    ]
    trips += [
        make_raw_trip(store_and_fwd_flag=""),
        make_raw_trip(seconds=-1, mta_tax=None),
    ]
    assert_rows(
        audit.null_audit(spark, tables(raw_trips=trips)),
        ("tip_amount", 2, 66.67, 1, 4),
        ("extra", 1, 33.33, 2, 4),
        ("vendorid", 1, 33.33, 3, 4),
    )


def test_duplicate_detection_is_null_safe_and_case_sensitive(spark, tables):
    duplicates = [make_raw_trip(trip_distance=miles) for miles in (None, NAN, None)]
    case_variants = [make_raw_trip(store_and_fwd_flag=flag) for flag in ("N", "n")]
    data_dir = tables(
        raw_trips=[
            *duplicates,
            *case_variants,
            make_raw_trip(passenger_count=None),
            make_raw_trip(FEBRUARY),
        ]
    )
    assert_rows(
        audit.duplicate_counts(spark, data_dir),
        ("2023-01", 5, 2, 3),
        ("2023-02", 1, 0, 0),
    )
    assert_rows(
        audit.logical_duplicate_groups(spark, data_dir),
        (NOON, 1, None, 3, 1, duplicates[0]["trip_id"]),
        (NOON, 1, 2.0, 2, 2, case_variants[0]["trip_id"]),
    )


def test_zone_audits_handle_unknown_zones_and_blank_or_unused_boroughs(spark, tables):
    routes = [(None, 5), (999, 5), (5, 7), (6, 3), (3, 1)]
    data_dir = tables(
        raw_trips=[make_raw_trip(pulocationid=a, dolocationid=b) for a, b in routes],
        zone_lookup=ZONES,
    )
    assert_rows(
        audit.unmatched_zones(spark, data_dir),
        ("pickup", 5, 2, 1, 3),
        ("dropoff", 5, 0, 2, 2),
    )
    assert_rows(
        audit.borough_numbering(spark, data_dir),
        ("Centre", None, 0, 1),
        ("Isle", None, 0, 1),
        ("Unknown", 0, 1, 0),
        ("Évora", 1, 1, 1),
    )


def test_zone_target_encoding_is_out_of_fold(spark, tables):
    trip_specs = [
        (JULY_START, 10.0, 1),
        (JULY_START + timedelta(days=5), 20.0, 1),
        (JULY_START + timedelta(days=1), 60.0, 1),
    ]
    trip_specs += [
        (JULY_START + timedelta(days=2), 30.0, 4),
        (VAL_DAY, 99.0, 1),
        (TEST_DAY, 99.0, 9),
    ]
    trips = [
        make_featured_trip(*args, trip_id=i, pulocationid=zone)
        for i, (*args, zone) in enumerate(trip_specs)
    ]
    assert_rows(
        train.target_encode_zones(spark, tables(trip_features=trips)),
        (0, "train", 1, 60.0, 45.0),
        (1, "train", 1, 60.0, 45.0),
        (2, "train", 2, 15.0, 20.0),
        (3, "train", 3, 30.0, 30.0),
        (4, "val", None, 30.0, 30.0),
        (5, "test", None, 30.0, 30.0),
    )
    trips[2]["trip_duration_min"] = 90.0
    new_encodings = collect_by_key(
        train.target_encode_zones(spark, tables(trip_features=trips)),
        "trip_id",
        "pu_encoded",
    )
    assert new_encodings == {0: 90.0, 1: 90.0, 2: 15.0, 3: 40.0, 4: 40.0, 5: 37.5}


def test_percentile_limits_are_interpolated_per_month_and_inclusive(spark, tables):
    trip_specs = [(60, 70.0), (600, 70.0), (12_600, 1.0), (59, 500.0), (600, NAN)]
    trips = [
        make_raw_trip(seconds=seconds, trip_distance=miles, trip_id=i)
        for i, (seconds, miles) in enumerate(trip_specs)
    ]
    assert_rows(
        prepare.filter_by_percentile(
            spark,
            tables(raw_trips=[*trips, make_raw_trip(FEBRUARY, 60_000, trip_id=9)]),
        ),
        (0, "2023-01", 1.0, 70.0, 208.0, 70.0),
        (1, "2023-01", 10.0, 70.0, 208.0, 70.0),
        (9, "2023-02", 1000.0, 2.0, 1000.0, 2.0),
    )


def test_holiday_flag_uses_pickup_date_only(spark, tables):
    calendar = [{"holiday_date": date(2023, 1, 16), "holiday_name": None}] * 2
    trips = [
        make_raw_trip(datetime(2023, 1, day, 23, 55), trip_id=day) for day in (15, 16)
    ]
    assert_rows(
        prepare.flag_holiday_trips(
            spark, tables(raw_trips=trips, holiday_calendar=calendar)
        ),
        (15, date(2023, 1, 15), 0, 10.0),
        (16, date(2023, 1, 16), 1, 10.0),
    )


def test_rush_hours_are_six_slowest_with_ties_broken_by_earlier_hour(spark, tables):
    trips = [make_raw_trip(NOON.replace(hour=hour)) for hour in (3, 4, 5, 6, 7, 8, 20)]
    trips += [make_raw_trip(NOON.replace(hour=20), 1200), make_raw_trip(FEBRUARY)]
    assert_rows(
        profile.learn_rush_hours(spark, tables(raw_trips=trips)),
        ("2023-01", 20, 1, 2, 15.0, False),
        *[("2023-01", hour, hour - 1, 1, 10.0, hour == 7) for hour in (3, 4, 5, 6, 7)],
        ("2023-02", 12, 1, 1, 10.0, False),
    )


def test_leaderboard_selects_on_validation_split_and_breaks_ties_by_name(spark, tables):
    model_specs = [
        ("dummy_mean", "baseline", 20.0),
        ("b", "champion", 14.0),
        ("a", "challenger", 10.0),
    ]
    models = make_model_tables(
        *[
            make_saved_model(name, role, [(minutes, 1)])
            for name, role, minutes in model_specs
        ]
    )
    trips = [
        make_featured_trip(VAL_DAY, 10.0),
        make_featured_trip(VAL_DAY, 14.0),
        make_featured_trip(TEST_DAY, 20.0),
    ]
    assert_rows(
        evaluate.model_leaderboard(spark, tables(trip_features=trips, **models)),
        ("a", "val", 2, 2.0, math.sqrt(8), -1.0, -75.0, 1, True),
        ("b", "val", 2, 2.0, math.sqrt(8), -1.0, -75.0, 2, False),
        ("dummy_mean", "val", 2, 8.0, math.sqrt(68), -16.0, 0.0, 3, False),
        ("dummy_mean", "test", 1, 0.0, 0.0, None, None, 1, False),
        ("b", "test", 1, 6.0, 6.0, None, None, 2, False),
        ("a", "test", 1, 10.0, 10.0, None, None, 3, True),
    )


def test_score_raw_months_uses_champion_borough_ids(spark, tables):
    champion = make_saved_model(
        "by_borough", "champion", [("pu_borough_id", 2.5, (50.0, 1), (10.0, 1))]
    )
    trips = [
        make_raw_trip(NOON, 840, pulocationid=3),
        make_raw_trip(dolocationid=7),
        make_raw_trip(FEBRUARY, 900, pulocationid=3),
    ]
    trips.append(make_raw_trip(datetime(2023, 3, 2), ratecodeid=NAN))
    assert_rows(
        score.score_raw_months(
            spark,
            tables(raw_trips=trips, zone_lookup=ZONES, **make_model_tables(champion)),
        ),
        ("2023-01", 2, 1, 4.0, 0.0, False),
        ("2023-02", 1, 1, 5.0, 25.0, True),
        ("2023-03", 1, 0, None, None, False),
    )


def test_champion_checklist_with_four_decision_stumps(spark, tables):
    # A stump's attribution is its leaf value minus its mean: -4 or 12 for distance, -0.5 or 1.5 for
    # hour, -2 or 6 for the airport flag, and -0.25 or 0.75 for the rate code.
    trips = [
        make_featured_trip(JULY_START.replace(hour=hour)) for hour in (8, 8, 8, 17, 12)
    ]
    assert_rows(
        explain.explain_champion_checklist(
            spark, tables(trip_features=trips, **make_model_tables())
        ),
        (1, 1.0, 1.0, True, 5),
        (2, 3.0, 5.0, True, 5),
        (3, 0.5, -0.5, True, 5),
        (4, None, -0.25, False, 5),
        (5, 2.0, 0.2, True, 5),
        (6, 0.0, 0.5, True, 5),
    )


def test_daily_drift_uses_same_weekday_as_reference(spark, tables):
    friday = JULY_START + timedelta(weeks=5)
    codes = {"ratecodeid": 2, "pulocationid": 3}
    duplicate = make_featured_trip(
        friday, None, trip_distance=2.00005, dolocationid=3, **codes
    )
    live_trips = [
        duplicate,
        duplicate,
        make_featured_trip(friday, trip_distance=NAN),
        make_featured_trip(AUGUST_START),
    ]
    live_trips.append(
        make_featured_trip(
            friday + timedelta(weeks=1), trip_distance=3.0, passenger_count=2, **codes
        )
    )
    data_dir = tables(trip_features=[make_featured_trip()], live_trips=live_trips)
    assert_rows(
        monitor.daily_drift_share(spark, data_dir),
        (date(2022, 8, 1), 1, None, None, False),
        (date(2022, 8, 5), 1, 3, "dolocationid,pulocationid,ratecodeid", False),
        (
            date(2022, 8, 12),
            1,
            4,
            "passenger_count,pulocationid,ratecodeid,trip_distance",
            True,
        ),
    )
    scores_df = monitor.daily_drift_scores(spark, data_dir).filter(
        "pickup_date = DATE '2022-08-05' AND drift_score > 1e-6"
    )
    disjoint_scores = [
        (name, math.sqrt(math.log(2))) for name in ("dolocationid", *codes)
    ]
    assert_rows(
        scores_df.select("feature", "drift_score"),
        ("trip_distance", 0.05),
        *disjoint_scores,
    )


def test_error_by_segment_and_largest_errors(spark, tables):
    trip_specs = [(13.0, 2.0), (7.0, 2.9), (25.0, 5.0)]
    trips = [
        make_featured_trip(JULY_START, minutes, trip_id=i, trip_distance=miles)
        for i, (minutes, miles) in enumerate(trip_specs)
    ]
    data_dir = tables(trip_features=trips, **make_model_tables())
    assert_rows(
        evaluate.error_by_segment(spark, data_dir).filter(
            "column_name IN ('whole_miles', 'ratecodeid')"
        ),
        ("ratecodeid", 1, 3, 7 / 3, -1 / 3),
        ("whole_miles", 2, 2, 3.0, 0.0),
        ("whole_miles", 5, 1, 1.0, -1.0),
    )
    assert_rows(
        evaluate.largest_errors(spark, data_dir, top=1),
        (0, JULY_START, 2.0, 13.0, 10.0, 3.0),
    )


def test_report_delays_deduplicates_redelivered_reports(spark, tables):
    late = make_featured_trip(
        AUGUST_START, reported_at=AUGUST_START + timedelta(minutes=160)
    )
    live_trips = [
        make_featured_trip(AUGUST_START),
        late,
        late,
        make_featured_trip(AUGUST_START - timedelta(seconds=1)),
    ]
    assert_rows(
        monitor.report_delays(spark, tables(live_trips=live_trips)),
        (date(2022, 7, 25), 1, 60.0, 60.0, 60.0, 60.0),
        (date(2022, 8, 1), 2, 110.0, 155.0, 159.0, 160.0),
    )


def test_null_block_profile_counts_by_payment_type_and_vendor(spark, tables):
    null_block_trips = [
        make_raw_trip(passenger_count=n, payment_type=0, vendorid=vendor)
        for n, vendor in [(NAN, 1), (None, None)]
    ]
    trips = [
        *null_block_trips,
        make_raw_trip(),
        make_raw_trip(payment_type=None),
        make_raw_trip(seconds=-1, passenger_count=None),
    ]
    assert_rows(
        audit.null_block_profile(spark, tables(raw_trips=trips)),
        ("payment_type", True, 0, 2),
        ("payment_type", False, 1, 1),
        ("payment_type", False, None, 1),
        ("vendorid", True, 1, 1),
        ("vendorid", True, None, 1),
    )


def test_pickups_at_month_start_or_outside_file_month_are_dropped(spark, tables):
    month_start = datetime(2023, 1, 1)
    trips = [
        make_raw_trip(month_start),
        make_raw_trip(NOON),
        make_raw_trip(FEBRUARY, file_month="2023-01"),
        make_raw_trip(None),
    ]
    assert_rows(
        audit.out_of_month_audit(spark, tables(raw_trips=trips)),
        ("2023-01", "2023-01", 2, 1, month_start, NOON),
        ("2023-01", "2023-02", 1, 1, FEBRUARY, FEBRUARY),
        ("2023-01", None, 1, 1, None, None),
    )


def test_shortest_trip_breaks_ties_by_lowest_id(spark, tables):
    trips = [
        make_raw_trip(seconds=-2.5, trip_id=9),
        make_raw_trip(seconds=-2.5, trip_id=8, extra=NAN),
        make_raw_trip(trip_id=7),
    ]
    trips += [
        make_raw_trip(FEBRUARY, trip_id=6),
        make_raw_trip(FEBRUARY, -99, trip_id=5, file_month="2023-01"),
    ]
    shortest_df = audit.shortest_trip_per_month(spark, tables(raw_trips=trips))
    actual_df = shortest_df.select("file_month", "trip_id", "extra", "trip_duration")
    assert_rows(actual_df, ("2023-01", 8, None, -2.5), ("2023-02", 6, 0.0, 600.0))


def test_split_summary_has_one_row_per_non_empty_split(spark, tables):
    trips = [make_featured_trip(JULY_START, minutes) for minutes in (1.0, 4.0, 7.0)] + [
        make_featured_trip(TEST_DAY, 9.0)
    ]
    assert_rows(
        train.split_summary(spark, tables(trip_features=trips)),
        (
            "train",
            TEST_DAY - timedelta(days=14),
            3,
            75.0,
            4.0,
            4.0,
            3.0,
            1.0,
            7.0,
            math.log(2),
            math.log(8),
        ),
        (
            "test",
            TEST_DAY,
            1,
            25.0,
            9.0,
            9.0,
            None,
            9.0,
            9.0,
            math.log(10),
            math.log(10),
        ),
    )


def make_city_and_airport_trips() -> list[dict]:
    """Build two city trips and one airport trip, for which the stumps predict 10, 10 and 37 minutes.

    Each stump's attribution is -1/4 or +3/4 of the difference between its leaf values.
    """
    airport_features = {"trip_distance": 9.5, "is_airport_trip": 1, "ratecodeid": 2}
    city_trips = [
        make_featured_trip(TEST_DAY, 8.0, trip_id=2),
        make_featured_trip(TEST_DAY, 13.0, trip_id=1, trip_distance=2.9),
    ]
    return [
        *city_trips,
        make_featured_trip(
            TEST_DAY + timedelta(hours=17), 45.0, trip_id=3, **airport_features
        ),
    ]


def test_attributions_are_grouped_by_value_rate_hour_and_airport(spark, tables):
    data_dir = tables(
        trip_features=make_city_and_airport_trips(), **make_model_tables()
    )
    assert_rows(
        explain.attribution_dependence(spark, data_dir),
        ("trip_distance", 2, 2, -4.0, -4.0, -4.0),
        ("trip_distance", 9, 1, 12.0, 12.0, 12.0),
        ("pickup_hour", 0, 2, -0.5, -0.5, -0.5),
        ("pickup_hour", 17, 1, 1.5, 1.5, 1.5),
        ("ratecodeid", 1, 2, -0.25, -0.25, -0.25),
        ("ratecodeid", 2, 1, 0.75, 0.75, 0.75),
        ("dolocationid", 2, 3, 0.0, 0.0, 0.0),
    )
    by_rate_df = explain.attribution_by_rate_code(spark, data_dir)
    assert_rows(
        by_rate_df,
        (1, "Standard", 2, -0.25, 10.0, 10.5),
        (2, "JFK flat", 1, 0.75, 37.0, 45.0),
    )
    assert_rows(
        explain.attribution_by_hour(spark, data_dir),
        (0, 0, 2, -0.5, 10.5),
        (17, 1, 1, 1.5, 45.0),
    )
    assert_rows(
        explain.attribution_by_airport(spark, data_dir).filter("airport_rank <= 5"),
        ("trip_distance", 12.0, -4.0, 1, 2, 1),
        ("is_airport_trip", 6.0, -2.0, 1, 2, 2),
        ("pickup_hour", 1.5, -0.5, 1, 2, 3),
        ("ratecodeid", 0.75, -0.25, 1, 2, 4),
        ("dayofweek", 0.0, 0.0, 1, 2, 5),
    )


def test_residual_histogram_bins_and_model_reload_check(spark, tables):
    data_dir = tables(
        trip_features=make_city_and_airport_trips(), **make_model_tables()
    )
    histogram_df = evaluate.residual_histogram(spark, data_dir)
    assert histogram_df.count() == 100
    assert_rows(
        histogram_df.filter("trips > 0"), (0, -2.0, 1), (50, 3.0, 1), (99, 7.9, 1)
    )
    assert_rows(
        evaluate.model_reload_check(spark, data_dir),
        ("stumps", 12, False, 3, 19.0, 1, 10.0, 13.0, 3.0, 0),
    )


def test_daily_mae_counts_late_report_once_on_pickup_date(spark, tables):
    late = make_featured_trip(
        AUGUST_START, 17.0, reported_at=AUGUST_START + timedelta(days=3)
    )
    live_trips = [
        make_featured_trip(AUGUST_START, 7.0),
        late,
        late,
        make_featured_trip(AUGUST_START, 121.0),
    ]
    live_trips.append(make_featured_trip(AUGUST_START + timedelta(days=1), 12.0))
    assert_rows(
        monitor.daily_mae_degradation(
            spark, tables(live_trips=live_trips, **make_model_tables())
        ),
        (date(2022, 8, 1), 2, 5.0, 4.0, 25.0, True),
        (date(2022, 8, 2), 1, 2.0, 4.0, -50.0, False),
    )


def test_weekly_shift_attributes_feature_drift_but_not_concept_drift(spark, tables):
    longer = make_featured_trip(AUGUST_START, 26.0, trip_distance=9.0)
    slower = make_featured_trip(AUGUST_START + timedelta(days=13), 15.0)
    data_dir = tables(
        trip_features=[make_featured_trip(TEST_DAY, 10.0)],
        live_trips=[longer, slower, slower],
        **make_model_tables(),
    )
    shifts_df = explain.explain_weekly_shift(spark, data_dir)
    assert shifts_df.count() == 24
    assert_rows(
        shifts_df.filter("feature = 'trip_distance' OR attribution_shift != 0"),
        (date(2022, 8, 1), "trip_distance", 1, 12.0, 4.0, 16.0, 0.0),
        (date(2022, 8, 8), "trip_distance", 1, 4.0, 4.0, 0.0, 5.0),
    )
