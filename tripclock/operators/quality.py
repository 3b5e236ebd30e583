"""Data quality audits for trips: nulls, duplicates, suspicious values and rows dropped by cleaning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    when,
)

from tripclock.frames import create_local_df
from tripclock.functions.clock import calendar_month
from tripclock.functions.numeric import percent
from tripclock.operators import cleaning
from tripclock.operators.ranking import rank_by, get_min_row_per_group
from tripclock.operators.zones import enrich_zones
from tripclock.settings import TARGET, CleaningLimits
from tripclock.sources.schemas import INTERIM_TRIPS, TRIP_RECORD

# Records that match on these columns are probably duplicates of the same trip.
LOGICAL_KEY = ("pickup_datetime", "pulocationid", "trip_distance")

# Each entry is (check name, cleaning rule after which the check runs, SQL predicate).
SUSPICIOUS_VALUES = (
    ("duration_negative", "month", f"{TARGET} < 0"),
    ("duration_under_1", "null_block", f"{TARGET} < 1"),
    ("duration_over_120", "null_block", f"{TARGET} > 120"),
    ("distance_zero", "duration", "trip_distance = 0"),
    ("distance_over_50", "duration", "trip_distance > 50"),
    ("distance_over_100", "duration", "trip_distance > 100"),
    ("passengers_zero", "distance", "passenger_count = 0"),
    ("passengers_over_6", "distance", "passenger_count > 6"),
    ("fare_negative", "passengers", "fare_amount < 0"),
    ("fare_zero", "passengers", "fare_amount = 0"),
    ("fare_over_200", "passengers", "fare_amount > 200"),
)


def null_audit(df: DataFrame, columns: Sequence[str] = tuple(TRIP_RECORD)) -> DataFrame:
    """Rank the columns that contain nulls by null count."""
    counts = df.selectExpr(
        "count(*) AS all_rows", *[f"count_if({c} IS NULL) AS {c}" for c in columns]
    )
    null_counts = counts.unpivot("all_rows", None, "column_name", "null_count").filter(
        "null_count > 0"
    )
    return null_counts.select(
        "column_name",
        "null_count",
        F.round(percent(col("null_count"), col("all_rows")), 2).alias("null_pct"),
        rank_by(desc("null_count"), "column_name").alias("audit_rank"),
        F.sum("null_count").over(Window.partitionBy()).alias("missing_cells"),
    )


def null_block_profile(
    interim: DataFrame, marker: str = "passenger_count"
) -> DataFrame:
    """Count trips per payment type, split by whether ``marker`` is null, and per vendor where it is null."""
    counts = interim.groupBy(
        isnull(marker).alias("in_block"), "payment_type", "vendorid"
    ).count()
    return (
        counts.unpivot(["in_block", "count"], None, "column_name", "code_value")
        .filter("in_block OR column_name = 'payment_type'")
        .groupBy("column_name", "in_block", "code_value")
        .agg(F.sum("count").alias("trips"))
    )


def find_duplicate_groups(
    trips: DataFrame, keys: Sequence[str] = LOGICAL_KEY
) -> DataFrame:
    """Group by ``keys`` and return each group's ``trips``, ``distinct_records`` and ``first_trip_id``.

    Both steps use map-side aggregation, so a record duplicated millions of times causes no shuffle skew.
    """
    record_counts = trips.groupBy(*dict.fromkeys([*keys, *TRIP_RECORD])).agg(
        count("*").alias("copies"), F.min("trip_id").alias("trip_id")
    )
    return record_counts.groupBy(*keys).agg(
        F.sum("copies").alias("trips"),
        count("*").alias("distinct_records"),
        F.min("trip_id").alias("first_trip_id"),
    )


def duplicate_counts(trips: DataFrame) -> DataFrame:
    """Count exact and logical-key duplicates per month, excluding the first occurrence of each."""
    groups = find_duplicate_groups(trips, ["file_month", *LOGICAL_KEY])
    return groups.groupBy("file_month").agg(
        expr("sum(trips) AS trips"),
        expr("sum(trips - distinct_records) AS exact_duplicates"),
        expr("sum(trips - 1) AS logical_duplicates"),
    )


def threshold_counts(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count each of :data:`SUSPICIOUS_VALUES` among the rows remaining at its cleaning stage, in one scan."""
    flags = [expr(f"{predicate} AS {name}") for name, _, predicate in SUSPICIOUS_VALUES]
    flag_counts = (
        cleaning.with_rules_passed(trips, limits)
        .groupBy("rules_passed", *flags)
        .count()
    )
    struct_exprs = []
    for name, after_rule, _ in SUSPICIOUS_VALUES:
        stage_filter = f"rules_passed > {cleaning.RULES.index(after_rule)}"
        checked, hits = (
            f"coalesce(sum(IF({cond}, count, 0)), 0)"
            for cond in (stage_filter, f"{stage_filter} AND {name}")
        )
        struct_exprs.append(
            f"struct('{name}' AS rule_name, {checked} AS checked, {hits} AS hits)"
        )
    counts = flag_counts.selectExpr(
        f"array({', '.join(struct_exprs)}) AS rules"
    ).select(inline("rules"))
    return counts.withColumn("hit_pct", percent(col("hits"), col("checked")))


def cleaning_funnel(
    trips: DataFrame, zones: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count dropped rows by the first cleaning rule they fail, in one scan.

    The last step, 'incomplete', counts the clean trips for which a feature cannot be derived.
    """
    steps = create_local_df(
        trips.sparkSession,
        list(enumerate([*cleaning.RULES, "incomplete"], start=1)),
        "step_no int, rule_name string",
    )
    counts = (
        enrich_zones(cleaning.with_rules_passed(trips, limits), zones)
        .groupBy(
            "rules_passed",
            "pu_borough",
            "do_borough",
            isnotnull("ratecodeid").alias("rated"),
        )
        .count()
    )
    global_window = Window.partitionBy()
    is_clean = cleaning.passed_rules_through(cleaning.RULES[-1])
    encoded_boroughs = collect_set(when(is_clean, col("pu_borough"))).over(
        global_window
    )
    is_complete = (
        col("rated")
        & isnotnull("pu_borough")
        & array_contains(encoded_boroughs, col("do_borough"))
    )
    removal_step = when(is_clean & is_complete, None).otherwise(col("rules_passed") + 1)
    step_counts = (
        counts.withColumn("step_no", removal_step)
        .groupBy("step_no")
        .agg(F.sum("count").alias("removed"))
    )
    # Retained rows have a null step_no. They count towards the total and are filtered out at the end.
    total_rows = F.sum("removed").over(global_window)
    remaining = total_rows - F.sum("removed").over(
        Window.orderBy(asc_nulls_last("step_no"))
    )
    return (
        steps.join(step_counts, "step_no", "full")
        .fillna(0, "removed")
        .withColumns(
            {"remaining": remaining, "retained_pct": percent(remaining, total_rows)}
        )
        .filter("step_no IS NOT NULL")
    )


def out_of_month_audit(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count total trips and trips dropped by the month rule, per file month and actual pickup month."""
    pickup_month = calendar_month(col("pickup_datetime")).alias("pickup_month")
    return trips.groupBy("file_month", pickup_month).agg(
        count("*").alias("trips"),
        (count("*") - count_if(cleaning.rule_condition("month", limits))).alias(
            "dropped"
        ),
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    )


def shortest_trips(in_month: DataFrame) -> DataFrame:
    """Return the full record with the minimum (usually negative) duration in each month."""
    return get_min_row_per_group(
        in_month.selectExpr(*INTERIM_TRIPS), ["file_month"], "trip_duration"
    )
