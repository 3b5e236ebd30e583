"""Ordered data quality rules that separate valid trips from meter errors."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when

from tripclock.functions import clock
from tripclock.functions.labels import FLEX_FARE_PAYMENT, UNKNOWN_RATE
from tripclock.settings import FEATURES, TARGET, CleaningLimits

RULES = (
    "month",
    "negative_duration",
    "null_block",
    "duration",
    "distance",
    "passengers",
)
SEGMENTS = ("flex_fare", "unknown_rate", "standard")
ACCEPTED = "accepted"


def rule_condition(name: str, limits: CleaningLimits = CleaningLimits()) -> Column:
    """Return the predicate a trip must satisfy. A null result from a missing value counts as a failure."""
    match name:
        case "month":
            pickup = col("pickup_datetime")
            month = col("file_month")
            start = clock.month_start(month)
            end = clock.month_start(month, offset=1)
            return (pickup >= start if limits.keep_month_start else pickup > start) & (
                pickup < end
            )
        case "negative_duration":
            return col("dropoff_datetime") >= col("pickup_datetime")
        case "null_block":
            return col("passenger_count").isNotNull()
        case "duration":
            return col(TARGET).between(limits.min_minutes, limits.max_minutes)
        case "distance":
            miles = col("trip_distance")
            return (miles > limits.min_miles) & (miles <= limits.max_miles)
        case "passengers":
            return col("passenger_count").between(
                limits.min_passengers, limits.max_passengers
            )
    raise ValueError(
        f"unknown cleaning rule {name!r}; the rules are {', '.join(RULES)}"
    )


def filter_by_rules(
    trips: DataFrame, rules: Sequence[str], limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Keep the trips that pass all the named rules."""
    return trips.filter(
        reduce(operator.and_, [rule_condition(name, limits) for name in rules])
    )


def pushdown_predicate(limits: CleaningLimits, through: str = RULES[-1]) -> Column:
    """Build a pushdown predicate from the rules up to ``through`` that compare a source column with literals."""
    rules = [
        name
        for name in RULES[: RULES.index(through) + 1]
        if name in ("distance", "passengers")
    ]
    return reduce(
        operator.and_, [rule_condition(name, limits) for name in rules], lit(True)
    )


def with_duration(trips: DataFrame, filtered_on: bool = False) -> DataFrame:
    """Add ``trip_duration`` in seconds and ``trip_duration_min``, both signed and unrounded.

    Timestamp subtraction is the most expensive part of cleaning, and the optimizer inlines it into every
    comparison of a downstream filter. Setting ``filtered_on`` wraps it in a single-element ``explode``,
    so it is evaluated once per row while filters on other columns are still pushed down to the scan.
    """
    seconds = clock.duration_seconds(col("pickup_datetime"), col("dropoff_datetime"))
    duration_df = trips.withColumn(
        "trip_duration", explode(array(seconds)) if filtered_on else seconds
    )
    return duration_df.withColumn(TARGET, clock.duration_minutes(col("trip_duration")))


def clean_trips(
    trips: DataFrame,
    limits: CleaningLimits = CleaningLimits(),
    through: str = RULES[-1],
) -> DataFrame:
    """Add durations and apply the rules in order, up to and including ``through``."""
    rules = RULES[: RULES.index(through) + 1]
    return filter_by_rules(
        with_duration(trips, filtered_on="duration" in rules), rules, limits
    )


def filter_interim_trips(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Keep the trips that start in their source file's month and have a non-negative duration."""
    return clean_trips(trips, limits, through="negative_duration")


def with_outcome(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Add durations and ``outcome``: :data:`ACCEPTED` for an interim trip, otherwise the first rejection reason."""
    outcome = (
        when(isnull("trip_duration"), "missing_time")
        .when(~rule_condition("month", limits).eqNullSafe(True), "other_month")
        .when(~rule_condition("negative_duration"), "negative_duration")
    )
    return with_duration(trips).withColumn("outcome", outcome.otherwise(ACCEPTED))


def with_rules_passed(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Add durations and ``rules_passed``, the number of rules passed before the first failure.

    Use with :func:`passed_rules_through` to inspect the rows remaining after each rule in a single scan.
    """
    rules_passed = lit(len(RULES))
    for index in reversed(range(len(RULES))):
        rules_passed = when(
            rule_condition(RULES[index], limits), rules_passed
        ).otherwise(index)
    return with_duration(trips).withColumn("rules_passed", rules_passed)


def passed_rules_through(name: str) -> Column:
    """Return whether a row from :func:`with_rules_passed` passed all rules up to and including ``name``."""
    return col("rules_passed") > RULES.index(name)


def get_rejected_trips(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Return the full records that fail any rule, with the ``first_rule`` failed and a ``rules_broken`` count."""
    violations = [~rule_condition(name, limits).eqNullSafe(True) for name in RULES]
    rejection_cols = {
        "first_rule": coalesce(
            *[when(failed, name) for name, failed in zip(RULES, violations)]
        ),
        "rules_broken": reduce(
            operator.add, [failed.cast("int") for failed in violations]
        ),
    }
    return (
        with_duration(trips, filtered_on=True)
        .withColumns(rejection_cols)
        .filter("first_rule IS NOT NULL")
    )


def with_quality_segment(trips: DataFrame) -> DataFrame:
    """Add ``segment_name`` to flag trips whose meter data is known to be incomplete."""
    flex_fare, unknown_rate, standard = SEGMENTS
    segment = (
        when(col("payment_type") == FLEX_FARE_PAYMENT, flex_fare)
        .when(col("ratecodeid") == UNKNOWN_RATE, unknown_rate)
        .otherwise(standard)
    )
    return trips.withColumn("segment_name", segment)


def filter_labelled_reports(
    live_reports: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Keep the live reports usable for model evaluation: those with all features and a valid duration."""
    return filter_by_rules(
        live_reports.dropna(subset=list(FEATURES)), ["duration"], limits
    )


def deduplicate_trips(live_reports: DataFrame) -> DataFrame:
    """Deduplicate on ``trip_id``. Duplicates are identical, so apply filters first to reduce the shuffle."""
    return live_reports.dropDuplicates(["trip_id"])
