"""Exploratory data profiling: duration, distance and fare distributions, and drivers of duration.

Arguments are named for the pipeline stage they expect: ``trips`` are typed records, ``clean`` trips
have passed every cleaning rule, and ``enriched`` trips are clean trips joined to the zone lookup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    hour,
    lpad,
    make_dt_interval,
    weekday,
    when,
)

from tripclock.frames import create_local_df
from tripclock.functions import clock
from tripclock.functions.labels import (
    PAYMENT_LABELS,
    RATE_LABELS,
    VENDOR_LABELS,
    WEEKDAY_LABELS,
    decode_labels,
)
from tripclock.functions.numeric import clip, percent
from tripclock.operators.cleaning import (
    clean_trips,
    rule_condition,
    passed_rules_through,
    with_rules_passed,
)
from tripclock.operators.correlation import correlate, lower_triangle_pairs
from tripclock.operators.features import with_calendar
from tripclock.operators.histograms import compute_histogram, compute_range_distribution
from tripclock.operators.quantiles import (
    compute_box_stats,
    describe,
    compute_bucketed_quantiles,
)
from tripclock.operators.ranking import rank_by
from tripclock.operators.sampling import sample_exactly
from tripclock.operators.zones import enrich_zones, get_pickup_boroughs
from tripclock.settings import RUSH_HOURS, SEED, TARGET, CleaningLimits

DURATION_RANGES = (0, 1, 5, 10, 30, 60, 120, 180)
TAIL_QUANTILES = {
    "p01": 0.01,
    "p05": 0.05,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}
HISTOGRAM_BINS = {
    "duration": 300,
    "duration_clipped": 180,
    "distance": 150,
    "zero_distance_duration": 60,
    "fare": 100,
}
SAMPLE_SIZES = {"distance": 30_000, "fare": 30_000, "overall": 40_000}
CORRELATED_COLUMNS = (
    "trip_distance",
    "passenger_count",
    "ratecodeid",
    "pickup_hour",
    "dayofweek",
    TARGET,
    "is_airport_trip",
    "pu_borough_id",
    "do_borough_id",
)
_DURATION_STATISTICS = {"trips": "count", "median_min": 0.5, "mean_min": "mean"}


def pickup_time_summary(in_month: DataFrame) -> DataFrame:
    """Compute each month's first and last pickup time, plus the quartiles and mean in whole seconds."""
    month_start = clock.month_start(col("file_month"))
    offset_micros = clock.seconds_to_microseconds(
        clock.duration_seconds(month_start, col("pickup_datetime"))
    )
    quartiles = {"q1_pickup": 0.25, "median_pickup": 0.5, "q3_pickup": 0.75}
    offsets_df = in_month.withColumn("micros", offset_micros)
    offset_stats = compute_bucketed_quantiles(
        offsets_df, ["file_month"], "micros", quartiles, bucket_width=300_000_000
    )

    def offset_to_timestamp(seconds_expr: str) -> Column:
        return month_start + make_dt_interval(secs=F.expr(seconds_expr))

    return offset_stats.select(
        "file_month",
        col("value_count").alias("trips"),
        offset_to_timestamp("min_value * 0.000001").alias("first_pickup"),
        *[
            offset_to_timestamp(f"floor({name}) DIV 1000000").alias(name)
            for name in quartiles
        ],
        offset_to_timestamp("max_value * 0.000001").alias("last_pickup"),
        offset_to_timestamp("value_sum DIV value_count DIV 1000000").alias(
            "mean_pickup"
        ),
    )


def measure_percentiles(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Summarise duration and distance just before their cleaning rules apply, and fare on clean trips."""
    preceding_rules = {
        TARGET: "null_block",
        "trip_distance": "duration",
        "fare_amount": "passengers",
    }
    measures = with_rules_passed(trips, limits).select(
        *[
            when(passed_rules_through(rule), col(name)).alias(name)
            for name, rule in preceding_rules.items()
        ]
    )
    statistics = {
        "value_count": "count",
        "mean_value": "mean",
        "stddev_value": "stddev",
        "min_value": "min",
        **TAIL_QUANTILES,
        "p9999": 0.9999,
        "max_value": "max",
    }
    long_df = measures.unpivot([], None, "measure_name", "amount")
    summary = describe(long_df, ["measure_name"], "amount", statistics)
    measure_names = create_local_df(
        trips.sparkSession, [[name] for name in preceding_rules], "measure_name string"
    )
    return measure_names.join(summary, "measure_name", "left").fillna(0, "value_count")


def summarise_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each given numeric column."""
    statistics = {
        "value_count": "count",
        "mean_value": "mean",
        "stddev_value": "stddev",
        "min_value": "min",
        "q1_value": 0.25,
        "median_value": 0.5,
        "q3_value": 0.75,
        "max_value": "max",
    }
    long_df = df.unpivot([], list(columns), "column_name", "amount")
    return describe(long_df, ["column_name"], "amount", statistics)


def duration_by_flag(enriched: DataFrame) -> DataFrame:
    """Compute trip share and duration statistics per store-and-forward flag and per airport flag."""
    flags = enriched.selectExpr(TARGET, "store_and_fwd_flag", "string(is_airport_trip)")
    statistics = {
        "mean_min": "mean",
        "stddev_min": "stddev",
        "shortest_min": "min",
        "q1_min": 0.25,
        "median_min": 0.5,
        "q3_min": 0.75,
        "longest_min": "max",
    }
    keys = ["flag_name", "flag_value"]
    summary = describe(
        flags.unpivot(TARGET, None, *keys),
        keys,
        TARGET,
        {"trips": "count", **statistics},
    )
    share_pct = percent(
        col("trips"), F.sum("trips").over(Window.partitionBy("flag_name"))
    )
    return summary.select(
        *keys, "trips", share_pct.alias("share_pct"), *statistics
    ).dropna(subset=keys)


def code_frequencies(
    trips: DataFrame, zones: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Rank each categorical column's values by frequency; passenger counts are taken before their rule applies."""
    enriched = enrich_zones(clean_trips(trips, limits, through="distance"), zones)
    string_exprs = {
        name: f"string(bigint({name}))"
        for name in ("ratecodeid", "vendorid", "payment_type")
    }
    string_exprs |= {
        name: name for name in ("store_and_fwd_flag", "pu_borough", "pu_service_zone")
    }
    counts = enriched.groupBy("passenger_count", *string_exprs).count()
    codes = counts.withColumn(
        "is_clean", rule_condition("passengers", limits)
    ).selectExpr(
        "count",
        "string(bigint(passenger_count)) AS passenger_count",
        *[
            f"IF(is_clean, {expr}, NULL) AS {name}"
            for name, expr in string_exprs.items()
        ],
    )
    rank = rank_by(desc("trips"), "code_value", within=["column_name"])
    return (
        codes.unpivot("count", None, "column_name", "code_value")
        .filter("code_value IS NOT NULL")
        .groupBy("column_name", "code_value")
        .agg(F.sum("count").alias("trips"))
        .withColumn("frequency_rank", rank)
    )


def duration_ranges(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Count trips per duration range before the duration limits apply."""
    partially_cleaned = clean_trips(trips, limits, through="null_block")
    ranges = compute_range_distribution(partially_cleaned, TARGET, DURATION_RANGES)
    return ranges.withColumnsRenamed({"lower": "lower_min", "upper": "upper_min"})


def measure_histograms(
    trips: DataFrame, limits: CleaningLimits = CleaningLimits()
) -> DataFrame:
    """Compute each histogram in :data:`HISTOGRAM_BINS` at the cleaning stage where its measure is profiled."""
    minutes = col(TARGET)
    miles = col("trip_distance")
    measures = with_rules_passed(trips, limits).select(
        when(passed_rules_through("null_block"), minutes).alias("duration"),
        when(passed_rules_through("null_block"), clip(minutes, 0, 180)).alias(
            "duration_clipped"
        ),
        when(passed_rules_through("duration"), clip(miles, 0, 30)).alias("distance"),
        when(passed_rules_through("duration") & (miles == 0), minutes).alias(
            "zero_distance_duration"
        ),
        when(passed_rules_through("passengers"), clip(col("fare_amount"), 0, 80)).alias(
            "fare"
        ),
    )
    long_df = measures.unpivot([], None, "histogram_name", "amount")
    bins = decode_labels(col("histogram_name"), HISTOGRAM_BINS)
    return compute_histogram(long_df, ["histogram_name"], "amount", bins)


def segment_histograms(enriched: DataFrame, bins: int = 60) -> DataFrame:
    """Compute duration histograms for vendors 1 and 2 (clipped to 60 minutes) and per airport flag."""
    keys = ["column_name", "code_value"]
    segments = enriched.selectExpr(
        TARGET,
        "int(IF(vendorid IN (1, 2), vendorid, NULL)) AS vendorid",
        "is_airport_trip",
    ).unpivot(TARGET, None, *keys)
    minutes = col(TARGET)
    clipped_minutes = when(
        col("column_name") == "vendorid", clip(minutes, 0, 60)
    ).otherwise(minutes)
    return compute_histogram(
        segments.dropna().withColumn(TARGET, clipped_minutes), keys, TARGET, bins
    )


def duration_box_stats(enriched: DataFrame) -> DataFrame:
    """Compute box plot statistics of duration per rate type and per pickup borough."""
    keys = ["grouped_by", "group_name"]
    micros = clock.seconds_to_microseconds(col("trip_duration")).alias("micros")
    long_df = enriched.select(micros, _rate_label(), "pu_borough").unpivot(
        "micros", None, *keys
    )
    aliases = {
        "whisker_low": "whisker_low",
        "q1": "q1_min",
        "median": "median_min",
        "q3": "q3_min",
        "whisker_high": "whisker_high",
    }
    minute_exprs = [
        f"{statistic} / 1e6 / 60 AS {alias}" for statistic, alias in aliases.items()
    ]
    box_stats = compute_box_stats(
        long_df.filter("group_name IS NOT NULL"), keys, "micros"
    )
    return box_stats.selectExpr(*keys, "trips", *minute_exprs, "outliers")


def scatter_samples(clean: DataFrame, seed: int = SEED) -> DataFrame:
    """Sample trips for plotting duration against distance (up to 30), fare (up to 100) and hour."""
    plot_columns = ["trip_id", "trip_distance", "fare_amount", "pickup_hour", TARGET]
    eligible = (
        with_calendar(clean)
        .selectExpr(
            *plot_columns,
            "trip_distance <= 30 AS distance",
            "fare_amount > 0 AND fare_amount <= 100 AS fare",
            "true AS overall",
        )
        .unpivot(plot_columns, None, "sample_name", "is_eligible")
        .filter("is_eligible")
        .select("sample_name", *plot_columns)
    )
    sample_size = decode_labels(col("sample_name"), SAMPLE_SIZES)
    return sample_exactly(eligible, sample_size, ["sample_name"], seed=seed)


def rate_code_stats(clean: DataFrame) -> DataFrame:
    """Compute trip count and median and mean duration per rate type."""
    stats = describe(
        clean.select(_rate_label(), TARGET),
        ["rate_label"],
        TARGET,
        _DURATION_STATISTICS,
    )
    return stats.withColumn("volume_rank", rank_by(desc("trips"), "rate_label"))


def vendor_stats(clean: DataFrame) -> DataFrame:
    """Compute trip count and median and mean duration per meter vendor name, excluding unmapped codes."""
    vendor_trips = clean.select(
        decode_labels(col("vendorid"), VENDOR_LABELS).alias("vendor"), TARGET
    ).dropna()
    return describe(vendor_trips, ["vendor"], TARGET, _DURATION_STATISTICS)


def duration_by_group(clean: DataFrame) -> DataFrame:
    """Compute trip count and median and mean duration per value of each candidate feature."""
    candidate_features = (
        "passenger_count",
        "vendorid",
        "payment_type",
        "pickup_hour",
        "dayofweek",
        "is_weekend",
        "is_rush_hour",
    )
    keys = ["column_name", "code_value"]
    codes = with_calendar(clean).selectExpr(
        TARGET, *[f"bigint({c}) AS {c}" for c in candidate_features]
    )
    long_df = codes.unpivot(TARGET, None, *keys).filter("code_value IS NOT NULL")
    payment_label = decode_labels(col("code_value"), PAYMENT_LABELS)
    label = when(col("column_name") == "payment_type", payment_label).alias(
        "payment_label"
    )
    return describe(long_df, keys, TARGET, _DURATION_STATISTICS).select(
        *keys, label, *_DURATION_STATISTICS
    )


def pickup_borough_stats(enriched: DataFrame) -> DataFrame:
    """Compute trip count and duration statistics per non-null pickup borough."""
    borough_trips = enriched.filter("pu_borough IS NOT NULL")
    stats = describe(
        borough_trips,
        ["pu_borough"],
        TARGET,
        {**_DURATION_STATISTICS, "stddev_min": "stddev"},
    )
    return stats.withColumn("volume_rank", rank_by(desc("trips"), "pu_borough"))


def volume_by_time(clean: DataFrame) -> DataFrame:
    """Count trips per hour of day, weekday and date, rolled up from one aggregation by date and hour."""
    pickup = col("pickup_datetime")
    hourly_counts = clean.groupBy(
        clock.calendar_date(pickup).alias("day"), hour(pickup).alias("hour")
    ).count()
    time_units = hourly_counts.select(
        "count",
        lpad(col("hour").cast("string"), 2, "0").alias("hour"),
        decode_labels(weekday("day"), WEEKDAY_LABELS).alias("weekday"),
        col("day").cast("string").alias("date"),
    )
    long_df = time_units.unpivot("count", None, "time_unit", "time_value")
    return long_df.groupBy("time_unit", "time_value").agg(F.sum("count").alias("trips"))


def hour_weekday_medians(clean: DataFrame) -> DataFrame:
    """Pivot median minutes into a congestion table with one row per hour and one column per weekday."""
    medians = describe(
        with_calendar(clean), ["pickup_hour", "dayofweek"], TARGET, {"median": 0.5}
    )
    weekday_exprs = [
        F.expr(f"max(IF(dayofweek = {day}, median, NULL)) AS {label.lower()}_min")
        for day, label in WEEKDAY_LABELS.items()
    ]
    return medians.groupBy("pickup_hour").agg(*weekday_exprs)


def airport_hourly_medians(enriched: DataFrame) -> DataFrame:
    """Compute median duration per hour for airport and non-airport trips."""
    keys = ["is_airport_trip", "pickup_hour"]
    return describe(
        with_calendar(enriched), keys, TARGET, {"trips": "count", "median_min": 0.5}
    )


def find_slowest_hours(clean: DataFrame, top_n: int = len(RUSH_HOURS)) -> DataFrame:
    """Return each month's ``top_n`` hours by median duration, flagging those in the fixed rush hours."""
    keys = ["file_month", "pickup_hour"]
    hourly_stats = describe(
        with_calendar(clean), keys, "trip_duration", {"trips": "count", "seconds": 0.5}
    )
    return hourly_stats.select(
        *keys,
        rank_by(desc("seconds"), "pickup_hour", within=["file_month"]).alias(
            "peak_rank"
        ),
        "trips",
        clock.duration_minutes(col("seconds")).alias("median_min"),
        col("pickup_hour").isin(*RUSH_HOURS).alias("is_fixed_rush"),
    ).filter(col("peak_rank") <= top_n)


def correlation_matrix(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the lower triangle of the correlation matrix for :data:`CORRELATED_COLUMNS`."""
    enriched = enrich_zones(clean, zones, get_pickup_boroughs(clean, zones))
    return correlate(with_calendar(enriched), lower_triangle_pairs(CORRELATED_COLUMNS))


def target_correlations(processed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank features by their signed correlation with the duration."""
    rank = rank_by(desc_nulls_last("pearson_r"), "row_name")
    return correlate(processed, [(name, TARGET) for name in features]).select(
        col("row_name").alias("feature"), "pearson_r", rank.alias("correlation_rank")
    )


def _rate_label() -> Column:
    return decode_labels(col("ratecodeid"), RATE_LABELS, "Other").alias("rate_label")
