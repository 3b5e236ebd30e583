"""Feature engineering for clean trips, using only information available at pickup time."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tripclock.frames import MissingColumnsError, broadcast_if_small
from tripclock.functions import clock
from tripclock.operators.zones import enrich_zones
from tripclock.settings import FEATURES, RUSH_HOURS
from tripclock.sources.schemas import PROCESSED_TRIPS, conform


def with_calendar(
    trips: DataFrame, rush_hours: Sequence[int] = RUSH_HOURS
) -> DataFrame:
    """Add the pickup hour, day of week (Monday is 0), and weekend and rush-hour flags."""
    hour = F.hour("pickup_datetime")
    weekday = F.weekday("pickup_datetime")
    return trips.withColumns(
        {
            "pickup_hour": hour,
            "dayofweek": weekday,
            "is_weekend": clock.is_weekend(weekday),
            "is_rush_hour": clock.is_rush_hour(hour, rush_hours),
        }
    )


def with_holiday_flag(trips: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``pickup_date`` and ``is_holiday``. Holiday dates are deduplicated to avoid join fan-out."""
    holidays = calendar.selectExpr(
        "holiday_date AS pickup_date", "1 AS is_holiday"
    ).distinct()
    trips_with_date = trips.withColumn(
        "pickup_date", clock.calendar_date(col("pickup_datetime"))
    )
    return trips_with_date.join(
        broadcast_if_small(holidays), "pickup_date", "left"
    ).fillna(0, "is_holiday")


def derive_features(
    clean: DataFrame,
    zones: DataFrame | None,
    boroughs: Sequence[str] = (),
    rush_hours: Sequence[int] = RUSH_HOURS,
) -> DataFrame:
    """Return one row per clean trip with its keys, features and label; features may still be null.

    Fare, payment and dropoff time columns are excluded to prevent target leakage. Without
    ``zones``, borough ids are omitted and ``is_airport_trip`` is always 0.
    """
    if zones is None:
        warnings.warn(
            "no zone lookup was given, so the borough features are skipped",
            stacklevel=2,
        )
        enriched = clean.withColumn("is_airport_trip", lit(0))
    else:
        enriched = enrich_zones(clean, zones, boroughs)
    return conform(
        with_calendar(enriched, rush_hours), PROCESSED_TRIPS, add_absent=False
    )


def drop_incomplete_rows(features_df: DataFrame) -> DataFrame:
    """Drop rows with a missing feature from the output of :func:`derive_features`.

    Only columns not already validated by the cleaning rules are checked.
    """
    nullable_columns = (
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "pu_borough_id",
        "do_borough_id",
    )
    return features_df.dropna(
        subset=[name for name in features_df.columns if name in nullable_columns]
    )


def get_available_features(
    trips: DataFrame, requested: Sequence[str] = FEATURES
) -> tuple[str, ...]:
    """Return the requested features present in ``trips``, in order; skip the rest with a warning."""
    available = set(trips.columns)
    missing = [name for name in requested if name not in available]
    if len(missing) == len(requested):
        raise MissingColumnsError(
            f"the table has none of the features {', '.join(requested)}"
        )
    if missing:
        warnings.warn(
            f"skipping features that the table lacks: {', '.join(missing)}",
            stacklevel=2,
        )
    return tuple(name for name in requested if name in available)
