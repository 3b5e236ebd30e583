"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

These functions are independent of the session time zone, so daylight saving transitions never affect
trip durations or pickup times. That rules out ``timestampdiff``, ``date_trunc`` and ``date_format``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    lit,
    make_dt_interval,
    rint,
    timestamp_seconds,
    trunc,
)

from tripclock.settings import RUSH_HOURS


def timestamp_ntz_literal(moment: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal; ``lit`` alone would interpret it in the system time zone."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")


def as_utc_timestamp(moment: Column) -> Column:
    """Interpret the timestamp as UTC, for watermarks, which do not support ``timestamp_ntz``."""
    epoch_seconds = (moment - timestamp_ntz_literal(datetime(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return timestamp_seconds(epoch_seconds)


def duration_seconds(start: Column, end: Column) -> Column:
    """Return the signed duration from ``start`` to ``end`` in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def duration_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes without rounding."""
    return seconds / 60


def seconds_to_microseconds(seconds: Column) -> Column:
    """Convert seconds to whole microseconds so that quartile arithmetic is exact."""
    return rint(seconds * 1e6)


def month_start(month: Column, offset: int = 0) -> Column:
    """Return the start timestamp of a 'YYYY-MM' month, shifted by ``offset`` months."""
    first_day = month.try_cast("date")
    return (add_months(first_day, offset) if offset else first_day).cast(
        "timestamp_ntz"
    )


def calendar_date(moment: Column) -> Column:
    """Return the date part of the timestamp."""
    return moment.cast("date")


def calendar_month(moment: Column) -> Column:
    """Return the month as 'YYYY-MM'."""
    return calendar_date(moment).cast("string").substr(1, 7)


def week_start(moment: Column) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(calendar_date(moment), "week")


def window_start(moment: Column, hours: int) -> Column:
    """Return the start of the tumbling window of ``hours`` hours, aligned to midnight."""
    hour = F.hour(moment)
    midnight = calendar_date(moment).cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour - hour % hours)


def is_weekend(dayofweek: Column) -> Column:
    """Return 1 for Saturday and Sunday and 0 for weekdays, where Monday is day 0."""
    return (dayofweek >= 5).cast("int")


def is_rush_hour(hour: Column, rush_hours: Sequence[int] = RUSH_HOURS) -> Column:
    """Return 1 for rush hours and 0 for other hours, on any day including weekends."""
    return hour.isin(*rush_hours).cast("int")
