"""Ranking helpers: row numbers for reports, top-N rows and the minimum row per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, row_number, struct

from tripclock.frames import attach_group_stats


def rank_by(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number in the given order. Meant for aggregated reports, not trip-level data."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def get_top_rows(trips: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``n`` trips in the given order without a full sort, breaking ties by lowest ``trip_id``."""
    return trips.orderBy(*order_by, "trip_id").limit(n)


def get_earliest_trips(trips: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` trips by pickup time."""
    return get_top_rows(trips, n, "pickup_datetime")


def get_min_row_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the full row with each group's minimum ``value_col``, breaking ties by lowest ``trip_id``.

    A column-pruned first scan finds the minimum, so wide rows are compared only when they tie.
    """
    min_values = df.groupBy(*keys).agg(F.min(value_col).alias("smallest"))
    min_rows = attach_group_stats(df, min_values, keys).filter(
        col(value_col) == col("smallest")
    )
    row_struct = struct(*[name for name in df.columns if name not in keys])
    return (
        min_rows.groupBy(*keys)
        .agg(min_by(row_struct, "trip_id").alias("row"))
        .select(*keys, "row.*")
    )
