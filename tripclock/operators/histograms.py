"""Histograms and range distributions that include empty bins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from tripclock.frames import attach_group_stats, create_local_df
from tripclock.functions.numeric import bucketize, percent


def compute_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, bins: int | Column
) -> DataFrame:
    """Count rows in equal-width bins from each group's min to its max; the last bin includes the max.

    Returns the keys, ``bin_no``, ``bin_start`` and ``trips``. ``bins`` may be an expression over the
    keys. The input is scanned twice, and only bounds and bin counts are shuffled.
    """
    values = df.select(*keys, value_col).filter(col(value_col).isNotNull())
    min_value = F.min(value_col)
    max_value = F.max(value_col)
    padding = when(min_value == max_value, 0.5).otherwise(0.0)
    bounds = values.groupBy(*keys).agg(
        (min_value - padding).alias("lo"),
        (max_value + padding).alias("hi"),
        lit(bins).alias("bins"),
    )
    group_keys = [*keys, "lo", "hi", "bins"]
    bin_expr = f"CAST(least(bins - 1, floor(bins * ({value_col} - lo) / (hi - lo))) AS int) AS bin_no"
    counts = (
        attach_group_stats(values, bounds, keys)
        .groupBy(*group_keys, expr(bin_expr))
        .count()
    )
    count_maps = counts.groupBy(*group_keys).agg(
        map_from_entries(collect_list(struct("bin_no", "count"))).alias("filled")
    )
    return count_maps.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin_no"
    ).selectExpr(
        *keys,
        "bin_no",
        "lo + bin_no * (hi - lo) / bins AS bin_start",
        "coalesce(filled[bin_no], 0) AS trips",
    )


def compute_range_distribution(
    df: DataFrame, value_col: str, lower_edges: Sequence[int]
) -> DataFrame:
    """Compute the row count and ``share_pct`` per left-closed range; the last has no ``upper`` bound."""
    ranges = create_local_df(
        df.sparkSession,
        [
            (i, *bounds)
            for i, bounds in enumerate(zip(lower_edges, [*lower_edges[1:], None]))
        ],
        "bucket_no int, lower int, upper int",
    )
    counts = df.groupBy(
        bucketize(col(value_col), lower_edges).alias("bucket_no")
    ).count()
    trip_count = coalesce("count", lit(0))
    share_pct = F.round(
        percent(trip_count, F.sum(trip_count).over(Window.partitionBy())), 2
    )
    return ranges.join(counts, "bucket_no", "left").select(
        *ranges.columns, trip_count.alias("trips"), share_pct.alias("share_pct")
    )
