"""Exact descriptive statistics, including quantiles, for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. Here rows are
pre-aggregated to counts per value, which collapses repeated values before the shuffle. The counts
are ranked with :func:`with_running_totals`, and every statistic is a plain aggregate over those ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    percentile_approx,
    when,
)

from tripclock.frames import attach_group_stats
from tripclock.operators.running import with_running_totals

Statistic = str | float

# Force the deviation to 0 for a group with one distinct value, as its mean can have rounding error.
_DEVIATION_EXPR = "IF(n < n_total, value - mass_total / n_total, 0)"
_NAMED_STATISTICS = {
    "count": "coalesce(sum(n), 0)",
    "min": "min(value)",
    "max": "max(value)",
    "mean": "sum(mass) / sum(n)",
    "stddev": f"sqrt(try_divide(sum(n * pow({_DEVIATION_EXPR}, 2)), sum(n) - 1))",
}
_WHISKER_IQR_MULTIPLIER = 1.5
_MAX_SKETCHES = 20_000


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    statistics: Mapping[str, Statistic],
) -> DataFrame:
    """Return one row per group with the requested statistics of ``value_col``, ignoring nulls.

    A statistic is 'count', 'min', 'max', 'mean', 'stddev' (sample standard deviation), or a number
    in [0, 1] for that quantile, with linear interpolation.
    """
    counts = df.groupBy(*keys, col(value_col).cast("double").alias("value")).count()
    weighted = counts.filter("value IS NOT NULL").selectExpr(
        *keys, "value", "count AS n", "count * value AS mass"
    )
    ranked = with_running_totals(weighted, keys, "value", sums=["n", "mass"])
    return ranked.groupBy(*keys).agg(
        *[
            expr(f"{_statistic_expr(statistic)} AS {name}")
            for name, statistic in statistics.items()
        ]
    )


def compute_bucketed_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: int,
) -> DataFrame:
    """Compute exact quantiles of high-cardinality integers, such as timestamps, without a large shuffle.

    The first scan counts rows per bucket to find the few buckets that contain a quantile. The second
    scan ranks values in only those buckets. Also returns each group's ``value_count``, ``min_value``,
    ``max_value`` and exact ``value_sum``. Keys must not be null.
    """
    bucketed = df.selectExpr(
        *keys,
        f"bigint({value_col}) AS value",
        f"floor({value_col} / {bucket_width}) AS bucket",
    )
    bucket_stats = bucketed.groupBy(*keys, "bucket").agg(
        expr("count(*) AS n"),
        expr("sum(CAST(value AS decimal(20, 0))) AS mass"),
        expr("-min(value) AS negated_low"),
        expr("max(value) AS high"),
    )
    ranked = with_running_totals(
        bucket_stats.dropna(), keys, "bucket", ["n", "mass"], ["negated_low", "high"]
    )
    contains_quantile = " OR ".join(
        f"n_through > floor({rank}) AND n_through - n <= ceil({rank})"
        for rank in map(_quantile_rank_expr, quantiles.values())
    )
    target_buckets = ranked.filter(contains_quantile).selectExpr(
        *keys,
        "bucket",
        "n_through - n AS n_before",
        "n_total",
        "-negated_low_total AS min_value",
        "high_total AS max_value",
        "mass_total AS value_sum",
    )
    counts = (
        attach_group_stats(bucketed, target_buckets, [*keys, "bucket"])
        .groupBy(*target_buckets.columns, "value")
        .count()
    )
    running_count = col("n_before") + F.sum("count").over(
        Window.partitionBy(*keys, "bucket").orderBy("value")
    )
    return (
        counts.withColumn("n_through", running_count)
        .groupBy(
            *keys,
            col("n_total").alias("value_count"),
            "min_value",
            "max_value",
            "value_sum",
        )
        .agg(
            *[
                expr(f"{_statistic_expr(quantile)} AS {name}")
                for name, quantile in quantiles.items()
            ]
        )
    )


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute ``value_count`` and quantiles within ``rank_error``, using mergeable sketches in one shuffle."""
    # Merging sketches can use up the whole error budget, so build them with extra accuracy.
    sketch = percentile_approx(
        value_col, list(quantiles.values()), round(4 / rank_error)
    )
    # A single task merges all sketches of a group, so coalesce very large inputs to cap the sketch count.
    coalesced = (
        df.coalesce(_MAX_SKETCHES) if df.rdd.getNumPartitions() > _MAX_SKETCHES else df
    )
    group_stats = coalesced.groupBy(*keys).agg(
        count(value_col).alias("value_count"), sketch.alias("estimates")
    )
    quantile_exprs = [f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)]
    return group_stats.filter("value_count > 0").selectExpr(
        *keys, "value_count", *quantile_exprs
    )


def compute_box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``trips``, ``q1``, ``median``, ``q3``, both whiskers and the number of ``outliers`` per group.

    A whisker ends at the furthest value within 1.5 interquartile ranges of the box.
    """
    quartiles = describe(df, keys, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q1, q3 = col("q1"), col("q3")
    max_whisker_length = _WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = col(value_col).between(q1 - max_whisker_length, q3 + max_whisker_length)
    inlier_value = when(is_inlier, col(value_col))
    return (
        attach_group_stats(df, quartiles, keys)
        .groupBy(*keys, "q1", "median", "q3")
        .agg(
            count(value_col).alias("trips"),
            least(F.min(inlier_value), q1).alias("whisker_low"),
            greatest(F.max(inlier_value), q3).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def filter_by_quantile(
    df: DataFrame,
    keys: Sequence[str],
    limit_columns: Mapping[str, str],
    quantile: float,
) -> DataFrame:
    """Keep rows at or below their group's quantile in every given column, and add those limits.

    ``limit_columns`` maps each filtered column to the output column that holds its upper limit.
    """
    long_df = df.unpivot(list(keys), list(limit_columns), "measure", "amount")
    measure_quantiles = describe(
        long_df, [*keys, "measure"], "amount", {"upper": quantile}
    )
    limits = measure_quantiles.groupBy(*keys).agg(
        *[
            _upper_value_for_measure(measure).alias(name)
            for measure, name in limit_columns.items()
        ]
    )
    within_limits = " AND ".join(
        f"{measure} <= {name}" for measure, name in limit_columns.items()
    )
    return attach_group_stats(df, limits, keys).filter(within_limits)


def _upper_value_for_measure(measure: str) -> Column:
    return F.max(when(col("measure") == measure, col("upper")))


def _statistic_expr(statistic: Statistic) -> str:
    if isinstance(statistic, str):
        return _NAMED_STATISTICS[statistic]
    rank = _quantile_rank_expr(statistic)
    lower, upper = (
        f"min(IF(n_through > {round_fn}({rank}), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"


def _quantile_rank_expr(quantile: float) -> str:
    if not 0 <= quantile <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, got {quantile}")
    return f"({float(quantile)!r}D * (n_total - 1))"
