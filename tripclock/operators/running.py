"""Cumulative aggregates over groups of any size.

A plain window sorts a whole group in one task, so it is used only after checking that every group is
small. Otherwise groups are split into ordered buckets. Each bucket is aggregated independently, and
the offsets between buckets are computed from one summary row per bucket.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, floor, log1p, signum, struct

from tripclock.sources.folders import checkpoint

MAX_WINDOW_ROWS = 250_000

_BUCKETS_PER_E_FOLD = 1024


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates partitioned by ``keys`` and ordered by ``position``, evaluating ``df`` once.

    For each column in ``sums`` or ``maxima``, adds ``<name>_through``, its sum or maximum over the
    group's rows at or before this position, and ``<name>_total``, the same over the whole group.
    """
    agg_funcs = dict.fromkeys(sums, "sum") | dict.fromkeys(maxima, "max")
    observation = Observation()
    rows = checkpoint(df.observe(observation, count("*").alias("rows")))
    if (
        observation.get["rows"] <= MAX_WINDOW_ROWS
        or _get_max_group_size(rows, keys) <= MAX_WINDOW_ROWS
    ):
        return rows.selectExpr(
            "*",
            *_build_window_exprs(agg_funcs, keys, f"ORDER BY {position}", "through"),
            *_build_window_exprs(agg_funcs, keys, "", "total"),
        )
    return _accumulate_by_bucket(rows, keys, position, agg_funcs)


def _get_max_group_size(rows: DataFrame, keys: Sequence[str]) -> int:
    return rows.groupBy(*keys).count().agg(F.max("count")).first()[0]


def _accumulate_by_bucket(
    rows: DataFrame, keys: Sequence[str], position: str, agg_funcs: Mapping[str, str]
) -> DataFrame:
    # Log-scale buckets keep the bucket count bounded over the full range of doubles.
    bucket = floor(signum(position) * log1p(F.abs(position)) * _BUCKETS_PER_E_FOLD)
    # Struct equality treats null fields as equal, so a struct join key preserves groups with null keys.
    bucketed_df = rows.withColumn("cell", struct(*keys, bucket.alias("bucket")))
    bucket_totals_df = bucketed_df.groupBy("cell").agg(
        *[expr(f"{func}({name}) AS {name}") for name, func in agg_funcs.items()]
    )
    group_keys = [f"cell.{key}" for key in keys]
    preceding_frame = (
        "ORDER BY cell.bucket ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets_df = bucket_totals_df.selectExpr(
        "cell",
        *_build_window_exprs(agg_funcs, group_keys, preceding_frame, "before"),
        *_build_window_exprs(agg_funcs, group_keys, "", "total"),
    )
    merge_templates = {
        "sum": "{0}_inside + zeroifnull({0}_before)",
        "max": "greatest({0}_inside, {0}_before)",
    }
    return (
        bucketed_df.selectExpr(
            "*",
            *_build_window_exprs(agg_funcs, ["cell"], f"ORDER BY {position}", "inside"),
        )
        .join(offsets_df, "cell")
        .selectExpr(
            *rows.columns,
            *[
                f"{merge_templates[func].format(name)} AS {name}_through"
                for name, func in agg_funcs.items()
            ],
            *[f"{name}_total" for name in agg_funcs],
        )
    )


def _build_window_exprs(
    agg_funcs: Mapping[str, str], keys: Sequence[str], frame: str, suffix: str
) -> list[str]:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return [
        f"{func}({name}) OVER ({partition_clause} {frame}) AS {name}_{suffix}"
        for name, func in agg_funcs.items()
    ]
