"""Pearson correlation over pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lower_triangle_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return each unique pair of column names, with the later column first."""
    return [(row, column) for i, row in enumerate(columns) for column in columns[:i]]


def correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return ``row_name``, ``column_name``, ``pair_count`` and ``pearson_r`` for each pair in a single scan.

    The correlation is null for a constant column, where Spark's ``corr`` would fail. Pairs are unpivoted
    to rows first, because an aggregation with hundreds of columns would be too wide for code generation.
    """
    stack_args = ", ".join(
        f"{index}, double({y}), double({x})" for index, (y, x) in enumerate(pairs)
    )
    name_structs = ", ".join(
        f"struct('{y}' AS row_name, '{x}' AS column_name)" for y, x in pairs
    )
    placeholder_df = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL"
    )
    moments = (
        "regr_count(y, x) AS pair_count",
        "regr_sxy(y, x) AS joint",
        "regr_sxx(y, x) * regr_syy(y, x) AS apart",
    )
    pearson = (
        "IF(apart > 0, greatest(-1, least(1, joint / sqrt(apart))), NULL) AS pearson_r"
    )
    return (
        df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, y, x)")
        .union(placeholder_df)
        .groupBy("pair")
        .agg(*map(expr, moments))
        .selectExpr(f"array({name_structs})[pair] AS names", "pair_count", pearson)
        .select("names.*", "pair_count", "pearson_r")
    )
