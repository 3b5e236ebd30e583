"""Exact-size uniform sampling, independent of the input's row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log2, shiftrightunsigned, xxhash64

from tripclock.frames import attach_group_stats
from tripclock.operators.ranking import rank_by
from tripclock.settings import SEED


def sample_exactly(
    df: DataFrame,
    size: int | Column,
    keys: Sequence[str] = (),
    id_column: str = "trip_id",
    seed: int = SEED,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement, or all rows of a smaller group.

    Selects the rows with the smallest id hashes (bottom-k sampling). A first pass counts hashes per
    power-of-two bucket. Only buckets that can contain a sampled row are then sorted, which is at
    most about twice the sample size, regardless of the table size.
    """
    row_hash = shiftrightunsigned(xxhash64(lit(seed), *keys, id_column), 1)
    hash_bucket = floor(log2(col("ticket") + 1.0))
    hashed_df = df.withColumn("ticket", row_hash).withColumn(
        "ticket_power", hash_bucket
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("ticket_power")
    )
    cutoffs_df = (
        hashed_df.groupBy(*keys, "ticket_power")
        .count()
        .withColumn("lower_tickets", cumulative_count - col("count"))
        .filter(col("lower_tickets") < size)
        .groupBy(*keys)
        .agg(F.max("ticket_power").alias("last_power"))
    )
    return (
        attach_group_stats(hashed_df, cutoffs_df, keys)
        .filter("ticket_power <= last_power")
        .withColumn("ticket_rank", rank_by("ticket", id_column, within=keys))
        .filter(col("ticket_rank") <= size)
        .selectExpr(*df.columns)
    )
