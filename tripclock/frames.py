"""DataFrame helpers: required-column validation and size checks before collecting or broadcasting."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

MAX_SMALL_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SUFFICIENT_PARTITIONS_PER_CORE = 8


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a job requires."""


def require_columns(df: DataFrame, columns: Iterable[str], purpose: str) -> None:
    """Raise :class:`MissingColumnsError` listing any missing columns and the purpose that requires them."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"{purpose} needs the absent column(s): {', '.join(missing)}"
        )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows. Reading it does not trigger a Spark job."""
    struct = StructType.fromDDL(schema)
    columns = {name: [row[i] for row in rows] for i, name in enumerate(struct.names)}
    return spark.createDataFrame(pa.table(columns), struct)


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_SMALL_ROWS
) -> pa.Table:
    """Collect a small DataFrame as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"expected at most {max_rows:,} {description}, found more")
    return table


def distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct non-null values of a low-cardinality column, such as a month."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(collect_small(distinct_df, f"values of {column}")[column].to_pylist())


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Broadcast the lookup side of a join if it is within the size limits.

    A small DataFrame is materialized once and broadcast, which avoids shuffling the other side.
    A larger one is returned unchanged for a shuffle join, where adaptive query execution handles skew.
    """
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows or table.nbytes > MAX_BROADCAST_BYTES:
        return df
    return broadcast(df.sparkSession.createDataFrame(table, df.schema))


def repartition_for_parallelism(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Repartition a filtered scan across all cores before expensive per-row work.

    A week of trips occupies only a few of a table's partitions. A table with many partitions per
    core still has enough parallelism after filtering, and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= _SUFFICIENT_PARTITIONS_PER_CORE * num_cores:
        return df
    return df.repartition(num_cores, key)


def attach_group_stats(
    df: DataFrame, stats_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join group statistics onto each row. With no join keys, add them as literal columns."""
    if join_keys:
        return df.join(broadcast_if_small(stats_df), list(join_keys))
    row = stats_df.first()
    return df.withColumns(
        {
            f.name: lit(row[f.name] if row else None).cast(f.dataType)
            for f in stats_df.schema
        }
    )
