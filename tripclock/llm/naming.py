"""Assign a unique integer rank to each distinct value using a distributed sort."""

from collections.abc import Sequence
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set
from pyspark.sql.types import BooleanType, LongType, StructType

from tripclock.frames import broadcast_if_small
from tripclock.llm.arrays import Batches, detect_row_changes
from tripclock.llm.scratch import Materializer

_RANKS_PER_PARTITION = 1 << 36


def assign_sorted_ranks(
    df: DataFrame,
    values: Sequence[str],
    materialize: Materializer,
    drop_unique: bool = False,
    wide: str | None = None,
) -> DataFrame:
    """Replace the ``values`` columns with ``name``, an integer rank that increases with their sort order.

    All columns must be non-null, and identical rows are deduplicated. With ``drop_unique``,
    rows whose value occurs in no other row are dropped.

    The remaining columns break ties in the sort, so even a heavily skewed value is spread across
    many tasks. Each task ranks its own runs of equal values. Only its first and last runs can
    cross a partition boundary, and those few ranks are reconciled afterwards.

    Spark collects a sample of the range partitioning columns. If the last value column is passed as
    ``wide``, it is excluded from that sample and only sorted within partitions, so the preceding columns
    should almost uniquely determine it, as a hash does. Ranks still identify values exactly, but may
    not follow that column's sort order.
    """
    other_columns = [name for name in df.columns if name not in values]
    leading = [name for name in values if name != wide]
    sorted_df = df.repartitionByRange(*leading, *other_columns).sortWithinPartitions(
        *values, *other_columns
    )
    schema = (
        StructType(list(df.schema.toNullable()))
        .add("name", LongType())
        .add("tied", BooleanType())
    )
    ranked_df = materialize(
        sorted_df.mapInArrow(
            partial(_rank_partition_rows, values, leading, drop_unique), schema
        )
    )

    rank_mapping_df = (
        ranked_df.filter(col(values[0]).isNotNull())
        .groupBy(*values)
        .agg(collect_set("name").alias("names"))
        .filter("size(names) > 1")
        .selectExpr("names", "array_min(names) AS lowest")
        .selectExpr("explode(names) AS name", "lowest")
    )
    joined_df = ranked_df.join(broadcast_if_small(rank_mapping_df), "name", "left")
    if drop_unique:
        joined_df = joined_df.filter(col("tied") | col("lowest").isNotNull())
    return joined_df.select(*other_columns, coalesce("lowest", "name").alias("name"))


def _rank_partition_rows(
    values: Sequence[str], leading: Sequence[str], drop_unique: bool, batches: Batches
) -> Batches:
    """Rank the rows of a sorted partition. Values are retained only for runs that may span partitions."""
    last_rank, prev_batch = TaskContext.get().partitionId() * _RANKS_PER_PARTITION, None
    for batch, next_batch in pairwise(chain(_deduplicate_sorted_rows(batches), [None])):
        boundaries, leading_boundaries = (
            np.r_[
                _is_run_boundary(prev_batch, batch, columns),
                detect_row_changes(batch, columns),
                _is_run_boundary(batch, next_batch, columns),
            ]
            for columns in (values, leading)
        )
        ranks = last_rank + np.cumsum(boundaries[:-1])
        is_tied = ~(boundaries[:-1] & boundaries[1:])
        open_boundaries = boundaries & ~leading_boundaries
        open_boundaries[[0, -1]] |= prev_batch is None, next_batch is None
        may_span_partitions = open_boundaries[:-1] | open_boundaries[1:]

        row_indices = np.flatnonzero(is_tied | may_span_partitions | (not drop_unique))
        value_indices = pa.array(row_indices, mask=~may_span_partitions[row_indices])
        columns = {
            c: batch[c].take(value_indices if c in values else row_indices)
            for c in batch.schema.names
        }
        yield pa.record_batch(
            {**columns, "name": ranks[row_indices], "tied": is_tied[row_indices]}
        )
        last_rank, prev_batch = ranks[-1], batch


def _deduplicate_sorted_rows(batches: Batches) -> Batches:
    prev_batch = None
    for batch in batches:
        columns = batch.schema.names
        is_new = np.r_[
            _is_run_boundary(prev_batch, batch, columns),
            detect_row_changes(batch, columns),
        ]
        if is_new.any():
            yield batch if is_new.all() else batch.filter(is_new)
        prev_batch = batch


def _is_run_boundary(
    prev_batch: pa.RecordBatch | None,
    next_batch: pa.RecordBatch | None,
    columns: Sequence[str],
) -> bool:
    """Return whether a run of equal values ends between two consecutive batches."""
    return (
        prev_batch is None
        or next_batch is None
        or any(prev_batch[name][-1] != next_batch[name][0] for name in columns)
    )
