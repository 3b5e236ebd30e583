"""Process a DataFrame's Arrow batches with NumPy on the executors."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert Arrow arrays to a float matrix of shape (columns, rows), with nulls as NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=np.float64
    )


def sum_over_batches(
    df: DataFrame, aggregate_fn: Callable, size: int, convert_fn: Callable = as_matrix
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``aggregate_fn`` computes from each batch's matrix.

    Partial sums are computed per partition and merged in a shuffle, so only one vector is collected
    regardless of the partition count. Non-numeric columns require a custom ``convert_fn``.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for batch in batches:
            totals += aggregate_fn(convert_fn(batch.columns))
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_indices, "total": totals[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "slot long, total double")
    table = partial_sums_df.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    result = np.zeros(size)
    result[table["slot"].to_numpy()] = table["total"].to_numpy()
    return result
