"""Materialize intermediate tables to shared storage, so that losing an executor recomputes at most one step."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripclock.session import default_conf
from tripclock.sources.folders import join_path, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Small row groups, with size checks from the first row, keep memory usage low even for multi-megabyte rows.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame by writing it to Parquet and reading it back.

    The tables are deleted when the context exits. Checkpoint any result that is needed afterwards.
    """
    with temporary_folder(spark) as temp_dir, default_conf(
        spark, _SHUFFLE_CLEANUP_CONF
    ):

        def materialize(df: DataFrame) -> DataFrame:
            path = join_path(temp_dir, uuid.uuid4().hex)
            df.write.options(**_PARQUET_OPTIONS).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
