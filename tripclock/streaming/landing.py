"""Read trip files in any supported layout as a single stream.

A file stream has a fixed schema and silently reads missing columns as null. The stream therefore
carries only file paths, which Spark's checkpoint log tracks for exactly-once delivery. Each micro-batch then
reads its files with their own schemas, in one scan per schema, and casts them to the declared schema.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripclock.frames import collect_small, require_columns
from tripclock.session import map_concurrently
from tripclock.sources import schemas
from tripclock.sources.folders import escape_glob
from tripclock.sources.monthly_files import parse_file_month, with_keys_from_file
from tripclock.streaming import runtime
from tripclock.streaming.runtime import StreamSettings

_MAX_CONCURRENT_FOOTER_READS = 16


def ingest_trip_files(
    spark: SparkSession,
    landing_path: str,
    process_batch: Callable[[DataFrame, int], None],
    stream_dir: str,
    stream: StreamSettings,
) -> None:
    """Read each micro-batch with :func:`read_trip_files` and pass the records and batch id to ``process_batch``."""

    def ingest_batch(files: DataFrame, batch_id: int) -> None:
        # Deduplicate: Spark lists a batch's other files twice if one name has a glob character, such as a bracket.
        if paths := set(
            collect_small(files, "files in a micro-batch")["path"].to_pylist()
        ):
            process_batch(read_trip_files(spark, sorted(paths)), batch_id)

    runtime.run_stream(
        runtime.read_file_names(spark, landing_path, stream),
        ingest_batch,
        stream_dir,
        stream,
    )


def read_trip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files into the trip schema, adding a ``layout`` column: 'current' or 'legacy'.

    Missing ``trip_id`` and ``file_month`` columns are derived from the file name and row index. Raises an error
    naming any file that lacks a timestamp column, or that lacks a key column and has no month in its name.
    """

    def read_and_validate_schema(path: str) -> StructType:
        records = spark.read.parquet(escape_glob(path))
        normalized = schemas.normalize_columns(records)
        require_columns(normalized, schemas.TIME_COLUMNS, f"reading {path}")
        if not {"trip_id", "file_month"} <= set(normalized.columns):
            parse_file_month(path.rpartition("/")[2])
        return records.schema

    paths_by_schema = defaultdict(list)
    for path, schema in zip(
        paths,
        map_concurrently(
            spark, read_and_validate_schema, paths, _MAX_CONCURRENT_FOOTER_READS
        ),
    ):
        paths_by_schema[schema].append(escape_glob(path))

    def read_schema_group(schema: StructType) -> DataFrame:
        records = with_keys_from_file(
            spark.read.schema(schema).parquet(*paths_by_schema[schema])
        )
        return schemas.conform_trips(records).withColumn(
            "layout", lit(schemas.detect_layout(schema.names))
        )

    return reduce(DataFrame.union, map(read_schema_group, paths_by_schema))
