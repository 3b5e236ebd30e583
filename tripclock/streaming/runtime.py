"""Shared streaming utilities: file sources, deduplication, and idempotent batch writes."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from tripclock.operators.cleaning import filter_labelled_reports
from tripclock.operators.skew import thin_copies
from tripclock.session import default_conf, map_concurrently
from tripclock.sources import schemas
from tripclock.sources.folders import is_file, join_path
from tripclock.sources.stages import overwrite_partitions
from tripclock.sources.tables import table_path

BatchHandler = Callable[[DataFrame, int], None]

# Deduplication state outgrows the JVM heap, so store it in RocksDB unless the session overrides this.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Batch size, trigger and watermark settings for a streaming query.

    Attributes:
        bytes_per_batch: Approximate maximum size of a micro-batch, per source.
        files_per_batch: Maximum number of files per micro-batch. Overrides ``bytes_per_batch``.
        trigger_every: Processing-time trigger interval, such as '1 minute'. If unset, the query
            processes the available data and stops.
        max_lateness: Watermark delay, such as '14 days'. Bounds the state, but drops rows that
            arrive later than that. If unset, late rows are accepted and state never expires.
    """

    bytes_per_batch: int = 64 * 2**30
    files_per_batch: int | None = None
    trigger_every: str | None = None
    max_lateness: str | None = None


def read_feed(
    spark: SparkSession, path: str, schema: schemas.Schema, settings: StreamSettings
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream."""
    return _load_file_stream(
        spark,
        spark.readStream.format("parquet").schema(schemas.to_ddl(schema)),
        path,
        settings,
    )


def read_file_names(
    spark: SparkSession, path: str, settings: StreamSettings
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory without reading its contents."""
    file_schema = (
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    return _load_file_stream(
        spark, spark.readStream.format("binaryFile").schema(file_schema), path, settings
    ).select("path")


def read_request_feed(
    spark: SparkSession, data_dir: str, settings: StreamSettings
) -> DataFrame:
    """Read prediction requests as a stream."""
    return read_feed(
        spark,
        table_path(data_dir, "prediction_requests"),
        schemas.PREDICTION_REQUESTS,
        settings,
    )


def read_report_feed(
    spark: SparkSession, data_dir: str, settings: StreamSettings
) -> DataFrame:
    """Read completed trips as a stream, replacing NaN with null."""
    reports_df = read_feed(
        spark, table_path(data_dir, "live_trips"), schemas.LIVE_TRIPS, settings
    )
    return schemas.conform(reports_df, schemas.LIVE_TRIPS)


def read_labelled_feed(
    spark: SparkSession, data_dir: str, settings: StreamSettings
) -> DataFrame:
    """Stream completed trips that have all features and a plausible duration, deduplicated by ``trip_id``."""
    labelled_df = filter_labelled_reports(read_report_feed(spark, data_dir, settings))
    return deduplicate_stream(labelled_df, ["trip_id"], "reported_at", settings)


def deduplicate_stream(
    stream: DataFrame, keys: list[str], timestamp_col: str, settings: StreamSettings
) -> DataFrame:
    """Deduplicate a stream by ``keys`` across micro-batches and restarts."""
    stream = thin_copies(stream, keys)
    if not settings.max_lateness:
        return stream.dropDuplicates(keys)
    timestamped_df = stream.withColumn(
        "event_time", col(timestamp_col).cast("timestamp")
    )
    watermarked_df = timestamped_df.withWatermark("event_time", settings.max_lateness)
    return watermarked_df.dropDuplicatesWithinWatermark(keys).drop("event_time")


def run_stream(
    stream: DataFrame, handle_batch: BatchHandler, folder: str, settings: StreamSettings
) -> None:
    """Process each micro-batch with ``handle_batch``, checkpointing under ``folder``.

    On restart, an uncommitted batch is replayed with the same ID and rows, so the handler must be
    idempotent, like :func:`write_batch`.
    """
    writer = stream.writeStream.foreachBatch(handle_batch)
    if settings.trigger_every:
        writer = writer.trigger(processingTime=settings.trigger_every)
    else:
        writer = writer.trigger(availableNow=True)
    defaults = dict(STATE_DEFAULTS)
    context = stream.sparkSession.sparkContext
    if context.master.startswith("local"):
        # Each shuffle partition gets a state store, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    with default_conf(stream.sparkSession, defaults):
        query = writer.start(
            queryName=folder, checkpointLocation=join_path(folder, "progress")
        )
    query.awaitTermination()


def run_stateful_stream(
    stream: DataFrame, handle_batch: BatchHandler, folder: str, settings: StreamSettings
) -> None:
    """Run a stateful query with :func:`run_stream`, caching each batch so it is fully evaluated once.

    Spark runs stateful queries in a cloned session with adaptive query execution (AQE) disabled. The
    handler receives each non-empty batch in the original session, so its joins and writes can use AQE.
    """
    spark = stream.sparkSession
    view_name = f"batch_{uuid.uuid4().hex}"

    def handle_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist().createOrReplaceGlobalTempView(view_name)
        try:
            if batch_df.count():
                handle_batch(spark.table(f"global_temp.{view_name}"), batch_id)
        finally:
            batch_df.unpersist()
            spark.catalog.dropGlobalTempView(view_name)

    run_stream(stream, handle_cached_batch, folder, settings)


def run_streams(
    spark: SparkSession,
    streams: Sequence[Callable[[], None]],
    folder: str,
    settings: StreamSettings,
) -> None:
    """Run streaming queries that checkpoint under ``folder``.

    With a trigger interval, they run concurrently and all stop when one terminates. Otherwise they run in order.
    """

    def run_then_stop_all(run_query: Callable[[], None]) -> None:
        try:
            run_query()
        finally:
            for query in spark.streams.active:
                if f"{query.name}/".startswith(f"{folder}/"):
                    query.stop()

    if settings.trigger_every:
        map_concurrently(spark, run_then_stop_all, streams, len(streams))
    else:
        for run_query in streams:
            run_query()


def write_batch(rows: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
    """Write a micro-batch idempotently by overwriting only the partitions for its ``batch_id``."""
    overwrite_partitions(
        rows.withColumn("batch_id", lit(batch_id)), path, *partition_by, "batch_id"
    )


def _load_file_stream(
    spark: SparkSession, reader: DataStreamReader, path: str, settings: StreamSettings
) -> DataFrame:
    if is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        folder, _, file_name = path.rpartition("/")
        path = join_path(folder, f"{{{file_name}}}")
    if settings.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", settings.bytes_per_batch)
    # By default, Spark skips files that are more than a week older than the newest file.
    return reader.option("maxFileAge", "36500d").load(path)
