"""Pipeline stages stored as Parquet tables, partitioned by ``file_month`` and overwritten per partition."""

import itertools
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, concat_ws, count

from tripclock.session import UNSORTED_WRITES_CONF, default_conf
from tripclock.sources.folders import exists, join_path, list_names
from tripclock.sources.monthly_files import require_months
from tripclock.sources.schemas import Schema, to_ddl, read_with_schema

_MONTH_PARTITION_PREFIX = "file_month="


def read_or_empty(spark: SparkSession, schema: Schema, path: str) -> DataFrame:
    """Read a partitioned table, treating a missing directory as empty since it is only created with the first row."""
    return read_with_schema(spark, schema, *([path] if exists(spark, path) else []))


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Rows are not repartitioned first, which would send a whole month through one task.
    They are not sorted either: each task writes few partitions and can keep a file open for each.
    """
    with default_conf(df.sparkSession, UNSORTED_WRITES_CONF):
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(path, mode="overwrite", partitionBy=list(partition_cols))


def replace_partitions(
    df: DataFrame, path: str, partition_spec: Mapping[str, Sequence[str] | None]
) -> int:
    """Replace the partitions in ``partition_spec`` with ``df`` and return the number of rows written.

    ``partition_spec`` maps each partition column to the values to replace; ``None`` means the
    values present in ``df``. Target partitions with no new rows are truncated, since dynamic
    overwrite alone would leave their stale rows in place.
    """
    observation = Observation()
    value_aggs = [
        collect_set(name).alias(name)
        for name, values in partition_spec.items()
        if values is None
    ]
    metrics = count("*").alias("rows"), collect_set(
        concat_ws("/", *partition_spec)
    ).alias("filled")
    overwrite_partitions(
        df.observe(observation, *metrics, *value_aggs), path, *partition_spec
    )
    target_values = [
        observation.get[name] if values is None else values
        for name, values in partition_spec.items()
    ]
    for values in itertools.product(*target_values):
        is_path_safe = all(re.fullmatch(r"[\w-]+", value) for value in values)
        if is_path_safe and "/".join(values) not in observation.get["filled"]:
            partition_dir = join_path(
                path,
                *[f"{name}={value}" for name, value in zip(partition_spec, values)],
            )
            if exists(df.sparkSession, partition_dir):
                df.drop(*partition_spec).limit(0).write.parquet(
                    partition_dir, mode="overwrite"
                )
    return observation.get["rows"]


@dataclass(frozen=True)
class MonthlyStage:
    """A month-partitioned stage of the trip data, such as the raw, interim or processed table."""

    spark: SparkSession
    path: str
    schema: Schema

    def months(self) -> list[str]:
        """List the stored months from partition directory names, without reading data."""
        names = list_names(self.spark, self.path)
        return [
            n.removeprefix(_MONTH_PARTITION_PREFIX)
            for n in names
            if n.startswith(_MONTH_PARTITION_PREFIX)
        ]

    def read(self, months: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given months without listing files in other partitions."""
        if months is None:
            return read_or_empty(self.spark, self.schema, self.path)
        partition_dirs = [
            self._folder(m) for m in require_months(months, self.months(), self.path)
        ]
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return reader.parquet(*partition_dirs).selectExpr(*self.schema)

    def replace(self, rows: DataFrame, months: Sequence[str]) -> int:
        """Overwrite the given months with ``rows``, verify the write and return the row count."""
        row_count = replace_partitions(
            rows.selectExpr(*self.schema), self.path, {"file_month": months}
        )
        self.verify(months, row_count)
        return row_count

    def verify(self, months: Sequence[str], expected_rows: int) -> None:
        """Read the months back and raise on a schema or row count mismatch."""
        partition_dirs = [
            self._folder(month) for month in self.months() if month in months
        ]
        actual_rows = 0
        if partition_dirs:
            stored = self.spark.read.parquet(*partition_dirs)
            if dict(stored.dtypes, file_month="string") != dict(self.schema):
                raise ValueError(
                    f"{self.path} was read back with the columns {stored.dtypes}"
                )
            actual_rows = stored.count()
        if actual_rows != expected_rows:
            raise ValueError(
                f"{self.path} holds {actual_rows} rows instead of {expected_rows}"
            )

    def _folder(self, month: str) -> str:
        return join_path(self.path, _MONTH_PARTITION_PREFIX + month)
