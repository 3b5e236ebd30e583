"""Readers for published trip files: one Parquet file per month, named by month, with no primary key."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    replace,
)

from tripclock.sources.folders import join_path, list_names
from tripclock.sources.schemas import conform_trips

_FILE_NAME_PATTERN = re.compile(r"(?![._]).*?(\d{4}-(?:0[1-9]|1[0-2]))\.parquet")
_IDS_PER_MONTH = 10**12
_MISSING_MONTH_MESSAGE = "the name of %s holds no month, as in rides_2023-01.parquet"


class MonthUnavailableError(LookupError):
    """Raised when a requested month is not stored."""


def require_months(
    requested: Iterable[str], available: Iterable[str], source: str
) -> list[str]:
    """Return the requested months sorted and deduplicated, or raise an error listing the missing ones."""
    months = set(requested)
    missing = sorted(months.difference(available))
    if missing:
        raise MonthUnavailableError(f"{source} has no trips of {', '.join(missing)}")
    return sorted(months)


def list_files_by_month(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each month to its file path. Raise if a month has several files, since their ids would collide."""
    paths = {}
    for match in filter(
        None, map(_FILE_NAME_PATTERN.fullmatch, list_names(spark, folder))
    ):
        if match[1] in paths:
            raise ValueError(f"{folder} has more than one file for {match[1]}")
        paths[match[1]] = join_path(folder, match[0])
    return paths


def parse_file_month(file_name: str) -> str:
    """Extract the ``YYYY-MM`` month from a file name."""
    if match := _FILE_NAME_PATTERN.fullmatch(file_name):
        return match[1]
    raise ValueError(_MISSING_MONTH_MESSAGE % file_name)


def with_keys_from_file(df: DataFrame) -> DataFrame:
    """Derive missing ``file_month`` and ``trip_id`` from file metadata, matching :func:`read_monthly_files`."""
    file_name = col("_metadata.file_name")
    error_message = format_string(_MISSING_MONTH_MESSAGE, file_name)
    parsed_month = nullif(
        regexp_extract(file_name, f"^{_FILE_NAME_PATTERN.pattern}$", 1), lit("")
    )
    month = coalesce(parsed_month, raise_error(error_message))
    id_offset = replace(month, lit("-")).cast("long") * _IDS_PER_MONTH
    keys = {"file_month": month, "trip_id": id_offset + col("_metadata.row_index")}
    existing_keys = keys.keys() & map(str.lower, df.columns)
    return df.withColumns(
        keys | {key: coalesce(key, keys[key]) for key in existing_keys}
    )


def read_monthly_files(
    spark: SparkSession, folder: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Read files named ``*YYYY-MM.parquet``, adding ``file_month`` and a deterministic ``trip_id``.

    The id combines the month with the row index within the file, so it is stable across
    runs. Each file is conformed separately, since column names and types change over the years.
    """
    paths = list_files_by_month(spark, folder)
    selected_months = require_months(months or paths, paths, folder)
    if not selected_months:
        raise MonthUnavailableError(f"{folder} has no monthly trip files")
    return reduce(
        DataFrame.unionByName,
        [_read_monthly_file(spark, paths[m], m) for m in selected_months],
    )


def _read_monthly_file(spark: SparkSession, path: str, month: str) -> DataFrame:
    records = spark.read.parquet(path)
    if len(records.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be a single file, or its row positions are not unique"
        )
    id_offset = int(month.replace("-", "")) * _IDS_PER_MONTH
    keys = {"trip_id": col("_metadata.row_index") + id_offset, "file_month": lit(month)}
    return conform_trips(records.withColumns(keys))
