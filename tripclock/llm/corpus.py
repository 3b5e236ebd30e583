"""Tokenization constants, document keys, and helpers for joining results back to documents."""

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, nullif, struct, xxhash64

from tripclock.frames import require_columns
from tripclock.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document in intermediate tables. Neither column is ever null.
KEY_COLUMNS = ["key_id", "key_hash"]
KEY_SCHEMA = "key_id long, key_hash long"

_NULL_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def fold(num_folds: int) -> Column:
    """Return the document's fold: the CRC-32 of its id as a string, modulo ``num_folds``. Null ids map to fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(0))


def build_key_columns() -> list[Column]:
    """Build the :data:`KEY_COLUMNS` expressions from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID)).alias("key_id"),
        xxhash64(text_or_empty()).alias("key_hash"),
    ]


def key_to_doc_id(key_id: Column) -> Column:
    """Convert a ``key_id`` back to its ``doc_id``, restoring nulls."""
    return nullif(key_id, lit(_NULL_ID))


def select_keyed_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the document key, ``text`` as UTF-8 bytes, and any extra columns."""
    require_columns(docs, ("doc_id", "text"), "reading documents")
    return docs.select(
        *build_key_columns(), text_or_empty().cast("binary").alias("text"), *extra_cols
    )


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_results(
    docs: DataFrame, results: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left-join ``results`` onto ``docs`` by document key. ``results`` must have at most one row per key."""
    keyed_df, join_keys = _with_key(docs)
    result_cols = [name for name in results.columns if name not in KEY_COLUMNS]
    struct_col = temp_column_name()
    packed_df = results.select(*KEY_COLUMNS, struct(*result_cols)).toDF(
        *join_keys, struct_col
    )
    exprs = {name: col(struct_col)[name] for name in result_cols}
    exprs |= {
        name: coalesce(exprs[name], default)
        for name, default in (defaults or {}).items()
    }
    return (
        keyed_df.join(packed_df, join_keys, "left")
        .withColumns(exprs)
        .drop(*join_keys, struct_col)
    )


def select_unique_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in ``keys_df``, deduplicated by key."""
    keyed_df, join_keys = _with_key(docs)
    return (
        keyed_df.dropDuplicates(join_keys)
        .join(keys_df.select(*KEY_COLUMNS).toDF(*join_keys), join_keys, "left_semi")
        .drop(*join_keys)
    )


def exclude_by_keys(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``keys_df``."""
    keyed_df, join_keys = _with_key(docs)
    return keyed_df.join(
        keys_df.select(*KEY_COLUMNS).toDF(*join_keys), join_keys, "left_anti"
    ).drop(*join_keys)


def _with_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    join_keys = [temp_column_name(), temp_column_name()]
    return docs.withColumns(dict(zip(join_keys, build_key_columns()))), join_keys
