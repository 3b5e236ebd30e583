"""Exact deduplication by deterministic block ranking.

Texts are duplicates if they are identical after removing ASCII whitespace. Each text is split into
fixed-size blocks, and a sort assigns equal blocks the same integer rank. Adjacent ranks are then paired
and the pairs ranked in the same way, until one rank remains per document. Blocks are compared byte by
byte rather than by hash, so two different texts cannot collide.
"""

from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    replace,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tripclock.llm.arrays import Batches, split_batches_by_size, take_keys
from tripclock.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    WHITE_SPACE,
    key_to_doc_id,
    select_unique_by_keys,
    build_key_columns,
    select_keyed_bytes,
    text_or_empty,
)
from tripclock.llm.naming import assign_sorted_ranks
from tripclock.llm.scratch import Materializer, scratch_tables
from tripclock.sources.folders import checkpoint

BLOCK_BYTES = 2048


def normalised_text() -> Column:
    """Return the text with ASCII whitespace removed, as used for comparison."""
    return reduce(
        lambda text, char: replace(text, lit(char)), WHITE_SPACE, text_or_empty()
    )


def find_exact_duplicate_groups(
    docs: DataFrame, *extra_cols: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for every row.

    Each duplicate group keeps the row with the most code points, breaking ties by smallest id. Null,
    empty and blank texts form one group. Identical rows each count towards ``group_size``, and
    exactly one row per group is flagged as ``kept``.
    """
    extra_fields = [
        col("carried")[name].alias(name) for name in docs.select(*extra_cols).columns
    ]
    return _flag_duplicates(docs, extra_cols, block_bytes).select(
        "carried.doc_id", "keep_id", "group_size", "kept", *extra_fields
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicate_groups` flags as ``kept``, with all their columns."""
    return select_unique_by_keys(
        docs, _flag_duplicates(docs, (), block_bytes).filter("kept")
    )


def assign_content_ids(
    docs: DataFrame, materialize: Materializer, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's key and ``identity``: the level at which a single rank remained, and that rank."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    schema = f"{KEY_SCHEMA}, slot int, slots int, block binary"
    blocks = select_keyed_bytes(docs).mapInArrow(
        partial(_split_into_blocks, block_bytes), schema
    )
    # The hash only determines which partition sorts a block.
    ranked_df = assign_sorted_ranks(
        blocks.withColumn("task", xxhash64("block")),
        ["task", "block"],
        materialize,
        wide="block",
    )
    completed_dfs = []
    for level in count():
        content_id = struct(lit(level).alias("level"), "name").alias("identity")
        completed_dfs.append(
            ranked_df.filter("slots = 1").select(*KEY_COLUMNS, content_id)
        )
        pending_df = ranked_df.filter("slots > 1")
        if pending_df.isEmpty():
            return reduce(DataFrame.union, completed_dfs)
        ranked_df = assign_sorted_ranks(
            _pair_adjacent_ranks(pending_df), ["left", "right"], materialize
        )


def _flag_duplicates(
    docs: DataFrame, extra_cols: tuple[Column, ...], block_bytes: int
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as materialize:
        keyed_df = docs.select(
            *build_key_columns(),
            length(text_or_empty()).alias("length"),
            struct("doc_id", *extra_cols).alias("carried"),
        )
        # The last field breaks ties between identical rows. It is non-deterministic, so materialize it before use.
        sort_key = struct(-col("length"), *KEY_COLUMNS, monotonically_increasing_id())
        keyed_df = materialize(
            keyed_df.join(
                assign_content_ids(docs, materialize, block_bytes), KEY_COLUMNS
            ).withColumn("claim", sort_key)
        )
        groups = materialize(
            keyed_df.groupBy("identity").agg(
                F.min("claim").alias("best"), F.count("*").alias("group_size")
            )
        )
        return checkpoint(
            keyed_df.join(groups, "identity").select(
                *KEY_COLUMNS,
                "carried",
                key_to_doc_id(col("best.key_id")).alias("keep_id"),
                "group_size",
                (col("claim") == col("best")).alias("kept"),
            )
        )


def _split_into_blocks(block_bytes: int, batches: Batches) -> Batches:
    """Remove whitespace and split each text into one row per block. An empty text yields one empty block."""
    whitespace = WHITE_SPACE.encode()
    for batch in split_batches_by_size(batches):
        records = []
        for row_index, text in enumerate(batch["text"].to_pylist()):
            text = text.translate(None, whitespace)
            starts = range(0, len(text) or 1, block_bytes)
            records += [
                (row_index, i, len(starts), text[start : start + block_bytes])
                for i, start in enumerate(starts)
            ]
        row_indices, block_indices, block_counts, blocks = zip(*records)
        yield pa.record_batch(
            {
                **take_keys(batch, list(row_indices)),
                "slot": pa.array(block_indices, pa.int32()),
                "slots": pa.array(block_counts, pa.int32()),
                "block": pa.array(blocks, pa.binary()),
            }
        )


def _pair_adjacent_ranks(ranked_df: DataFrame) -> DataFrame:
    """Pair adjacent ranks to halve each document's sequence. An unpaired last rank is padded with the sentinel -1."""
    is_even_slot = col("slot") % 2 == 0
    return ranked_df.groupBy(
        *KEY_COLUMNS,
        shiftright("slot", 1).alias("slot"),
        shiftright(col("slots") + 1, 1).alias("slots"),
    ).agg(
        F.max(when(is_even_slot, col("name"))).alias("left"),
        F.max(when(is_even_slot, -1).otherwise(col("name"))).alias("right"),
    )
