"""Remove all long duplicate byte substrings using a sparse suffix array built by prefix doubling.

Sorting one suffix per byte would shuffle roughly a hundred times the corpus size. Instead, suffixes
start at anchors chosen by winnowing, which picks the same relative positions in identical text.

1. Rank suffixes by a 64-bit fingerprint of their first *block*: a prefix that is at least an eighth of
   the length threshold and ends at a later anchor.
2. Pair each suffix's rank with the rank at the end of its prefix, then sort and rerank the pairs, which
   roughly doubles the prefix length. A suffix is dropped from later iterations once it is unique, or if
   it is still tied at the threshold. In the latter case its prefix is a duplicate.
3. Duplicates rarely start or end on an anchor. Resolve their boundaries, and duplicates that barely reach
   the threshold, by bytewise comparison of the suffixes that share a rank after the first doubling.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, every

from tripclock.llm.arrays import (
    Batches,
    split_batches_by_size,
    flatten_to_bytes,
    hash_strings,
    take_keys,
    rebatch_by_group,
)
from tripclock.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, select_keyed_bytes
from tripclock.llm.naming import assign_sorted_ranks
from tripclock.llm.repeats import (
    ANCHORS_PER_PARTITION,
    SeedExtender,
    remove_spans,
    winnow,
)
from tripclock.llm.scratch import Materializer, scratch_tables

MIN_BYTES = 400

_NGRAM_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_SCHEMA = f"{KEY_SCHEMA}, start int, length int"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    partition_size: int = ANCHORS_PER_PARTITION,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings
    are matched against the original input and never span documents. Adds ``n_bytes``, ``n_removed``,
    ``removed`` (maximal spans, end exclusive) and ``kept_bytes``, which is binary because removal may split
    a UTF-8 character. Shorter or empty texts are unchanged. ``partition_size`` does not affect results.
    """
    if min_bytes < 2 * _NGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * _NGRAM_BYTES}")
    reach = (min_bytes - _NGRAM_BYTES) // 4 + 1
    extender = SeedExtender(
        in_words=False,
        width=min_bytes,
        reach=reach,
        spare_first=False,
        part_size=partition_size,
    )
    with scratch_tables(docs.sparkSession) as materialize:
        blocks = select_keyed_bytes(docs).mapInArrow(
            partial(_blocks, min_bytes, reach), f"{_PREFIX_SCHEMA}, block long"
        )
        ranked = _rerank(
            assign_sorted_ranks(blocks, ["block"], materialize, drop_unique=True),
            min_bytes,
            materialize,
        )
        prefixes = ranked.unionByName(
            run_prefix_doubling(ranked, min_bytes, materialize),
            allowMissingColumns=True,
        )
        merge = partial(_merge_runs, min_bytes, reach)
        merged = materialize(
            _partition_by_document(prefixes).mapInArrow(
                merge, f"{_PREFIX_SCHEMA}, seed long, settled boolean"
            )
        )
        runs = merged.filter("seed IS NULL").selectExpr(
            *KEY_COLUMNS, "start", "start + length AS end"
        )

        anchors = merged.filter("seed IS NOT NULL").withColumnRenamed(
            "start", "position"
        )
        seeds = anchors.groupBy("seed").agg(
            count("*").alias("count"), every("settled").alias("settled")
        )
        boundary_spans = extender.repeats(
            docs, anchors, seeds.filter("NOT settled"), materialize
        )
        return remove_spans(docs, runs.union(boundary_spans), in_words=False)


def run_prefix_doubling(
    ranked: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the key, ``start`` and ``length`` of prefixes that are still tied at ``min_bytes`` or more.

    ``ranked`` contains the tied suffixes, with their rank in the ``name`` column.
    """
    meets_min_length = col("length") >= min_bytes
    duplicates = []
    while True:
        duplicates.append(ranked.filter(meets_min_length).drop("name"))
        if ranked.filter(~meets_min_length).isEmpty():
            return reduce(DataFrame.union, duplicates)
        ranked = _rerank(ranked, min_bytes, materialize)


def _rerank(ranked: DataFrame, min_bytes: int, materialize: Materializer) -> DataFrame:
    """Run one doubling step and return the suffixes still tied on a prefix of twice as many blocks."""
    pairs = _partition_by_document(ranked).mapInArrow(
        partial(_pair_ranks, min_bytes), f"{_PREFIX_SCHEMA}, head long, tail long"
    )
    return assign_sorted_ranks(pairs, ["head", "tail"], materialize, drop_unique=True)


def _blocks(min_bytes: int, reach: int, batches: Batches) -> Batches:
    """Emit a block hash for each anchor that has another anchor at least one stride later in the same text.

    The stride is short enough that two blocks starting at a window's first anchor fit inside the window,
    so every occurrence of the window gets the same block boundaries.
    """
    stride = (min_bytes - _NGRAM_BYTES - 3 * (reach - 1)) // 2
    for batch in split_batches_by_size(batches, 1 << 17):
        data, offsets = flatten_to_bytes(batch["text"])
        text = data.tobytes()
        ngrams = np.ndarray(len(text), "<u8", text + bytes(_NGRAM_BYTES), strides=1)
        anchors = winnow(ngrams * _HASH_MULTIPLIER, offsets, _NGRAM_BYTES, reach)
        rows = np.searchsorted(offsets, anchors, side="right") - 1
        ends = (
            np.r_[anchors, len(text)][np.searchsorted(anchors, anchors + stride)]
            + _NGRAM_BYTES
        )
        starts, ends, rows = (
            values[ends <= offsets[rows + 1]] for values in (anchors, ends, rows)
        )
        block_hashes = hash_strings(
            text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        )
        yield _build_prefix_batch(
            batch,
            rows,
            starts - offsets[rows],
            ends - starts,
            block=block_hashes.view(np.int64),
        )


def _partition_by_document(prefixes: DataFrame) -> DataFrame:
    return prefixes.repartition(*KEY_COLUMNS).sortWithinPartitions(
        *KEY_COLUMNS, "start"
    )


def _pair_ranks(min_bytes: int, batches: Batches) -> Batches:
    """Pair each prefix's rank with that of the tied suffix starting at its end, dropping prefixes without one."""
    for batch, doc_index in rebatch_by_group(batches, KEY_COLUMNS):
        start, length, rank = (
            batch[name].to_numpy() for name in ("start", "length", "name")
        )
        position = doc_index << 32 | start
        next_position = position + length - _NGRAM_BYTES
        next_row = np.minimum(
            np.searchsorted(position, next_position), len(position) - 1
        )
        rows = np.flatnonzero(
            (length < min_bytes) & (position[next_row] == next_position)
        )
        combined_length = length + length[next_row] - _NGRAM_BYTES
        yield _build_prefix_batch(
            batch,
            rows,
            start[rows],
            combined_length[rows],
            head=rank[rows],
            tail=rank[next_row[rows]],
        )


def _merge_runs(min_bytes: int, reach: int, batches: Batches) -> Batches:
    """Merge duplicate spans (null ``name``) into runs. Mark a suffix ``settled`` if a run covers all its windows."""
    for batch, doc_index in rebatch_by_group(batches, KEY_COLUMNS):
        start = batch["start"].to_numpy()
        length = batch["length"].to_numpy()
        is_duplicate = batch["name"].is_null().to_numpy(zero_copy_only=False)
        position = doc_index << 32 | start
        covered_end = np.maximum.accumulate(position + length * is_duplicate)
        is_run_start = np.r_[True, position[1:] > covered_end[:-1]]
        run_id = np.cumsum(is_run_start) - 1
        bytes_before = position - position[is_run_start][run_id]
        bytes_after = covered_end[np.roll(is_run_start, -1)][run_id] - position

        run_rows = np.flatnonzero(is_run_start & (bytes_after > 0))
        seed_rows = np.flatnonzero(~is_duplicate)
        rows = np.r_[run_rows, seed_rows]
        seeds = pa.concat_arrays(
            [pa.nulls(len(run_rows), pa.int64()), batch["name"].take(seed_rows)]
        )
        is_covered = (bytes_before >= reach - 1) & (bytes_after >= min_bytes)
        yield _build_prefix_batch(
            batch,
            rows,
            start[rows],
            np.r_[bytes_after[run_rows], length[seed_rows]],
            seed=seeds,
            settled=is_covered[rows],
        )


def _build_prefix_batch(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    **extra_columns: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    span_columns = {"start": start.astype(np.int32), "length": length.astype(np.int32)}
    return pa.record_batch({**take_keys(batch, rows), **span_columns, **extra_columns})
