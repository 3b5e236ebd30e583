"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

A fingerprint's coordinates are its Hamming distances to a fixed set of pivots. By the triangle inequality,
the largest coordinate difference of two fingerprints is a lower bound on their distance, so most pairs are
pruned using the table alone and only the remaining candidates are compared.

A single table over the whole corpus would still require an all-pairs scan. Tables are therefore built per
*cell*: a bucket of fingerprints that match on some blocks of bits, chosen so that any two within the
distance threshold share at least one cell. A heavily skewed cell is split recursively on the bits in
which its members differ. Neither step introduces false negatives.
"""

import math
from functools import partial, reduce
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripclock.frames import broadcast_if_small
from tripclock.llm.arrays import (
    Batches,
    split_batches_by_size,
    mix_hash64,
    rebatch_by_group,
)
from tripclock.llm.components import EDGE_SCHEMA, find_component_roots, union_components
from tripclock.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    key_to_doc_id,
    select_unique_by_keys,
    select_keyed_bytes,
)
from tripclock.llm.scratch import Materializer, scratch_tables
from tripclock.sources.folders import checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PARTITION_SIZE = 2048

_HASH_SEED = 42
_PIVOTS = mix_hash64(np.arange(1, 17, dtype=np.uint64))
_TARGET_CELL_SIZE = 16
_MAX_TABLES = 256
_CELL_KEY = ["mask", "cell"]
_TILE_KEY = [*_CELL_KEY, "low", "high"]


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: the bits set in the XXH64 of more than half the word shingles.

    ASCII letters are lowercased and every occurrence of a shingle counts. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has the fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "big", signed=True
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    part_size: int = PARTITION_SIZE,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``. Texts with no words
    have the fingerprint 0 and are clustered like any others. ``part_size`` does not affect results.
    """
    components = _find_connected_components(
        docs, shingle_words, max_distance, part_size
    )
    return join_results(
        docs,
        components.select(
            *KEY_COLUMNS,
            "fingerprint",
            key_to_doc_id(col("first.key_id")).alias("component_id"),
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, the one with the smallest id, per component of :func:`cluster_near_duplicates`."""
    components = _find_connected_components(
        docs, shingle_words, max_distance, PARTITION_SIZE
    )
    return select_unique_by_keys(
        docs, components.filter(struct(*KEY_COLUMNS) == col("first"))
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    materialize: Materializer,
    part_size: int = PARTITION_SIZE,
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all near-duplicate pairs."""
    tiles = partition_into_tiles(
        fingerprints, max_distance, materialize, part_size
    ).repartition(*_TILE_KEY)
    return tiles.sortWithinPartitions(*_TILE_KEY, "fingerprint").mapInArrow(
        partial(_find_tile_edges, max_distance), EDGE_SCHEMA
    )


def partition_into_tiles(
    fingerprints: DataFrame,
    max_distance: int,
    materialize: Materializer,
    part_size: int = PARTITION_SIZE,
) -> DataFrame:
    """Replicate distinct fingerprints into *tiles* of bounded size, so that every near-duplicate pair shares a tile.

    A cell with more than ``part_size`` fingerprints is hash-partitioned, and each pair of partitions forms
    a tile. This replicates a fingerprint once per other partition, so a cell with more than a few
    partitions is recursively split into finer cells instead.
    """
    masks = [
        lit(mask).cast("long")
        for mask in build_cell_masks(fingerprints.count(), max_distance)
    ]
    cells = _assign_cells(fingerprints, array(*masks))
    tile_dfs = []
    part_id = pmod(xxhash64("fingerprint"), "parts")
    while True:
        oversized_cells = materialize(
            _find_oversized_cells(cells, max_distance, part_size)
        )
        cells = cells.join(broadcast_if_small(oversized_cells), _CELL_KEY, "left")
        tile_dfs.append(
            cells.filter("finer IS NULL")
            .withColumn(
                "other",
                explode_outer(
                    array_remove(sequence(lit(0), col("parts") - 1), part_id)
                ),
            )
            .withColumns(
                {"low": least(part_id, "other"), "high": greatest(part_id, "other")}
            )
            .select(*_TILE_KEY, "fingerprint")
        )
        if oversized_cells.filter("finer IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, tile_dfs).fillna(0)
        cells = materialize(_assign_cells(cells, col("finer")).distinct())


def build_cell_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    The differing bits fall in at most ``max_distance`` blocks, and each mask excludes one combination of
    that many blocks. Larger inputs use more and smaller blocks, which makes the masks more selective.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must be between 0 and 16")
    num_blocks = max_distance + 2
    while (
        num_fingerprints
        > _TARGET_CELL_SIZE * 2 ** (64 * (num_blocks - max_distance) / num_blocks)
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_cells(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("cell", expr("fingerprint & mask"))


def _find_oversized_cells(
    cells: DataFrame, max_distance: int, part_size: int
) -> DataFrame:
    """Return the cells that need multiple ``parts``, with ``finer`` masks for those that should be split.

    The bits that vary within a cell are distributed round-robin across ``max_distance + 1`` masks.
    """
    num_masks = max_distance + 1
    varying_bits_sql = "filter(sequence(0, 63), place -> getbit(varying, place) = 1)"
    assigned_bits_sql = (
        f"filter({varying_bits_sql}, (place, turn) -> turn % {num_masks} = way)"
    )
    mask_sql = f"aggregate({assigned_bits_sql}, mask, (so_far, place) -> so_far | shiftleft(1L, place))"
    should_split = expr(
        f"parts > {2 * num_masks} AND bit_count(varying) >= {num_masks}"
    )
    finer_masks = when(
        should_split, expr(f"transform(sequence(0, {max_distance}), way -> {mask_sql})")
    )
    num_parts = ceil(F.count("*") / part_size)
    varying_bits = expr("bit_or(fingerprint) ^ bit_and(fingerprint)")
    cell_stats = cells.groupBy(*_CELL_KEY).agg(
        num_parts.alias("parts"), varying_bits.alias("varying")
    )
    return cell_stats.filter("parts > 1").select(
        *_CELL_KEY, "parts", finer_masks.alias("finer")
    )


def _find_connected_components(
    docs: DataFrame, shingle_words: int, max_distance: int, part_size: int
) -> DataFrame:
    """Return each document's key and ``fingerprint``, with the smallest key in its component as ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    with scratch_tables(docs.sparkSession) as materialize:
        schema = f"{KEY_SCHEMA}, fingerprint long"
        fingerprints = materialize(
            select_keyed_bytes(docs)
            .mapInArrow(partial(_fingerprint_batches, shingle_words), schema)
            .distinct()
        )
        edges = find_spanning_edges(
            materialize(fingerprints.select("fingerprint").distinct()),
            max_distance,
            materialize,
            part_size,
        )
        roots = find_component_roots(edges, materialize).withColumnRenamed(
            "node", "fingerprint"
        )
        members = materialize(
            fingerprints.join(roots, "fingerprint", "left").withColumn(
                "parent", coalesce("parent", "fingerprint")
            )
        )
        min_keys = materialize(
            members.groupBy("parent").agg(F.min(struct(*KEY_COLUMNS)).alias("first"))
        )
        return checkpoint(members.join(min_keys, "parent").drop("parent"))


def _fingerprint_batches(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in batch["text"].to_pylist()
        ]
        yield batch.select(KEY_COLUMNS).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _find_tile_edges(max_distance: int, batches: Batches) -> Batches:
    """Sweep each tile along its first coordinate and emit a spanning forest instead of all matching pairs."""
    for batch, tile_ids in rebatch_by_group(batches, _TILE_KEY):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        pivot_distances = np.bitwise_count(_PIVOTS[:, None] ^ fingerprints).astype(
            np.int8
        )
        order = np.lexsort((pivot_distances[0], tile_ids))
        fingerprints = fingerprints[order]
        pivot_distances = pivot_distances[:, order]
        # Offset the tiles so that no sweep crosses between them, and append a sentinel to end every sweep.
        sweep_keys = np.r_[tile_ids * 256 + pivot_distances[0], np.iinfo(np.int64).max]
        all_rows = roots = active_rows = np.arange(len(fingerprints))
        for offset in count(1):
            active_rows = active_rows[
                sweep_keys[active_rows + offset] - sweep_keys[active_rows]
                <= max_distance
            ]
            if not len(active_rows):
                break
            candidates = active_rows[roots[active_rows] != roots[active_rows + offset]]
            for coordinate in pivot_distances[1:]:
                if len(candidates):
                    candidates = candidates[
                        np.abs(coordinate[candidates] - coordinate[candidates + offset])
                        <= max_distance
                    ]
            candidates = candidates[
                np.bitwise_count(
                    fingerprints[candidates] ^ fingerprints[candidates + offset]
                )
                <= max_distance
            ]
            roots = union_components(roots, candidates, candidates + offset)
        has_parent = roots != all_rows
        fingerprints = fingerprints.view(np.int64)
        yield pa.record_batch(
            {
                "node": fingerprints[has_parent],
                "parent": fingerprints[roots[has_parent]],
            }
        )
