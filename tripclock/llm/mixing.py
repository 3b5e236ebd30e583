"""Mix sources according to target weights, in blocks with a fixed word count.

1. Concatenate each source's documents in a seeded order and split them into blocks.
2. For each output shard, sample the number of slots per source from a multinomial distribution.
3. Number each source's slots across all shards. A pseudorandom permutation per source and epoch
   maps that number to a block index, so blocks are sampled without replacement within an epoch.
4. Join slots to blocks on that index.

Only per-source totals are collected to the driver. The same documents and seed produce the same
mixture on any cluster.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tripclock.frames import (
    broadcast_if_small,
    collect_small,
    create_local_df,
    require_columns,
)
from tripclock.llm.arrays import Batches, chain_hashes
from tripclock.llm.corpus import (
    KEY_COLUMNS,
    WORD_PATTERN,
    build_key_columns,
    text_or_empty,
)
from tripclock.llm.scratch import scratch_tables
from tripclock.settings import SEED
from tripclock.sources.folders import checkpoint

Weights = Mapping[str | None, float]

MAX_EPOCHS = 3
BLOCK_WORDS = 1024
SHARDS = 64

_MAX_DRAWS = 20_000_000
_FEISTEL_STEPS = 6
_SLOTS_PER_BATCH = 100_000
_DOCS_PER_BUCKET = 100_000
_DRAW_SCHEMA = (
    "shard int, shard_slots long, first_place long, source_no int, first_slot long, slots long, "
    "source_size long, quota long"
)
_SLOT_SCHEMA = (
    "shard int, place long, source_no int, epoch long, block long, n_words long"
)


@dataclass(frozen=True)
class Mixture:
    """A mixing plan: each document's word offset in its source, and the block assigned to each output slot."""

    docs: DataFrame
    placed: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source`` per input row.

        All quantities are word counts; ``taken`` counts a word every time it appears in the mixture.
        """
        end = least(
            col("start") + col("size"),
            self._block_start() + coalesce("n_words", lit(0)),
        )
        overlap = greatest(end - greatest("start", self._block_start()), lit(0))
        return (
            self._by_block(self.placed)
            .join(self.slots, ["source_no", "block"], "left")
            .groupBy("row", "doc_id", "size", "source_size", "target", "source")
            .agg(F.sum(overlap).alias("taken"))
            .select("doc_id", "size", "source_size", "target", "taken", "source")
        )

    def blocks(self) -> DataFrame:
        """Return the mixed dataset, with one row per output slot.

        The columns are ``shard``, ``place`` (position in the shard), ``source``, ``epoch``, ``block``,
        ``n_words``, ``doc_ids`` and ``text``. Words are separated by a single space. Partial blocks occur
        only at the end of a source or when its target is reached.
        """
        texts_df = self.docs.select(
            *build_key_columns(), text_or_empty().alias("text")
        ).dropDuplicates(KEY_COLUMNS)
        tokenized_df = (
            self.placed.filter("size > 0")
            .join(texts_df, KEY_COLUMNS)
            .withColumn("words", _tokenize())
        )
        segment_start = greatest("start", self._block_start())
        max_words = self._block_start() + self.block_words - segment_start
        words = F.slice(
            "words",
            (segment_start - col("start") + 1).cast("int"),
            max_words.cast("int"),
        )
        segment = struct(
            (segment_start - self._block_start()).alias("at"),
            "doc_id",
            array_join(words, " ").alias("text"),
        )
        packed_df = (
            self._by_block(tokenized_df)
            .select("source_no", "block", "source", segment.alias("piece"))
            .repartition("source_no", "block")
            .groupBy("source_no", "block")
            .agg(
                first("source").alias("source"),
                sort_array(collect_list("piece")).alias("pieces"),
            )
        )
        return packed_df.join(self.slots, ["source_no", "block"]).select(
            "shard",
            "place",
            "source",
            "epoch",
            "block",
            "n_words",
            F.filter("pieces", lambda segment: segment["at"] < col("n_words"))[
                "doc_id"
            ].alias("doc_ids"),
            expr(
                "substring_index(array_join(pieces.text, ' '), ' ', int(n_words))"
            ).alias("text"),
        )

    def _by_block(self, offsets_df: DataFrame) -> DataFrame:
        """Explode each document into one row per block it overlaps. Empty documents get a null block."""
        first_block, last_block = (
            expr(f"({offset}) div {self.block_words}")
            for offset in ("start", "start + size - 1")
        )
        return offsets_df.withColumn(
            "block",
            explode_outer(when(col("size") > 0, sequence(first_block, last_block))),
        )

    def _block_start(self) -> Column:
        return col("block") * self.block_words


def cycling_weights(sources: Sequence[str | None]) -> Weights:
    """Assign the weights 1, 2, 3, 1, 2, 3, ... to the sources in the given order."""
    return {source: 1 + index % 3 for index, source in enumerate(sources)}


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights] = cycling_weights,
    budget_ratio: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = SEED,
) -> Mixture:
    """Plan a mixture of ``budget_ratio`` times the corpus word count, with every source meeting its target.

    ``weights`` maps sources to weights, or is a function that builds that mapping from the sources sorted
    by code point, nulls last. Null is treated as a regular source. Sources with no weight or no words
    get a target of zero. Every row counts as a separate document, including duplicates.
    """
    require_columns(docs, ("doc_id", "text", "source"), "mixing sources")
    if min(max_epochs, block_words, shards) < 1 or budget_ratio < 0:
        raise ValueError(
            "max_epochs, block_words and shards must be positive, and share not negative"
        )
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize:
        word_count = F.size(_tokenize()).cast("long").alias("size")
        doc_sizes_df = materialize(
            docs.select(
                *build_key_columns(), "doc_id", col("source").cast("string"), word_count
            )
        )
        totals = doc_sizes_df.groupBy("source").agg(
            F.sum("size").alias("size"), count("*").alias("docs")
        )
        totals = collect_small(totals, "sources").sort_by("source").to_pydict()
        names, sizes = totals["source"], totals["size"]
        source_weights = weights(names) if callable(weights) else weights
        budget = Fraction(budget_ratio) * sum(sizes)
        targets = compute_capped_targets(
            [max_epochs * n for n in sizes],
            [source_weights.get(n, 0) for n in names],
            budget,
        )

        source_rows = list(zip(names, range(len(names)), sizes, map(float, targets)))
        sources_df = create_local_df(
            spark,
            source_rows,
            "name string, source_no int, source_size long, target double",
        )
        doc_sizes_df = doc_sizes_df.join(
            broadcast_if_small(sources_df), col("source").eqNullSafe(col("name"))
        ).drop("name")
        offsets_df = checkpoint(
            _with_word_offsets(doc_sizes_df, max(totals["docs"], default=0), seed)
        )

    quotas = np.array([round(target) for target in targets], np.int64)
    draws = _sample_shard_slots(
        np.array(sizes, np.int64), quotas, block_words, shards, seed
    )
    slots_df = (
        spark.createDataFrame(draws, _DRAW_SCHEMA)
        .repartition(spark.sparkContext.defaultParallelism, "shard", "source_no")
        .mapInArrow(partial(_fill_slots, block_words, seed), _SLOT_SCHEMA)
    )
    # Force a sort-merge join: Spark estimates the size of slots_df from the small draws table,
    # and would broadcast it regardless of its actual size.
    return Mixture(docs, offsets_df, slots_df.hint("merge"), block_words)


def compute_capped_targets(
    caps: Sequence[int], weights: Sequence[float], budget: Fraction
) -> list[Fraction]:
    """Allocate the budget by weight, redistributing any excess over a source's cap to the other sources."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    for source in sorted(
        (i for i, w in enumerate(weights) if w), key=lambda i: caps[i] / weights[i]
    ):
        targets[source] = min(
            Fraction(caps[source]), budget * weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def permute(indices: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Map each index in ``[0, size)`` through the pseudorandom permutation selected by its key.

    Uses a Feistel network with the bit width rounded up to an even number, cycle-walking until the
    result is in range.
    """
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    mask = np.uint64((1 << half_bits) - 1)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for step in range(_FEISTEL_STEPS):
            left, right = right, left ^ (
                chain_hashes(keys[pending] + step, right) & mask
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def _tokenize() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _with_word_offsets(df: DataFrame, max_source_docs: int, seed: int) -> DataFrame:
    """Add ``start``, the row's word offset within its source, and a unique ``row`` ID.

    The prefix sum is computed in buckets of the sort key, so even the largest source is spread across tasks.
    """
    bucket_bits = max((max_source_docs // _DOCS_PER_BUCKET).bit_length(), 8)
    sort_key = xxhash64(lit(seed), *KEY_COLUMNS)
    df = df.withColumn("bucket", shiftright(sort_key, 64 - bucket_bits))

    def sum_preceding_words(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_keys = ["source_no", "bucket"]
    buckets_df = df.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    buckets_df = buckets_df.select(
        *bucket_keys,
        sum_preceding_words(Window.partitionBy("source_no").orderBy("bucket")).alias(
            "start"
        ),
    )
    return (
        df.join(buckets_df, bucket_keys)
        .withColumn(
            "start",
            col("start")
            + sum_preceding_words(
                Window.partitionBy(*bucket_keys).orderBy(sort_key, *KEY_COLUMNS)
            ),
        )
        .withColumn("row", monotonically_increasing_id())
        .drop("bucket")
    )


def _sample_shard_slots(
    sizes: np.ndarray, quotas: np.ndarray, block_words: int, shards: int, seed: int
) -> pa.Table:
    """Sample the number of slots per shard and source, given each source's word quota in ``quotas``.

    Probabilities are proportional to each source's remaining slots, and any excess is resampled.
    Per-shard counts therefore vary multinomially, while the totals across shards are exact.
    """
    if shards * len(sizes) > _MAX_DRAWS:
        raise ValueError(f"shards times sources must not exceed {_MAX_DRAWS:,}")
    epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
    remaining_slots = epochs * -(-sizes // block_words) + -(-remainder // block_words)
    rng = np.random.default_rng(seed)
    counts = np.zeros((shards, len(sizes)), np.int64)
    for shard, shard_counts in enumerate(counts):
        shard_slots = -(-remaining_slots.sum() // (shards - shard))
        while unfilled := shard_slots - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(unfilled, remaining_slots / remaining_slots.sum()),
                remaining_slots,
            )
            shard_counts += sampled
            remaining_slots -= sampled
    shard, source = np.nonzero(counts)
    return pa.table(
        {
            "shard": shard,
            "shard_slots": counts.sum(axis=1)[shard],
            "first_place": (counts.cumsum(axis=1) - counts)[shard, source],
            "source_no": source,
            "first_slot": (counts.cumsum(axis=0) - counts)[shard, source],
            "slots": counts[shard, source],
            "source_size": sizes[source],
            "quota": quotas[source],
        }
    )


def _fill_slots(block_words: int, seed: int, batches: Batches) -> Batches:
    for draw in (row for batch in batches for row in batch.to_pylist()):
        source_size = draw["source_size"]
        source_key = np.random.SeedSequence(
            [seed, 0, draw["source_no"]]
        ).generate_state(1, np.uint64)
        shard_key = np.random.SeedSequence([seed, 1, draw["shard"]]).generate_state(
            1, np.uint64
        )
        for batch_start in range(0, draw["slots"], _SLOTS_PER_BATCH):
            offsets = np.arange(
                batch_start, min(batch_start + _SLOTS_PER_BATCH, draw["slots"])
            )
            epoch, epoch_slot = np.divmod(
                draw["first_slot"] + offsets, -(-source_size // block_words)
            )
            # Keep a source's partial block last in each epoch, so the word offset of every slot is known.
            block = epoch_slot.copy()
            is_full = epoch_slot < source_size // block_words
            epoch_keys = chain_hashes(source_key, epoch[is_full].astype(np.uint64))
            block[is_full] = permute(
                epoch_slot[is_full], source_size // block_words, epoch_keys
            )
            remaining_words = (
                np.minimum(source_size, draw["quota"] - epoch * source_size)
                - epoch_slot * block_words
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(offsets), draw["shard"], np.int32),
                    "place": permute(
                        draw["first_place"] + offsets,
                        draw["shard_slots"],
                        shard_key.repeat(len(offsets)),
                    ),
                    "source_no": np.full(len(offsets), draw["source_no"], np.int32),
                    "epoch": epoch,
                    "block": block,
                    "n_words": np.minimum(remaining_words, block_words),
                }
            )
