"""Compute corpus-wide n-gram counts for every token without holding the full model on any one machine.

Documents are packed into blocks of a few megabytes. Each block sends its distinct n-grams and their
local counts to the shards that own their 64-bit hashes. Each shard sums the counts and responds to
each block with the totals in request order. An n-gram is shuffled once per block regardless of its
frequency, and a block's request to a shard is a single row.

The numbers of blocks and shards both grow with the corpus, so requests would eventually hold only one
n-gram each. To avoid this, a block sends requests to at most ``fan_out`` shards. If more are needed,
it sends them to coarser shards, where *relays* merge the requests of many blocks, forward them to the
finer shards and route the responses back.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, fields
from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64, zeroifnull

from tripclock.llm.arrays import (
    Batches,
    Words,
    split_batches_by_size,
    chain_hashes,
    hash_strings,
)
from tripclock.llm.corpus import select_keyed_bytes
from tripclock.llm.scratch import Materializer, scratch_tables

BLOCK_BYTES = 3 << 20
FAN_OUT = 2048

# Number of corpus parts that are counted separately. Documents in part -1 are not counted.
PARTS = 2

_TOKENS_PER_SHARD = 1_000_000
_RELAY_ROUNDS = 8
_TOKEN_COUNT_COLUMNS = [
    "uncounted_tokens",
    *(f"tokens_in_{part}" for part in range(PARTS)),
]
_TEXT_START = np.uint64(1)

# ``block`` is the ID of the requesting block or relay.
_REQUEST_SCHEMA = "shard int, block long, grams binary, counts binary"
_RESPONSE_SCHEMA = "shard int, block long, counts binary, types long"


@dataclass(frozen=True)
class Block:
    """Documents concatenated into one token sequence. ``vocabulary`` maps each token ID to its hash."""

    key_id: np.ndarray
    key_hash: np.ndarray
    parts: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def read(cls, table: pa.RecordBatch | pa.Table, row_index: int) -> "Block":
        """Deserialize a block from one row of a blocks table."""
        return cls(
            *[_unpack_array(table[field.name][row_index]) for field in fields(cls)]
        )

    def token_parts(self) -> np.ndarray:
        """Return the corpus part of each token."""
        return np.repeat(self.parts, np.diff(self.offsets))

    def shifted(self, values: np.ndarray, fill_value: np.generic) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        lagged = np.roll(values, 1)
        lagged[self.offsets[:-1]] = fill_value
        return lagged

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the n-gram ending at each token."""
        if order == 1:
            unique_hashes, inverse = _unique_with_inverse(self.vocabulary)
            return unique_hashes, inverse[self.tokens]
        ngram_hashes = token_hashes = self.vocabulary[self.tokens]
        for _ in range(order - 1):
            ngram_hashes = chain_hashes(
                self.shifted(ngram_hashes, _TEXT_START), token_hashes
            )
        return _unique_with_inverse(ngram_hashes)


@dataclass(frozen=True)
class CountedCorpus:
    """Blocks and the shards' count responses.

    ``tokens`` holds the token count per corpus part; ``types`` is the number of distinct tokens.
    """

    blocks: DataFrame
    answers: DataFrame
    order: int
    tokens: tuple[int, ...]
    types: int

    def map_blocks(
        self, func: Callable[[Block, list[np.ndarray]], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its n-gram counts, given as one (token, part) array per order."""
        orders = range(1, self.order + 1)

        def apply_to_block(blocks: pa.Table, answers: pa.Table) -> pa.Table:
            block = Block.read(blocks, 0)
            sort_indices = np.argsort(answers["shard"].to_numpy())
            counts = []
            for order in orders:
                row_indices = sort_indices[
                    answers["order"].to_numpy()[sort_indices] == order
                ]
                counts.append(
                    _unpack_counts(answers["counts"].take(row_indices)).take(
                        block.ngrams(order)[1], axis=0
                    )
                )
            return func(block, counts)

        return (
            self.blocks.groupBy("block")
            .cogroup(self.answers.groupBy("block"))
            .applyInArrow(apply_to_block, schema)
        )


def count_ngrams(
    docs: DataFrame,
    part: Column,
    order: int,
    materialize: Materializer,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> CountedCorpus:
    """Count n-grams up to ``order``. Tokens are ASCII-lowercased words, plus one end token per document."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    schema = ", ".join(
        [
            *(f"{n} long" for n in ["block", *_TOKEN_COUNT_COLUMNS]),
            *(f"{f.name} binary" for f in fields(Block)),
        ]
    )
    texts_df = select_keyed_bytes(docs, part.cast("byte").alias("part"))
    blocks_df = materialize(
        texts_df.mapInArrow(partial(_pack_blocks, block_bytes), schema)
    )
    uncounted_tokens, *token_counts = blocks_df.agg(
        *[zeroifnull(F.sum(column)) for column in _TOKEN_COUNT_COLUMNS]
    ).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    shards = max(
        (uncounted_tokens + sum(token_counts)) // _TOKENS_PER_SHARD, 4 * parallelism
    )
    hops = next(hops for hops in count(1) if fan_out**hops >= shards)
    hop_fan_out = min(math.ceil(shards ** (1 / hops)), fan_out)
    num_rounds = min(hop_fan_out, _RELAY_ROUNDS)

    # Process one order at a time, highest first, so only one of these shuffles is on disk at once.
    response_dfs = [
        _resolve_requests(
            blocks_df.mapInArrow(
                partial(_emit_count_requests, n, hop_fan_out), _REQUEST_SCHEMA
            ),
            hop_fan_out,
            hop_fan_out,
            hops - 1,
            materialize,
            num_rounds,
        ).withColumn("order", lit(n))
        for n in range(order, 0, -1)
    ]
    vocab_size = response_dfs[-1].agg(zeroifnull(F.sum("types"))).first()[0]
    return CountedCorpus(
        blocks_df,
        reduce(DataFrame.union, response_dfs),
        order,
        tuple(token_counts),
        vocab_size,
    )


def _resolve_requests(
    questions: DataFrame,
    shards: int,
    fan_out: int,
    remaining_hops: int,
    materialize: Materializer,
    num_rounds: int = 1,
) -> DataFrame:
    """Resolve count requests sent to ``shards`` shards. Each further hop splits a shard into ``fan_out`` finer ones.

    A hop has as many relays as the final hop has shards, so all groups are about the same size.
    Each hop shuffles its requests three times. To limit disk usage, it processes the shards in ``num_rounds``
    rounds and drops its scratch tables as soon as its responses are materialized.
    """
    if not remaining_hops:
        return materialize(
            questions.groupBy("shard").applyInArrow(
                _aggregate_requests, _RESPONSE_SCHEMA
            )
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        ngram_hashes, request_indices = _merge_requested_ngrams(relay_requests)
        return pa.table(
            _partition_requests(
                relay_requests["relay"][0],
                ngram_hashes,
                _add_up(relay_requests, request_indices),
                shards * fan_out,
            )
        )

    relay_id = pmod(xxhash64("block"), lit(fan_out**remaining_hops))
    with scratch_tables(questions.sparkSession) as materialize_temp:
        requests_df = materialize_temp(questions.withColumn("relay", relay_id))
        response_dfs = []
        for round_index in range(num_rounds):
            requests_by_relay = requests_df.filter(
                col("shard") % num_rounds == round_index
            ).groupBy("shard", "relay")
            responses_df = _resolve_requests(
                requests_by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA),
                shards * fan_out,
                fan_out,
                remaining_hops - 1,
                materialize_temp,
            )
            responses_by_relay = responses_df.withColumn(
                "coarser", expr(f"int(shard div {fan_out})")
            ).groupBy("coarser", "block")
            response_dfs.append(
                materialize(
                    requests_by_relay.cogroup(responses_by_relay).applyInArrow(
                        _relay_responses, _RESPONSE_SCHEMA
                    )
                )
            )
    return reduce(DataFrame.union, response_dfs)


def _pack_blocks(block_bytes: int, batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        split_batches_by_size(batches, block_bytes), first_block_id
    ):
        tokens, vocabulary, offsets = (
            Words.of(batch["text"]).lowered().encode_with_ends()
        )
        key_id, key_hash, parts = (
            batch[name].to_numpy() for name in ("key_id", "key_hash", "part")
        )
        block = Block(
            key_id, key_hash, parts, offsets, tokens, hash_strings(vocabulary)
        )
        row = {
            name: int(np.diff(offsets)[parts == part].sum())
            for part, name in enumerate(_TOKEN_COUNT_COLUMNS, -1)
        }
        row |= {name: _pack_array(values) for name, values in vars(block).items()}
        yield pa.RecordBatch.from_pylist([{"block": block_id, **row}])


def _emit_count_requests(order: int, shards: int, batches: Batches) -> Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            block = Block.read(batch, row_index)
            ngram_hashes, inverse = block.ngrams(order)
            parts = block.token_parts()
            counts = np.stack(
                [
                    np.bincount(inverse[parts == p], minlength=len(ngram_hashes))
                    for p in range(PARTS)
                ],
                axis=1,
            )
            yield _partition_requests(
                batch["block"][row_index], ngram_hashes, counts, shards
            )


def _partition_requests(
    requester_id: pa.Scalar, ngram_hashes: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Partition sorted n-gram hashes and their counts into one request row per owning shard."""
    shard_ids = ((ngram_hashes >> 32) * shards >> 32).astype(np.int32)
    shard_starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    shard_slices = [
        slice(start, end) for start, end in pairwise([*shard_starts, len(ngram_hashes)])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[shard_starts],
            "block": pa.repeat(requester_id, len(shard_starts)),
            "grams": [
                _pack_array(ngram_hashes[shard_slice]) for shard_slice in shard_slices
            ],
            "counts": [
                _pack_counts(counts[shard_slice]) for shard_slice in shard_slices
            ],
        }
    )


def _aggregate_requests(questions: pa.Table) -> pa.Table:
    _, request_indices = _merge_requested_ngrams(questions)
    totals = _add_up(questions, request_indices)
    return _build_responses(
        questions, request_indices, totals, np.count_nonzero(reduce(np.add, totals.T))
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    totals = _unpack_counts(answers.sort_by("shard")["counts"])
    return _build_responses(
        questions,
        _merge_requested_ngrams(questions)[1],
        totals,
        answers["types"].to_numpy().sum(),
    )


def _merge_requested_ngrams(questions: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct n-gram hashes across all requests, and each request's indices into them."""
    requested_hashes = [_unpack_array(blob) for blob in questions["grams"]]
    unique_hashes, inverse = _unique_with_inverse(np.concatenate(requested_hashes))
    return unique_hashes, np.split(
        inverse,
        np.cumsum([len(hashes) for hashes in requested_hashes[:-1]], dtype=np.int64),
    )


def _add_up(questions: pa.Table, request_indices: list[np.ndarray]) -> np.ndarray:
    inverse = np.concatenate(request_indices)
    counts = _unpack_counts(questions["counts"])
    return np.stack(
        [np.bincount(inverse, weights).astype(np.int64) for weights in counts.T], axis=1
    )


def _build_responses(
    questions: pa.Table,
    request_indices: list[np.ndarray],
    totals: np.ndarray,
    num_distinct: int,
) -> pa.Table:
    """Build one response of totals per request. The first also carries the number of distinct n-grams counted."""
    return pa.table(
        {
            "shard": questions["shard"],
            "block": questions["block"],
            "counts": [
                _pack_counts(totals.take(indices, axis=0))
                for indices in request_indices
            ],
            "types": [num_distinct] + [0] * (len(request_indices) - 1),
        }
    )


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them.

    Sorting the hashes with their index packed into the low bits is several times faster than an argsort,
    and leaves the array nearly sorted, which makes the subsequent exact sort cheap.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    approx_order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[approx_order]
    exact_order = np.argsort(sorted_hashes, kind="stable")
    sorted_hashes = sorted_hashes[exact_order]
    inverse = np.empty_like(approx_order)
    is_new = np.r_[True, sorted_hashes[1:] != sorted_hashes[:-1]]
    inverse[approx_order[exact_order]] = np.cumsum(is_new) - 1
    return sorted_hashes[is_new], inverse


def _pack_array(values: np.ndarray) -> bytes:
    """Compress an array. Small integers are split into byte planes, since their high bytes are mostly zero."""
    raw_bytes = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(-1, _num_byte_planes(values.dtype))
    )
    return values.dtype.char.encode() + zstandard.compress(raw_bytes.T.tobytes(), 1)


def _pack_counts(counts: np.ndarray) -> bytes:
    return _pack_array(counts.astype(np.min_scalar_type(counts.max())))


def _unpack_array(blob: pa.BinaryScalar) -> np.ndarray:
    packed = blob.as_py()
    dtype = np.dtype(chr(packed[0]))
    raw_bytes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    return (
        np.stack(raw_bytes.reshape(_num_byte_planes(dtype), -1), axis=1)
        .ravel()
        .view(dtype)
    )


def _unpack_counts(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([_unpack_array(blob) for blob in blobs]).reshape(-1, PARTS)


def _num_byte_planes(dtype: np.dtype) -> int:
    return 1 if dtype == np.uint64 else dtype.itemsize
