"""Anchor selection and seed-and-extend matching, at word or byte level.

Winnowing selects the position with the smallest hash in every run of ``reach`` positions. Identical
windows therefore have an anchor at the same offset within their first ``reach`` symbols, so texts only
need to be compared around anchors that are known to match. A set of matching anchors is a *seed*.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripclock.llm.arrays import (
    Batches,
    Words,
    split_batches_by_size,
    chain_hashes,
    flatten_to_bytes,
    hash_strings,
    take_keys,
    rebatch_by_group,
)
from tripclock.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    join_results,
    select_keyed_bytes,
    temp_column_name,
    text_or_empty,
)
from tripclock.llm.scratch import Materializer
from tripclock.sources.folders import checkpoint
from tripclock.sources.schemas import to_ddl

ANCHORS_PER_PARTITION = 2500

_POSITION_MASK = np.uint64(2**32 - 1)
_CONTEXTS_PER_BATCH = 10_000
_BANDS = 4

# An anchor and its context: the surrounding text, starting ``before`` symbols to the left of the anchor.
_CONTEXT_FIELDS = {
    "position": "int",
    "settled": "boolean",
    "seed": "long",
    "before": "int",
    "context": "binary",
}
_MATCH_SCHEMA = (
    f"{KEY_SCHEMA}, start int, end int, narrowed struct<{to_ddl(_CONTEXT_FIELDS)}>"
)


def winnow(
    hashes: np.ndarray, offsets: np.ndarray, ngram_size: int, reach: int
) -> np.ndarray:
    """Return the anchor positions in concatenated texts, given the n-gram hash at each position.

    Winnowing windows that cross a text boundary are skipped. Ties go to the leftmost position.
    """
    window_mins = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < reach:
        step = min(window_size, reach - window_size)
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        window_size += step
    lengths = np.diff(offsets)
    window_counts = np.maximum(lengths - (ngram_size + reach - 2), 0)
    in_bounds = np.repeat(
        np.tile([True, False], len(lengths)),
        np.c_[window_counts, lengths - window_counts].ravel(),
    )
    selected = window_mins[in_bounds[: len(window_mins)]]
    return (
        np.r_[selected[:1], selected[1:][selected[1:] != selected[:-1]]]
        & _POSITION_MASK
    ).astype(np.int64)


def remove_spans(docs: DataFrame, spans: DataFrame, in_words: bool) -> DataFrame:
    """Remove spans (key, ``start``, ``end``) from the texts. ``spans`` is evaluated eagerly.

    Adds the original length, ``n_removed``, the merged ``removed`` spans, and the remaining text.
    """
    fields = (
        {"n_words": "long", "kept_text": "string"}
        if in_words
        else {"n_bytes": "long", "kept_bytes": "binary"}
    )
    fields |= {"n_removed": "long", "removed": "array<struct<start: int, end: int>>"}

    @arrow_udf(", ".join(f"{name} {data_type}" for name, data_type in fields.items()))
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = [
            _remove_spans_from_text(text.as_py(), _merge_spans(spans.values), in_words)
            for text, spans in zip(texts, span_lists)
        ]
        arrow_types = (
            pa.int64(),
            pa.string() if in_words else pa.binary(),
            pa.int64(),
            span_lists.type,
        )
        return pa.array(rows, pa.struct(zip(fields, arrow_types)))

    spans_by_doc = checkpoint(
        spans.groupBy(*KEY_COLUMNS).agg(
            collect_list(struct("start", "end")).alias("removed")
        )
    )
    result_col = temp_column_name()
    return (
        join_results(docs, spans_by_doc)
        .withColumn(
            result_col, remove_spans_udf(text_or_empty().cast("binary"), "removed")
        )
        .withColumns({name: col(result_col)[name] for name in fields})
        .drop(result_col)
    )


def _merge_spans(spans: pa.StructArray | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    if spans is None:
        return []
    starts, ends = (np.sort(column.to_numpy()) for column in spans.flatten())
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(starts[np.r_[True, has_gap]].tolist(), ends[np.r_[has_gap, True]].tolist())
    )


def _remove_spans_from_text(
    text: bytes, spans: list[tuple[int, int]], in_words: bool
) -> tuple:
    symbols = text.split() if in_words else text
    boundaries = [0, *chain.from_iterable(spans), len(symbols)]
    segments = [
        symbols[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ]
    kept_text = (
        b" ".join(chain.from_iterable(segments)) if in_words else b"".join(segments)
    )
    return len(symbols), kept_text, sum(end - start for start, end in spans), spans


@dataclass(frozen=True)
class SeedExtender:
    """Finds the repeated windows of ``width`` symbols that start within ``reach`` of a seed's anchors.

    If ``spare_first`` is set, the first occurrence of a window is not reported.

    To handle skew, a seed with more than ``part_size`` anchors is salted into partitions, each of which
    finds its own repeats. To match across partitions, its distinct contexts are then *narrowed*: the windows
    around an anchor are grouped into a few bands by start offset. All windows in a band overlap in a core
    that is longer than the seed and becomes their new seed. Contexts with different cores get different
    seeds, and those that differ only outside the band become duplicates. This is repeated for seeds that are
    still oversized. It ends at the latest when a band is one window, as a seed then holds only duplicates.
    """

    in_words: bool
    width: int
    reach: int
    spare_first: bool
    part_size: int = ANCHORS_PER_PARTITION

    def __post_init__(self) -> None:
        if self.part_size < 2:
            raise ValueError("part_size must be at least 2")

    def repeats(
        self,
        docs: DataFrame,
        anchors: DataFrame,
        seeds: DataFrame,
        materialize: Materializer,
    ) -> DataFrame:
        """Return the spans (key, ``start``, ``end``) covered by repeated windows. Spans may overlap.

        ``anchors`` has a key, ``position``, ``seed``, and a ``settled`` flag for anchors that are matched
        against but not reported. ``seeds`` lists the seeds to extend, with the ``count`` of their anchors.
        """
        anchor = struct("position", "settled", "seed", "part")
        anchors_by_doc = (
            self._with_parts(anchors, seeds, materialize)
            .groupBy(*KEY_COLUMNS)
            .agg(collect_list(anchor).alias("anchors"))
        )
        texts = (
            select_keyed_bytes(docs)
            .dropDuplicates(KEY_COLUMNS)
            .join(anchors_by_doc, KEY_COLUMNS)
        )
        contexts = texts.mapInArrow(
            self._cut_contexts, f"{KEY_SCHEMA}, {to_ddl(_CONTEXT_FIELDS)}, part int"
        )
        span_dfs, band_size = [], 1
        while band_size * _BANDS < self.reach:
            band_size *= _BANDS
        while True:
            sorted_contexts = contexts.repartition("seed", "part").sortWithinPartitions(
                "seed", "part", *KEY_COLUMNS, "position"
            )
            matches = materialize(
                sorted_contexts.mapInArrow(
                    partial(self._extend, band_size), _MATCH_SCHEMA
                )
            )
            span_dfs.append(
                matches.filter("narrowed IS NULL").select(*KEY_COLUMNS, "start", "end")
            )
            narrowed = matches.filter("narrowed.seed IS NOT NULL").select(
                *KEY_COLUMNS, "narrowed.*"
            )
            if narrowed.isEmpty():
                return reduce(DataFrame.union, span_dfs)
            contexts = self._with_parts(
                narrowed,
                narrowed.groupBy("seed").count().filter("count > 1"),
                materialize,
            )
            band_size = max(band_size // _BANDS, 1)

    def _with_parts(
        self, anchors: DataFrame, seeds: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the anchors of the given seeds with a ``part`` salt column, which is 0 for unsalted seeds."""
        part_counts = materialize(
            seeds.select("seed", ceil(col("count") / self.part_size).alias("parts"))
        )
        salt = when(
            col("parts") > 1, 1 + pmod(xxhash64(*KEY_COLUMNS, "position"), "parts")
        ).otherwise(0)
        return (
            anchors.join(part_counts, "seed")
            .withColumn("part", salt.cast("int"))
            .drop("parts")
        )

    def _cut_contexts(self, batches: Batches) -> Batches:
        """Extract each anchor's context: the text of all windows that start within ``reach`` before it."""
        for batch in split_batches_by_size(batches):
            data, offsets = flatten_to_bytes(batch["text"])
            if self.in_words:
                words = Words.of(batch["text"])
                offsets = words.offsets
            anchors = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
            rows = np.repeat(
                np.arange(batch.num_rows), batch["anchors"].value_lengths().to_numpy()
            )
            anchor_offsets = offsets[rows] + anchors["position"].to_numpy()
            starts = np.maximum(anchor_offsets - self.reach + 1, offsets[rows])
            ends = np.minimum(anchor_offsets + self.width, offsets[rows + 1])
            anchors = anchors.append_column(
                "before", pa.array(anchor_offsets - starts, pa.int32())
            )
            if self.in_words:
                starts, ends = words.starts[starts], words.ends[ends - 1]
            text = data.tobytes()
            for chunk_start in range(0, len(rows), _CONTEXTS_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _CONTEXTS_PER_BATCH)
                contexts = [
                    text[start:end]
                    for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ]
                columns = {
                    name: anchors[name][chunk] for name in anchors.schema.names
                } | {"context": contexts}
                yield pa.record_batch(take_keys(batch, rows[chunk]) | columns).select(
                    [*KEY_COLUMNS, *_CONTEXT_FIELDS, "part"]
                )

    def _narrowed(
        self,
        contexts: pa.RecordBatch,
        lengths: np.ndarray,
        part_ids: np.ndarray,
        band_size: int,
    ) -> Batches:
        """Yield each context once per band of shifts in which it has a window, trimmed to that band's windows.

        Trimmed contexts are deduplicated per partition, keeping the first, as the rest are already resolved.
        """
        texts = contexts["context"].to_pylist()
        before = contexts["before"].to_numpy()
        after = lengths - before
        seeds = contexts["seed"].to_numpy().view(np.uint64)
        for min_shift in range(0, self.reach, band_size):
            max_shift = min(min_shift + band_size, self.reach) - 1
            left = np.minimum(before, max_shift)
            right = np.minimum(after, self.width - min_shift)
            if not len(rows := np.flatnonzero(left + right >= self.width)):
                continue
            band_texts = [texts[row] for row in rows]
            anchor_offsets = before[rows]
            core_hashes = hash_strings(
                map(
                    self._slice,
                    band_texts,
                    anchor_offsets - min_shift,
                    anchor_offsets + self.width - max_shift,
                )
            )
            new_seeds = chain_hashes(
                seeds[rows], core_hashes + np.uint64(min_shift)
            ).view(np.int64)
            trimmed = pa.array(
                map(
                    self._slice,
                    band_texts,
                    anchor_offsets - left[rows],
                    anchor_offsets + right[rows],
                ),
                pa.binary(),
            )
            group_ids = _first_row_by_key_pair(rows, part_ids[rows], left[rows])
            is_first = (
                _first_row_by_key_pair(
                    rows, group_ids, trimmed.dictionary_encode().indices.to_numpy()
                )
                == rows
            )
            narrowed = _with_columns(
                contexts.take(rows), seed=new_seeds, before=left[rows], context=trimmed
            )
            yield narrowed.filter(is_first)

    def _slice(self, text: bytes, start: int, end: int) -> bytes:
        return b" ".join(text.split()[start:end]) if self.in_words else text[start:end]

    def _extend(self, band_size: int, batches: Batches) -> Batches:
        """Extend seeds into repeated spans. Duplicate contexts match in full, so only the first is extended."""
        for batch, group_starts in rebatch_by_group(batches, ["seed", "part"]):
            all_rows = np.arange(batch.num_rows)
            position = batch["position"].to_numpy()
            before = batch["before"].to_numpy()
            context_ids = batch["context"].dictionary_encode().indices.to_numpy()
            first_rows = _first_row_by_key_pair(
                all_rows,
                _first_row_by_key_pair(all_rows, group_starts, before),
                context_ids,
            )
            distinct_rows, inverse, counts = np.unique(
                first_rows, return_inverse=True, return_counts=True
            )

            symbols, offsets = self._symbols(batch["context"].take(distinct_rows))
            anchor_offsets = offsets[:-1] + before[distinct_rows]
            start, end = position.copy(), position.copy()
            for shift, rows, earliest in self._equal_windows(
                symbols, offsets, anchor_offsets, inverse[group_starts[distinct_rows]]
            ):
                is_repeat = earliest != rows
                matched_rows = distinct_rows[
                    (
                        rows[is_repeat]
                        if self.spare_first
                        else np.r_[rows[is_repeat], earliest[is_repeat]]
                    )
                ]
                # All windows of an anchor overlap, so they merge into a single span.
                start[matched_rows] = np.minimum(
                    start[matched_rows], position[matched_rows] - shift
                )
                end[matched_rows] = position[matched_rows] - shift + self.width

            length = np.diff(offsets)[inverse]
            is_full_match = (
                first_rows != all_rows if self.spare_first else counts[inverse] > 1
            ) & (length >= self.width)
            start[is_full_match], end[is_full_match] = (position - before)[
                is_full_match
            ], (position - before + length)[is_full_match]
            rows = np.flatnonzero(
                (end > start) & ~batch["settled"].to_numpy(zero_copy_only=False)
            )
            yield _build_match_batch(batch, rows, start[rows], end[rows])

            is_salted = batch["part"].to_numpy()[distinct_rows] > 0
            salted_rows = distinct_rows[is_salted]
            lengths = np.diff(offsets)[is_salted]
            for narrowed in self._narrowed(
                batch.take(salted_rows), lengths, group_starts[salted_rows], band_size
            ):
                rows = np.arange(narrowed.num_rows)
                placeholder = narrowed["position"]
                contexts = narrowed.select(list(_CONTEXT_FIELDS)).to_struct_array()
                yield _with_columns(
                    _build_match_batch(narrowed, rows, placeholder, placeholder),
                    narrowed=contexts,
                )

    def _equal_windows(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        anchor_offsets: np.ndarray,
        representatives: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each left shift, largest first, with the rows that have a window there and their earliest matches."""
        before = anchor_offsets - offsets[:-1]
        after = offsets[1:] - anchor_offsets
        left_matches = list(
            islice(
                _iter_earliest_matches(
                    symbols, anchor_offsets - 1, -1, before, representatives
                ),
                self.reach,
            )
        )
        right_matches = islice(
            _iter_earliest_matches(symbols, anchor_offsets, 1, after, representatives),
            self.width - self.reach + 1,
            None,
        )
        for shift, right_match in zip(reversed(range(self.reach)), right_matches):
            rows = np.flatnonzero((before >= shift) & (after >= self.width - shift))
            yield shift, rows, _first_row_by_key_pair(
                rows, left_matches[shift][rows], right_match[rows]
            )

    def _symbols(self, contexts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the contexts' symbols encoded as small integers, and the offset of each context."""
        if not self.in_words:
            return flatten_to_bytes(contexts)
        words = Words.of(contexts)
        return words.encode()[0], words.offsets


def _iter_earliest_matches(
    symbols: np.ndarray,
    starts: np.ndarray,
    step: int,
    max_lengths: np.ndarray,
    representatives: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield each row's earliest matching row for the prefix lengths 0, 1, 2, ...

    Each row is compared only with its group's representative. Mismatched rows are regrouped by their
    current symbol, which covers all pairs with work linear in the number of rows.
    """
    representatives = representatives.astype(np.int32)
    length = 0
    while True:
        yield representatives
        symbol = symbols.take(starts + step * length, mode="clip").astype(np.int32) + 1
        symbol[max_lengths <= length] = 0
        if len(rows := np.flatnonzero(symbol != symbol[representatives])):
            representatives = representatives.copy()
            representatives[rows] = _first_row_by_key_pair(
                rows, representatives[rows], symbol[rows]
            )
        length += 1


def _first_row_by_key_pair(
    rows: np.ndarray, key_a: np.ndarray, key_b: np.ndarray
) -> np.ndarray:
    """Map each row to the first row with the same pair of keys. ``rows`` must be in ascending order."""
    _, first_indices, inverse = np.unique(
        key_a.astype(np.int64) << 32 | key_b, return_index=True, return_inverse=True
    )
    return rows[first_indices[inverse]]


def _common_prefix_lengths(
    symbols: np.ndarray, starts: np.ndarray, step: int, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length, capped at ``max_lengths``, for each offset pair in the 2-by-n ``starts``."""
    lengths = np.zeros(len(max_lengths), np.int64)
    rows = np.arange(len(max_lengths))
    while len(rows := rows[lengths[rows] < max_lengths[rows]]):
        left, right = symbols[starts[:, rows] + step * lengths[rows]]
        rows = rows[left == right]
        lengths[rows] += 1
    return lengths


def _with_columns(batch: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.schema.names},
        schema=batch.schema,
    )


def _build_match_batch(
    batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, end: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of spans with a null ``narrowed`` context. Rows count as repeats only while it is null."""
    null_contexts = pa.nulls(
        len(rows), pa.struct(batch.select(list(_CONTEXT_FIELDS)).schema)
    )
    return pa.record_batch(
        {
            **take_keys(batch, rows),
            "start": start,
            "end": end,
            "narrowed": null_contexts,
        }
    )
