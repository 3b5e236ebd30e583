"""Find the words, word stems and bigrams whose usage differs between two classes of texts.

An expression is *distinctive* when it passes two likelihood-ratio tests. The first uses document
frequency, so repetition within a text has no effect. The second counts distinct preceding contexts,
so thousands of near-duplicates of one text cannot inflate significance either.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, log, zeroifnull

from tripclock.frames import collect_small
from tripclock.llm.arrays import (
    Batches,
    Words,
    split_batches_by_size,
    chain_hashes,
    hash_strings,
    offsets_to_parent_indices,
)
from tripclock.llm.scratch import Materializer

STEM_BYTES = range(4, 9)

# Every task holds a copy of the model's tables, so their size is validated. They are never truncated.
MAX_BROADCAST_ENTRIES = 8_000_000

_LETTERS = bytes(code >= 128 or chr(code).isalnum() for code in range(256))
_MIN_DOCUMENTS = 3
_COMMON_DOCUMENTS = 12
_MIN_ODDS_RATIO = 3
_G_TEST_CRITICAL_VALUE = 3.84


@dataclass(frozen=True)
class Tokens:
    """Texts split into lowercase alphanumeric tokens, with an end token after each text."""

    numbers: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize UTF-8 encoded texts."""
        return cls(*Words.of(texts, _LETTERS).lowered().encode_with_ends())

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each stem length, shortest first, yield the indices of longer spellings and their stem hashes."""
        lengths = np.fromiter(map(len, self.spellings), np.int64)
        for stem_length in STEM_BYTES:
            indices = np.flatnonzero(lengths > stem_length)
            yield indices, hash_strings(
                spelling[:stem_length] + b"-" for spelling in self.spellings[indices]
            )


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of a model's ``units`` (words and stems) and of all distinctive expressions.

    Unit 0 is reserved for out-of-vocabulary words.
    """

    units: np.ndarray
    distinctive: np.ndarray

    def encode(self, tokens: Tokens) -> np.ndarray:
        """Map each token to its unit ID, falling back to the longest distinctive stem for unknown words."""
        unit_ids = np.maximum(
            find_in_sorted(self.units, hash_strings(tokens.spellings)), 0
        )
        is_unknown = unit_ids == 0
        for indices, stem_hashes in tokens.stems():
            stem_ids = find_in_sorted(self.units, stem_hashes)
            use_stem = is_unknown[indices] & (stem_ids > 0)
            unit_ids[indices[use_stem]] = stem_ids[use_stem]
        return unit_ids[tokens.numbers]


def find_in_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    positions = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(positions, mode="clip") == values, positions, -1)


def learn_vocabulary(examples: DataFrame, materialize: Materializer) -> Vocabulary:
    """Learn the common words and distinctive expressions from rows of ``text`` (bytes) and ``label`` (0 or 1)."""
    doc_freqs = materialize(
        examples.mapInArrow(
            _deduplicate_per_document, "expression long, kind string, label int"
        )
        .groupBy("expression", "kind")
        .agg(F.count("*").alias("trials"), F.sum("label").alias("positive"))
        .filter(col("trials") >= _MIN_DOCUMENTS)
    )
    num_tests, base_rate = doc_freqs.agg(
        F.count("*"), F.sum("positive") / F.sum("trials")
    ).first()
    candidates = _collect_sorted_hashes(
        doc_freqs.filter(_differs_significantly(base_rate, _G_TEST_CRITICAL_VALUE))
    )

    # Each distinct context counts once, split between the classes in proportion to its occurrences.
    context_counts = (
        examples.mapInArrow(
            partial(_extract_candidate_contexts, candidates),
            "expression long, context long, label int",
        )
        .groupBy("expression", "context")
        .agg(avg("label").alias("vote"))
        .groupBy("expression")
        .agg(F.count("*").alias("trials"), F.round(F.sum("vote"), 6).alias("positive"))
    )
    distinctive = materialize(
        context_counts.filter(
            _differs_significantly(base_rate, 2 * math.log(num_tests + 1))
        )
    )
    common_words = doc_freqs.filter(
        (col("kind") == "word") & (col("trials") >= _COMMON_DOCUMENTS)
    )
    distinctive_units = doc_freqs.filter("kind != 'pair'").join(
        distinctive, "expression", "left_semi"
    )
    units = np.unique(
        np.r_[
            np.uint64(0),
            _collect_sorted_hashes(common_words),
            _collect_sorted_hashes(distinctive_units),
        ]
    )
    return Vocabulary(units, _collect_sorted_hashes(distinctive))


def _differs_significantly(base_rate: float | None, threshold: float) -> Column:
    """Check whether ``positive / trials`` differs from the base rate by both odds ratio and G-test."""
    if not base_rate or base_rate == 1:
        return lit(False)
    counts = col("positive"), col("trials") - col("positive")
    ratios = [
        count / (col("trials") * rate)
        for count, rate in zip(counts, (base_rate, 1 - base_rate))
    ]
    g_statistic = 2 * sum(
        zeroifnull(count * log(ratio)) for count, ratio in zip(counts, ratios)
    )
    return (g_statistic >= threshold) & (
        greatest(*ratios) >= _MIN_ODDS_RATIO * least(*ratios)
    )


def _collect_sorted_hashes(expressions: DataFrame) -> np.ndarray:
    table = collect_small(
        expressions.select("expression"),
        "expressions in the examples",
        MAX_BROADCAST_ENTRIES,
    )
    return np.sort(table[0].to_numpy().view(np.uint64))


def _extract_occurrences(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each expression kind with its occurrences' hashes, preceding-word context hashes and row indices."""
    tokens = Tokens.of(batch["text"])
    rows = offsets_to_parent_indices(tokens.offsets)
    word_hashes = hash_strings(tokens.spellings)[tokens.numbers]
    bigram_hashes = chain_hashes(np.roll(word_hashes, 1), word_hashes)
    yield "word", word_hashes, bigram_hashes, rows
    yield "pair", bigram_hashes, np.where(
        rows == np.roll(rows, 2), np.roll(bigram_hashes, 1), 0
    ), rows
    for indices, hashes in tokens.stems():
        stem_hashes = np.zeros(len(tokens.spellings), np.uint64)
        stem_hashes[indices] = hashes
        positions = np.flatnonzero(stem_hashes[tokens.numbers])
        yield "stem", stem_hashes[tokens.numbers[positions]], bigram_hashes[
            positions
        ], rows[positions]


def _deduplicate_per_document(batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        for kind, expressions, _, rows in _extract_occurrences(batch):
            _, indices = np.unique(
                chain_hashes(rows.view(np.uint64), expressions), return_index=True
            )
            columns = {
                "expression": expressions[indices].view(np.int64),
                "kind": pa.repeat(kind, len(indices)),
            }
            yield pa.record_batch(
                {**columns, "label": batch["label"].take(rows[indices])}
            )


def _extract_candidate_contexts(candidates: np.ndarray, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        for _, expressions, contexts, rows in _extract_occurrences(batch):
            mask = find_in_sorted(candidates, expressions) >= 0
            columns = {
                "expression": expressions[mask].view(np.int64),
                "context": contexts[mask].view(np.int64),
            }
            yield pa.record_batch({**columns, "label": batch["label"].take(rows[mask])})
