"""Two class-conditional Kneser-Ney bigram models that back off to one shared model.

Class-specific counts are kept only for distinctive expressions: discounted bigram counts and, at the
lower order, continuation counts (the number of distinct words that precede a word). All other expressions,
including all rare ones, are pooled across both classes in an interpolated Kneser-Ney model that
receives each class's remaining probability mass. A word seen in one class by chance thus favours neither.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, expr, when

from tripclock.llm.arrays import (
    Batches,
    split_batches_by_size,
    chain_hashes,
    take_keys,
    offsets_to_parent_indices,
)
from tripclock.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, select_keyed_bytes
from tripclock.llm.expressions import (
    Tokens,
    Vocabulary,
    find_in_sorted,
    learn_vocabulary,
)
from tripclock.llm.scratch import Materializer
from tripclock.sources.folders import checkpoint

DISCOUNT = 0.75

_CLASSES = ("negative", "positive")


@dataclass(frozen=True)
class Backoff:
    """Discounted bigram and unigram probabilities, with the backoff weights for interpolating them."""

    pairs: np.ndarray
    pair_mass: np.ndarray
    left_by_context: np.ndarray
    word_mass: np.ndarray

    @classmethod
    def of(
        cls, bigram_groups: pa.Table, context_totals: np.ndarray, word_mass: np.ndarray
    ) -> "Backoff":
        """Discount the bigrams from :func:`_collect_grouped_bigrams`, keyed by ``context * len(word_mass) + word``."""
        contexts = bigram_groups["context"].to_numpy()
        words = bigram_groups["words"].combine_chunks()
        group_sizes = words.value_lengths().to_numpy()
        vocab_size = len(word_mass)
        mass = _discounted_probabilities(
            bigram_groups["count"].to_numpy(), context_totals[contexts]
        )
        bigram_ids = np.repeat(contexts * vocab_size, group_sizes)
        bigram_ids += words.flatten().to_numpy()
        bigram_mass = np.r_[np.repeat(mass, group_sizes)[np.argsort(bigram_ids)], 0.0]
        bigram_ids.sort()
        return cls(
            bigram_ids,
            bigram_mass,
            1 - np.bincount(contexts, mass * group_sizes, vocab_size),
            word_mass,
        )

    def probability(
        self, contexts: np.ndarray, words: np.ndarray, backoff_probs: np.ndarray | float
    ) -> np.ndarray:
        """Return P(word | context) for each word, interpolated with the backoff model's probabilities."""
        unigram_probs = (
            self.word_mass[words] + (1 - self.word_mass.sum()) * backoff_probs
        )
        bigram_mass = self.pair_mass[
            find_in_sorted(self.pairs, contexts * len(self.word_mass) + words)
        ]
        return bigram_mass + self.left_by_context[contexts] * unigram_probs


@dataclass(frozen=True)
class ClassModels:
    """The models for classes 0 and 1, and their shared backoff model."""

    vocabulary: Vocabulary
    classes: tuple[Backoff, Backoff]
    shared: Backoff

    def probabilities(
        self, contexts: np.ndarray, words: np.ndarray, extra_mass: float = 0.0
    ) -> np.ndarray:
        """Return P(word | context) per class, with ``extra_mass`` added to each bigram's shared probability."""
        shared_probs = (
            self.shared.probability(contexts, words, 1 / len(self.vocabulary.units))
            + extra_mass
        )
        return np.array(
            [model.probability(contexts, words, shared_probs) for model in self.classes]
        )

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean natural log-likelihood per token for each class, including the end token."""
        tokens = Tokens.of(texts)
        words = self.vocabulary.encode(tokens)
        log_probs = np.log(self.probabilities(np.roll(words, 1), words))
        return np.add.reduceat(log_probs, tokens.offsets[:-1], axis=1) / np.diff(
            tokens.offsets
        )


def joined_log_likelihoods(
    docs: DataFrame, models: ClassModels, shared_bigrams: DataFrame
) -> DataFrame:
    """Return each document's key and per-class mean log-likelihoods, looking up shared bigrams with a join.

    A probability is linear in the bigram's shared mass, so each text emits one row per distinct bigram,
    with an intercept and slope for each class. Adaptive execution splits partitions skewed by frequent bigrams.
    """
    vocab_size = len(models.vocabulary.units)

    def compute_coefficients(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches):
            tokens = Tokens.of(batch["text"])
            words = models.vocabulary.encode(tokens)
            occurrences = [
                offsets_to_parent_indices(tokens.offsets),
                np.roll(words, 1) * vocab_size + words,
            ]
            (rows, bigram_ids), counts = np.unique(
                occurrences, axis=1, return_counts=True
            )
            probs_at_0, probs_at_1 = (
                models.probabilities(*divmod(bigram_ids, vocab_size), mass)
                for mass in (0.0, 1.0)
            )
            coefficients = dict(
                zip(
                    ["base0", "base1", "slope0", "slope1"],
                    [*probs_at_0, *(probs_at_1 - probs_at_0)],
                )
            )
            yield pa.record_batch(
                {
                    **take_keys(batch, rows),
                    "pair": bigram_ids,
                    "n": counts,
                    **coefficients,
                }
            )

    schema = f"{KEY_SCHEMA}, pair long, n long, base0 double, base1 double, slope0 double, slope1 double"
    joined = (
        select_keyed_bytes(docs)
        .mapInArrow(compute_coefficients, schema)
        .join(shared_bigrams.hint("merge"), "pair", "left")
    )
    means = [
        expr(f"sum(n * ln(base{label} + slope{label} * coalesce(mass, 0))) / sum(n)")
        for label in (0, 1)
    ]
    return joined.groupBy(*KEY_COLUMNS).agg(*means)


def fit_class_models(
    examples: DataFrame, materialize: Materializer, max_bigrams: int
) -> tuple[ClassModels, DataFrame | None]:
    """Fit the models on rows of ``text`` (bytes) and ``label`` (0 or 1). The end token is also the start context.

    Rare bigrams are never pruned. If there are more than ``max_bigrams`` shared bigrams, they are left out of the
    models and returned as a DataFrame of ``pair`` and ``mass`` for :func:`joined_log_likelihoods`.
    """
    vocabulary = learn_vocabulary(examples, materialize)
    vocab_size = len(vocabulary.units)
    schema = "context long, word long, own_pair boolean, own_word boolean, label int"
    bigrams = materialize(
        examples.mapInArrow(partial(_extract_bigrams, vocabulary), schema)
        .groupBy("context", "word", "own_pair", "own_word")
        .agg(count("*").alias("total"), F.sum("label").alias("positive"))
        .withColumn("negative", col("total") - col("positive"))
        .withColumn(
            "shared", when(col("own_pair") | col("own_word"), 0).otherwise(col("total"))
        )
    )
    count_cols = (*_CLASSES, "shared")
    context_totals = _to_unit_arrays(
        bigrams.groupBy("context").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        ),
        vocab_size,
    )
    continuation_counts = _to_unit_arrays(
        bigrams.groupBy("word").agg(
            *[count_if(col(c) > 0).alias(c) for c in count_cols]
        ),
        vocab_size,
    )

    def build_model(
        name: str, model_bigrams: DataFrame, word_mask: np.ndarray | bool
    ) -> Backoff:
        word_mass = word_mask * _discounted_probabilities(
            continuation_counts[name], continuation_counts[name].sum()
        )
        return Backoff.of(
            _collect_grouped_bigrams(model_bigrams, name),
            context_totals[name],
            word_mass,
        )

    # Class-specific bigrams are safe to collect: they are a subset of the size-checked distinctive expressions.
    class_bigrams = bigrams.filter("own_pair")
    is_distinctive = find_in_sorted(vocabulary.distinctive, vocabulary.units) >= 0
    class_models = tuple(
        build_model(name, class_bigrams, is_distinctive) for name in _CLASSES
    )
    shared_bigrams = bigrams.filter("shared > 0")
    if shared_bigrams.count() <= max_bigrams:
        return (
            ClassModels(
                vocabulary, class_models, build_model("shared", shared_bigrams, True)
            ),
            None,
        )

    context_stats = materialize(
        shared_bigrams.groupBy("context").agg(
            F.sum("shared").alias("seen"), count("*").alias("kinds")
        )
    )
    allocated_mass = _to_unit_arrays(
        context_stats.selectExpr("context", f"1 - {DISCOUNT}D * kinds / seen AS spent"),
        vocab_size,
    )["spent"]
    unigram_model = build_model("shared", shared_bigrams.limit(0), True)
    bigram_masses = shared_bigrams.join(context_stats, "context").selectExpr(
        f"context * {vocab_size} + word AS pair",
        f"(shared - {DISCOUNT}D) / seen AS mass",
    )
    return ClassModels(
        vocabulary,
        class_models,
        replace(unigram_model, left_by_context=1 - allocated_mass),
    ), checkpoint(bigram_masses)


def _collect_grouped_bigrams(bigrams: DataFrame, count_col: str) -> pa.Table:
    """Collect bigrams as lists of ``words`` grouped by ``context`` and ``count``. Callers must check the size first.

    Most bigrams have low counts, so grouping takes little more than four bytes per bigram.
    """
    grouped = bigrams.groupBy("context", col(count_col).alias("count"))
    return (
        grouped.agg(collect_list(col("word").cast("int")).alias("words"))
        .orderBy("context", "count")
        .toArrow()
    )


def _discounted_probabilities(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)


def _to_unit_arrays(unit_stats: DataFrame, vocab_size: int) -> dict[str, np.ndarray]:
    """Collect a DataFrame with at most one row per unit into dense arrays indexed by unit ID."""
    table = unit_stats.toArrow()
    return {
        name: np.bincount(table[0].to_numpy(), table[name].to_numpy(), vocab_size)
        for name in unit_stats.columns[1:]
    }


def _extract_bigrams(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches):
        tokens = Tokens.of(batch["text"])
        words = vocabulary.encode(tokens)
        hashes = vocabulary.units[words]
        yield pa.record_batch(
            {
                "context": np.roll(words, 1),
                "word": words,
                "own_pair": find_in_sorted(
                    vocabulary.distinctive, chain_hashes(np.roll(hashes, 1), hashes)
                )
                >= 0,
                "own_word": find_in_sorted(vocabulary.distinctive, hashes) >= 0,
                "label": np.repeat(batch["label"].to_numpy(), np.diff(tokens.offsets)),
            }
        )
