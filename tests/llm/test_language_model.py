"""Tests for distributed n-gram counting and the interpolated language model."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    make_docs_from_texts,
    generate_overlapping_texts,
    prose,
    with_conflicting_columns,
)
from tripclock.llm import language_model
from tripclock.llm.language_model import BUCKET_EDGES, fit_weights, score_texts
from tripclock.llm.ngram_counts import FAN_OUT, count_ngrams
from tripclock.llm.scratch import scratch_tables

TEXTS = [
    *generate_overlapping_texts(1, 40, 30),
    *EDGE_CASE_TEXTS,
    prose(random.Random(1), 20_000),
]


def ngrams(text, order):
    tokens = [
        *["<start>"] * (order - 1),
        *brute_force.words(brute_force.lower(text)),
        "<end>",
    ]
    return list(zip(*(tokens[i:] for i in range(order))))


@pytest.mark.parametrize(
    "fan_out", [pytest.param(FAN_OUT, id="direct"), pytest.param(3, id="two relays")]
)
def test_per_token_ngram_counts_match_corpus_totals(spark, monkeypatch, fan_out):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 6)

    def build_counts_table(block, counts):
        rows = np.split(np.hstack(counts).astype(np.int64), block.offsets[1:-1])
        return pa.table(
            {"doc_id": block.key_id, "counts": [row.tolist() for row in rows]}
        )

    with scratch_tables(spark) as store:
        corpus = count_ngrams(
            make_docs_from_texts(spark, TEXTS),
            col("doc_id") % 3 - 1,
            3,
            store,
            1000,
            fan_out,
        )
        rows = collect_sorted_by_id(
            corpus.map_blocks(
                build_counts_table, "doc_id long, counts array<array<long>>"
            )
        )
    split_counts = [
        Counter(g for text in TEXTS[i::3] for n in (1, 2, 3) for g in ngrams(text, n))
        for i in (1, 2)
    ]
    for row, text in zip(rows, TEXTS, strict=True):
        token_ngrams = zip(*(ngrams(text, order) for order in (1, 2, 3)))
        assert row["counts"] == [
            [freqs[gram] for gram in grams for freqs in split_counts]
            for grams in token_ngrams
        ]
    assert corpus.types == len(
        {gram for freqs in split_counts for gram in freqs if len(gram) == 1}
    )


def test_relayed_shard_lookups_give_same_scores_as_direct_lookups(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    docs = make_docs_from_texts(spark, TEXTS)
    direct, relayed = (
        collect_sorted_by_id(
            score_texts(docs, col("doc_id") % 4 != 1, 2, fan_out=fan_out)
        )
        for fan_out in (FAN_OUT, 2)
    )
    assert relayed == direct


def test_base_scores_match_formula_on_edge_cases(spark):
    input_rows = [*enumerate(TEXTS), (0, TEXTS[0]), (0, "same id"), (None, "no id")]
    docs = with_conflicting_columns(make_docs_df(spark, input_rows), "score", "part")
    rows = collect_sorted_by_id(score_texts(docs, col("doc_id") % 4 != 1))
    counts = Counter(
        g
        for doc_id, text in input_rows
        if doc_id is not None and doc_id % 4 != 1
        for g in ngrams(text, 1)
    )
    assert len(rows) == len(input_rows)
    for row in rows:
        token_counts = [counts[gram] for gram in ngrams(row["text"], 1)]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row["train_tokens"] == counts.total()
        denominator = counts.total() + 0.5 * (len(counts) + 1)
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 0.5) / denominator) for c in token_counts)
        )
        assert -math.inf < row["score"] < 0


def test_scores_match_reference_interpolation_with_fitted_weights(spark, monkeypatch):
    fitted_weights = []

    def fit_and_record_weights(*args):
        fitted_weights.append(fit_weights(*args))
        return fitted_weights[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_and_record_weights)
    rows = collect_sorted_by_id(
        score_texts(make_docs_from_texts(spark, TEXTS), col("doc_id") % 4 != 1)
    )
    (weights,), train_texts = fitted_weights, [
        text for doc_id, text in enumerate(TEXTS) if doc_id % 4 != 1
    ]
    counts = Counter(
        gram
        for text in train_texts
        for order in (1, 2, 3)
        for gram in ngrams(text, order)
    )
    contexts = Counter(gram[:-1] for gram in counts.elements())
    vocab_size = sum(len(gram) == 1 for gram in counts)

    def compute_probability(trigram):
        prob = 1 / (vocab_size + 1)
        for order in (1, 2, 3):
            if context_count := contexts[trigram[-order:-1]]:
                weight = weights[order - 1][
                    sum(context_count >= edge for edge in BUCKET_EDGES.tolist())
                ]
                prob = (
                    weight * counts[trigram[-order:]] / context_count
                    + (1 - weight) * prob
                )
        return prob

    expected = [
        sum(math.log10(compute_probability(gram)) for gram in ngrams(text, 3))
        for text in TEXTS
    ]
    assert [row["score"] for row in rows] == pytest.approx(expected, rel=1e-9)
    assert len(set(weights[1:, 1:5].ravel())) == 8


def test_text_probabilities_sum_to_one(spark):
    rng = random.Random(2)
    train_texts = [
        " ".join(rng.choices("ab", k=rng.choice([0, 1, 1, 2]))) for _ in range(300)
    ]
    eval_texts = [
        " ".join(words)
        for length in range(8)
        for words in product("ab?", repeat=length)
    ]
    rows = collect_sorted_by_id(
        score_texts(
            make_docs_from_texts(spark, train_texts + eval_texts),
            col("doc_id") < len(train_texts),
        )
    )
    assert 0.999 < sum(10 ** row["score"] for row in rows[len(train_texts) :]) <= 1


def test_model_learns_word_order(spark):
    rng = random.Random(3)
    phrases = [prose(rng, 4) for _ in range(30)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(101)]
    texts.append(" ".join(rng.sample(texts[100].split(), 80)))
    *_, original, shuffled = collect_sorted_by_id(
        score_texts(make_docs_from_texts(spark, texts), col("doc_id") < 100)
    )
    assert original["base_score"] == pytest.approx(shuffled["base_score"])
    assert (
        original["score"] > original["base_score"] / 3
        and shuffled["score"] < shuffled["base_score"]
    )


def test_expectation_maximisation_recovers_bucket_weights():
    # Two-word vocabulary: the lower-order model is uniform; the higher-order one gives the first word probability 1.
    estimates = np.array([[0.5, 0.5, 0.5, 0.5], [1.0, 0.0, 1.0, 0.0]])
    buckets = np.array([[1, 1, 2, 2]])
    weights = fit_weights(estimates, buckets, np.array([65_000, 35_000, 95_000, 5_000]))
    assert weights[0, :3] == pytest.approx([0, 0.3, 0.9], abs=0.01)


@pytest.mark.parametrize("texts", [[], ["a b", None]])
def test_scores_are_zero_without_training_data(spark, texts):
    rows = collect_sorted_by_id(
        score_texts(make_docs_from_texts(spark, texts), lit(False))
    )
    assert [(row["score"], row["base_score"], row["n_known"]) for row in rows] == [
        (0, 0, 0)
    ] * len(texts)
