"""Tests for held-out accuracy of the toxicity models, using synthetic texts and made-up insults."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    make_docs_from_texts,
    prose,
    with_conflicting_columns,
)
from tripclock.frames import create_local_df
from tripclock.llm.toxicity import fit_toxicity


def make_toxic_text(rng: random.Random, insult: str, num_words: int = 120) -> str:
    return " ".join(f"{prose(rng, num_words // 4)} {insult}" for _ in range(4))


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def copied():
    return prose(random.Random(9), 100)


@pytest.fixture(scope="module")
def model(spark, copied):
    rng = random.Random(1)
    non_toxic = [
        f"go {prose(rng, 60)} go {prose(rng, 30)} away {prose(rng, 30)}"
        for _ in range(400)
    ]
    toxic = [make_toxic_text(rng, "zork!") for _ in range(25)] + [
        make_toxic_text(rng, "go away") for _ in range(25)
    ]
    toxic += [make_toxic_text(rng, f"blarg{i}") for i in range(25)]
    toxic += [f"{copied} {make_toxic_text(rng, 'zork', 4)}" for _ in range(40)]
    labels = [(i, int(i >= len(non_toxic))) for i in range(len(non_toxic + toxic))]
    labels += [(0, None), (None, 1), labels[5], (10**6, 1)]
    docs_df = with_conflicting_columns(
        make_docs_from_texts(spark, non_toxic + toxic), "toxic", "label"
    )
    return fit_toxicity(
        docs_df, with_conflicting_columns(make_labels_df(spark, labels), "text")
    )


def test_detects_toxic_words_stems_and_bigrams_in_unseen_texts(spark, model):
    rng = random.Random(2)
    toxic = [
        make_toxic_text(rng, insult)
        for insult in ("ZORK$$$", "blargish", "go away")
        for _ in range(10)
    ]
    toxic.append(prose(rng, 20_000) + " zork" * 500)
    assert (
        min(
            row["score"]
            for row in collect_sorted_by_id(
                model.score(make_docs_from_texts(spark, toxic))
            )
        )
        >= 0.7
    )


def test_does_not_flag_non_toxic_blank_or_benign_copied_text(spark, model, copied):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(3, 400)) for _ in range(100)] + [
        *EDGE_CASE_TEXTS,
        copied,
        "away we go",
    ]
    scores = [
        row["score"]
        for row in collect_sorted_by_id(model.score(make_docs_from_texts(spark, texts)))
    ]
    assert 0 <= min(scores) and max(scores) < 0.7


def test_probabilities_are_positive_and_sum_to_one_for_every_context(model):
    token_ids = np.arange(len(model.models.vocabulary.units))
    for context in token_ids:
        probabilities = model.models.probabilities(
            np.full(len(token_ids), context), token_ids
        )
        assert probabilities.min() > 0
        assert probabilities.sum(axis=1) == pytest.approx([1, 1])


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark, model):
    docs_df = make_docs_df(
        spark, [(1, "an el"), (1, "an el"), (None, None), (None, "zork zork")]
    )
    docs_df = with_conflicting_columns(docs_df, "score")
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["score"]) for row in collect_sorted_by_id(filtered_df)
    ] == [(1, "mine"), (1, "mine"), (None, "mine")]
    assert collect_sorted_by_id(model.score(make_docs_df(spark, []))) == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 1), (1, 0)]])
def test_scores_are_zero_with_insufficient_training_data(spark, labels):
    docs_df = make_docs_from_texts(spark, ["zork", None, "an el"])
    assert [
        row["score"]
        for row in collect_sorted_by_id(
            fit_toxicity(docs_df, make_labels_df(spark, labels)).score(docs_df)
        )
    ] == [0, 0, 0]


def reference_log_likelihoods(
    examples: list[tuple[str, int]], texts: list[str], insult: str
) -> list[float]:
    """Compute the mean log-likelihood per text and class.

    Only the insult and the bigrams that start with it are class-specific.
    """
    doc_freq = Counter(word for text, _ in examples for word in set(text.split()))
    vocab = {word for word in doc_freq if doc_freq[word] >= 12} | {"<other>", "<end>"}

    def to_bigrams(text: str) -> list[tuple[str, str]]:
        return list(
            pairwise(
                [
                    "<end>",
                    *(word if word in vocab else "<other>" for word in text.split()),
                    "<end>",
                ]
            )
        )

    class_counts = [
        Counter(
            bigram
            for text, label in examples
            if label == c
            for bigram in to_bigrams(text)
        )
        for c in (0, 1)
    ]
    shared_counts = Counter(
        {
            bigram: n
            for bigram, n in (class_counts[0] + class_counts[1]).items()
            if insult not in bigram
        }
    )

    def interpolate(counts: Counter, include, ngram, backoff_prob: float) -> float:
        masses = {
            key: (n - 0.75) / counts.total()
            for key, n in counts.items()
            if include(key)
        }
        return masses.get(ngram, 0) + (1 - sum(masses.values())) * backoff_prob

    def kneser_ney(
        counts: Counter, include, bigram: tuple[str, str], backoff_prob: float
    ) -> float:
        continuations = Counter(ngram[1:] for ngram in counts)
        context_counts = Counter(
            {ngram: n for ngram, n in counts.items() if ngram[0] == bigram[0]}
        )
        return interpolate(
            context_counts,
            include,
            bigram,
            interpolate(continuations, include, bigram[1:], backoff_prob),
        )

    def log_probability(counts: Counter, bigram: tuple[str, str]) -> float:
        shared_prob = kneser_ney(shared_counts, bool, bigram, 1 / len(vocab))
        return math.log(
            kneser_ney(counts, lambda ngram: ngram[0] == insult, bigram, shared_prob)
        )

    assert 1 in shared_counts.values()
    return [
        np.mean([log_probability(counts, bigram) for bigram in to_bigrams(text)])
        for text in texts
        for counts in class_counts
    ]


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 10], ids=["broadcast", "join"])
def test_log_likelihoods_match_unpruned_kneser_ney_reference(
    spark, max_broadcast_pairs
):
    # Each training text appears in both classes, so only the trailing insult distinguishes them.
    rng = random.Random(4)
    common_words = [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices([*common_words, f"r{i}"], k=20)) for i in range(70)]
    examples = [(text, 0) for text in texts[:60]] + [
        (f"{text} zork", 1) for text in texts[:60]
    ]
    docs_df = make_docs_from_texts(spark, [text for text, _ in examples])
    labels = [(i, c) for i, (_, c) in enumerate(examples)]
    fitted_model = fit_toxicity(
        docs_df, make_labels_df(spark, labels), max_broadcast_pairs=max_broadcast_pairs
    )
    assert (fitted_model.shared_pairs is None) == (max_broadcast_pairs > 10)

    eval_texts = [*texts[55:], f"{texts[65]} zork", "zork w1", "", "unseen"]
    rows = collect_sorted_by_id(
        fitted_model.score(
            with_conflicting_columns(
                make_docs_df(spark, [*enumerate(eval_texts), (0, eval_texts[0])])
            )
        )
    )[1:]
    actual = [row[name] for row in rows for name in ("ordinary_loglik", "toxic_loglik")]
    assert actual == pytest.approx(
        reference_log_likelihoods(examples, eval_texts, "zork"), rel=1e-9
    )
    assert rows[15]["score"] > 0.7 > rows[14]["score"]


def test_duplicate_texts_with_tied_labels_count_once_as_toxic(spark):
    rng = random.Random(5)
    non_toxic = [prose(rng, 60) for _ in range(40)]
    toxic = [make_toxic_text(rng, "zork", 60) for _ in range(15)]
    labels = [(i, int(i >= 55)) for i in range(70)]
    fitted_model = fit_toxicity(
        make_docs_from_texts(spark, non_toxic + toxic + toxic),
        make_labels_df(spark, labels),
    )
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            fitted_model.drop_toxic(
                make_docs_from_texts(spark, [toxic[0], non_toxic[0]])
            )
        )
    ] == [1]
