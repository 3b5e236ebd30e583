"""Tests for PII detection: rule-based spans and those added by the boosted trees. All personal data is synthetic."""

import random

import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import array

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    collect_sorted_by_id,
    make_docs_df,
    with_conflicting_columns,
)
from tripclock.frames import create_local_df
from tripclock.llm import pii
from tripclock.llm.pii import find_personal_data
from tripclock.llm.pii_candidates import features
from tripclock.models.mllib import trees_of

FRAGMENTS = [
    *[
        "ann.lee@mail.example.com",
        "a@b",
        "a@b.c",
        "@",
        "_x@y.org",
        "10.0.0.255",
        "256.1.1.1",
        "007.08.9.0000",
    ],
    *[
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "378282246310005",
        "+1 (555) 010-9999",
        "+49 30",
        "+",
    ],
    *[" ", " ", ".", "-", "7", "é𝄞", "word", "\n"],
]
REDACTIONS = {
    "Write to 𝄞 ann@example.com from 192.0.2.17.": "Write to 𝄞 [EMAIL] from [IP].",
    "Ring +1 (555) 010-4477 today": "Ring [PHONE] today",
    "We met and (212) 555-0142 was on the note": "We met and [PHONE] was on the note",
    "Mobile: 07700900123": "Mobile: [PHONE]",
    "ask bo.smith [at] example [dot] org for it": "ask [EMAIL] for it",
    "seen from 2001:db8:85a3::8a2e:370:7334 twice": "seen from [IP] twice",
    "paid with 4242.4242.4242.4242 then": "paid with [CARD] then",
    "room 12 4242424242424242 next": "room 12 [CARD] next",
}
NON_PII_TEXTS = [
    "Order no. 4815162342 has shipped",
    "It ran on 2021-03-14 at 12:30:45, from 1914-1918, for 3.14159265 days",
    "Licensed under Version 2.0. We met at home.Then we left",
    "token = 0cf1bbc67ab39b2ddebadc80912345678ed8c6ac4d",
    "not a card: 4242 4242 4242 4241",
]
LONG_RUNS = [
    "7" * 200_000,
    "a" * 200_000 + " b@example.com",
    "1 " * 20_000,
    "x@y" + ".z" * 50_000,
]
DIRECTORY_LINES = 30_000
DIRECTORY = "".join(f"é𝄞 user{i}@example.com\n" for i in range(DIRECTORY_LINES))


@pytest.fixture(scope="module")
def fuzzed():
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(300)]


@pytest.fixture(scope="module")
def result(spark, fuzzed):
    rows = list(
        enumerate(
            [
                *fuzzed,
                *EDGE_CASE_TEXTS,
                *REDACTIONS,
                *NON_PII_TEXTS,
                *LONG_RUNS,
                DIRECTORY,
            ]
        )
    )
    rows += [(None, "c@example.com"), (None, "c@example.com"), (0, "d@example.com")]
    return find_personal_data(
        with_conflicting_columns(make_docs_df(spark, rows), "spans", "value", "kind")
    )


@pytest.fixture(scope="module")
def rows(result):
    return collect_sorted_by_id(result)


def get_base_spans(row):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["base"]
    ]


def test_base_spans_match_brute_force(rows, fuzzed):
    checked_rows = [row for row in rows if row["text"] not in LONG_RUNS]
    assert [get_base_spans(row) for row in checked_rows] == [
        brute_force.find_base_spans(row["text"]) for row in checked_rows
    ]
    assert (
        len(checked_rows)
        == len([*fuzzed, *EDGE_CASE_TEXTS, *REDACTIONS, *NON_PII_TEXTS, DIRECTORY]) + 3
    )
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def test_long_runs_do_not_hang_or_overflow(rows):
    actual = [get_base_spans(row) for row in rows if row["text"] in LONG_RUNS]
    assert actual == [[], [("email", 200_001, 200_014)], [], [("email", 0, 100_003)]]


def test_classifier_detects_additional_formats_and_ignores_non_pii(rows):
    redacted = {row["text"]: row["redacted"] for row in rows}
    assert {text: redacted[text] for text in REDACTIONS} == REDACTIONS
    assert [redacted[text] for text in NON_PII_TEXTS] == NON_PII_TEXTS
    assert redacted[None] == ""


def test_redaction_replaces_only_detected_spans(rows):
    for row in rows:
        text, segments, offset = row["text"] or "", [], 0
        for span in sorted(row["spans"], key=lambda span: span["start"]):
            if span["start"] >= offset:
                segments += [text[offset : span["start"]], f"[{span['kind'].upper()}]"]
            offset = max(offset, span["end"])
        assert row["redacted"] == "".join(segments) + text[offset:]


def test_long_email_directory_is_fully_redacted(rows):
    (redacted,) = [row["redacted"] for row in rows if row["text"] == DIRECTORY]
    assert redacted.splitlines() == ["é𝄞 [EMAIL]"] * DIRECTORY_LINES


def test_sql_tree_scores_match_fitted_model_probabilities(spark, monkeypatch):
    fitted_models = []
    rng = random.Random(2)
    feature_names = list(features())

    def spy_trees_of(model):
        fitted_models.append(model)
        return trees_of(model)

    monkeypatch.setattr(pii, "trees_of", spy_trees_of)
    samples = [[rng.random() for _ in feature_names] for _ in range(300)]
    rows = [
        (*x, 0, float(x[0] + x[1] * x[-1] > rng.random() + 0.2), i)
        for i, x in enumerate(samples)
    ]
    schema = ", ".join(
        [
            *(f"{name} double" for name in feature_names),
            "kind int, label double, ticket long",
        ]
    )
    labelled_df = create_local_df(spark, rows, schema)
    score = pii.fit_span_classifier(labelled_df).score()
    predictions_df = fitted_models[0].transform(
        labelled_df.withColumn("features", array_to_vector(array(*feature_names)))
    )
    actual, expected = zip(
        *predictions_df.select(score, vector_to_array("probability")[1]).collect()
    )
    assert actual == pytest.approx(expected, abs=1e-12) and len(set(actual)) > 50


def test_all_labelled_spans_are_passed_to_classifier(spark, monkeypatch):
    row_counts = []

    def fake_fit_span_classifier(labelled_df, _):
        row_counts.append(labelled_df.count())
        return pii.SpanClassifier(("0D",), (1.0,) * len(pii.KINDS))

    monkeypatch.setattr(pii, "fit_span_classifier", fake_fit_span_classifier)
    # The phone numbers are synthetic. Each has one broad-pattern candidate span inside the validated span.
    for n_docs in (1, 5001):
        find_personal_data(
            make_docs_df(
                spark, [(i, f"Ring +1 (555) 010-{i:04d} today") for i in range(n_docs)]
            )
        )
    assert row_counts[1] - row_counts[0] == 5000


def test_empty_input_produces_no_spans(spark):
    assert collect_sorted_by_id(find_personal_data(make_docs_df(spark, []))) == []
