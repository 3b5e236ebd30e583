"""Tests for report queries on the sample tables, validated against SQL, brute force or held-out labels."""

import html
import os
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm import brute_force
from tests.llm.corpora import collect_sorted_by_id
from tripclock.llm import queries, queries_sql
from tripclock.llm.corpus import read_table
from tripclock.llm.manifest import FIELDS
from tripclock.llm.piece_model import DEFAULT_MODEL
from tripclock.llm.style_tree import extract_main_text


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.exact_duplicates, queries_sql.EXACT_DUPLICATES, id="exact"
        ),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="passages"
        ),
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
    ],
)
def test_reports_match_reference_sql(spark, data_dir, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "benchmark"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(sql)
    actual = query(spark, data_dir)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())


def test_repeated_bytes_match_brute_force(spark, data_dir, texts):
    expected = [
        (sha256(deduplicated).hexdigest(), n_spans)
        for deduplicated, n_spans in brute_force.remove_repeated_bytes(texts, 400)
    ]
    assert [
        (row["kept_sha256"], row["n_spans"])
        for row in collect_sorted_by_id(queries.repeated_bytes(spark, data_dir))
    ] == expected


def test_simhash_components_match_brute_force(spark, data_dir, texts):
    rows = collect_sorted_by_id(queries.simhash_components(spark, data_dir))
    fingerprints = list(map(brute_force.simhash, texts))
    assert [row["fingerprint"] for row in rows] == [
        f"{value:016x}" for value in fingerprints
    ]
    assert [row["component_id"] for row in rows] == [
        rows[i]["doc_id"]
        for i in brute_force.find_connected_components(fingerprints, 4)
    ]


def test_personal_data_base_spans_match_brute_force(spark, data_dir, texts):
    for row, text in zip(
        collect_sorted_by_id(queries.personal_data(spark, data_dir)), texts, strict=True
    ):
        spans = brute_force.find_base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row["base_sha256"] == sha256(serialized_spans.encode()).hexdigest()
        assert row["n_card"] == sum(kind == "card" for kind, *_ in spans)
        assert set(serialized_spans.split(",")) <= set(row["spans"].split(","))


def test_every_source_meets_its_target(spark, data_dir, texts):
    rows = collect_sorted_by_id(queries.source_mix(spark, data_dir))
    sampled_counts = Counter()
    for row in rows:
        sampled_counts[row["source"]] += row["taken"]
    assert [row["size"] for row in rows] == [
        len(brute_force.words(text)) for text in texts
    ]
    assert all(
        abs(sampled_counts[row["source"]] - row["target"]) <= 0.5
        and row["taken"] <= 3 * row["size"]
        for row in rows
    )


def test_language_model_outperforms_baseline_on_held_out_texts(spark, data_dir):
    held_out = [
        row
        for row in collect_sorted_by_id(queries.language_model_scores(spark, data_dir))
        if row["held_out"]
    ]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )


def test_toxicity_recall_and_precision_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_table(spark, data_dir, "labels")
    predictions_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in predictions_df.collect()
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


@pytest.mark.parametrize(("scale", "use_markup"), [("sf0.01", True), ("sf0.1", False)])
def test_extracts_article_text_from_sample_pages(spark, data_root, scale, use_markup):
    pages_df = read_table(spark, str(data_root / scale), "pages")
    articles = {
        row.page_id: re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        for row in pages_df.collect()
    }
    expected = {
        i: " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        for i, article in articles.items()
    }
    assert {
        row.page_id: row.text
        for row in extract_main_text(pages_df, use_markup=use_markup).collect()
    } == expected


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def test_piece_round_trip_matches_sentencepiece(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    expected = [
        (
            len(ids),
            brute_force.digest(",".join(map(str, ids))),
            brute_force.digest(tokenizer.decode(ids)),
        )
        for ids in tokenizer.encode(texts)
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted_by_id(queries.piece_round_trip(spark, data_dir))
    ] == expected


def test_proofs_match_brute_force_and_fail_only_for_changed_documents(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", *FIELDS)
    rows = queries.manifest_proofs(spark, data_dir).collect()
    expected = [
        (*entry, brute_force.digest(siblings))
        for *entry, siblings in brute_force.build_manifest_entries(docs)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    changed_ids = {
        i
        for i, *_, text in docs
        if crc32(str(i).encode()) % 5 == 0 and text != brute_force.lower(text)
    }
    assert (
        changed_ids and {row.doc_id for row in rows if not row.verified} == changed_ids
    )


def test_benchmark_search_matches_brute_force(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = brute_force.compute_ranking(
        docs, read_table_rows(data_dir, "benchmark", "item_id", "text")
    )
    assert sorted(
        map(tuple, queries.benchmark_search(spark, data_dir).collect())
    ) == sorted(expected)
