"""Tests for manifests against a recursive Merkle tree reference implementation."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tripclock.frames import create_local_df
from tripclock.llm.manifest import (
    Manifest,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def make_corpus_rows(source_sizes: dict[str | None, int]) -> list[tuple]:
    rng = random.Random(1)
    ids = iter(rng.sample(range(-1000, 100_000), sum(source_sizes.values())))
    return [
        (next(ids), source, "en", 9, prose(rng, 3))
        for source, size in source_sizes.items()
        for _ in range(size)
    ]


def collect_verified_entries(manifest) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            row.root,
            "".join(left + right for left, right in row.proof),
        )
        for row in manifest.entries.filter(
            compute_root_from_proof(col("leaf"), col("proof")) == manifest.root
        ).collect()
    )


@pytest.mark.parametrize(("fan_out", "block_levels"), [(16, 3), (16, 1), (3, 2)])
def test_manifest_matches_brute_force_across_tree_shapes(
    spark, many_small_tasks, fan_out, block_levels
):
    # The two non-ASCII sources would sort in the opposite order by UTF-16 code unit.
    source_sizes = {None: 1, "": 2, "a": 16, "B": 17, "hot": 257, "Ａ": 27, "𝄞": 1} | {
        f"s{i}": 1 for i in range(11)
    }
    rows = make_corpus_rows(source_sizes)
    manifest = build_manifest(
        create_local_df(spark, rows, SCHEMA), fan_out=fan_out, block_levels=block_levels
    )
    assert collect_verified_entries(manifest) == brute_force.build_manifest_entries(
        rows, fan_out
    )
    assert dict(manifest.subroots.collect()) == dict(
        manifest.entries.select("source", "subroot").collect()
    )
    assert dict(manifest.subroots.collect()).keys() == source_sizes.keys()


def test_handles_nulls_ties_duplicates_long_texts_and_conflicting_columns(
    spark, many_small_tasks
):
    rows = [
        (1, "web", None, None, text)
        for text in [*EDGE_CASE_TEXTS, "-", prose(random.Random(2), 200_000)]
    ]
    rows += [
        (None, "web", "en", 0, "no id"),
        (None, None, None, None, None),
        *[(2, "web", "en", 4, "copy")] * 40,
    ]
    docs = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMA), "tree", "digest", "leaf", "root", "place"
    )
    assert collect_verified_entries(
        build_manifest(docs.repartition(3))
    ) == brute_force.build_manifest_entries(rows)


def test_single_document_root_equals_leaf_digest(spark):
    manifest = build_manifest(create_local_df(spark, [(7, "é", None, 2, "hi")], SCHEMA))
    assert manifest.root == brute_force.digest("1:7", "2:é", "-", "1:2", "2:hi")
    assert manifest.entries.first().proof == []


def test_proof_verifies_only_unchanged_documents(spark):
    docs = create_local_df(spark, make_corpus_rows({"a": 20, "b": 3}), SCHEMA)
    modified_lang = when(col("doc_id") % 2 == 0, "de").otherwise(col("lang"))
    manifest = build_manifest(
        docs,
        leaf_digest("doc_id", "source", modified_lang, "n_chars", "text").alias("now"),
    )
    verification_df = manifest.entries.select(
        "doc_id", compute_root_from_proof(col("now"), col("proof")) == manifest.root
    )
    assert dict(verification_df.collect()) == {
        row.doc_id: row.doc_id % 2 == 1 for row in docs.collect()
    }


def test_stored_manifest_detects_changed_added_and_missing_rows(spark, out_dir):
    def make_df(rows: list[tuple]):
        return create_local_df(spark, rows, "doc_id long, source string, text string")

    unchanged_rows = [
        (1, "a", "one"),
        (None, "a", None),
        (2, "", prose(random.Random(3), 50_000)),
    ]
    before_df = make_df(
        [
            *unchanged_rows,
            (3, "b", None),
            (4, None, "four"),
            *[(5, "b", "copy")] * 3,
            (6, "b", "six"),
        ]
    )
    after_df = make_df(
        [
            *unchanged_rows,
            (3, "b", ""),
            (5, "b", "copy"),
            (5, "b", "Copy"),
            *[(6, "b", "six")] * 2,
            (7, "c", "new"),
        ]
    )
    original = build_manifest(before_df, fields=before_df.columns)
    original.write(out_dir)
    stored = Manifest.read(spark, out_dir, trusted_root=original.root)
    assert collect_verified_entries(stored) == collect_verified_entries(
        original
    ) and stored.fields == ("doc_id", "source", "text")

    audit_df = stored.audit(
        with_conflicting_columns(after_df, "leaf", "present", "intact")
    )
    assert audit_df.columns == [
        "doc_id",
        "intact",
        "changed",
        "added",
        "missing",
        "unproven",
    ]
    assert {row.doc_id: row[1:] for row in audit_df.collect()} == {
        **dict.fromkeys([None, 1, 2], (1, 0, 0, 0, 0)),
        3: (0, 1, 0, 0, 0),
        4: (0, 0, 0, 1, 0),
        5: (1, 1, 0, 1, 0),
        6: (1, 0, 1, 0, 0),
        7: (0, 0, 1, 0, 0),
    }
    rebuilt = build_manifest(after_df, fields=after_df.columns)
    assert Counter(
        row.source for row in stored.sources_differing_from(rebuilt).collect()
    ) == Counter([None, "b", "c"])

    # Entries forged to match the modified corpus fail verification against the trusted root.
    forged_audit_df = replace(stored, entries=rebuilt.entries).audit(after_df)
    assert forged_audit_df.agg(F.sum("intact"), F.sum("unproven")).first() == (0, 9)
    with pytest.raises(ValueError, match=original.root):
        Manifest.read(spark, out_dir, trusted_root=rebuilt.root)


def test_missing_manifest_raises_and_empty_manifest_reports_rows_as_added(
    spark, out_dir
):
    with pytest.raises(FileNotFoundError):
        Manifest.read(spark, out_dir)
    empty_df = create_local_df(spark, [], SCHEMA)
    single_row_df = create_local_df(spark, [(7, "a", "en", 2, "hi")], SCHEMA)
    build_manifest(empty_df).write(out_dir)
    stored = Manifest.read(spark, out_dir)
    assert stored.audit(empty_df).collect() == [] and stored.audit(
        single_row_df
    ).collect() == [(7, 0, 0, 1, 0, 0)]


def test_empty_corpus_has_no_root(spark):
    manifest = build_manifest(create_local_df(spark, [], SCHEMA))
    assert (manifest.root, manifest.subroots.collect(), manifest.entries.collect()) == (
        None,
        [],
        [],
    )
