"""Tests for exact deduplication: block rank assignment and which duplicate is retained."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, when

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    make_docs_from_texts,
    prose,
    with_conflicting_columns,
)
from tripclock.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicate_groups
from tripclock.llm.naming import assign_sorted_ranks
from tripclock.llm.scratch import scratch_tables


@pytest.mark.parametrize("drop_unique", [False, True])
def test_ranks_follow_value_order_across_partitions_and_batches(
    spark, many_small_tasks, drop_unique
):
    value = (
        when(col("id") % 3 == 0, 500)
        .when(col("id") < 400, col("id") % 40)
        .otherwise(col("id"))
    )
    df = spark.range(900).select("id", value.alias("value"), value.alias("shown"))
    with scratch_tables(spark) as store:
        ranked_rows = assign_sorted_ranks(
            df.union(df.filter("id % 5 = 0")), ["value"], store, drop_unique
        ).collect()
    singleton_ids = [i for i in range(400, 900) if i % 3 and i != 500]
    assert sorted(row.id for row in ranked_rows) == [
        i for i in range(900) if not (drop_unique and i in singleton_ids)
    ]
    ranks = [rank for _, rank in sorted({(row.shown, row.name) for row in ranked_rows})]
    assert ranks == sorted(set(ranks))
    assert len(ranks) == len({row.shown for row in ranked_rows})


def test_ranks_distinguish_wide_values_despite_hash_collisions(spark, many_small_tasks):
    df = spark.range(600).selectExpr("id", "id % 2 AS hash", "string(id % 30) AS value")
    with scratch_tables(spark) as store:
        ranked_rows = assign_sorted_ranks(
            df, ["hash", "value"], store, wide="value"
        ).collect()
    assert (
        len({row.name for row in ranked_rows})
        == len({(row.id % 30, row.name) for row in ranked_rows})
        == 30
    )


@pytest.mark.parametrize("block_bytes", [4, 2048])
def test_groups_match_brute_force(spark, block_bytes):
    rng = random.Random(1)
    base = prose(rng, 2 * block_bytes)
    texts = [
        "".join(rng.choices("ab \n", k=rng.randint(0, 12))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [
        base,
        base + " ",
        base + "x",
        "x" + base,
        base.replace(" ", "\t"),
        *("abcd" * n for n in range(1, 10)),
    ]
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups["".join(brute_force.words(text))].append((-len(text or ""), doc_id))
    expected = {
        doc_id: (min(group)[1], len(group))
        for group in groups.values()
        for _, doc_id in group
    }

    rows = collect_sorted_by_id(
        find_exact_duplicate_groups(
            make_docs_from_texts(spark, texts), block_bytes=block_bytes
        )
    )
    assert {
        row["doc_id"]: (row["keep_id"], row["group_size"]) for row in rows
    } == expected
    assert all(row["kept"] == (row["doc_id"] == row["keep_id"]) for row in rows)


def test_keeps_one_row_per_group_with_identical_rows_and_null_ids(spark):
    docs = make_docs_df(
        spark,
        [(1, "a b"), (1, "a b"), (1, "c"), (None, "a\tb"), (None, "d"), (None, "d")],
    )
    docs = with_conflicting_columns(docs, "kept", "identity")
    rows = collect_sorted_by_id(find_exact_duplicate_groups(docs))
    assert sorted(
        (row["group_size"], row["kept"], row["keep_id"] or 0) for row in rows
    ) == [
        (1, True, 1),
        (2, False, 0),
        (2, True, 0),
        (3, False, 1),
        (3, False, 1),
        (3, True, 1),
    ]
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(
        (row["text"], row["doc_id"]) for row in collect_sorted_by_id(deduped_df)
    ) == [("a b", 1), ("c", 1), ("d", None)]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_by_id(find_exact_duplicate_groups(make_docs_df(spark, []))) == []
    )
