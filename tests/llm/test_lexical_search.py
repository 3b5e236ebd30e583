"""Tests for ranked search against a brute-force reference, and for shared computation across queries."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    prose,
    with_conflicting_columns,
)
from tripclock.frames import create_local_df
from tripclock.llm.lexical_search import rank_documents
from tripclock.llm.query_sharing import SharingGraph


def collect_rankings(
    spark, docs: list[tuple], items: list[tuple], id_type: str = "long", **options
) -> set[tuple]:
    queries_df = with_conflicting_columns(
        create_local_df(spark, items, f"item_id {id_type}, text string"),
        "doc_id",
        "terms",
    )
    rows = rank_documents(
        with_conflicting_columns(make_docs_df(spark, docs), "item_id", "score"),
        queries_df,
        **options,
    ).collect()
    assert len(rows) == len(set(rows))
    return set(map(tuple, rows))


@given(st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=25))
def test_sharing_graph_sums_each_query_term_exactly_once(queries):
    terms = np.arange(12)
    sums = SharingGraph.mine(queries, 12).evaluate(
        terms, terms, np.ones(12, np.int64), 12
    )
    assert sums.tolist() == [
        [int(term in query) for term in terms] for query in queries
    ]


def test_nested_shared_term_sets_reduce_additions():
    queries = [{0, 1, 2, 3, 4, 5}, {0, 1, 2, 3, 4, 6}, {0, 1, 2, 7}, {0, 1, 2}, {8}]
    graph = SharingGraph.mine(queries, 9)
    assert graph.parts == ((), (0,), (1,), (1,), (0,), (0,), ())
    assert graph.edges == 14 < sum(map(len, queries))


@pytest.mark.parametrize("block_terms", [50_000, 150])
def test_rankings_match_brute_force(spark, many_small_tasks, block_terms):
    rng = random.Random(1)
    texts = [f"the {prose(rng, rng.randint(1, 80))}" for _ in range(150)] + [
        prose(rng, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    items = [
        *enumerate(f"The {prose(rng, 20)}" for _ in range(20)),
        (20, texts[3]),
        (21, "unheard"),
        (22, "É_one"),
    ]
    assert collect_rankings(
        spark, docs, items, block_terms=block_terms
    ) == brute_force.compute_ranking(docs, items)


def test_score_matches_hand_computed_value(spark):
    # N = 2 and L = 4, so w = floor(1000 ln 2) = 693, m = 10 + 540 // 4 = 145 and 2e9 // (2000 + 1160) = 632,911.
    assert collect_rankings(
        spark, [(1, "Cat, cat-dog"), (2, "dog"), (3, "?!")], [(9, "CAT cat")]
    ) == {(9, 1, 1, 693 * 632_911)}


def test_handles_ties_duplicate_rows_and_null_ids(spark, many_small_tasks):
    docs = [(doc_id, "same words") for doc_id in range(60, 0, -1)] + [
        (2, "same words"),
        (None, "same words"),
    ]
    docs += [(None, "rare"), (70, "rare"), (71, "other")]
    items = [
        ("a", "same"),
        ("a", "same"),
        ("b", "rare"),
        ("b", "other"),
        (None, "rare"),
        ("c", None),
        ("d", ""),
    ]
    actual = collect_rankings(spark, docs, items, "string", top=4)
    assert actual == brute_force.compute_ranking(docs, items, top=4)
    assert [
        doc_id for _, _, doc_id, _ in sorted(row for row in actual if row[0] == "a")
    ] == [1, 2, 2, 3]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, ".")], [(1, "a")])],
)
def test_returns_no_rankings_without_documents_queries_or_terms(spark, docs, items):
    assert collect_rankings(spark, docs, items) == set()
