"""Tests for SimHash fingerprints, pivot search and connected components against a brute-force reference."""

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    make_docs_from_texts,
    prose,
    with_conflicting_columns,
)
from tripclock.frames import create_local_df
from tripclock.llm.components import EDGE_SCHEMA, find_component_roots
from tripclock.llm.scratch import scratch_tables
from tripclock.llm.simhash import (
    build_cell_masks,
    partition_into_tiles,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_spanning_edges,
)


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "a b c",
        "a b c d e",
        prose(rng, 20_000),
    ]
    for _ in range(8):
        words = prose(rng, 300).split()
        for _ in range(12):
            words[rng.randrange(300)] = prose(rng, 1)
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [brute_force.simhash(text) for text in texts]
    expected = brute_force.find_connected_components(fingerprints, 4)

    rows = collect_sorted_by_id(
        cluster_near_duplicates(make_docs_from_texts(spark, texts))
    )
    assert [row["fingerprint"] % 2**64 for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == expected
    assert 10 < len(set(expected)) < len(texts) / 2


@pytest.mark.parametrize("part_size", [2048, 20, 2])
def test_spanning_edges_preserve_connectivity_in_dense_cells(spark, part_size):
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 5)))
        for _ in range(900)
    ]
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in flip_masks})
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with scratch_tables(spark) as store:
        roots = dict(
            find_component_roots(
                find_spanning_edges(fingerprints_df, 4, store, part_size), store
            ).collect()
        )
    assert [roots.get(value, value) for value in fingerprints] == [
        fingerprints[i] for i in brute_force.find_connected_components(fingerprints, 4)
    ]
    assert 50 < len(roots) < len(fingerprints) - 50


def test_near_duplicate_pairs_share_a_tile_after_repeated_splits(spark):
    rng = random.Random(4)
    fingerprints = list(
        {-1 ^ sum(1 << bit for bit in rng.sample(range(63), 3)) for _ in range(400)}
    )
    with scratch_tables(spark) as store:
        fingerprints_df = create_local_df(
            spark, [(value,) for value in fingerprints], "fingerprint long"
        )
        rows = (
            partition_into_tiles(fingerprints_df, 4, store, part_size=4)
            .toArrow()
            .to_pylist()
        )
    tiles = {value: set() for value in fingerprints}
    for row in rows:
        tiles[row["fingerprint"]].add(
            (row["mask"], row["cell"], row["low"], row["high"])
        )
    near_duplicate_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= 4
    ]
    assert len(near_duplicate_pairs) > 1000 and all(
        tiles[left] & tiles[right] for left, right in near_duplicate_pairs
    )
    # The initial masks have up to 22 bits, and a single split adds at most 9.
    assert max((row["mask"] % 2**64).bit_count() for row in rows) > 22 + 9


@pytest.mark.parametrize("size", [2_000, 10_000])
def test_skewed_cell_replication_scales_linearly(spark, size):
    rng = random.Random(5)
    shared_bits = build_cell_masks(size, 4)[0]
    fingerprints_df = create_local_df(
        spark,
        [(rng.getrandbits(63) & ~shared_bits,) for _ in range(size)],
        "fingerprint long",
    )
    with scratch_tables(spark) as store:
        replicated_count = partition_into_tiles(
            fingerprints_df, 4, store, part_size=100
        ).count()
    # 14 of the 15 hash tables are sparse; the remaining one has a single skewed cell that is split five ways.
    assert replicated_count == (14 + 5) * size


@pytest.mark.parametrize("fingerprints", [10, 10**9, 10**11])
def test_any_four_bit_difference_is_disjoint_from_some_mask(fingerprints):
    masks = build_cell_masks(fingerprints, 4)
    for bits in combinations([*range(12), 61, 62, 63], 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_connected_components_merge_long_chains_and_stars_across_partitions(
    spark, many_small_tasks
):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(500, 700))]
    with scratch_tables(spark) as store:
        roots = find_component_roots(
            create_local_df(spark, edges, EDGE_SCHEMA).repartition(4), store, 20
        ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 150), 0) | dict.fromkeys(
        [*range(501, 700), 1000], 500
    )


def test_keeps_one_row_per_cluster_with_duplicate_rows_and_null_ids(spark):
    text_a, text_b = (prose(random.Random(seed), 50) for seed in range(2))
    docs = make_docs_df(
        spark,
        [(4, text_a), (4, text_a), (None, text_a), (None, text_b), (4, None), (9, "")],
    )
    docs = with_conflicting_columns(docs, "fingerprint", "first")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(deduplicated_df)
    ]
    assert sorted(rows, key=str) == sorted(
        [(4, text_a), (4, None), (None, text_b)], key=str
    )


def test_empty_input_produces_no_clusters(spark):
    assert collect_sorted_by_id(cluster_near_duplicates(make_docs_df(spark, []))) == []
