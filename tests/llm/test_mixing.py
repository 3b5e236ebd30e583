"""Tests for source mixing: per-source targets, permutations and packing documents into blocks."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpora import collect_sorted_by_id, with_conflicting_columns
from tripclock.frames import create_local_df
from tripclock.llm.mixing import compute_capped_targets, mix_sources, permute

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus in which each word encodes its document ID and position."""
    rng = random.Random(1)
    sources = ["big"] * 60 + ["Zed"] * 25 + ["é"] + [None] * 15
    rows = [
        (i, "\n".join(f"{i}:{k}" for k in range(rng.randint(1, 60))), s)
        for i, s in enumerate(sources)
    ]
    return create_local_df(
        spark, [*rows, (200, None, "big"), (201, " ", "void")], SCHEMA
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert compute_capped_targets([1000, 10, 50, 0], [1, 2, 3, 1], Fraction(100)) == [
        40,
        10,
        50,
        0,
    ]
    assert compute_capped_targets([30, 30], [1, 0], Fraction(100)) == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 5, 64, 1000])
def test_indices_are_permuted(size):
    permutations = [
        permute(np.arange(size), size, np.full(size, key, np.uint64)).tolist()
        for key in (1, 99)
    ]
    assert [sorted(permutation) for permutation in permutations] == [
        list(range(size))
    ] * 2
    assert size < 64 or permutations[0] != permutations[1]


def test_block_contents_match_reported_usage(docs):
    mixture = mix_sources(docs, block_words=16, shards=4)
    usage = collect_sorted_by_id(mixture.usage())
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split(" "))
    sampled_counts = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert [row["taken"] for row in usage] == [
        sampled_counts[row["doc_id"]] for row in usage
    ]
    assert max(word_counts.values()) == 3
    for block in blocks:
        assert block.n_words == len(block.text.split(" ")) <= 16
        assert block.doc_ids == list(
            dict.fromkeys(int(word.split(":")[0]) for word in block.text.split(" "))
        )
    for shard in range(4):
        positions = sorted(block.place for block in blocks if block.shard == shard)
        assert (
            positions == list(range(len(positions)))
            and abs(len(positions) - len(blocks) / 4) < 1
        )

    targets = {row["source"]: row["target"] for row in usage}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in usage))
    assert targets["big"] == targets[None] == pytest.approx(2 * targets["Zed"])
    assert targets["void"] == 0
    for source, target in targets.items():
        assert (
            abs(sum(row["taken"] for row in usage if row["source"] == source) - target)
            <= 0.5
        )


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: 1 + i % 3 for i, source in enumerate(sources)}, {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def test_targets_blocks_and_usage_match_reference_implementation(docs):
    mixture = mix_sources(docs, block_words=16, shards=4, seed=7)
    streams = {}
    for row in docs.orderBy(xxhash64(lit(7), "doc_id", xxhash64("text"))).collect():
        streams.setdefault(row.source, []).extend(
            (row.doc_id, word) for word in (row.text or "").split()
        )
    targets = reference_targets(
        {source: len(stream) for source, stream in streams.items()}
    )

    sampled_counts = Counter()
    blocks = mixture.blocks().collect()
    for block in blocks:
        packed_words = streams[block.source][16 * block.block :][: block.n_words]
        assert block.text == " ".join(word for _, word in packed_words)
        sampled_counts.update(doc_id for doc_id, _ in packed_words)
    assert len({(block.source, block.epoch, block.block) for block in blocks}) == len(
        blocks
    )
    for source, stream in streams.items():
        words_per_epoch = [
            sum(b.n_words for b in blocks if (b.source, b.epoch) == (source, epoch))
            for epoch in range(3)
        ]
        assert words_per_epoch == [
            np.clip(round(targets[source]) - n * len(stream), 0, len(stream))
            for n in range(3)
        ]

    usage = collect_sorted_by_id(mixture.usage())
    assert [row["target"] for row in usage] == pytest.approx(
        [targets[row["source"]] for row in usage]
    )
    assert [row["taken"] for row in usage] == [
        sampled_counts[row["doc_id"]] for row in usage
    ]


def test_long_text_preserves_word_order_across_blocks(spark):
    words = [f"w{i}" for i in range(200_000)]
    blocks = (
        mix_sources(create_local_df(spark, [(1, "\t".join(words), "s")], SCHEMA))
        .blocks()
        .collect()
    )
    assert (
        " ".join(
            block.text for block in sorted(blocks, key=lambda block: block.block)
        ).split(" ")
        == words
    )


def test_mixture_depends_on_seed_but_not_partitioning(docs):
    def collect_usage(df, seed):
        return collect_sorted_by_id(
            mix_sources(
                df, {"big": 1, "Zed": 1}, 0.3, block_words=16, seed=seed
            ).usage()
        )

    assert (
        collect_usage(docs, 1)
        == collect_usage(docs.repartition(5), 1)
        != collect_usage(docs, 2)
    )


def test_usage_plan_has_no_broadcast(docs, capsys):
    mix_sources(docs).usage().explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_duplicate_rows_and_null_ids_are_counted_separately(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "c", "s")]
    mixture = mix_sources(
        with_conflicting_columns(create_local_df(spark, rows, SCHEMA), "size", "taken")
    )
    assert [
        (row["size"], row["taken"]) for row in collect_sorted_by_id(mixture.usage())
    ] == [(2, 2), (2, 2), (1, 1)]
    assert sorted(mixture.blocks().first().text.split()) == ["a", "a", "b", "b", "c"]


def test_empty_input_produces_empty_mixture(spark):
    mixture = mix_sources(create_local_df(spark, [], SCHEMA))
    assert mixture.usage().count() == mixture.blocks().count() == 0
