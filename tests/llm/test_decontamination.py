"""Tests for benchmark decontamination, including comparison with a brute-force reference."""

import random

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
from tripclock.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    measure_contamination,
    choose_probe_lengths,
)

QUESTION = " ".join(f"q{i}" for i in range(13))


def make_benchmark_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_contamination_matches_brute_force(spark, max_broadcast_bytes):
    rng = random.Random(1)
    items = [
        (i, prose(rng, length))
        for i, length in enumerate([2, 5, 12, 13, 14, 30, 30, 40, 40, 40], 3)
    ]
    items += [
        (20, None),
        (21, "?!"),
        items[5],
        (100, items[6][1]),
        (None, prose(rng, 20)),
        (22, "É x"),
    ]
    texts = [*EDGE_CASE_TEXTS, "é x", "É X", prose(rng, 5000) + " " + items[3][1]]
    for _ in range(80):
        words = (rng.choice(items)[1] or "").split()
        excerpt = rng.choice([" ", ", ", "_\n"]).join(
            words[rng.choice([0, 0, 1, 9]) :][: rng.choice([12, 13, 50])]
        )
        texts.append(
            f"{prose(rng, rng.randint(0, 300))} {excerpt.replace('a', 'A')} {prose(rng, rng.randint(0, 2))}"
        )

    result_df = measure_contamination(
        make_docs_from_texts(spark, texts),
        make_benchmark_df(spark, items),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = [
        (row["n_words"], row["hit_words"], row["item_ids"])
        for row in collect_sorted_by_id(result_df)
    ]
    assert actual == [brute_force.compute_contamination(text, items) for text in texts]


def test_single_word_item_does_not_shorten_other_probes(spark):
    assert choose_probe_lengths([1, 6, 7, 12, 13]) == [1, 6, 13]
    assert choose_probe_lengths([]) == [13] and choose_probe_lengths(
        [1, 2], window_words=2
    ) == [1, 2]
    items = [
        (0, "Zork"),
        *(
            (i, f"the answer is number {i} of" + " all" * (i % 5))
            for i in range(1, 2000)
        ),
    ]
    texts = [
        "the " * 50_000 + "answer is number 7 of all all",
        "the answer is number 7 of all",
        "the zork",
    ]
    rows = collect_sorted_by_id(
        measure_contamination(
            make_docs_from_texts(spark, texts), make_benchmark_df(spark, items)
        )
    )
    assert [(row["n_hit"], row["item_ids"]) for row in rows] == [
        (8, ["7"]),
        (0, []),
        (1, ["0"]),
    ]


def test_drops_documents_at_five_percent_threshold(spark):
    rows = [
        (1, QUESTION + " pad" * 247),
        (2, QUESTION + " pad" * 248),
        (None, QUESTION),
        (3, None),
        (3, None),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "n_words", "hit_words")
    clean_df = drop_contaminated(
        docs, with_conflicting_columns(make_benchmark_df(spark, [(1, QUESTION)]))
    )
    assert clean_df.columns == docs.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(clean_df)] == [2, 3, 3]


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    docs = make_docs_from_texts(
        spark, [f"  Before: {QUESTION.upper()}? After!", "Clean, text.", None]
    )
    clean_df = cut_contaminated_spans(docs, make_benchmark_df(spark, [(1, QUESTION)]))
    assert [row["text"] for row in collect_sorted_by_id(clean_df)] == [
        "  Before: After!",
        "Clean, text.",
        None,
    ]


def test_handles_empty_tables(spark):
    (row,) = collect_sorted_by_id(
        measure_contamination(
            make_docs_from_texts(spark, [QUESTION]), make_benchmark_df(spark, [])
        )
    )
    assert (row["n_words"], row["n_hit"], row["contaminated"]) == (13, 0, False)
    assert (
        collect_sorted_by_id(
            measure_contamination(
                make_docs_df(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
            )
        )
        == []
    )


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    measure_contamination(
        make_docs_from_texts(spark, [QUESTION]),
        make_benchmark_df(spark, [(1, QUESTION)]),
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [probe" in plan
    assert "Python" not in plan and "Arrow" not in plan
