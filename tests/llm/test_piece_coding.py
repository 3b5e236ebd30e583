"""Tests for token encoding and decoding against the SentencePiece library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    CONFLICTING_COLUMN_NAMES,
    collect_sorted_by_id,
    make_docs_df,
    make_docs_from_texts,
    prose,
    with_conflicting_columns,
)
from tripclock.frames import create_local_df
from tripclock.llm import piece_coding
from tripclock.llm.piece_coding import (
    decode_ids,
    decode_pieces,
    encode_pieces,
    encode_texts,
    round_trip_pieces,
)
from tripclock.llm.piece_model import DEFAULT_MODEL, PieceModel

# Runs of spaces are pieces with tied scores, and repeated letters produce overlapping merge pairs.
FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "a",
    "aaa",
    "in",
    "the",
    "er",
    "-",
    "==",
    "\n",
    "1",
    "é",
    "𝄞",
    "中",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    max_size=8,
)


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel.read(path)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


def encode_to_lists(texts: list, model: PieceModel) -> list[list[int]]:
    return encode_texts(pa.array(texts, pa.binary()), model).to_pylist()


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_encoding_matches_sentencepiece(model, library, texts):
    assert encode_to_lists(texts, model) == [library.encode(text) for text in texts]


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.lists(
            st.integers(0, 300)
            | st.sampled_from([1, 198, 172, 28705])
            | st.integers(0, 31_999)
        )
    )
)
def test_decoding_matches_sentencepiece(model, library, ids):
    assert decode_ids(pa.array(ids, pa.list_(pa.int32())), model).to_pylist() == [
        library.decode(row) for row in ids
    ]


def test_encoding_matches_sentencepiece_for_entire_vocabulary(model, library):
    texts = [
        library.id_to_piece(piece_id) * 2
        for piece_id in range(library.get_piece_size())
    ]
    assert encode_to_lists(texts, model) == library.encode(texts)


def test_invalid_utf8_bytes_are_replaced_individually(model, library):
    # Synthetic, deliberately malformed UTF-8.
    texts = [b"a\xffb", b"\xe2\x82", b"\xed\xa0\x80x", b"\xf0\x9d\x84 \xc0\xaf"]
    assert encode_to_lists(texts, model) == [library.encode(text) for text in texts]


@pytest.mark.parametrize("longest", [0, 512, 10**6])
def test_round_based_and_heap_based_merging_agree_on_long_words(
    model, library, monkeypatch, longest
):
    monkeypatch.setattr(piece_coding, "LONGEST_WORD_IN_ROUNDS", longest)
    texts = [
        " " * 1001,
        "a" * 777,
        "ab" * 300 + " x",
        prose(random.Random(1), 300).replace(" ", ""),
        "short words",
    ]
    assert encode_to_lists(texts, model) == library.encode(texts)


def test_model_file_settings_are_applied_or_rejected(path, tmp_path):
    # Appended protobuf fields override earlier ones: one disables the dummy prefix, the other collapses whitespace.
    no_prefix_path = tmp_path / "plain.model"
    collapse_spaces_path = tmp_path / "squeezing.model"
    no_prefix_path.write_bytes(path.read_bytes() + b"\x1a\x02\x18\x00")
    collapse_spaces_path.write_bytes(path.read_bytes() + b"\x1a\x02\x20\x01")
    texts = ["one two", " one", ""]
    model = PieceModel.read(no_prefix_path)
    assert encode_to_lists(texts, model) == SentencePieceProcessor(
        model_file=str(no_prefix_path)
    ).encode(texts)
    assert (
        decode_ids(pa.array(encode_to_lists(texts, model)), model).to_pylist() == texts
    )
    with pytest.raises(ValueError, match="drops repeated spaces"):
        PieceModel.read(collapse_spaces_path)


def in_two_steps(docs, model):
    return decode_pieces(encode_pieces(docs, model), model)


@pytest.mark.parametrize("round_trip", [in_two_steps, round_trip_pieces])
def test_round_trip_handles_edge_case_rows(
    spark, model, library, many_small_tasks, round_trip
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 200_000),
        " " * 100_000,
        *(prose(rng, 30) for _ in range(20)),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [*enumerate(texts), (3, texts[3]), (None, "no id")]),
        "ids",
        "decoded",
    )
    rows = collect_sorted_by_id(round_trip(docs, model))
    assert len(rows) == len(texts) + 2
    assert [row["ids"] for row in rows] == [
        library.encode(row["text"] or "") for row in rows
    ]
    assert [row["decoded"] for row in rows] == [row["text"] or "" for row in rows]
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


@pytest.mark.parametrize("round_trip", [in_two_steps, round_trip_pieces])
def test_rows_stay_aligned_when_batch_is_processed_in_slices(
    spark, model, library, round_trip
):
    rng = random.Random(3)
    texts = [
        prose(rng, n_words) for n_words in (0, 150_000, 3, 0, 200_000, 100_000, 1, 0)
    ]
    rows = collect_sorted_by_id(
        round_trip(make_docs_from_texts(spark, texts).coalesce(1), model)
    )
    assert [row["ids"] for row in rows] == library.encode(texts)
    assert [row["decoded"] for row in rows] == texts


def test_decoding_handles_null_and_out_of_vocabulary_ids(spark, model):
    ids_df = create_local_df(
        spark,
        [(0, None), (1, []), (2, [1, 264, None, 99_999, 2])],
        "doc_id long, ids array<int>",
    )
    assert [
        row["decoded"] for row in collect_sorted_by_id(decode_pieces(ids_df, model))
    ] == ["", "", "a ⁇  ⁇ "]


@pytest.mark.parametrize("round_trip", [in_two_steps, round_trip_pieces])
def test_empty_input_produces_no_rows(spark, model, round_trip):
    assert round_trip(make_docs_from_texts(spark, []), model).collect() == []
