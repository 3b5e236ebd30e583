"""Encode texts as SentencePiece ids using vectorised BPE merges, and decode ids back to text.

A text is split into *words* between any two characters that are not adjacent in any vocabulary piece, so
no merge can cross a boundary. The distinct words of a batch are flattened into one symbol array. Each
round merges the lowest-ranked pair of every word in parallel, breaking ties by leftmost position.
Consumed symbols and words with no mergeable pair are then removed, until no words remain.

Encoding and decoding need no shuffle, and process whole rows in chunks of about one megabyte.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tripclock.frames import require_columns
from tripclock.llm.arrays import flatten_to_bytes, slices_by_size
from tripclock.llm.corpus import temp_column_name, text_or_empty
from tripclock.llm.piece_model import BYTE, CONTROL, NO_PIECE, UNKNOWN, PieceModel

# One round per merge is quadratic in word length, so longer words use a heap instead.
LONGEST_WORD_IN_ROUNDS = 512

_POSITION_BITS = 2**32 - 1
_BYTES_AT_ONCE = 1 << 20
_IDS_AT_ONCE = 1 << 18

# The surrogateescape handler decodes each invalid UTF-8 byte as one of these surrogates.
_STRAY_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids``, the piece ids of the full ``text``, without BOS or EOS tokens.

    Null or empty text yields no ids. Out-of-vocabulary code points use byte fallback, and each
    invalid UTF-8 byte is treated as U+FFFD. Rows are encoded independently.
    """
    require_columns(docs, ["text"], "encoding texts")

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_batches(batches, model)

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression using the ids.
    return docs.withColumn(
        "ids", encode.asNondeterministic()(text_or_empty().cast("binary"))
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text decoded from ``ids``.

    A null or empty array yields an empty string, and control pieces are skipped. Null or
    out-of-vocabulary ids decode as the unknown piece, and each invalid UTF-8 byte as U+FFFD.
    """
    require_columns(encoded_df, ["ids"], "decoding pieces")

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slices_by_size(_list_offsets(ids), _IDS_AT_ONCE):
                yield decode_ids(ids[row_slice], model)

    return encoded_df.withColumn("decoded", decode("ids"))


def round_trip_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces`, using one Python worker per task instead of two."""
    require_columns(docs, ["text"], "encoding texts")

    @arrow_udf("struct<ids: array<int>, decoded: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(batches, model):
            yield pa.StructArray.from_arrays(
                [ids, decode_ids(ids, model)], ["ids", "decoded"]
            )

    result_col = temp_column_name()
    result_df = docs.withColumn(
        result_col, round_trip.asNondeterministic()(text_or_empty().cast("binary"))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in ("ids", "decoded")}
    ).drop(result_col)


def encode_texts(texts: pa.Array, model: PieceModel) -> pa.ListArray:
    """Encode each UTF-8 byte string as a list of piece ids."""
    prefix = " " * model.dummy_prefix
    strings = [
        prefix + _decode_utf8(text) if text else "" for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    row_offsets = np.cumsum([0, *map(len, strings)])

    char_ids = model.letter_ids(code_points)
    is_boundary = np.ones(len(char_ids) + 1, np.bool_)
    is_boundary[1:-1] = ~model.can_share_piece(char_ids[:-1], char_ids[1:])
    is_boundary[row_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = _to_binary_array(code_points, 4 * word_offsets).dictionary_encode()

    pieces = _merge_words(*_to_initial_symbols(words.dictionary, model), model).take(
        words.indices
    )
    return pa.ListArray.from_arrays(
        pieces.offsets.take(np.searchsorted(word_offsets, row_offsets)), pieces.values
    )


def decode_ids(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode each list of piece ids to a string."""
    vocab_size = len(model.surfaces)
    row_offsets = _list_offsets(ids)
    flat_ids = ids.flatten().fill_null(NO_PIECE).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < vocab_size),
        flat_ids,
        int(np.argmax(model.kinds == UNKNOWN)),
    )
    kinds = model.kinds[flat_ids]

    # Look up each text's first non-control piece in the table's second half, which omits the dummy prefix.
    non_control_indices = np.r_[np.flatnonzero(kinds != CONTROL), len(flat_ids)]
    first_indices = non_control_indices[
        np.searchsorted(non_control_indices, row_offsets[:-1])
    ]
    flat_ids[first_indices[first_indices < row_offsets[1:]]] += vocab_size
    data, offsets = flatten_to_bytes(model.surface_table.take(flat_ids))

    if not np.any((kinds[:-1] == CONTROL) & (kinds[1:] == BYTE)):
        try:
            return _to_binary_array(data, offsets[row_offsets]).cast(pa.string())
        except pa.ArrowInvalid:
            pass

    def decode_with_replacement(start: int, end: int) -> str:
        """Decode one row, replacing invalid UTF-8. Each run of byte pieces is validated independently."""
        runs = (list(run) for _, run in groupby(range(start, end), kinds.__getitem__))
        return "".join(
            _decode_utf8(data[offsets[run[0]] : offsets[run[-1] + 1]].tobytes())
            for run in runs
        )

    return pa.array(
        map(decode_with_replacement, row_offsets[:-1], row_offsets[1:]), pa.string()
    )


def _encode_batches(
    batches: Iterator[pa.Array], model: PieceModel
) -> Iterator[pa.ListArray]:
    for texts in batches:
        for row_slice in slices_by_size(flatten_to_bytes(texts)[1], _BYTES_AT_ONCE):
            yield encode_texts(texts[row_slice], model)


def _list_offsets(ids: pa.ListArray) -> np.ndarray:
    return np.r_[0, np.cumsum(ids.value_lengths().fill_null(0))]


def _decode_utf8(text: bytes) -> str:
    try:
        return text.decode()
    except UnicodeDecodeError:
        return text.decode(errors="surrogateescape").translate(_STRAY_BYTES)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _to_initial_symbols(
    words: pa.Array, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unmerged symbols and their count per word. An unknown code point becomes a word of byte pieces."""
    data, offsets = flatten_to_bytes(words)
    code_points = data.view(np.uint32)
    starts = offsets[:-1] // 4
    lengths = np.diff(offsets) // 4
    symbols = model.letter_ids(code_points)
    is_oov = symbols == NO_PIECE
    oov_bytes = [
        chr(code_point).encode() for code_point in code_points[is_oov].tolist()
    ]
    widths = np.ones(len(symbols), np.int64)
    widths[is_oov] = lengths[is_oov[starts]] = [
        len(char_bytes) for char_bytes in oov_bytes
    ]
    symbols = np.repeat(symbols, widths)
    symbols[symbols == NO_PIECE] = model.byte_ids[
        np.frombuffer(b"".join(oov_bytes), np.uint8)
    ]
    return symbols, lengths


def _merge_words(
    symbols: np.ndarray, lengths: np.ndarray, model: PieceModel
) -> pa.ListArray:
    """Apply BPE merges to the flattened symbols of all words and return the piece ids of each word."""
    word_ids = np.arange(len(lengths))
    ends = np.cumsum(lengths)
    is_long = lengths > LONGEST_WORD_IN_ROUNDS
    finished = [(word_ids[:0], lengths[:0], symbols[:0])]
    for word_id in word_ids[is_long]:
        pieces = _merge_by_heap(
            symbols[ends[word_id] - lengths[word_id] : ends[word_id]].tolist(), model
        )
        finished.append(([word_id], [len(pieces)], np.array(pieces, np.int32)))
    symbols = symbols[np.repeat(~is_long, lengths)]
    word_ids = word_ids[~is_long]
    lengths = lengths[~is_long]

    starts = np.cumsum(lengths) - lengths
    merged_ids = model.merged(symbols, np.roll(symbols, -1))
    merged_ids[starts + lengths - 1] = NO_PIECE
    priorities = model.ranks << 32
    while len(word_ids):
        best_pos = (
            np.minimum.reduceat(
                priorities[merged_ids] | np.arange(len(symbols)), starts
            )
            & _POSITION_BITS
        )
        has_pair = merged_ids[best_pos] != NO_PIECE
        keep = np.repeat(has_pair, lengths)
        finished.append((word_ids[~has_pair], lengths[~has_pair], symbols[~keep]))

        pos_in_word = (best_pos - starts)[has_pair]
        best_pos = best_pos[has_pair]
        symbols[best_pos], keep[best_pos + 1] = merged_ids[best_pos], False
        symbols = symbols[keep]
        merged_ids = merged_ids[keep]
        word_ids = word_ids[has_pair]
        lengths = lengths[has_pair] - 1

        # Only the pairs on either side of a merged symbol need to be recomputed.
        starts = np.cumsum(lengths) - lengths
        merged_pos = starts + pos_in_word
        changed_pos = np.r_[
            merged_pos[pos_in_word > 0] - 1, merged_pos[pos_in_word < lengths - 1]
        ]
        merged_ids[merged_pos] = NO_PIECE
        merged_ids[changed_pos] = model.merged(
            symbols[changed_pos], symbols[changed_pos + 1]
        )

    word_ids, lengths, symbols = map(np.concatenate, zip(*finished))
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), symbols
    ).take(np.argsort(word_ids))


def _merge_by_heap(symbols: list[int], model: PieceModel) -> list[int]:
    """Merge one word using a heap, in the same order as the vectorised rounds. Stale entries are skipped."""
    symbols, heap = [NO_PIECE, *symbols, NO_PIECE], []
    prev_pos = list(range(-1, len(symbols) - 1))
    next_pos = list(range(1, len(symbols) + 1))

    def push_pair(left: int) -> None:
        pair = symbols[left], symbols[next_pos[left]]
        if pair in model.merges:
            heappush(heap, (model.merges[pair][0], left, pair))

    for position in range(1, len(symbols) - 1):
        push_pair(position)
    while heap:
        _, left, pair = heappop(heap)
        right = next_pos[left]
        if pair == (symbols[left], symbols[right]):
            symbols[left], symbols[right] = model.merges[pair][1], NO_PIECE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            push_pair(prev_pos[left])
            push_pair(left)
    return [symbol for symbol in symbols if symbol != NO_PIECE]
