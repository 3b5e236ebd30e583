"""Helpers for processing Arrow batches of text with NumPy on the executors."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tripclock.llm.corpus import KEY_COLUMNS, WHITE_SPACE

Batches = Iterator[pa.RecordBatch]

# Lookup table indexed by byte value: 1 if the byte can be part of a word.
NOT_SPACE = bytes(chr(code) not in WHITE_SPACE for code in range(256))

# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def chain_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine the hashes of a sequence's prefix and suffix into a single hash."""
    return mix_hash64(earlier * _GOLDEN + later)


def hash_strings(strings: Iterable[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each string."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, pa.Array]:
    """Return the document key columns for the given row indices."""
    return {name: batch[name].take(row_indices) for name in KEY_COLUMNS}


def slices_by_size(offsets: np.ndarray, size: int) -> list[slice]:
    """Group the lists defined by ``offsets`` into slices of about ``size`` elements, never splitting a list."""
    starts = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(offsets) - 1])]


def split_batches_by_size(batches: Batches, target_bytes: int = 1 << 20) -> Batches:
    """Split batches at row boundaries into about ``target_bytes`` of ``text`` each, to bound task memory."""
    for batch in batches:
        for row_slice in slices_by_size(
            flatten_to_bytes(batch["text"])[1], target_bytes
        ):
            yield batch[row_slice]


def detect_row_changes(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return whether each row after the first differs from the previous row in any of ``columns``."""
    change_masks = [pc.not_equal(batch[name][1:], batch[name][:-1]) for name in columns]
    return np.logical_or.reduce(
        [mask.to_numpy(zero_copy_only=False) for mask in change_masks]
    )


def rebatch_by_group(
    batches: Batches, columns: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries; yield each batch with the group start index of every row."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        starts = np.maximum.accumulate(
            np.r_[True, detect_row_changes(batch, columns)] * np.arange(batch.num_rows)
        )
        pending = batch.slice(starts[-1])
        if starts[-1]:
            yield batch.slice(0, starts[-1]), starts[: starts[-1]]
    if pending is not None:
        yield pending, np.zeros(pending.num_rows, np.int64)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_table: bytes = NOT_SPACE) -> "Words":
        """Tokenize texts into runs of the bytes flagged in ``word_byte_table``."""
        data, text_offsets = flatten_to_bytes(texts)
        in_word = np.frombuffer(data.tobytes().translate(word_byte_table), np.bool_)
        mid_word = np.zeros(len(data) + 1, np.bool_)
        mid_word[1:-1] = in_word[1:] & in_word[:-1]
        mid_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def lowered(self) -> "Words":
        """Return a copy with A-Z converted to lower case."""
        return replace(self, data=np.frombuffer(self.data.tobytes().lower(), np.uint8))

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow array."""
        num_words = len(self.starts)
        byte_offsets = np.zeros(2 * num_words + 1, np.int64)
        byte_offsets[1::2], byte_offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)]
        separators_and_words = pa.Array.from_buffers(
            pa.large_binary(), 2 * num_words, buffers
        )
        return separators_and_words.take(np.arange(1, 2 * num_words, 2))

    def encode(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning token ids and the vocabulary as ``bytes`` objects."""
        encoded = self.spellings().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(
            zero_copy_only=False
        )

    def encode_with_ends(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but append an end token to each text and also return offsets that include it.

        The end token is a single space, so it cannot collide with a word.
        """
        token_ids, vocabulary = self.encode()
        return (
            np.insert(token_ids, self.offsets[1:], len(vocabulary)),
            np.append(vocabulary, np.array([b" "], object)),
            self.offsets + np.arange(len(self.offsets)),
        )
