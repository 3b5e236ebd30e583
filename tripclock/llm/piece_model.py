"""Load the vocabulary of a SentencePiece BPE model file into flat lookup tables."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

DEFAULT_MODEL = "piece_bpe_32k.model"

# Limit the file size because every task holds the whole model in memory.
MAX_MODEL_BYTES = 16 << 20

SPACE_MARK = "▁"
NO_PIECE = -1

# Piece types and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE = 2


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A SentencePiece vocabulary, indexed by piece id, and its BPE merge rules.

    Attributes:
        surfaces: the bytes that each piece decodes to.
        ranks: the merge rank of each piece; equal scores share a rank. An extra final entry,
            higher than all others, is the rank of :data:`NO_PIECE`.
        letters: a map from code point to id for single-character pieces.
        pairs: the mergeable id pairs, encoded as ``left * len(surfaces) + right``.
        products: the merged piece id for each entry in ``pairs``.
        bigrams: the id pairs of characters that are adjacent in some piece, encoded like ``pairs``.
        byte_ids: the ids of the 256 byte pieces, used as a fallback for out-of-vocabulary code points.
        dummy_prefix: whether a space is prepended to the text before encoding.
    """

    surfaces: tuple[bytes, ...]
    kinds: np.ndarray
    ranks: np.ndarray
    letters: dict[int, int]
    pairs: np.ndarray
    products: np.ndarray
    bigrams: np.ndarray
    byte_ids: np.ndarray
    dummy_prefix: bool

    @classmethod
    def read(cls, path: str | os.PathLike | None = None) -> "PieceModel":
        """Read a model file on the driver, from ``$TOKENIZER_DIR`` by default.

        Only BPE models with byte fallback and no text normalisation are supported. Others are
        rejected because their ids would silently differ from those used in training.
        """
        file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        if file.stat().st_size > MAX_MODEL_BYTES:
            raise ValueError(
                f"{file} is larger than the {MAX_MODEL_BYTES:,} bytes that are sent to every task"
            )
        fields = list(_fields(file.read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normaliser, denormaliser = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALISER, _DENORMALISER)
        )
        pieces = [entry[_SPELLING].decode() for entry in entries]
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        vocab = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if kinds[piece_id] == NORMAL
        }
        error_conditions = {
            "is no BPE model": trainer.get(_ALGORITHM) != _BPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters": normaliser.get(_CHARACTER_MAP)
            or denormaliser.get(_CHARACTER_MAP),
            "drops repeated spaces": normaliser.get(_SQUEEZE_SPACES, True),
            "marks no space before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normaliser.get(_MARK_SPACES, True),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "lacks letters of its own pieces": set("".join(vocab) + SPACE_MARK)
            - vocab.keys(),
        }
        if errors := [
            message for message, failed in error_conditions.items() if failed
        ]:
            raise ValueError(f"{file} is not supported: it {' and '.join(errors)}")

        vocab_size = len(pieces)
        byte_ids = [pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        surfaces = {
            piece_id: piece.replace(SPACE_MARK, " ").encode()
            for piece, piece_id in vocab.items()
        }
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[kinds.index(UNKNOWN)] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        scores = np.array(
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
        )
        merges = {
            vocab[piece[:split_pos]] * vocab_size + vocab[piece[split_pos:]]: piece_id
            for piece, piece_id in vocab.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in vocab and piece[split_pos:] in vocab
        }
        return cls(
            surfaces=tuple(
                surfaces.get(piece_id, b"") for piece_id in range(vocab_size)
            ),
            kinds=np.array(kinds, np.int8),
            ranks=np.r_[np.unique(-scores, return_inverse=True)[1], vocab_size],
            letters={
                ord(piece): piece_id
                for piece, piece_id in vocab.items()
                if len(piece) == 1
            },
            pairs=np.fromiter(merges, np.int64),
            products=np.array([*merges.values(), NO_PIECE], np.int32),
            bigrams=np.unique(
                [
                    vocab[a] * vocab_size + vocab[b]
                    for piece in vocab
                    for a, b in pairwise(piece)
                ]
            ),
            byte_ids=np.array(byte_ids, np.int32),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
        )

    def letter_ids(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id of each code point, or :data:`NO_PIECE`. Spaces map to :data:`SPACE_MARK`."""
        return self._letter_table[code_points]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id of each pair, or :data:`NO_PIECE` if it cannot merge."""
        return self.products[
            self._pair_index.get_indexer(self._pair_numbers(left, right))
        ]

    def can_share_piece(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each character bigram occurs in any piece. If not, no merge can span it."""
        is_known_bigram = (
            self._bigram_index.get_indexer(self._pair_numbers(left, right)) >= 0
        )
        return is_known_bigram & (left != NO_PIECE) & (right != NO_PIECE)

    @cached_property
    def merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """A map from each id pair to its rank and merged id, for scalar lookups."""
        pairs = (divmod(pair, len(self.surfaces)) for pair in self.pairs.tolist())
        return dict(
            zip(pairs, zip(self.ranks[self.products].tolist(), self.products.tolist()))
        )

    @cached_property
    def surface_table(self) -> pa.Array:
        """The surface forms of all pieces, followed by their start-of-text forms without the dummy prefix."""
        prefix = b" " * self.dummy_prefix
        pieces = zip(self.surfaces, self.kinds)
        unprefixed = [
            surface.removeprefix(prefix) if kind == NORMAL else surface
            for surface, kind in pieces
        ]
        return pa.array([*self.surfaces, *unprefixed], pa.large_binary())

    @cached_property
    def _letter_table(self) -> np.ndarray:
        table = np.full(0x110000, NO_PIECE, np.int32)
        table[list(self.letters)] = list(self.letters.values())
        table[ord(" ")] = table[ord(SPACE_MARK)]
        return table

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _bigram_index(self) -> pd.Index:
        return pd.Index(self.bigrams)

    def _pair_numbers(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * len(self.surfaces) + right


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field. Varints are ints and all other values are bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 128:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
