"""Load the vocabulary pieces and log scores of a SentencePiece model."""

import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coppice.llm.trie import DoubleArrayTrie

WHITESPACE_MARKER = "\u2581"
_UNKNOWN_SURFACE = " \u2047 "
_UNKNOWN_PENALTY = 10.0

# Field numbers and the unigram enum value from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX, _UNIGRAM = 3, 24, 1
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_WHITESPACE = 2, 3, 4


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType = PieceType.NORMAL

    @property
    def surface(self) -> bytes:
        """The bytes this piece decodes to."""
        if self.kind == PieceType.BYTE:
            return bytes.fromhex(self.text.removeprefix("<0x").removesuffix(">"))
        text = {PieceType.CONTROL: "", PieceType.UNKNOWN: _UNKNOWN_SURFACE}.get(
            self.kind, self.text
        )
        return text.replace(WHITESPACE_MARKER, " ").encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def _with_zipf_scores(pieces: Sequence[Piece]) -> list[Piece]:
    """Replace rank-only scores with Zipf log probabilities, where probability is proportional to ``1 / rank``."""
    ranked = sorted(
        (piece for piece in pieces if piece.kind == PieceType.NORMAL),
        key=lambda piece: -piece.score,
    )
    weights = 1 / np.arange(1, len(ranked) + 1)
    scores = dict(
        zip(ranked, np.log(weights / weights.sum()).astype(np.float32).tolist())
    )
    return [piece._replace(score=scores.get(piece, 0.0)) for piece in pieces]


def parse_sentencepiece_model(content: bytes) -> tuple[list[Piece], bool]:
    """Parse a ``.model`` file, returning its pieces in id order and whether a space is prepended to each text.

    Unigram scores are already log probabilities and are used unchanged. Other models store merge ranks, which are
    converted to log probabilities using Zipf's law. The resulting token ids decode normally, but differ from those
    that BPE merging would produce.
    """
    fields = list(_fields(content))
    trainer, normalizer = (
        dict(_fields(dict(fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    if (
        normalizer.get(_CHARACTER_MAP)
        or normalizer.get(_SQUEEZE_WHITESPACE, 1)
        or trainer.get(_MARKER_AS_SUFFIX)
    ):
        raise ValueError(
            "the model must leave texts unnormalised and mark whitespace at the start of a piece"
        )
    pieces = [
        Piece(
            piece[_TEXT].decode(),
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0],
            PieceType(piece.get(_KIND, 1)),
        )
        for piece in (
            dict(_fields(value)) for number, value in fields if number == _PIECES
        )
    ]
    is_unigram = trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM
    return pieces if is_unigram else _with_zipf_scores(pieces), bool(
        normalizer.get(_DUMMY_PREFIX, 1)
    )


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables that tasks use to encode and decode text, taking about 60 bytes per piece.

    Trie keys use spaces in place of whitespace markers. A literal marker in the input therefore matches no piece and
    round-trips through byte fallback. The same applies to a space if the model has no standalone marker piece.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    surfaces: pa.Array
    byte_ids: np.ndarray
    fallback_score: float
    adds_space: bool
    joins_words: bool

    @classmethod
    def of(cls, pieces: Sequence[Piece], add_prefix_space: bool = True) -> "Vocabulary":
        def get_ids_by_surface(*kinds: PieceType) -> dict[bytes, int]:
            return {
                piece.surface: piece_id
                for piece_id, piece in enumerate(pieces)
                if piece.kind in kinds
            }

        matchable = get_ids_by_surface(PieceType.NORMAL, PieceType.USER_DEFINED)
        byte_ids = get_ids_by_surface(PieceType.BYTE)
        if len(byte_ids) != 256:
            raise ValueError(
                "the model needs a fallback piece for each of the 256 bytes"
            )
        scores = np.array([piece.score for piece in pieces])
        return cls(
            DoubleArrayTrie.of(matchable),
            scores,
            pa.array([piece.surface for piece in pieces], pa.large_binary()),
            np.array([byte_ids[byte] for byte in sorted(byte_ids)], np.int32),
            float(scores.min()) - _UNKNOWN_PENALTY,
            add_prefix_space,
            any(b" " in surface.lstrip(b" ") for surface in matchable),
        )

    @classmethod
    def from_model(cls, content: bytes) -> "Vocabulary":
        return cls.of(*parse_sentencepiece_model(content))
