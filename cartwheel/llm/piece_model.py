"""Parse the vocabulary and settings from a SentencePiece `.model` protobuf file."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

SPACE = "▁"

# Protobuf field numbers for the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _UNKNOWN_SURFACE = 3, 44
_ADDS_SPACE, _TRIMS_SPACE = 3, 4
_UNIGRAM, _BPE = 1, 2
# Protobuf wire types, with byte sizes for the fixed-width ones.
_VARINT = 0
_FIXED_SIZES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


# Piece types that decode to their literal text. User-defined pieces are symbols such as `<mask>` or runs of spaces.
TEXT_PIECE_TYPES = (PieceType.NORMAL, PieceType.USER_DEFINED)


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry."""

    id: int
    text: str
    score: float
    kind: PieceType

    @property
    def byte(self) -> int:
        """The value of a byte piece, parsed from text such as `<0x0A>`."""
        return int(self.text[1:-1], 16)


class PieceModel:
    """A parsed unigram or BPE model. Raises ValueError for other model types and for models with unused pieces."""

    def __init__(self, content: bytes) -> None:
        self.pieces: list[Piece] = []
        specs: dict[int, dict] = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, message in _fields(content):
            if field_number == _PIECE:
                entry = dict(_fields(message))
                [score] = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
                piece_type = PieceType(entry.get(_KIND, PieceType.NORMAL))
                self.pieces.append(
                    Piece(len(self.pieces), entry[_TEXT].decode(), score, piece_type)
                )
            elif field_number in specs:
                specs[field_number].update(_fields(message))

        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or self.of_kind(PieceType.UNUSED):
            raise ValueError(
                "only unigram and BPE models without unused pieces are supported"
            )
        self.is_bpe = model_type == _BPE
        self.unknown_id = self.of_kind(PieceType.UNKNOWN)[0].id
        self.unknown_surface: bytes = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self.hides_first_space = bool(
            normalizer.get(_ADDS_SPACE, True) or normalizer.get(_TRIMS_SPACE, True)
        )

    def of_kind(self, piece_type: PieceType) -> list[Piece]:
        """Return the pieces of the given type, ordered by id."""
        return [piece for piece in self.pieces if piece.kind == piece_type]

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to (its surface form)."""
        if piece.kind in TEXT_PIECE_TYPES:
            return piece.text.replace(SPACE, " ").encode()
        if piece.kind == PieceType.BYTE:
            return bytes([piece.byte])
        return self.unknown_surface if piece.kind == PieceType.UNKNOWN else b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _FIXED_SIZES.get(wire_type) or _read_varint(stream)
            )


def _read_varint(stream: io.BytesIO) -> int:
    [byte] = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
