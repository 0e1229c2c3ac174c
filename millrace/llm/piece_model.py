"""Parse SentencePiece model files, which are serialised as protocol buffers."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"
# Marker that represents a space within a piece.
SPACE_MARK = "▁"

# Field numbers from the public protobuf schema: ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in order.
_PIECES = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE = 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry. Merges that produce higher-scoring pieces are applied first."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token id, with the settings needed for encoding and decoding."""

    pieces: list[Piece]
    adds_leading_space: bool
    unknown_surface: str


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes) -> dict[int, list]:
    """Parse a message into lists of values by field number: ints for varints, bytes for other wire types."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            length, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + length]
            offset = offset + length
        fields[field].append(value)
    return fields


def _parse_settings(*messages: bytes) -> dict:
    return {field: values[-1] for field, values in _fields(b"".join(messages)).items()}


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_settings(message)
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


def read_model(path: str | None = None) -> PieceModel:
    """Read a BPE model with byte fallback, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    Raises ``ValueError`` if encoding exactly with the model's settings would require unsupported steps.
    """
    model = _fields(
        Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )
    trainer, normaliser, denormaliser = (
        _parse_settings(*model[field])
        for field in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    pieces = [_parse_piece(message) for message in model[_PIECES]]
    incompatibilities = {
        "is not a BPE model": trainer.get(_ALGORITHM) != _BPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "puts spaces after words": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normaliser.get(_CHARACTER_MAP)
        or denormaliser.get(_CHARACTER_MAP),
        "squeezes spaces": normaliser.get(_SQUEEZE_SPACES, True),
        "does not mark spaces": not normaliser.get(_MARK_SPACES, True),
        "has user-defined or unused pieces": any(
            piece.kind in (PieceType.USER_DEFINED, PieceType.UNUSED) for piece in pieces
        ),
    }
    if reasons := [reason for reason, applies in incompatibilities.items() if applies]:
        raise ValueError(f"unsupported model: it {', '.join(reasons)}")
    unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
    return PieceModel(
        pieces, bool(normaliser.get(_LEADING_SPACE, True)), unknown_surface
    )
