"""Parse the vocabulary and normalization settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

_UNIGRAM, _BPE = 1, 2


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary and its text normalization settings. A piece's ID is its index in ``pieces``."""

    pieces: list[Piece]
    merges_pairs: bool
    character_map: bytes
    adds_prefix_space: bool
    squeezes_spaces: bool
    unknown_surface: bytes


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialized BPE or unigram model. Integer keys are protobuf field numbers."""
    pieces, trainer_spec, normalizer_spec = [], {}, {}
    for field_number, message in _iter_protobuf_fields(content):
        if field_number == 1:
            fields = dict(_iter_protobuf_fields(message))
            pieces.append(
                Piece(
                    fields[1].decode(),
                    fields.get(2, 0.0),
                    fields.get(3, PieceKind.NORMAL),
                )
            )
        elif field_number in (2, 3):
            (trainer_spec if field_number == 2 else normalizer_spec).update(
                _iter_protobuf_fields(message)
            )

    model_type = trainer_spec.get(3, _UNIGRAM)
    space_is_suffix = trainer_spec.get(24, False)
    if (
        model_type not in (_UNIGRAM, _BPE)
        or space_is_suffix
        or not normalizer_spec.get(5, True)
    ):
        raise ValueError(
            "only BPE and unigram models that mark the start of words are supported"
        )
    if any(piece.kind == PieceKind.UNUSED for piece in pieces):
        raise ValueError("models with a restricted vocabulary are not supported")
    return PieceModel(
        pieces,
        merges_pairs=model_type == _BPE,
        character_map=normalizer_spec.get(2, b""),
        adds_prefix_space=bool(normalizer_spec.get(3, True)),
        squeezes_spaces=bool(normalizer_spec.get(4, True)),
        unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        match tag & 7:
            case 0:
                value, offset = _read_varint(message, offset)
            case 2:
                length, offset = _read_varint(message, offset)
                value = message[offset : offset + length]
                offset = offset + length
            case 5:
                (value,), offset = struct.unpack_from("<f", message, offset), offset + 4
            case _:
                raise ValueError("this is not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
