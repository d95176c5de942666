"""Read and override normalisation settings in a SentencePiece model file (a single Protocol Buffers message)."""

from __future__ import annotations

import io
from collections.abc import Iterator

from spokehouse.llm.tokens.normaliser import CharacterMap, Normaliser

# Field numbers in the ModelProto, SentencePiece, TrainerSpec and NormalizerSpec messages, respectively.
PIECES, TRAINER, NORMALISER = 1, 2, 3
SPELLING, PIECE_TYPE = 1, 3
WHITESPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
ADDS_SPACE = 3
REMOVES_EXTRA_SPACES = 4
USER_DEFINED = 4
# Protobuf wire types, and the byte sizes of the fixed-width types.
VARINT, SIZED = 0, 2
FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def read_normaliser(model: bytes) -> Normaliser:
    fields = list(_fields(model))

    def parse_spec(field_number: int) -> dict[int, int | bytes]:
        return dict(
            _fields(
                b"".join(value for number, value in fields if number == field_number)
            )
        )

    pieces = (dict(_fields(value)) for number, value in fields if number == PIECES)
    normaliser_spec = parse_spec(NORMALISER)
    return Normaliser(
        CharacterMap(normaliser_spec.get(CHARACTER_MAP, b"")),
        user_symbols=[
            piece[SPELLING] for piece in pieces if piece.get(PIECE_TYPE) == USER_DEFINED
        ],
        adds_space=bool(normaliser_spec.get(ADDS_SPACE, True)),
        space_is_suffix=bool(parse_spec(TRAINER).get(WHITESPACE_AS_SUFFIX, False)),
        removes_extra_spaces=bool(normaliser_spec.get(REMOVES_EXTRA_SPACES, True)),
    )


def disable_normalisation(model: bytes) -> bytes:
    """Return the model with normalisation disabled, for pre-normalised text. Appended fields override earlier ones."""
    overrides = bytes(
        [
            CHARACTER_MAP << 3 | SIZED,
            0,
            ADDS_SPACE << 3,
            0,
            REMOVES_EXTRA_SPACES << 3,
            0,
        ]
    )
    return model + bytes([NORMALISER << 3 | SIZED, len(overrides)]) + overrides


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = io.BytesIO(message)
    while stream.tell() < len(message):
        number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == VARINT:
            yield number, _read_varint(stream)
        else:
            yield number, stream.read(
                _read_varint(stream)
                if wire_type == SIZED
                else FIXED_WIRE_TYPE_SIZES[wire_type]
            )


def _read_varint(stream: io.BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte - 0x80 + (_read_varint(stream) << 7)
