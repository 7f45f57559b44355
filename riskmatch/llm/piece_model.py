"""Parse the parts of a SentencePiece model file needed for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_MARK = "▁"

# Enum values from the public SentencePiece protobuf schema.
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """`pieces` maps normal pieces to their ids; `scores` and `surfaces` are indexed by id."""

    pieces: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    byte_ids: list[int]
    is_bpe: bool
    adds_leading_space: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> PieceModel:
        """Parse a unigram or BPE model with byte fallback and without user-defined symbols."""
        pieces = {}
        scores = []
        surfaces = []
        byte_ids = {}
        for piece_id, entry in enumerate(
            value for field, value in _fields(model_proto) if field == 1
        ):
            entry = dict(_fields(entry))
            text = entry[1].decode()
            piece_type = entry.get(3, _NORMAL)
            scores.append(struct.unpack("<f", entry.get(2, bytes(4)))[0])
            if piece_type == _NORMAL:
                pieces[text] = piece_id
                surfaces.append(text.replace(SPACE_MARK, " ").encode())
            elif piece_type == _BYTE:
                byte_ids[int(text[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(text[1:-1], 16)]))
            elif piece_type in (_UNKNOWN, _CONTROL):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if piece_type == _UNKNOWN else b""
                )
            else:
                raise ValueError(f"the piece {text!r} is user-defined or unused")

        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field, value in _fields(model_proto)
                        if field == spec_field
                    )
                )
            )
            for spec_field in (2, 3)
        )
        model_type = trainer_spec.get(3, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or len(byte_ids) != 256:
            raise ValueError("the model must be unigram or BPE, with byte fallback")
        ordered_byte_ids = [byte_ids[value] for value in range(256)]
        adds_leading_space = bool(normalizer_spec.get(3, 1))
        return cls(
            pieces,
            scores,
            surfaces,
            ordered_byte_ids,
            model_type == _BPE,
            adds_leading_space,
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialised protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field, message[pos : pos + size]
            pos += size
