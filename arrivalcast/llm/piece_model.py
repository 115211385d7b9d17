"""Parse the pieces, scores and normalization settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

from arrivalcast.errors import ModelError

SPACE_MARK = "▁"

# Field numbers from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE, _BEGIN_PIECE, _END_PIECE = (
    3,
    24,
    44,
    46,
    47,
)
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _MARK_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    """The type of a SentencePiece vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A byte-pair encoding (BPE) vocabulary. Pieces are indexed by ID, with ``SPACE_MARK`` replaced by a space."""

    content: bytes
    pieces: list[str]
    scores: list[float]
    kinds: list[PieceType]
    begin_id: int
    end_id: int
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file from the driver's local filesystem. Executors receive the model by broadcast."""
        try:
            return cls.parse(Path(path).read_bytes())
        except (
            OSError,
            ValueError,
            KeyError,
            IndexError,
            TypeError,
            struct.error,
        ) as error:
            raise ModelError(
                f"no readable SentencePiece model at {path}: {error}"
            ) from error

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a model, rejecting features that prevent exact encoding: non-BPE types, character maps, special pieces."""
        fields = list(_parse_protobuf_fields(content))
        trainer, normalizer, denormalizer = (
            dict(
                _parse_protobuf_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        entries = [
            dict(_parse_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        pieces = [
            entry[_SPELLING].decode().replace(SPACE_MARK, " ") for entry in entries
        ]
        piece_types = [
            PieceType(entry.get(_KIND, PieceType.NORMAL)) for entry in entries
        ]
        unsupported = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
            or not normalizer.get(_MARK_SPACES, 1),
            "has user-defined or unused pieces": {
                PieceType.USER_DEFINED,
                PieceType.UNUSED,
            }
            & set(piece_types),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ModelError(f"the SentencePiece model {' and '.join(reasons)}")
        return cls(
            content,
            pieces,
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            piece_types,
            pieces.index(trainer.get(_BEGIN_PIECE, b"<s>").decode()),
            pieces.index(trainer.get(_END_PIECE, b"</s>").decode()),
            bool(normalizer.get(_DUMMY_PREFIX, 1)),
            bool(normalizer.get(_SQUEEZE_SPACES, 1)),
            trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )


def _parse_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
