"""Parse the vocabulary and settings from a SentencePiece ``.model`` file."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARKER = "▁"

# Enum values from the file format: the piece types and the two subword model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, with ``pieces``, ``scores`` and ``types`` indexed by token id."""

    serialized: bytes
    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    kind: int
    adds_prefix: bool
    trims_spaces: bool
    unknown_surface: bytes

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a local file. The model ships with each task, so executors do not need the file."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a unigram or BPE model whose pieces do not cross word boundaries; reject others."""
        fields = list(_fields(serialized))
        entries = [
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3)
        )
        model = cls(
            serialized,
            pieces=tuple(entry[1].decode() for entry in entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            types=tuple(entry.get(3, NORMAL) for entry in entries),
            kind=trainer_spec.get(3, UNIGRAM),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            trims_spaces=bool(normalizer_spec.get(4, True)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
        )
        if model.kind not in (UNIGRAM, BPE) or {USER_DEFINED, UNUSED} & set(
            model.types
        ):
            raise ValueError(
                "expected a unigram or BPE model without user-defined pieces"
            )
        if any(
            re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece)
            for piece in model.ids()
        ):
            raise ValueError(
                "the model has pieces that reach across the start of a word"
            )
        return model

    def ids(self) -> dict[str, int]:
        """Map each piece that can match text to its token id."""
        entries = enumerate(zip(self.pieces, self.types))
        return {
            piece: token_id for token_id, (piece, type_) in entries if type_ == NORMAL
        }

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to its token id; empty if the model has no byte fallback."""
        entries = enumerate(zip(self.pieces, self.types))
        return {
            int(piece[1:-1], 16): token_id
            for token_id, (piece, type_) in entries
            if type_ == BYTE
        }

    def surfaces(self) -> list[bytes]:
        """Return the bytes that each token id decodes to."""
        special = {UNKNOWN: self.unknown_surface, CONTROL: b""}
        entries = zip(self.pieces, self.types)
        surfaces = [
            special.get(type_, piece.replace(SPACE_MARKER, " ").encode())
            for piece, type_ in entries
        ]
        for byte_value, token_id in self.byte_ids().items():
            surfaces[token_id] = bytes([byte_value])
        return surfaces
