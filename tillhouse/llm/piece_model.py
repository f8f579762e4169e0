"""Parse the vocabulary from a SentencePiece model file (protobuf format)."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Piece type enum values used in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Protobuf field numbers of the parsed fields, by message type.
_MODEL_FIELDS = {"pieces": 1, "trainer": 2, "normalizer": 3}
_PIECE_FIELDS = {"text": 1, "score": 2, "kind": 3}
_TRAINER_FIELDS = {
    "model_type": 3,
    "space_as_suffix": 24,
    "byte_fallback": 35,
    "unknown_surface": 44,
}
_NORMALIZER_FIELDS = {
    "rules": 2,
    "leading_space": 3,
    "collapse_spaces": 4,
    "mark_spaces": 5,
}
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary: the text, score and type of each piece, indexed by id."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    leading_space: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a BPE model with byte fallback and no input normalisation.

        Raises ``ValueError`` for any other model, because text would be encoded incorrectly.
        """
        fields = list(_fields(Path(path).read_bytes()))

        def parse_messages(name: str, field_numbers: dict[str, int]) -> list[dict]:
            messages = (
                dict(_fields(value))
                for number, value in fields
                if number == _MODEL_FIELDS[name]
            )
            return [
                {key: msg[n] for key, n in field_numbers.items() if n in msg}
                for msg in messages
            ]

        pieces = parse_messages("pieces", _PIECE_FIELDS)
        (trainer,) = parse_messages("trainer", _TRAINER_FIELDS)
        (normalizer,) = parse_messages("normalizer", _NORMALIZER_FIELDS)
        kinds = tuple(piece.get("kind", NORMAL) for piece in pieces)
        texts = tuple(piece["text"].decode() for piece in pieces)
        normal_pieces = {text for text, kind in zip(texts, kinds) if kind == NORMAL}
        incompatibilities = {
            "is not of the merge type": trainer.get("model_type") != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get("byte_fallback"),
            "ends words with their space": trainer.get("space_as_suffix"),
            "normalises characters": normalizer.get("rules"),
            "collapses spaces": normalizer.get("collapse_spaces", True),
            "leaves spaces unmarked": not normalizer.get("mark_spaces", True),
            "has user-defined or unused pieces": set(kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "merges characters that it lacks": set("".join(normal_pieces))
            - normal_pieces,
        }
        if reasons := [
            reason for reason, applies in incompatibilities.items() if applies
        ]:
            raise ValueError(f"The model {path} {' and '.join(reasons)}")
        return cls(
            texts=texts,
            scores=tuple(
                struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
            ),
            kinds=kinds,
            leading_space=bool(normalizer.get("leading_space", True)),
            unknown_surface=trainer.get("unknown_surface", " ⁇ ".encode()).decode(),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
