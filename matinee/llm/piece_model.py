"""Parses a SentencePiece model into separate normalisation and segmentation steps."""

from collections.abc import Iterator
from io import BytesIO
from itertools import count

import numpy as np
from sentencepiece import SentencePieceProcessor

from matinee.llm.normalizer import (
    SPACE_MARK,
    CharacterMap,
    Normalizer,
    is_character_start,
)
from matinee.llm.segments import RaggedArray, to_ragged_array

# Field numbers and enum values of the model's protocol buffer, sentencepiece_model.proto.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2

# Appending this spec overrides a model's normaliser: no character map, no prefix, all spaces kept.
_NO_NORMALIZATION = bytes.fromhex("1a06 1200 1800 2000")


class PieceModel:
    """A BPE model with byte fallback and no user-defined pieces; other models raise ValueError.

    `pieces` holds the normal pieces, with spaces unescaped. `piece_bytes` maps each piece id to
    its length in bytes of normalised text.
    """

    def __init__(self, serialized: bytes):
        vocab, specs = [], {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_protobuf_fields(serialized):
            if field_number == _PIECE:
                piece = dict(_iter_protobuf_fields(value))
                text = piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
                vocab.append((text, piece.get(_PIECE_TYPE, _NORMAL)))
            elif field_number in specs:
                specs[field_number].update(_iter_protobuf_fields(value))
        trainer_spec = specs[_TRAINER]
        norm_spec = specs[_NORMALIZER]
        if (
            trainer_spec.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
            or not trainer_spec.get(_BYTE_FALLBACK)
            or trainer_spec.get(_SPACE_AS_SUFFIX)
            or not norm_spec.get(_ESCAPE_SPACES, True)
            or any(kind in (_USER_DEFINED, _UNUSED) for _, kind in vocab)
        ):
            raise ValueError("only plain BPE models with byte fallback are supported")

        self.normalizer = Normalizer(
            (
                CharacterMap(norm_spec[_CHARACTER_MAP])
                if norm_spec.get(_CHARACTER_MAP)
                else None
            ),
            bool(norm_spec.get(_DUMMY_PREFIX, True)),
            bool(norm_spec.get(_REMOVE_EXTRA_SPACES, True)),
        )
        self.pieces = {text for text, kind in vocab if kind == _NORMAL}
        self.piece_bytes = np.array(
            [len(text.encode()) if kind == _NORMAL else 1 for text, kind in vocab],
            np.int32,
        )
        self._segmenter = SentencePieceProcessor(
            model_proto=serialized + _NO_NORMALIZATION
        )

        separable = np.tile(is_character_start(np.arange(256)), (256, 1))
        for piece in map(str.encode, self.pieces):
            separable[list(piece[:-1]), list(piece[1:])] = False
        self._separable = separable.ravel()

    def segment(self, normalized: str) -> list[int]:
        """Return the piece ids of an already normalised text."""
        return self._segmenter.encode(normalized)

    def segment_each(self, normalized: list[str]) -> RaggedArray:
        """Return the flattened piece ids of a batch of normalised texts, and the count per text."""
        return to_ragged_array(self._segmenter.encode(normalized, num_threads=1))

    def cuts(self, data: np.ndarray) -> np.ndarray:
        """Return split points in normalised text, between bytes that are never adjacent in a piece.

        No BPE merge can cross these points, so each side can be segmented independently.
        """
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return np.flatnonzero(self._separable.take(byte_pairs)) + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and raw value of each field in a protobuf message."""
    stream = BytesIO(message)

    def read_varint() -> int:
        value = 0
        for shift in count(0, 7):
            (byte,) = stream.read(1)
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            )
