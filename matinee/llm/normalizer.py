"""SentencePiece text normalisation that tracks the source offset of each output byte."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# SentencePiece escapes spaces in pieces with this mark, so it cannot distinguish the two.
SPACE_MARK = "▁"

_SPACE, _MARK = ord(" "), SPACE_MARK.encode()


def is_character_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


class CharacterMap:
    """Compiled rewrite rules: a double-array trie followed by NUL-terminated replacements.

    Each 32-bit trie unit stores its label in bits 0 to 7, an end-of-rule flag in bit 8, and its
    child offset from bit 10 up. The offset is shifted left by eight if bit 9 is set. A unit with
    bit 31 set is a leaf, whose remaining bits hold the offset of the replacement.
    """

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._replacement_at = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def rewrites(self, data: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield (start, end, replacement) for each non-overlapping longest match, left to right."""
        match_end, leaf = np.zeros((2, len(data)), np.int64)
        # Traverse the trie from all character starts at once, keeping the longest match for each.
        starts = np.flatnonzero(is_character_start(data))
        nodes = np.full(len(starts), self._children[0])
        depth = 0
        while len(starts):
            in_bounds = starts + depth < len(data)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
            nodes = nodes ^ data[starts + depth]
            has_transition = self._label[nodes] == data[starts + depth]
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            matched = self._ends_rule[nodes]
            nodes = nodes ^ self._children[nodes]
            match_end[starts[matched]] = starts[matched] + depth
            leaf[starts[matched]] = nodes[matched]

        end = 0
        for start in np.flatnonzero(match_end).tolist():
            if start >= end:
                end = match_end[start]
                offset = self._replacement_at[leaf[start]]
                yield start, end, self._replacements[
                    offset : self._replacements.index(0, offset)
                ]


@dataclass(frozen=True)
class Normalizer:
    """Applies a model's character rewrite and whitespace rules."""

    character_map: CharacterMap | None
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    def normalize(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes, with space marks as plain spaces, and their source offsets.

        `offsets[i]` is the offset in `source` of the character or match that produced byte `i`.
        An extra final entry marks the end of the consumed source. Text trimmed from either end
        falls outside these offsets.
        """
        data = np.frombuffer(source, np.uint8)
        offsets = np.arange(len(data), dtype=np.int32)
        if not source.isascii():
            offsets = np.maximum.accumulate(offsets * is_character_start(data))
        if self.character_map:
            data, offsets = self._rewrite(data, offsets)
        if self.remove_extra_spaces and len(data):
            data, offsets = _collapse_spaces(data, offsets)
        data, offsets = _replace_space_marks(data, offsets)

        end = len(source)
        if self.remove_extra_spaces:
            length = len(data.tobytes().rstrip(b" "))
            end = offsets[length] if length < len(data) else end
            data, offsets = data[:length], offsets[:length]
        if self.add_dummy_prefix and len(data if self.remove_extra_spaces else source):
            prefix_offset = offsets[0] if self.remove_extra_spaces else 0
            data = np.concatenate([np.uint8([_SPACE]), data])
            offsets = np.concatenate([np.int32([prefix_offset]), offsets])
        return data, np.concatenate([offsets, np.int32([end])])

    def _rewrite(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        parts, offset_parts, cursor = [], [], 0
        for start, end, replacement in self.character_map.rewrites(data):
            parts += [data[cursor:start], np.frombuffer(replacement, np.uint8)]
            offset_parts += [
                offsets[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = end
        parts.append(data[cursor:])
        offset_parts.append(offsets[cursor:])
        return np.concatenate(parts), np.concatenate(offset_parts)


def _collapse_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Drop leading spaces, and spaces that continue a run begun by an earlier source character."""
    is_space = data == _SPACE
    run_start = np.maximum.accumulate(
        np.where(is_space, 0, np.arange(1, len(data) + 1))
    )
    begins_run = (run_start > 0) & (offsets == offsets.take(run_start, mode="clip"))
    keep = ~is_space | begins_run
    return data[keep], offsets[keep]


def _replace_space_marks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    if _MARK not in data.tobytes():
        return data, offsets
    windows = np.lib.stride_tricks.sliding_window_view(data, len(_MARK))
    mark_starts = np.flatnonzero((windows == list(_MARK)).all(axis=1))
    data = data.copy()
    continuation_indices = np.concatenate([mark_starts + 1, mark_starts + 2])
    data[mark_starts] = _SPACE
    return np.delete(data, continuation_indices), np.delete(
        offsets, continuation_indices
    )
