"""A cache for tokenizing each distinct word once rather than at every occurrence."""

from collections.abc import Callable, Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

from matinee.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    to_python_list,
    concat_ranges,
    mix64,
)

CACHE_SLOTS = 1 << 20

# Slot capacity, applied separately to a segment and to its values. Larger entries rarely
# repeat, so they are computed once per chunk instead of being cached.
_SLOT_BYTES = 24
_INVALID_UTF8_BYTE = 0xFF

RaggedArray = tuple[np.ndarray, np.ndarray]


class SegmentCache:
    """Maps texts to integers by splitting them into independent segments and caching the results.

    `compute` takes a list of segments and returns their flattened values and the count per segment.
    Values of short segments must fit `dtype`. The cache is fixed-size and direct-mapped: each
    segment hashes to one slot and evicts the previous entry. Lookups compare full segments, so the
    cache size affects performance but never results.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], RaggedArray],
        dtype: DTypeLike,
        slots: int = CACHE_SLOTS,
    ):
        self._compute = compute
        self._keys = np.zeros((slots, _SLOT_BYTES // 8), np.uint64)
        self._values = np.zeros((slots, _SLOT_BYTES // np.dtype(dtype).itemsize), dtype)
        self._counts = np.zeros(slots, np.uint8)

    def apply(
        self, data: np.ndarray, offsets: np.ndarray, split_points: np.ndarray
    ) -> RaggedArray:
        """Return the flattened values for all texts in the UTF-8 `data`, and per-text offsets.

        A segment starts at each of the texts' `offsets` and at each position in `split_points`.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[split_points] = is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
        ).dictionary_encode()
        values, starts, counts = self._look_up(segments.dictionary)
        segment_ids = segments.indices.to_numpy()
        counts = counts.take(segment_ids)
        value_offsets = lengths_to_offsets(counts)[np.searchsorted(bounds, offsets)]
        return (
            values.take(concat_ranges(starts.take(segment_ids), counts)),
            value_offsets,
        )

    def _look_up(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a value buffer and each distinct segment's start and count, caching misses."""
        cacheable = np.flatnonzero(pc.binary_length(segments).to_numpy() <= _SLOT_BYTES)
        data, offsets = flatten_bytes(segments.take(cacheable))
        keys = _pad_rows(data, np.diff(offsets), _INVALID_UTF8_BYTE).view(np.uint64)
        hashes = mix64(keys[:, 0] + mix64(keys[:, 1] + mix64(keys[:, 2])))
        slots = (hashes % len(self._counts)).astype(np.int64)

        counts = np.zeros(len(segments), np.int64)
        counts[cacheable] = self._counts[slots] * (
            self._keys.take(slots, axis=0) == keys
        ).all(axis=1)
        hits = np.flatnonzero(counts)
        misses = np.flatnonzero(counts == 0)
        is_miss = counts == 0
        cached = self._values.take(slots[~is_miss[cacheable]], axis=0)
        computed, counts[misses] = self._compute(to_python_list(segments.take(misses)))
        values = np.concatenate([computed, cached.ravel()], dtype=np.int32)
        starts = np.empty_like(counts)
        slot_capacity = self._values.shape[1]
        starts[misses] = lengths_to_offsets(counts[misses])[:-1]
        starts[hits] = len(computed) + slot_capacity * np.arange(len(hits))

        candidates = np.flatnonzero((is_miss & (counts <= slot_capacity))[cacheable])
        target_slots, first = np.unique(slots[candidates], return_index=True)
        inserted = cacheable[candidates[first]]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[candidates[first]],
            counts[inserted],
        )
        new_values = values[concat_ranges(starts[inserted], counts[inserted])].astype(
            self._values.dtype
        )
        self._values[target_slots] = _pad_rows(new_values, counts[inserted])
        return values, starts, counts


def to_ragged_array(lists: Iterable[Sequence[int]]) -> RaggedArray:
    """Flatten integer lists into one array and return it with the length of each list."""
    lists = list(lists)
    return np.fromiter(chain.from_iterable(lists), np.int64), np.fromiter(
        map(len, lists), np.int64
    )


def _pad_rows(
    values: np.ndarray, counts: np.ndarray, fill_value: int = 0
) -> np.ndarray:
    slot_capacity = _SLOT_BYTES // values.itemsize
    rows = np.full((len(counts), slot_capacity), fill_value, values.dtype)
    rows[np.arange(slot_capacity) < counts[:, None]] = values
    return rows
