"""Word shingles, their MinHash labels, and exact Jaccard similarity between blocks of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from matinee.llm.batches import (
    Words,
    hash_texts,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    mix64,
)

# A label packs one byte from each of eight MinHash values into a 64-bit integer.
LABEL_DIGITS = 8

_COLUMNS_PER_BATCH = 2048


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's `width`-word shingles, and offsets.

    A text with fewer than `width` words, even none, yields a single shingle of all its words.
    """
    words = Words(texts)
    padding = (width - np.diff(words.offsets)).clip(0)
    hashes = hash_texts(words.distinct)[words.picks]
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], padding), 0)
    rolling_hashes = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15 + hashes[i : i + len(rolling_hashes)]
        )

    lengths = np.diff(words.offsets) + padding
    shingles = mix64(
        rolling_hashes[
            concat_ranges(lengths_to_offsets(lengths)[:-1], lengths - width + 1)
        ]
    )
    offsets = lengths_to_offsets(lengths - width + 1)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.append(True, shingles[1:] != shingles[:-1])
    is_first_occurrence[offsets[:-1]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_forest_labels(
    shingles: np.ndarray, offsets: np.ndarray, trees: int, kept_share: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-tree LSH Forest labels for each set and for a random `kept_share` sample of it."""
    sizes = np.diff(offsets)
    num_dropped = sizes - np.ceil(sizes * kept_share - 1e-9).astype(np.int64).clip(1)
    starts = np.stack([offsets[:-1], offsets[:-1] + num_dropped], axis=1).ravel()
    multipliers = (
        np.random.default_rng(seed).integers(2**32, size=trees * LABEL_DIGITS) | 1
    )
    odd_hashes = shingles.astype(np.uint32) | 1
    minima = np.stack(
        [
            np.minimum.reduceat(odd_hashes * factor, starts)
            for factor in multipliers.astype(np.uint32)
        ],
        1,
    )

    def pack_labels(min_hashes: np.ndarray) -> np.ndarray:
        return mix64(min_hashes.astype(np.uint64)).astype(np.uint8).view(np.int64)

    return pack_labels(np.minimum(minima[::2], minima[1::2])), pack_labels(minima[1::2])


def common_prefix_lengths(labels: np.ndarray, other_labels: np.ndarray) -> np.ndarray:
    """Return the element-wise common prefix lengths of two label arrays."""
    difference = (labels ^ other_labels).view(np.uint64)
    return sum(
        (difference >> 8 * digit == 0).astype(np.int8) for digit in range(LABEL_DIGITS)
    )


def find_similar_pairs(
    shingles: np.ndarray, offsets: np.ndarray, split: int | None, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairs of sets on opposite sides of `split` with Jaccard similarity >= `threshold`.

    If `split` is None, all pairs of sets are compared. Intersection sizes are computed as products
    of incidence matrices, restricted to the shingles shared by at least one candidate pair.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    set_ids = offsets_to_row_indices(offsets).astype(np.int32)[order]
    shingles = shingles[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    min_ids = np.minimum.reduceat(set_ids, starts)
    max_ids = np.maximum.reduceat(set_ids, starts)
    is_shared = (
        min_ids < max_ids if split is None else (min_ids < split) & (max_ids >= split)
    )
    counts = np.diff(starts, append=len(set_ids))[is_shared]
    starts = starts[is_shared]

    left, right = slice(split), slice(split, None)
    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for batch_start in range(0, len(starts), _COLUMNS_PER_BATCH):
        batch = slice(batch_start, batch_start + _COLUMNS_PER_BATCH)
        incidence = np.zeros((len(sizes), len(starts[batch])), np.float32)
        incidence[
            set_ids[concat_ranges(starts[batch], counts[batch])],
            offsets_to_row_indices(lengths_to_offsets(counts[batch])),
        ] = 1
        intersections += incidence[left] @ incidence[right].T
    is_similar = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    rows, columns = np.nonzero(np.triu(is_similar, 1) if split is None else is_similar)
    return rows, columns + (split or 0)
