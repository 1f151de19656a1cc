"""Assign source blocks to the slots of a mixture's output shards."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from matinee.llm.batches import concat_ranges, mix64


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], total: int, max_passes: int
) -> list[float]:
    """Allocate `total` across sources by weight.

    Each source is capped at `max_passes` times its size, and the excess is redistributed to the rest.
    """
    targets, weights = [0.0] * len(sizes), [Fraction(weight) for weight in weights]
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    active_sources = [source for source, weight in enumerate(weights) if weight]
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        target = min(
            max_passes * sizes[source], remaining * weights[source] / remaining_weight
        )
        targets[source], remaining = float(target), remaining - target
        remaining_weight -= weights[source]
    return targets


@dataclass(frozen=True)
class MixSchedule:
    """Samples `wanted` words from sources of the given `sizes`, in blocks of `block_words`.

    Each source is read in independently shuffled passes, so no block repeats until all have been
    used. Only the last block of a pass can be partial. Each shard can be computed independently.
    """

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def shards(self) -> int:
        """The number of output shards. All but the last have `shard_blocks` slots."""
        return math.ceil(self._quotas().sum() / self.shard_blocks)

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the source, `pass`, `block` and block `length` for each `slot` of a shard."""
        offsets, counts = self._source_counts(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        sizes = self.sizes[sources]
        passes, positions = np.divmod(
            concat_ranges(offsets, counts), self._blocks_in(sizes)
        )
        pass_words = np.minimum(sizes, self.wanted[sources] - passes * sizes)
        keys = mix64(
            mix64(sources.astype(np.uint64) + self.seed) + passes.astype(np.uint64)
        )
        return {
            "shard": np.full(len(sources), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(len(sources)),
            "source_no": sources,
            "pass": passes,
            "block": permute(positions, sizes // self.block_words, keys),
            "length": np.minimum(
                self.block_words, pass_words - positions * self.block_words
            ),
        }

    def _blocks_in(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)

    def _quotas(self) -> np.ndarray:
        full_passes, remainder = np.divmod(self.wanted, self.sizes.clip(1))
        return full_passes * self._blocks_in(self.sizes) + self._blocks_in(remainder)

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards and for this shard.

        Sampling shards independently would let the totals drift from their targets. Instead, the shard
        range is bisected repeatedly: the first half samples its counts and the second gets the rest.
        """
        start = 0
        end = self.shards
        counts = self._quotas()
        offsets = np.zeros_like(counts)
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _bounded_multinomial(
                rng, (middle - start) * self.shard_blocks, counts
            )
            if shard < middle:
                end, counts = middle, left_counts
            else:
                start = middle
                offsets = offsets + left_counts
                counts = counts - left_counts
        return offsets, counts


def _bounded_multinomial(
    rng: np.random.Generator, num_samples: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to `capacities`, resampling any excess over capacity."""
    counts = np.zeros_like(capacities)
    while shortfall := num_samples - counts.sum():
        available = capacities - counts
        counts += np.minimum(
            rng.multinomial(shortfall, available / available.sum()), available
        )
    return counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation to each index below its size, leaving other indices unchanged.

    Uses a Feistel network over the next even power of two, cycle walking until the result is in
    range, so the permutation is never held in memory.
    """
    results = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = (np.frexp(sizes)[1].astype(np.uint64) + 1) // 2
    pending = np.flatnonzero(results < sizes)
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - 1
        left = results[pending] >> bits
        right = results[pending] & mask
        for round_index in range(4):
            left, right = right, left ^ (
                mix64(mix64(keys[pending] + round_index) + right) & mask
            )
        results[pending] = left << bits | right
        pending = pending[results[pending] >= sizes[pending]]
    return results.astype(np.int64)
