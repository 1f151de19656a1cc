"""LSH tables based on 2-stable projections, with multiprobe query sequences.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004, and
Lv et al., "Multi-Probe LSH", 2007. For maximum inner product search, items are scaled into the unit
ball and augmented to unit norm with an extra coordinate, which is zero for queries. The nearest
neighbour of a normalised query is then the item with the largest inner product.
"""

import heapq
import math
from dataclasses import dataclass, replace

import numpy as np

from matinee.llm.vectors import normalize_rows

_WIDTH_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantise several Gaussian projections into slots of size `width`.

    A bucket combines one slot per projection. Its key is a random linear combination of the slot
    indices, so moving to an adjacent slot just adds or subtracts that projection's stride. A query
    probes `probes` buckets across all tables.
    """

    directions: np.ndarray
    shifts: np.ndarray
    strides: np.ndarray
    perturbations: np.ndarray
    longest_item: float
    width: float = 0.5
    probes: int | None = None

    @classmethod
    def draw(
        cls,
        tables: int,
        hashes: int,
        length: int,
        longest_item: float,
        max_probes: int,
        seed: int,
    ) -> "HashTables":
        """Create random tables of `hashes` projections each, for vectors of dimension `length`."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, hashes, length + 1)),
            rng.random((tables, hashes)),
            rng.integers(2**63, size=(tables, hashes)),
            _likely_perturbations(hashes, math.ceil(max_probes / tables)),
            longest_item,
        )

    def buckets(self, items: np.ndarray) -> np.ndarray:
        """Return each item's bucket key in each table."""
        scaled = items / self.longest_item
        extra_coordinate = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))
        return self._keys(self._positions(np.c_[scaled, extra_coordinate]))

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query across all tables, most promising first.

        A neighbour's projections are normally distributed around the query's, so buckets with a
        lower sum of squared distances to the crossed slot edges are more likely to contain it.
        """
        positions = self._positions(
            np.c_[normalize_rows(queries), np.zeros(len(queries))]
        )
        edge_distances = np.concatenate([positions % 1, 1 - positions % 1], axis=2)
        edge_order = np.argsort(edge_distances, axis=2)
        key_deltas = np.concatenate([-self.strides, self.strides], axis=1)[None]
        costs = (
            np.take_along_axis(edge_distances, edge_order, 2) ** 2 @ self.perturbations
        )
        key_deltas = np.take_along_axis(key_deltas, edge_order, 2) @ self.perturbations
        keys = (self._keys(positions)[:, :, None] + key_deltas).reshape(
            len(queries), -1
        )
        order = np.argsort(costs.reshape(len(queries), -1), axis=1, kind="stable")
        return np.take_along_axis(keys, order[:, : self.probes], 1)

    def tuned(
        self, queries: np.ndarray, neighbours: list[np.ndarray], target_recall: float
    ) -> tuple["HashTables", float]:
        """Find the smallest slot width, then the fewest probes, that reach `target_recall`.

        Returns the tuned tables and their measured recall.
        """
        tables = replace(self, probes=None)
        while True:
            sequences = tables.probe_sequences(queries)
            probe_counts = np.concatenate(
                list(map(tables._probes_to_find, sequences, neighbours))
            )
            required_probes = np.sort(probe_counts)[
                math.ceil(target_recall * len(probe_counts)) - 1
            ]
            if required_probes < math.inf:
                probes = max(int(required_probes), len(self.strides))
                return replace(tables, probes=probes), float(
                    np.mean(probe_counts <= probes)
                )
            tables = replace(tables, width=tables.width * _WIDTH_GROWTH_FACTOR)

    def _probes_to_find(self, sequence: np.ndarray, items: np.ndarray) -> np.ndarray:
        order = np.argsort(sequence)
        keys = self.buckets(items)
        probe_indices = order.take(
            np.searchsorted(sequence, keys, sorter=order), mode="clip"
        )
        return np.where(
            sequence[probe_indices] == keys, probe_indices + 1, math.inf
        ).min(axis=1)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return (
            np.einsum("nd,thd->nth", points, self.directions) / self.width + self.shifts
        )

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        slots = np.floor(positions).astype(np.int64)
        return (slots * self.strides).sum(axis=2) + np.arange(len(self.strides))


def _likely_perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as binary columns over edges.

    Slot edges are indexed by distance from the query, so the first and last belong to the same
    slot, and so on inwards. A valid set never crosses both edges of a slot.
    """
    num_edges = 2 * hashes
    cost = ((np.arange(num_edges) + 1) / (num_edges + 1)) ** 2
    selected, heap = [()], [(cost[0], (0,))]
    while heap and len(selected) < count:
        _, edges = heapq.heappop(heap)
        if not any(num_edges - 1 - edge in edges for edge in edges):
            selected.append(edges)
        if (next_edge := edges[-1] + 1) < num_edges:
            for successor in ((*edges[:-1], next_edge), (*edges, next_edge)):
                heapq.heappush(heap, (cost[list(successor)].sum(), successor))
    return np.array(
        [[edge in edges for edges in selected] for edge in range(num_edges)], np.int64
    )
