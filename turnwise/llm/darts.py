"""DartMinHash (Christiani 2020): signatures for estimating the Jaccard similarity of weighted sets.

Each element has a (weight, rank) quadrant containing random points, called *darts*, drawn from a unit-rate
Poisson process. Dart positions are derived from hashes, so they are identical across sets. A dart hits a set if
it lies below the set's weight for that element. Each dart maps to one signature coordinate, which keeps the hit
with the lowest rank. Two sets agree on a coordinate with probability equal to their weighted Jaccard similarity.

Only low-rank darts can be selected, so few are generated: about k log k per set plus one per element, compared
with k hashes per element for standard MinHash.
"""

import math
from dataclasses import dataclass

import numpy as np

from turnwise.llm.text import combine_hashes, expand_counts, mix64, lengths_to_offsets

_NO_DART = np.iinfo(np.uint64).max

# A dart is packed into one integer: its fixed-point rank, then fingerprint bits to distinguish near-equal ranks.
_RANK_BITS, _NAME_BITS = 32, 12

_POISSON_BITS = 16
_ELEMENT_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class WeightedSets:
    """Sets of distinct 64-bit ``elements`` with positive integer ``weights``, sorted by set index (``owner``)."""

    owner: np.ndarray
    elements: np.ndarray
    weights: np.ndarray
    n_sets: int

    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weights, self.n_sets).astype(np.int64)

    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(np.bincount(self.owner, minlength=self.n_sets))


class DartMinHash:
    def __init__(self, n_coordinates: int, seed: int = 0) -> None:
        self._k, self._seed = n_coordinates, seed
        cdf = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
        self._poisson = np.searchsorted(
            cdf, (np.arange(1 << _POISSON_BITS) + 0.5) / (1 << _POISSON_BITS)
        )

    def signatures(self, sets: WeightedSets) -> np.ndarray:
        """Return one signature per set, hashing each coordinate's lowest-rank dart. Empty sets share a signature."""
        min_darts = np.full((sets.n_sets, self._k), _NO_DART, np.uint64)
        totals = sets.totals()
        target_darts = self._k * (math.log(self._k) + 2)
        pending = totals > 0
        while pending.any():
            pending_idx = np.flatnonzero(pending[sets.owner])
            for idx in np.array_split(
                pending_idx, len(pending_idx) // _ELEMENT_BATCH_SIZE + 1
            ):
                batch = WeightedSets(
                    sets.owner[idx], sets.elements[idx], sets.weights[idx], sets.n_sets
                )
                self._throw(
                    batch, target_darts / np.maximum(totals, 1), min_darts.reshape(-1)
                )
            target_darts = 2 * target_darts
            pending = pending & (min_darts == _NO_DART).any(axis=1)
        return mix64(min_darts)

    def _throw(
        self, sets: WeightedSets, rank_limits: np.ndarray, min_darts: np.ndarray
    ) -> None:
        # Region v spans weights 2**v - 1 to 2**(v + 1) - 1 and is split into unit-area cells along the rank axis.
        element_idx, region = expand_counts(np.frexp(sets.weights)[1])
        width = np.ldexp(1.0, region)
        set_idx = sets.owner[element_idx]
        coverage = (sets.weights[element_idx] + 1 - width) / width
        region_hash = combine_hashes(
            sets.elements[element_idx], region + 64 * self._seed
        )
        limit = rank_limits[set_idx]

        region_idx, cell = expand_counts(np.ceil(limit * width).astype(np.int64))
        cell_hash = combine_hashes(region_hash[region_idx], cell)
        cell_idx, dart_no = expand_counts(
            self._poisson[(cell_hash >> (64 - _POISSON_BITS)).view(np.int64)]
        )
        region_idx = region_idx[cell_idx]
        dart_hash = combine_hashes(cell_hash[cell_idx], dart_no)

        weight_offset, rank_offset = (
            dart_hash.view(np.uint32).reshape(-1, 2).T * 2.0**-32
        )
        rank = (cell[cell_idx] + rank_offset) / width[region_idx]
        hits = np.flatnonzero(
            (rank < limit[region_idx]) & (weight_offset < coverage[region_idx])
        )
        fingerprint = mix64(dart_hash[hits])
        coordinate = ((fingerprint >> 32) * np.uint64(self._k) >> 32).view(np.int64)
        packed = (rank[hits] * 2.0**_RANK_BITS).astype(
            np.uint64
        ) << _NAME_BITS | fingerprint & ((1 << _NAME_BITS) - 1)
        np.minimum.at(
            min_darts, set_idx[region_idx[hits]] * self._k + coordinate, packed
        )
