"""PartEnum signatures: sufficiently similar sets are guaranteed to share a signature.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006. Set sizes are bucketed into
bands, and a pair belongs to the band of its larger set. Within a band, a Jaccard threshold bounds the
Hamming distance between two sets. The feature domain is partitioned into enough groups that some must
contain at most ``errors`` differing features, and each group is split into ``parts``. Every combination of
all but ``errors`` parts of a group yields a signature: the hash of the set's features in those parts. For
such a group, at least one combination excludes all the differing features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from factorloom.llm.ragged import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_offsets,
    hash_integers,
)

MAX_SET_SIZE = 2**31
# With wider bands, fewer sets span two bands, but the smallest sets in each get less selective signatures.
MIN_BAND_RATIO = Fraction(5, 4)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for pairs with a Jaccard similarity of at least ``threshold``.

    ``surplus`` is the fraction of extra groups beyond the minimum. It makes similar sets share many signatures,
    so each set can prune its most frequent ones: those that are empty or cover only boilerplate.
    """

    threshold: Fraction
    parts: int = 3
    errors: int = 1
    surplus: float = 0.15

    def __post_init__(self):
        if not (
            Fraction(1, 2) <= self.threshold <= 1
            and 0 <= self.errors < self.parts
            and self.surplus >= 0
        ):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and a group must have more parts than errors"
            )

    def band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band. A set's matches fall in its own band or an adjacent one."""
        ratio = max(MIN_BAND_RATIO, 1 / self.threshold)
        upper_bounds = [1]
        while upper_bounds[-1] < MAX_SET_SIZE:
            upper_bounds.append(
                max(upper_bounds[-1] + 1, math.floor(upper_bounds[-1] * ratio))
            )
        return np.array(upper_bounds)

    def _differences(self, combined_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets, given the sum of their sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return combined_size * ratio.numerator // ratio.denominator

    def signatures(
        self, sets: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, RaggedArray]]:
        """Yield ``(band, n_prunable, signatures)`` for each set's own band, then the next if it can match there.

        ``sets`` holds distinct, uniformly distributed unsigned 64-bit features. A set shares more than
        ``n_prunable`` signatures with every match in that band. Sets that can only match exactly get none.
        """
        sizes = sets.lengths
        upper_bounds = self.band_tops()
        max_match_size = sizes * self.threshold.denominator // self.threshold.numerator
        own_band = np.searchsorted(upper_bounds, sizes)
        upper_band = np.searchsorted(upper_bounds, max_match_size)
        for band, is_eligible in (
            (own_band, True),
            (upper_band, upper_band > own_band),
        ):
            max_distance = self._differences(
                sizes + np.minimum(max_match_size, upper_bounds[band])
            )
            is_eligible = is_eligible & (max_distance > 0)
            distance_budget = np.ceil(
                (self._differences(2 * upper_bounds[band]) + 1) * (1 + self.surplus)
            ).astype(np.int64)
            n_groups = np.where(
                is_eligible, -(-distance_budget // (self.errors + 1)), 0
            )
            signatures, is_empty = self._enumerate(
                sets.where(np.repeat(is_eligible, sizes)), band, n_groups
            )
            # A group with d differences still shares at least errors + 1 - d signatures.
            n_prunable = (self.errors + 1) * n_groups - max_distance - 1
            n_empty = signatures.with_values(is_empty).reduced()
            # Prune empty signatures first. If a set cannot prune all of them, it keeps every signature.
            keep_mask = ~(
                is_empty & np.repeat(n_empty <= n_prunable, signatures.lengths)
            )
            yield band, np.maximum(n_prunable - n_empty, 0), signatures.where(keep_mask)

    def _enumerate(
        self, sets: RaggedArray, band: np.ndarray, n_groups: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Return all signatures and a mask of those that cover no features."""
        group_offsets = lengths_to_offsets(n_groups)
        set_ids = sets.owners()
        part_ids = (sets.values >> 32).astype(np.int64) * (self.parts * n_groups)[
            set_ids
        ] >> 32
        part_sums = np.zeros(self.parts * group_offsets[-1], np.uint64)
        np.add.at(
            part_sums, self.parts * group_offsets[set_ids] + part_ids, sets.values
        )
        part_sums = part_sums.reshape(-1, self.parts)

        subsets = combinations(range(self.parts), self.parts - self.errors)
        subset_sums = np.column_stack(
            [sum(part_sums[:, part] for part in subset) for subset in subsets]
        )
        subset_sums = RaggedArray(
            subset_sums.ravel(), subset_sums.shape[1] * group_offsets
        )
        salts = np.arange(len(subset_sums.values)) + np.repeat(
            (band << 40) - subset_sums.bounds[:-1], subset_sums.lengths
        )
        hashes = hash_integers(
            subset_sums.values + salts.astype(np.uint64) * GOLDEN_GAMMA
        )
        return subset_sums.with_values(hashes.view(np.int64)), subset_sums.values == 0
