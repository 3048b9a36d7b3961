"""Find the top-k inner products per score band between a block of queries and a block of vectors.

Each vector is summarized by the mean and standard deviation of each segment. A segment of length m contributes
m times the product of the two means to an inner product, plus or minus at most m times the product of the two
deviations. Pairs whose bounds fall outside their query's remaining score range are pruned. The rest get tighter
bounds from shorter segments, and only those that pass the last level are scored exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Segment lengths within each chunk of SEGMENT_LENGTH components, per level. When adjacent components are
# uncorrelated, even length-2 segments give loose bounds, so the last levels split some of them further.
SEGMENT_LENGTH = 16
LEVELS = [[16], [4] * 4, [2] * 8, [1] * 8 + [2] * 4, [1] * 14 + [2]]
# Initial and maximum vector batch sizes. Batches start small so that the pruning thresholds rise early.
FIRST_LOT, LARGEST_LOT = 128, 2048
# Below this fraction of candidate pairs, computing bounds per pair is cheaper than a matrix product.
SPARSE_THRESHOLD = 1 / 64
PAIR_BATCH_SIZE = 2**12
LOWEST, HIGHEST = -(2**62), 2**62


class SegmentedVectors(NamedTuple):
    """Integer vectors with per-level segment means and standard deviations, both scaled by sqrt(segment length)."""

    vectors: np.ndarray
    means: list[np.ndarray]
    deviations: list[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray) -> SegmentedVectors:
        """Compute the segment statistics. The vector dimension must be a multiple of ``SEGMENT_LENGTH``."""
        means, deviations, dim = [], [], vectors.shape[1]
        # An extra deviation term covers all float32 rounding error.
        error_margin = np.linalg.norm(vectors, axis=1) * np.sqrt(
            2 * dim * np.finfo(np.float32).eps
        )
        chunks = vectors.reshape(-1, SEGMENT_LENGTH)
        for lengths in map(np.array, LEVELS):
            membership = np.repeat(np.eye(len(lengths)), lengths, axis=0)
            segment_means = chunks @ membership / lengths
            sum_sq = (chunks - segment_means @ membership.T) ** 2 @ membership[
                :, lengths > 1
            ]
            means.append(
                (segment_means * lengths**0.5)
                .reshape(len(vectors), -1)
                .astype(np.float32)
            )
            deviations.append(
                np.column_stack(
                    [sum_sq.reshape(len(vectors), -1) ** 0.5, error_margin]
                ).astype(np.float32)
            )
        return cls(vectors.astype(np.int64), means, deviations)

    def take(self, indices: np.ndarray) -> SegmentedVectors:
        return SegmentedVectors(
            self.vectors[indices],
            *([level[indices] for level in levels] for levels in self[1:]),
        )


def _products(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray | None
) -> np.ndarray:
    """Compute inner products for the given row ``pairs``, or for all pairs if None."""
    if pairs is None:
        return left @ right.T
    batches = np.array_split(pairs, 1 + pairs.shape[1] // PAIR_BATCH_SIZE, axis=1)
    return np.concatenate(
        [
            np.einsum("ij,ij->i", left[query_idx], right[item_idx])
            for query_idx, item_idx in batches
        ]
    )


def bounds(
    queries: SegmentedVectors,
    items: SegmentedVectors,
    level: int,
    pairs: np.ndarray | None = None,
) -> tuple:
    """Return lower and upper score bounds at ``level`` for the given ``pairs``, or for all pairs if None."""
    estimate = _products(queries.means[level], items.means[level], pairs)
    max_error = _products(queries.deviations[level], items.deviations[level], pairs)
    return estimate - max_error, estimate + max_error


def scores_in_range(
    queries: SegmentedVectors,
    items: SegmentedVectors,
    mask: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
):
    """Return (query, item, exact score) for the pairs in ``mask`` that score within their query's ``[low, high]``."""
    pairs = None
    low_f32 = low.astype(np.float32)
    high_f32 = high.astype(np.float32)
    for level in range(len(LEVELS)):
        lower, upper = bounds(queries, items, level, pairs)
        if pairs is not None:
            pairs = pairs[
                :, (upper >= low_f32[pairs[0]]) & (lower <= high_f32[pairs[0]])
            ]
            continue
        mask = mask & (upper >= low_f32[:, None]) & (lower <= high_f32[:, None])
        if (
            level == len(LEVELS) - 1
            or np.count_nonzero(mask) < SPARSE_THRESHOLD * mask.size
        ):
            pairs = np.array(np.divmod(np.flatnonzero(mask), mask.shape[1]))
    scores = _products(queries.vectors, items.vectors, pairs)
    in_range = (low[pairs[0]] <= scores) & (scores <= high[pairs[0]])
    return *pairs[:, in_range], scores[in_range]


def top_k_per_band(
    queries: SegmentedVectors,
    items: SegmentedVectors,
    eligible: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    k: int,
) -> tuple:
    """Return (query, band, item, score) for the top ``k`` scores in each band, breaking ties by lowest item index.

    ``low`` and ``high`` are the inclusive band limits and ``eligible`` is the item mask, each with one row per query.
    """
    min_score, n_bands = low.copy(), low.shape[1]
    band, item, score = np.empty((3, 0), np.int64)
    pending = np.flatnonzero(eligible.any(axis=0))
    batch_size = FIRST_LOT
    while len(pending):
        batch = pending[:batch_size]
        pending = pending[batch_size:]
        batch_size = min(2 * batch_size, LARGEST_LOT)
        is_open = min_score <= high
        limits = min_score.min(axis=1, where=is_open, initial=HIGHEST), high.max(
            axis=1, where=is_open, initial=LOWEST
        )
        query_idx, item_idx, scores = scores_in_range(
            queries, items.take(batch), eligible.take(batch, axis=1), *limits
        )
        pair_idx, band_idx = np.nonzero(
            (min_score[query_idx] <= scores[:, None])
            & (scores[:, None] <= high[query_idx])
        )
        candidates = (
            query_idx[pair_idx] * n_bands + band_idx,
            batch[item_idx[pair_idx]],
            scores[pair_idx],
        )
        band, item, score = map(np.append, (band, item, score), candidates)

        order = np.lexsort((item, -score, band))
        rank = np.arange(len(order)) - np.searchsorted(band[order], band[order])
        # Once a band is full, later items must exceed its k-th best score.
        min_score.flat[band[order[rank == k - 1]]] = score[order[rank == k - 1]] + 1
        band, item, score = (values[order[rank < k]] for values in (band, item, score))
    return *np.divmod(band, n_bands), item, score
