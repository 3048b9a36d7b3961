"""Nearest-neighbour search for points with missing values (NaN), one bounded block of rows at a time.

The distance between two points is the root mean squared difference over the features observed in both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from factorloom.functions.regions import SAMPLE_PER_LEAF, ProjectionAxes, RegionTree

# Donors are pruned by leaf. Each leaf holds between this many and twice this many.
DONORS_PER_LEAF = 192
# A point with no search radius gets an initial one from the donors in the node this many levels above its leaf.
SEED_LEVELS = 2
# Target number of query batches for tree traversal, and the (min, max) batch size. Each traversal has a fixed
# cost per leaf, while each feature observed in only part of a batch adds a term to its matrix products.
N_PARTIES, PARTY_SIZES = 6, (2**10, 2**13)
# Donors and pairs screened per batch, sized so that their scores fit in the CPU cache.
DONORS_AT_ONCE, PAIRS_AT_ONCE = 512, 24_000
DISTANCE_BATCH_SIZE = 2**12
# Rows are converted in batches of this size to avoid copying an entire block.
ROW_BATCH_SIZE = 2**10
# Upper bound on the screening error in ULPs, relative to the squared norms.
SCREENING_ULPS = 128


def _centre_points(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(points), 0.0, points - centre)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return row-wise distances, with NaN for rows that have no observed feature in common."""
    squared_diffs = (a - b) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    return np.sqrt(
        np.nancumsum(squared_diffs, axis=1)[:, -1]
        / np.where(n_shared > 0, n_shared, np.nan)
    )


def _first_k_mask(groups: np.ndarray, k: int) -> np.ndarray:
    """Return a mask selecting the first ``k`` entries of each run of equal values."""
    return np.concatenate(
        [np.ones(min(k, len(groups)), bool), groups[k:] != groups[:-k]]
    )


def _batch_slices(n_rows: int, batch_size: int = ROW_BATCH_SIZE) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def _first_k_duplicate_indices(rows: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the first ``k`` copies of each distinct row. Only rows sharing a checksum are compared."""
    rows = np.ascontiguousarray(rows)
    words = rows.view(np.uint32)
    multipliers = (
        np.random.default_rng(0).integers(2**63, size=words.shape[1], dtype=np.uint64)
        | 1
    )
    checksums = np.concatenate(
        [words[batch] @ multipliers for batch in _batch_slices(len(rows))]
    )
    sorted_checksums = np.sort(checksums)
    candidates = np.flatnonzero(
        np.isin(checksums, sorted_checksums[~_first_k_mask(sorted_checksums, k)])
    )
    row_bytes = rows.view(f"V{rows[0].nbytes}").ravel()[candidates]
    order = np.argsort(row_bytes, kind="stable")
    return np.delete(
        np.arange(len(rows)), candidates[order[~_first_k_mask(row_bytes[order], k)]]
    )


class _TopKDonors:
    """Tracks the ``k`` nearest donors for each ``wanted`` (point, feature) cell. Cells are indexed in row-major order."""

    def __init__(
        self, points: np.ndarray, wanted: np.ndarray, radius: np.ndarray, k: int
    ):
        self.points, self.k = points, k
        self.reach = np.where(wanted, radius[:, None], -1.0)
        # Search radius per point: the largest distance at which a donor still qualifies for one of its cells.
        self.radius = self.reach.max(axis=1)
        self.cell = np.empty(0, np.int64)
        self.donor = np.empty(0, np.int64)
        self.distance = np.empty(0)

    def offer(
        self, point_idx: np.ndarray, donor_idx: np.ndarray, donor_values: np.ndarray
    ) -> None:
        """Compute exact distances, keep each cell's top k, and shrink its radius to the k-th distance.

        Duplicate pairs are allowed.
        """
        pair_distance = _distances(self.points[point_idx], donor_values)
        pair, feature = np.nonzero(
            ~np.isnan(donor_values) & (pair_distance[:, None] <= self.reach[point_idx])
        )
        cell = np.append(self.cell, point_idx[pair] * donor_values.shape[1] + feature)
        donor_idx = np.append(self.donor, donor_idx[pair])
        distance = np.append(self.distance, pair_distance[pair])
        order = np.lexsort((donor_idx, distance, cell))
        order = order[
            np.diff(cell[order], prepend=-1) | np.diff(donor_idx[order], prepend=-1)
            != 0
        ]
        rank = np.arange(len(order)) - np.searchsorted(cell[order], cell[order])
        top_k = order[rank < self.k]
        kth = order[rank == self.k - 1]
        self.reach.flat[cell[kth]] = distance[kth]
        self.reach.max(axis=1, out=self.radius)
        self.cell, self.donor, self.distance = (
            cell[top_k],
            donor_idx[top_k],
            distance[top_k],
        )


class _CandidateFilter:
    """Indexes a subset of donors (``members``) in a k-d tree whose bounding boxes prune most candidates.

    In the remaining leaves, a single-precision matrix product filters out distant donors.
    """

    def __init__(self, donors: np.ndarray, members: np.ndarray, axes: ProjectionAxes):
        coords = np.empty((len(axes.directions), len(members)))
        self.gappy = np.zeros(donors.shape[1], bool)
        self.centre = axes.middle
        self.most_gaps = 0
        max_abs = 0.0
        for batch in _batch_slices(len(members)):
            rows = donors.take(members[batch], axis=0)
            coords[:, batch], max_abs = axes.images(rows), max(
                max_abs, np.abs(_centre_points(rows, self.centre)).max()
            )
            if (missing := np.isnan(rows)).any():
                self.gappy |= missing.any(axis=0)
                self.most_gaps = max(self.most_gaps, axes.gaps(rows).sum(axis=1).max())
        self.scale = max_abs or 1.0
        depth = max(1, len(members) // DONORS_PER_LEAF).bit_length() - 1
        tree = RegionTree.halving(
            coords[:, :: DONORS_PER_LEAF // SAMPLE_PER_LEAF], depth, axes.variances
        )
        leaves = tree.locate(coords)
        order = np.argsort(leaves, kind="stable")
        self.members, self.axes = members[order], axes
        self.tree = tree.fitted(
            coords.take(order, axis=1), leaves[order]
        ).in_single_precision()
        self.starts = np.searchsorted(leaves[order], np.arange(2 ** (depth + 1) + 1))
        self.n_screened = 0
        self.linear = np.ones(
            (len(members), 1 + self.gappy.sum() + len(self.gappy)), np.float32
        )
        observed, self.centred = np.hsplit(self.linear[:, 1:], [self.gappy.sum()])
        for batch in _batch_slices(len(members)):
            rows = donors.take(self.members[batch], axis=0)
            observed[batch], self.centred[batch] = (
                ~np.isnan(rows[:, self.gappy]),
                _centre_points(rows, self.centre) / self.scale,
            )

    def _weights(
        self, points: np.ndarray, radius: np.ndarray, partly_observed: np.ndarray
    ) -> np.ndarray:
        """Return one weight row per point, whose product with a donor's terms is positive only outside the radius.

        The product is a lower bound on the sum of (squared difference - squared radius) over the
        shared features. A row that would overflow is set to zero, so it filters out no donors.
        """
        observed = ~np.isnan(points)
        centred = _centre_points(points, self.centre) / self.scale
        shrink = 1 - SCREENING_ULPS * float(np.finfo(np.float32).eps)
        with np.errstate(over="ignore", invalid="ignore"):
            point_terms = (
                shrink * centred**2
                - observed * (radius[:, None] / self.scale) ** 2 / shrink
            )
            linear = (
                point_terms[:, ~self.gappy].sum(axis=1),
                point_terms[:, self.gappy],
                -2 * centred,
            )
        weights = np.column_stack(
            [
                *linear,
                np.full(len(points), shrink),
                shrink * observed[:, partly_observed],
            ]
        )
        return np.where(
            (np.abs(weights) < 1e30).all(axis=1, keepdims=True), weights, 0
        ).astype(np.float32)

    def passing(self, top_k: _TopKDonors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate (point, donor) pairs, each screened with the latest ``top_k`` radius."""
        points = top_k.points
        observed = ~np.isnan(top_k.points)
        # Features observed in all points share one term of the product, as do those observed in all donors.
        fully_observed = observed.all(axis=0)
        partly_observed = observed.any(axis=0) & ~fully_observed
        term_map = np.column_stack(
            [fully_observed, np.eye(len(fully_observed))[:, partly_observed]]
        ).astype(np.float32)

        def build_terms(start: int, end: int) -> np.ndarray:
            return np.concatenate(
                [self.linear[start:end], self.centred[start:end] ** 2 @ term_map],
                axis=1,
            ).T.copy()

        if len(unbounded := np.flatnonzero(np.isinf(top_k.radius))):
            weights = self._weights(
                points[unbounded], np.zeros(len(unbounded)), partly_observed
            )
            point_idx, donor_idx = map(
                np.concatenate,
                zip(*self._seeds(points[unbounded], weights, build_terms, 2 * top_k.k)),
            )
            yield unbounded[point_idx], donor_idx

        projected = self.axes.shadows(points, self.most_gaps).in_single_precision(
            len(fully_observed)
        )
        weights = self._weights(points, top_k.radius, partly_observed)
        batch = []
        n_passed = 0
        cached_radius = top_k.radius.copy()
        all_idx = np.arange(len(points))
        for leaf, near_idx in self.tree.within(
            projected, top_k.radius, self.tree.depth, all_idx
        ):
            for start in range(
                self.starts[leaf], self.starts[leaf + 1], DONORS_AT_ONCE
            ):
                donor_terms = build_terms(
                    start, min(start + DONORS_AT_ONCE, self.starts[leaf + 1])
                )
                for batch_idx, scores in self._scores(weights, near_idx, donor_terms):
                    if scores.min() > 1e-30:
                        continue
                    point_idx, member_idx = np.divmod(
                        np.flatnonzero(scores <= 1e-30), donor_terms.shape[1]
                    )
                    batch.append(
                        (batch_idx[point_idx], self.members[start + member_idx])
                    )
                    n_passed += len(point_idx)
                    if n_passed >= len(points):
                        yield tuple(map(np.concatenate, zip(*batch)))
                        stale_idx = np.flatnonzero(top_k.radius < cached_radius)
                        batch = []
                        n_passed = 0
                        cached_radius[stale_idx] = top_k.radius[stale_idx]
                        weights[stale_idx] = self._weights(
                            points[stale_idx], cached_radius[stale_idx], partly_observed
                        )
        if batch:
            yield tuple(map(np.concatenate, zip(*batch)))

    def _scores(
        self, weights: np.ndarray, point_idx: np.ndarray, donor_terms: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of point indices, each with the product of its weights and ``donor_terms``."""
        self.n_screened += len(point_idx) * donor_terms.shape[1]
        for batch in _batch_slices(
            len(point_idx), PAIRS_AT_ONCE // max(1, donor_terms.shape[1])
        ):
            yield point_idx[batch], weights.take(point_idx[batch], axis=0) @ donor_terms

    def _seeds(
        self,
        points: np.ndarray,
        weights: np.ndarray,
        build_terms: Callable,
        n_seeds: int,
    ) -> Iterator[tuple]:
        """Yield initial (point, donor) pairs from the approximate nearest donors in each point's subtree."""
        levels = min(SEED_LEVELS, self.tree.depth)
        subtrees = self.tree.locate(self.axes.images(points)) >> levels
        for subtree in np.unique(subtrees):
            start, end = self.starts[[subtree << levels, subtree + 1 << levels]]
            donor_terms = build_terms(
                start, min(end, start + (DONORS_AT_ONCE << levels))
            )
            for batch_idx, scores in self._scores(
                weights, np.flatnonzero(subtrees == subtree), donor_terms
            ):
                nearest = (
                    scores.argpartition(n_seeds)[:, :n_seeds]
                    if scores.shape[1] > n_seeds
                    else scores.argsort()
                )
                yield np.repeat(batch_idx, nearest.shape[1]), self.members[
                    start + nearest.ravel()
                ]


class DonorBlock:
    """Finds nearest donors by pruning leaves, screening the rest, and computing exact distances only for candidates.

    Each point is screened once for all requested features that most donors have. A sparse feature is searched
    only among the donors that have it. ``n_screened`` counts the pairs that remain after pruning.
    """

    def __init__(self, donors: np.ndarray, k: int, axes: ProjectionAxes | None = None):
        # Ties go to the earlier donor, so only the first k of any identical donors can be selected.
        self.positions = _first_k_duplicate_indices(donors, k)
        self.donors = donors
        self.k = k
        self.axes = axes or ProjectionAxes.principal(donors)
        self._built = {}
        self.known = ~np.isnan(donors)[self.positions]
        self.common = 2 * self.known.sum(axis=0) > len(self.known)

    @property
    def n_screened(self) -> int:
        return sum(
            candidate_filter.n_screened
            for filters in self._built.values()
            for candidate_filter in filters
        )

    def _screens(self, features: np.ndarray) -> list[_CandidateFilter]:
        """Return cached candidate filters for the donors that have any of ``features``.

        Donors with every common feature observed get a separate filter because they need fewer terms.
        """
        if features.tobytes() not in self._built:
            eligible = self.known[:, features].any(axis=1)
            complete = self.known[:, self.common].all(axis=1)
            masks = (
                mask
                for mask in (eligible & complete, eligible & ~complete)
                if mask.any()
            )
            self._built[features.tobytes()] = [
                _CandidateFilter(self.donors, self.positions[mask], self.axes)
                for mask in masks
            ]
        return self._built[features.tobytes()]

    def nearest(self, points: np.ndarray, wanted: np.ndarray, radius: np.ndarray):
        """Return (point, feature, donor, distance) arrays of each ``wanted`` cell's k nearest donors within ``radius``."""
        missing = np.isnan(points)
        results = [(*np.empty((3, 0), np.int64), np.empty(0))]
        missingness_order = np.lexsort([*missing.T, missing.sum(axis=1)])
        for features in [
            self.common,
            *np.eye(len(self.common), dtype=bool)[~self.common],
        ]:
            query_idx = missingness_order[
                wanted[:, features].any(axis=1)[missingness_order]
            ]
            filters = self._screens(features) if len(query_idx) else []
            for query_batch in _batch_slices(
                len(query_idx), np.clip(len(query_idx) // N_PARTIES + 1, *PARTY_SIZES)
            ):
                batch_idx = query_idx[query_batch]
                top_k = _TopKDonors(
                    points[batch_idx],
                    wanted[batch_idx] & features,
                    radius[batch_idx],
                    self.k,
                )
                for candidate_filter in filters:
                    for point_idx, donor_idx in candidate_filter.passing(top_k):
                        for batch in _batch_slices(len(point_idx), DISTANCE_BATCH_SIZE):
                            top_k.offer(
                                point_idx[batch],
                                donor_idx[batch],
                                self.donors[donor_idx[batch]],
                            )
                point_idx, feature = np.divmod(top_k.cell, points.shape[1])
                results.append(
                    (batch_idx[point_idx], feature, top_k.donor, top_k.distance)
                )
        return tuple(map(np.concatenate, zip(*results)))
