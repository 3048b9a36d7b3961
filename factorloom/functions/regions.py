"""Feature space partitioning, with lower bounds on the distance from points with missing values (NaN) to each region.

Factors are correlated, so most of the distance between two rows lies along a few principal axes. A tree that
splits on these axes prunes far more than one that splits on individual features in high dimensions. Clipping
features and projecting them onto the axes never increases a distance, so the bound holds for any choice of axes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

N_AXES = 8
# Features observed in less than this fraction of rows are excluded from the axes.
MIN_OBSERVED_FRACTION = 0.8
# Features are clipped at this quantile in each tail, which limits how far a missing value can move a point.
CLIP_QUANTILE = 0.02
# Sample points per leaf used to choose the tree's splits.
SAMPLE_PER_LEAF = 24
# Each search pass computes distance bounds for all nodes this many levels further down.
LEVELS_PER_PASS = 3
ROUNDING_MARGIN = 1e-9
# A bound's single-precision error is far below this many scaled units per feature, observed or missing.
FLOAT32_MARGIN = 1e-5


class ProjectionAxes(NamedTuple):
    """Orthonormal ``directions`` for projecting features clipped to ``middle`` +/- ``leeway``."""

    middle: np.ndarray
    leeway: np.ndarray
    directions: np.ndarray
    variances: np.ndarray | float = 1.0

    @classmethod
    def principal(cls, sample: np.ndarray) -> ProjectionAxes:
        n_observed = (~np.isnan(sample)).sum(axis=0)
        features = np.arange(sample.shape[1])
        sorted_sample = np.sort(sample, axis=0)
        n_clipped = (CLIP_QUANTILE * n_observed).astype(int)
        low, high = (
            np.nan_to_num(sorted_sample[idx, features]) / 2
            for idx in (n_clipped, n_observed - 1 - n_clipped)
        )
        unrotated = cls(
            low + high,
            (high - low) * (n_observed >= MIN_OBSERVED_FRACTION * len(sample)),
            np.eye(len(features)),
        )
        centred = unrotated.images(sample) - unrotated.images(sample).mean(
            axis=1, keepdims=True
        )
        variances, directions = np.linalg.eigh(centred @ centred.T / len(sample))
        return unrotated._replace(
            directions=directions.T[-N_AXES:], variances=variances[-N_AXES:]
        )

    @property
    def unit(self) -> float:
        """The unit length of projected coordinates, chosen so that squaring them cannot overflow."""
        return self.leeway.max() or 1.0

    def _offsets(self, points: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return np.where(
                np.isnan(points),
                0,
                (points - self.middle).clip(-self.leeway, self.leeway) / self.unit,
            )

    def images(self, points: np.ndarray) -> np.ndarray:
        """Project points onto the axes, returning one row per axis. Missing values are treated as ``middle``."""
        return self.directions @ self._offsets(points).T

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return a mask of the missing values in features that the axes depend on."""
        return np.isnan(points) & (self.leeway > 0)

    def shadows(self, points: np.ndarray, max_donor_missing: int) -> ProjectedPoints:
        """Project points with error bounds that allow for up to ``max_donor_missing`` missing values per donor."""
        missing = self.gaps(points)
        missing_idx = np.argsort(~missing, axis=1, kind="stable")[
            :, : missing.sum(axis=1).max(initial=0)
        ]
        displacements = (self.directions * self.leeway / self.unit)[
            :, missing_idx
        ] * np.take_along_axis(missing, missing_idx, axis=1)
        # Features missing from the donor add no distance, so relax the bound by their contribution to the projection.
        contributions = np.sort(
            np.abs(self._offsets(points)) * np.linalg.norm(self.directions, axis=0)
        )
        slack = (
            contributions[:, ::-1][:, :max_donor_missing].sum(axis=1) + ROUNDING_MARGIN
        )
        radius_scale = np.sqrt((~np.isnan(points)).sum(axis=1)) * (1 + ROUNDING_MARGIN)
        return ProjectedPoints(
            self.images(points),
            displacements.transpose(2, 0, 1),
            slack,
            radius_scale,
            self.unit,
        )


class ProjectedPoints(NamedTuple):
    """Projected coordinates (``images``) with error bounds for missing values.

    Each missing value shifts a point's projection by between -1 and 1 times its displacement vector in ``sways``.
    """

    images: np.ndarray
    sways: np.ndarray
    allowance: np.ndarray
    stretch: np.ndarray
    unit: float

    def in_single_precision(self, n_features: int) -> ProjectedPoints:
        """Cast to float32 for faster checks against float32 boxes, increasing ``allowance`` to cover rounding error."""
        coords, displacements = (
            values.astype(np.float32, order="C") for values in (self.images, self.sways)
        )
        return self._replace(
            images=coords,
            sways=displacements,
            allowance=self.allowance + FLOAT32_MARGIN * n_features,
        )

    def may_reach(
        self,
        point_idx: np.ndarray,
        radius: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
    ) -> np.ndarray:
        """Return a (box, point) mask of the boxes that could contain a donor within each selected point's radius.

        The lower bound is the distance from the projection to the box, minus the maximum displacement towards it.
        """
        coords = self.images.take(point_idx, axis=1)
        offsets = np.maximum(coords, low[..., None])
        np.subtract(
            coords, np.minimum(offsets, high[..., None], out=offsets), out=offsets
        )
        squared_dist = np.einsum("bap,bap->bp", offsets, offsets)
        correction = sum(
            np.abs(np.einsum("bap,ap->bp", offsets, shift.take(point_idx, axis=1)))
            for shift in self.sways
        )
        with np.errstate(over="ignore", invalid="ignore"):
            max_dist = (
                radius[point_idx] / self.unit * self.stretch[point_idx]
                + self.allowance[point_idx]
            )
            return ~(
                squared_dist - correction
                > max_dist.astype(squared_dist.dtype) * np.sqrt(squared_dist)
            )


class RegionTree(NamedTuple):
    """A complete k-d tree on projected points. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``.

    ``low`` and ``high`` are the corners of each node's bounding box.
    """

    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def halving(
        cls, coords: np.ndarray, depth: int, variances: np.ndarray | float = 1.0
    ) -> RegionTree:
        """Build a tree from a sample using ``depth`` levels of median splits.

        Each node splits on the axis that maximizes the product of its local variance and the global variance.
        """
        high = np.full((2 ** (depth + 1), len(coords)), np.inf)
        tree = cls(np.zeros(2**depth, int), np.zeros(2**depth), -high, high)
        samples = {1: coords}
        for node in range(1, 2**depth):
            sample = samples.pop(node)
            children = slice(2 * node, 2 * node + 2)
            axis = tree.axis[node] = (
                (sample.var(axis=1) * variances).argmax() if sample.size else 0
            )
            median = tree.cut[node] = (
                np.sort(sample[axis])[(sample.shape[1] - 1) // 2] if sample.size else 0
            )
            tree.low[children], tree.high[children] = tree.low[node], tree.high[node]
            tree.high[2 * node, axis] = tree.low[2 * node + 1, axis] = median
            samples[2 * node], samples[2 * node + 1] = (
                sample[:, sample[axis] <= median],
                sample[:, sample[axis] > median],
            )
        return tree

    @property
    def depth(self) -> int:
        return len(self.axis).bit_length() - 1

    def locate(self, coords: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each projected point. Shifting it right by ``n`` bits gives the ancestor ``n`` levels up."""
        node = np.ones(coords.shape[1], np.int64)
        point_idx = np.arange(coords.shape[1])
        for _ in range(self.depth):
            node = 2 * node + (coords[self.axis[node], point_idx] > self.cut[node])
        return node

    def fitted(self, coords: np.ndarray, leaves: np.ndarray) -> RegionTree:
        """Return a copy with each bounding box shrunk to fit its points. The inputs must be sorted by leaf."""
        (nonempty_leaves, starts), corners = np.unique(leaves, return_index=True), {}
        for name, reducer, fill_value in (
            ("low", np.minimum, np.inf),
            ("high", np.maximum, -np.inf),
        ):
            corner = corners[name] = np.full_like(self.low, fill_value)
            corner[nonempty_leaves] = reducer.reduceat(coords, starts, axis=1).T
            for level_start in 2 ** np.arange(self.depth)[::-1]:
                child_corners = corner[2 * level_start : 4 * level_start]
                corner[level_start : 2 * level_start] = reducer(
                    child_corners[::2], child_corners[1::2]
                )
        # Projected points lie within sqrt(n_features) of the origin, so none is near an empty box.
        return self._replace(
            **{name: corner.clip(-1e9, 1e9) for name, corner in corners.items()}
        )

    def in_single_precision(self) -> RegionTree:
        """Return a copy with float32 bounding boxes, for use with ``ProjectedPoints.in_single_precision``."""
        return self._replace(
            low=self.low.astype(np.float32), high=self.high.astype(np.float32)
        )

    def within(
        self,
        projected: ProjectedPoints,
        radius: np.ndarray,
        depth: int,
        point_idx: np.ndarray,
        node: int = 1,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each unpruned node ``depth`` levels down, with the subset of ``point_idx`` it could contain donors for.

        The caller may shrink ``radius`` in place during iteration.
        """
        levels = depth and (depth - 1) % LEVELS_PER_PASS + 1
        descendants = slice(node << levels, node + 1 << levels)
        is_near = projected.may_reach(
            point_idx, radius, self.low[descendants], self.high[descendants]
        )
        for child in np.flatnonzero(is_near.any(axis=1)).tolist():
            near_idx = point_idx.compress(is_near[child])
            if depth == levels:
                yield descendants.start + child, near_idx
            else:
                yield from self.within(
                    projected,
                    radius,
                    depth - levels,
                    near_idx,
                    descendants.start + child,
                )
