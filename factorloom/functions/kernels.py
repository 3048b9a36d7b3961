"""Newton step computation for support-vector regression on a fixed set of landmarks.

``partial_sums`` reduces a block of rows to a vector. These vectors are summed across blocks, and
``newton_step`` computes the next weight update from the total.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Kernel values computed per batch and points scored per batch. Both are sized to fit in the CPU cache.
VALUES_AT_ONCE, SCORED_AT_ONCE = 2**16, 2**12
# The loss smoothing width halves with each step, down to this fraction of the mean error.
MIN_SMOOTHING = 0.03
# Early steps are smoothed too heavily for a small improvement to indicate convergence.
MIN_STEPS = 3


class Kernel(NamedTuple):
    """Gaussian kernels centred on ``landmarks``. Weights have one entry per landmark, followed by the intercept."""

    gamma: float
    landmarks: np.ndarray

    def design(self, points: np.ndarray) -> np.ndarray:
        """Return the design matrix: one kernel column per landmark, plus a column of ones for the intercept."""
        return next(self.designs(points, len(points)))

    def designs(self, points: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
        """Yield the design matrix in batches. The buffer is reused, so each batch overwrites the previous one."""
        points = points - self.landmarks[0]
        landmarks = self.landmarks - self.landmarks[0]
        # A single matrix product gives all squared distances, plus a final zero column for the intercept.
        left = np.column_stack(
            [points, np.einsum("ij,ij->i", points, points), np.ones(len(points))]
        )
        right = np.zeros((left.shape[1], len(landmarks) + 1))
        right[:, :-1] = -self.gamma * np.vstack(
            [-2 * landmarks.T, np.ones(len(landmarks)), (landmarks**2).sum(axis=1)]
        )
        buffer = np.empty((min(batch_size, len(points)), right.shape[1]))
        for start in range(0, len(points), batch_size):
            exponents = np.matmul(
                left[start : start + batch_size],
                right,
                out=buffer[: len(points) - start],
            )
            yield np.exp(exponents, out=exponents)

    def penalty(self) -> np.ndarray:
        """Return the regularization matrix for the squared kernel norm. The intercept is not penalized."""
        return np.pad(self.design(self.landmarks)[:, :-1], (0, 1))

    def predict(self, points: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return predictions. Unlike in a matrix product, rounding is independent of row position, so equal points tie."""
        predictions = np.full(len(points), weights[-1])
        for start in range(0, len(points), SCORED_AT_ONCE):
            batch = slice(start, start + SCORED_AT_ONCE)
            columns = np.ascontiguousarray(points[batch].T)
            offsets = np.empty_like(columns)
            for landmark, weight in zip(self.landmarks, weights):
                np.subtract(columns, landmark[:, None], out=offsets)
                predictions[batch] += weight * np.exp(
                    -self.gamma * sum(np.square(offsets, out=offsets))
                )
        return predictions


@dataclass
class OptimizerState:
    """State of the damped Newton optimizer for one model.

    ``caution`` is the damping factor. It interpolates between the Hessian (0) and an upper bound on it (1) that
    prevents overshooting. Whenever a step worsens the objective, damping increases and the step is halved.
    """

    trial: np.ndarray
    smoothing: float
    caution: float = 0.1
    best: np.ndarray | None = None
    lowest: float = math.inf
    n_steps: int = 0
    done: bool = False

    def advance(
        self, objective: float, mean_error: float, step: np.ndarray, tolerance: float
    ) -> None:
        """Update the state from the ``newton_step`` result at ``trial`` and choose the next trial weights."""
        self.done = (
            self.n_steps >= MIN_STEPS
            and abs(self.lowest - objective) <= tolerance * objective
        )
        if objective <= self.lowest:
            self.n_steps += 1
            self.best, self.lowest, self.trial = (
                self.trial,
                objective,
                self.trial + step,
            )
            self.smoothing = mean_error * max(0.5 ** (self.n_steps + 1), MIN_SMOOTHING)
            self.done |= objective == 0
        else:
            self.trial = (self.best + self.trial) / 2
            self.caution = min(1.0, 3 * self.caution)


def partial_sums(
    points: np.ndarray,
    labels: np.ndarray,
    kernel: Kernel,
    state: OptimizerState,
    epsilon: float,
) -> np.ndarray:
    """Return the row count, loss, absolute error, negative gradient and Hessian's lower triangle as one vector."""
    total = 0
    hessian = 0
    batch_size = VALUES_AT_ONCE // len(state.trial)
    width = max(state.smoothing, 1e-12)
    for start, design in zip(
        range(0, len(points), batch_size), kernel.designs(points, batch_size)
    ):
        errors = labels[start : start + batch_size] - design @ state.trial
        # max(0, |e| - epsilon) is, up to a constant, the mean of |e - epsilon| and |e + epsilon|.
        shifted_errors = errors + np.array([[-epsilon], [epsilon]])
        smoothed_abs = np.hypot(shifted_errors, width)
        curvature = (
            state.caution + (1 - state.caution) * (width / smoothed_abs) ** 2
        ) / smoothed_abs
        neg_gradient = (shifted_errors / smoothed_abs).mean(axis=0) @ design
        design *= np.sqrt(curvature.mean(axis=0))[:, None]
        scalars = (
            len(errors),
            np.maximum(np.abs(errors) - epsilon, 0).sum(),
            np.abs(errors).sum(),
        )
        total += np.append(scalars, neg_gradient)
        hessian += design.T @ design
    return np.append(total, hessian[np.tri(len(hessian), dtype=bool)])


def newton_step(sums: np.ndarray, kernel: Kernel, weights: np.ndarray, cost: float):
    """Return the objective, mean absolute error and Newton step at ``weights``."""
    penalty = kernel.penalty()
    (n, loss, abs_error), neg_gradient, hessian_tril = np.split(
        sums, [3, 3 + len(weights)]
    )
    hessian = np.empty_like(penalty)
    tril_mask = np.tri(len(weights), dtype=bool)
    hessian[tril_mask] = hessian.T[tril_mask] = hessian_tril
    system = penalty + cost * hessian
    # Add diagonal jitter, since nearly identical landmarks would make the system singular.
    system[np.diag_indices_from(system)] *= 1 + 1e-11
    step = np.linalg.solve(system, cost * neg_gradient - penalty @ weights)
    return weights @ penalty @ weights / 2 + cost * loss, abs_error / n, step
