"""A binary linear-chain conditional random field, vectorized over many sequences in one array.

A labelling's score is the sum of its tagged tokens' emission scores (``evidence``), plus a transition score
(``coupling``) for each adjacent tagged pair. With two labels, this is as expressive as a full transition matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np

from factorloom.llm.ragged import RaggedArray

MAX_LOG_ODDS = 60
LBFGS_HISTORY_SIZE = 8
MAX_HALVINGS = 30


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (p[t] x[t-1] + q[t]) / (r[t] x[t-1] + 1)`` with initial state 0, by composing steps pairwise."""
    if len(p) < 2:
        return q
    (p1, q1, r1), (p2, q2, r2) = [c[:-1:2] for c in (p, q, r)], [
        c[1::2] for c in (p, q, r)
    ]
    scale = 1 / (r2 * q1 + 1)
    x = np.empty_like(p)
    x[0] = q[0]
    x[1::2] = _solve_recurrence(
        (p2 * p1 + q2 * r1) * scale, (p2 * q1 + q2) * scale, (r2 * p1 + r1) * scale
    )
    x[2::2] = (p[2::2] * x[1:-1:2] + q[2::2]) / (r[2::2] * x[1:-1:2] + 1)
    return x


class Posterior(NamedTuple):
    """Each token's odds of being tagged, from the forward pass, the backward pass and its own emission score."""

    forward: np.ndarray
    backward: np.ndarray
    own: np.ndarray
    bonds: np.ndarray

    def marginals(self) -> np.ndarray:
        odds_product = self.forward * self.backward
        return odds_product / (odds_product + self.own)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that each token and the next one in the array are both tagged."""
        left_odds = self.forward[:-1]
        right_odds = self.backward[1:]
        joint_odds = left_odds * self.bonds[1:-1] * right_odds
        return joint_odds / (1 + left_odds + right_odds + joint_odds)

    def log_partition(self) -> float:
        return float(np.log1p(self.forward).sum())


def forward_backward(emissions: RaggedArray, transition: float) -> Posterior:
    """Run exact inference on sequences of any length, vectorized across all of them."""
    unary = np.exp(
        np.clip(emissions.values, -MAX_LOG_ODDS, MAX_LOG_ODDS), dtype=np.float64
    )
    # A pairwise potential of 1 at each boundary keeps the sequences independent.
    pairwise = np.full(
        len(unary) + 1, np.exp(np.clip(transition, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    )
    pairwise[emissions.bounds] = 1
    ones = np.ones(len(unary))
    forward = _solve_recurrence(unary * pairwise[:-1], unary, ones)
    backward = _solve_recurrence((unary * pairwise[1:])[::-1], unary[::-1], ones)[::-1]
    return Posterior(forward, backward, unary, pairwise)


def _minimise(objective: Callable, params: np.ndarray, tolerance: float) -> np.ndarray:
    """Run L-BFGS on a convex function until the relative decrease in loss is at most ``tolerance``."""
    (loss, gradient), history = objective(params), []
    while True:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction = direction * (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        for _ in range(MAX_HALVINGS):
            new_loss, new_gradient = objective(params + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction = direction / 2
        if loss - new_loss <= tolerance * max(loss, 1):
            return params
        history = [*history, (direction, new_gradient - gradient)][-LBFGS_HISTORY_SIZE:]
        params = params + direction
        loss = new_loss
        gradient = new_gradient


class Weights(NamedTuple):
    features: np.ndarray
    bias: float
    coupling: float

    def evidence(
        self, features: Iterable[np.ndarray], template_values: np.ndarray
    ) -> np.ndarray:
        """Compute emission scores from one row of feature indices per template, scaled by ``template_values``."""
        return self.bias + sum(
            value * self.features[row] for value, row in zip(template_values, features)
        )


def fit(
    features: np.ndarray,
    template_values: np.ndarray,
    tags: RaggedArray,
    penalty: float,
    tolerance: float = 1e-4,
) -> Weights:
    """Fit the weights to ``tags`` by maximum likelihood with an L2 ``penalty``."""
    n_features = features.max(initial=-1) + 1
    tagged = tags.values.astype(float)
    same_sequence = np.diff(tags.owners()) == 0
    n_tagged_pairs = (tagged[:-1] * tagged[1:]) @ same_sequence

    def objective(params):
        weights = Weights(params[:-2], *params[-2:])
        emissions = np.clip(
            weights.evidence(features, template_values), -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        transition = np.clip(weights.coupling, -MAX_LOG_ODDS, MAX_LOG_ODDS)
        posterior = forward_backward(tags.with_values(emissions), transition)
        loss = (
            posterior.log_partition() - emissions @ tagged - transition * n_tagged_pairs
        )
        residuals = posterior.marginals() - tagged
        feature_grad = sum(
            value * np.bincount(row, residuals, n_features)
            for value, row in zip(template_values, features)
        )
        gradient = np.append(
            feature_grad,
            [
                residuals.sum(),
                posterior.pair_marginals() @ same_sequence - n_tagged_pairs,
            ],
        )
        return loss + penalty / 2 * (params @ params), gradient + penalty * params

    best_params = _minimise(objective, np.zeros(n_features + 2), tolerance)
    return Weights(best_params[:-2], *best_params[-2:].tolist())
