"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing.

By Sylvester's law of inertia, the LDL^T factorization of ``A - shift * I``, for symmetric ``A``, has one positive
pivot for each eigenvalue above the shift. Bisection on these counts isolates an eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts verify its position in the spectrum.
"""

from __future__ import annotations

import numpy as np

EPSILON = float(np.finfo(float).eps)
# Tolerance for a unit-norm matrix: eigenvalue gaps and residuals below this are treated as zero.
RESOLUTION = 16 * EPSILON
# Each iteration halves an eigenvalue's bracket, so about 50 are enough to reach RESOLUTION.
MAX_ITERATIONS = 200


class Inertia:
    """Counts the eigenvalues above a shift for a symmetric matrix with norm at most 1.

    The matrix is first tridiagonalized with Householder reflections. This preserves the inertia at every shift
    and lets LDL^T count reliably in linear time without pivoting.
    """

    def __init__(self, matrix: np.ndarray):
        self._rows, off_diagonal_sq = [], 0.0
        while len(matrix):
            self._rows.append((float(matrix[0, 0]), off_diagonal_sq))
            reflector = matrix[1:, 0].copy()
            matrix = matrix[1:, 1:]
            off_diagonal_sq = float(reflector @ reflector)
            if off_diagonal_sq > EPSILON**4:
                reflector[0] += np.copysign(off_diagonal_sq**0.5, reflector[0])
                reflector /= np.linalg.norm(reflector)
                product = matrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                matrix = matrix - update - update.T

    def above(self, shift: float) -> int:
        count, pivot = 0, 1.0
        for diagonal, off_diagonal_sq in self._rows:
            pivot = diagonal - shift - off_diagonal_sq / pivot
            pivot = pivot if abs(pivot) > EPSILON**2 else -(EPSILON**2)
            count += pivot > 0
        return count


class _EigenvalueBracket:
    """A bisection interval containing the ``number``-th largest eigenvalue (1-based)."""

    def __init__(self, inertia: Inertia, number: int):
        self._inertia = inertia
        self._number = number
        self.low = 0.0
        self.high = 2.0
        while (
            self.high - self.low > RESOLUTION
            and inertia.above(self.low) - inertia.above(self.high) > 1
        ):
            self.halve()

    @property
    def middle(self) -> float:
        return (self.low + self.high) / 2

    def halve(self) -> None:
        is_above = self._inertia.above(self.middle) >= self._number
        self.low, self.high = (
            (self.middle, self.high) if is_above else (self.low, self.middle)
        )


def _inverse_iteration_step(
    matrix: np.ndarray, shift: float, vector: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Run one inverse iteration step and orthogonalize against ``basis``, whose vectors may share the eigenvalue."""
    try:
        vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return _inverse_iteration_step(matrix, shift + EPSILON, vector, basis)
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector / (np.linalg.norm(vector) or 1)


def _next_eigenpair(
    matrix: np.ndarray, inertia: Inertia, basis: np.ndarray, margin: float
) -> tuple[float, np.ndarray]:
    number = len(basis) + 1
    rng = np.random.default_rng(len(basis))
    bracket = _EigenvalueBracket(inertia, number)
    vector = rng.standard_normal(len(matrix))
    shift = bracket.middle
    for _ in range(MAX_ITERATIONS):
        vector = _inverse_iteration_step(matrix, shift, vector, basis)
        shift = float(vector @ matrix @ vector)
        has_converged = (
            np.linalg.norm(matrix @ vector - shift * vector) <= RESOLUTION * number**0.5
        )
        if has_converged and inertia.above(shift + margin) < number <= inertia.above(
            shift - margin
        ):
            return shift, vector * np.sign(vector[np.abs(vector).argmax()])
        bracket.halve()
        # A Rayleigh quotient outside the bracket is converging to an adjacent eigenvalue.
        if has_converged or not bracket.low <= shift <= bracket.high:
            shift = bracket.middle
            vector = vector + rng.standard_normal(len(matrix)) / len(matrix)
    raise ArithmeticError(f"Eigenvalue {number} could not be certified")


def leading_eigenpairs(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_components`` eigenvalues in descending order, and their unit eigenvectors as rows.

    Each eigenvector's largest-magnitude entry is positive. Eigenvalues that are numerically zero are omitted.
    Repeated eigenvalues get an arbitrary but deterministic orthonormal basis of their eigenspace.
    """
    norm = np.linalg.norm(covariance) or 1.0
    margin = (2 + len(covariance)) * RESOLUTION
    matrix = (covariance + covariance.T) / (2 * norm)
    inertia = Inertia(matrix)
    eigenvalues = []
    eigenvectors = np.empty((0, len(matrix)))
    for _ in range(min(n_components, inertia.above(2 * margin))):
        eigenvalue, eigenvector = _next_eigenpair(matrix, inertia, eigenvectors, margin)
        eigenvalues = [*eigenvalues, eigenvalue * norm]
        eigenvectors = np.vstack([eigenvectors, eigenvector])
    return np.array(eigenvalues), eigenvectors
