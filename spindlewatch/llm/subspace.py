"""A matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A Chebyshev polynomial
of the matrix stays small on the unwanted part of the spectrum and grows fastest outside it. Each iteration applies
this filter to the basis, orthonormalises the result by QR and solves the small Rayleigh-Ritz problem, until the
residuals are within tolerance. Each matrix product is one pass over the data; the driver holds only a few matrices
the size of the basis.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Multiply = Callable[[np.ndarray], np.ndarray]

# Convergence threshold for a pair's residual, relative to the geometric mean of its eigenvalue and the largest one.
TOLERANCE = 1e-13
# Eigenvalues below this fraction of the largest are indistinguishable from rounding error.
NEGLIGIBLE = 1e-12
MAX_DEGREE = 16
# If a filter amplifies one direction over another by more than this factor, QR can no longer separate them.
MAX_AMPLIFICATION = 1e8
# The basis is expanded while a maximum-degree filter would not reduce the residuals by this factor.
MIN_PROGRESS = 50
MAX_ITERATIONS = 200


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and the residual norm of each pair."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def leading_eigenpairs(
    multiply: Multiply, dimensions: int, k: int, seed: int = 0
) -> Eigenpairs:
    """Compute the ``k`` largest eigenpairs of a positive semi-definite matrix, omitting zero eigenvalues.

    The basis starts with ``2 * k`` columns. It is expanded if a cluster of nearly equal eigenvalues extends
    beyond it, because no filter can separate them.
    """
    rng = np.random.default_rng(seed)
    k = min(k, dimensions)
    basis = rng.normal(size=(dimensions, min(dimensions, 2 * k)))
    lower_bound = math.inf
    for _ in range(MAX_ITERATIONS):
        values, basis, products = _rayleigh_ritz(multiply, basis)
        residual_vectors = products - basis @ (basis.T @ products)
        residuals = np.linalg.norm(residual_vectors, axis=0)
        if values[0] <= 0:
            return Eigenpairs(values[:0], basis[:, :0], residuals[:0])
        error_ratios = (
            residuals / np.sqrt(values[0] * np.maximum(values, NEGLIGIBLE * values[0]))
        )[:k] / TOLERANCE
        num_pairs = int(np.sum(values[:k] + residuals[:k] > NEGLIGIBLE * values[0]))
        if error_ratios[:num_pairs].max() <= 1:
            return Eigenpairs(
                values[:num_pairs], basis[:, :num_pairs], residuals[:num_pairs]
            )

        if values[-1] <= lower_bound:
            lower_bound = _lower_bound(multiply, basis, residual_vectors)
        num_locked = int(np.argmax(error_ratios > 1))
        upper_bound = max(values[-1], lower_bound + NEGLIGIBLE * values[0])
        centre = (upper_bound + lower_bound) / 2
        radius = (upper_bound - lower_bound) / 2
        max_rate, min_rate = np.arccosh(
            np.maximum(
                (values[[num_locked, num_pairs - 1]] - centre) / radius, 1 + 1e-9
            )
        )
        num_extra = (
            min(k, dimensions - basis.shape[1])
            if MAX_DEGREE * min_rate < math.log(MIN_PROGRESS)
            else 0
        )
        degree = (
            1
            if num_extra
            else _chebyshev_degree(max_rate, min_rate, error_ratios[:num_pairs].max())
        )
        filtered = _apply_chebyshev_filter(
            multiply,
            basis[:, num_locked:],
            products[:, num_locked:],
            basis[:, :num_locked],
            centre,
            radius,
            degree,
        )
        basis = np.hstack(
            [basis[:, :num_locked], filtered, rng.normal(size=(dimensions, num_extra))]
        )
    raise ArithmeticError(
        f"The eigenvectors were not certified within {MAX_ITERATIONS} rounds"
    )


def _rayleigh_ritz(
    multiply: Multiply, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values (descending), Ritz vectors and matrix-vector products for the span of ``columns``."""
    basis = np.linalg.qr(columns).Q
    products = multiply(basis)
    values, rotation = np.linalg.eigh(basis.T @ products)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _lower_bound(
    multiply: Multiply, basis: np.ndarray, residual_vectors: np.ndarray
) -> float:
    """Estimate the lower bound of the spectrum with one block Lanczos step on the trailing half of the basis.

    The estimate only affects convergence speed.
    """
    trailing = slice(basis.shape[1] // 2, None)
    values, vectors, products = _rayleigh_ritz(
        multiply, np.hstack([basis[:, trailing], residual_vectors[:, trailing]])
    )
    return max(
        0.0,
        values[-1] - 2 * np.linalg.norm(products[:, -1] - values[-1] * vectors[:, -1]),
    )


def _chebyshev_degree(max_rate: float, min_rate: float, error_ratio: float) -> int:
    """Choose a filter degree for the target eigenvectors to converge, given their log growth rates per degree."""
    required_degree = math.log(4 * error_ratio) / min_rate
    max_safe_degree = math.log(MAX_AMPLIFICATION) / max(max_rate - min_rate, 1e-9)
    return max(
        1, min(MAX_DEGREE, math.ceil(required_degree), math.floor(max_safe_degree))
    )


def _apply_chebyshev_filter(
    multiply: Multiply,
    columns: np.ndarray,
    products: np.ndarray,
    locked_vectors: np.ndarray,
    centre: float,
    radius: float,
    degree: int,
) -> np.ndarray:
    """Multiply ``columns`` by the Chebyshev polynomial that damps eigenvalues within ``radius`` of ``centre``.

    Each step rescales the columns and reorthogonalises them against the already converged ``locked_vectors``. The
    recurrence stops early if a previously undetected eigenvalue starts to dominate the others.
    """
    previous = columns
    current = (products - centre * columns) / radius
    for _ in range(degree - 1):
        scale = np.maximum(
            np.linalg.norm(current, axis=0), np.linalg.norm(previous, axis=0)
        )
        previous = previous / scale
        current = current / scale
        if np.linalg.cond(np.vstack([current, previous])) > MAX_AMPLIFICATION:
            break
        previous, current = (
            current,
            2 * (multiply(current) - centre * current) / radius - previous,
        )
        current -= locked_vectors @ (locked_vectors.T @ current)
    return current
