"""Compute the leading eigenpairs of a symmetric matrix without a full eigendecomposition.

Householder reflections reduce the matrix to tridiagonal form. Sturm counts give the number of eigenvalues
below any shift, so bisection can isolate just the requested ones, and inverse iteration finds their
eigenvectors. See Golub and Van Loan, "Matrix Computations", sections 8.3 and 8.4.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
# Eigenvalues closer than this fraction of the matrix norm form a cluster.
_CLUSTER_GAP = 1e-3
_INVERSE_ITERATIONS = 4


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order, and their orthonormal eigenvectors as rows.

    Signs are chosen so that the largest-magnitude entry of each eigenvector is positive.
    """
    size, count = len(matrix), min(count, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(count), np.eye(count, size)
    diagonal, off_diagonal, reflectors = tridiagonalise(matrix / scale)
    eigenvalues = bisect_largest(diagonal, off_diagonal, count)
    eigenvectors = inverse_iteration(diagonal, off_diagonal, eigenvalues)
    for reflector in reversed(reflectors):
        tail = eigenvectors[:, size - len(reflector) :]
        tail -= 2 * np.outer(tail @ reflector, reflector)
    dominant_entries = eigenvectors[
        np.arange(count), np.abs(eigenvectors).argmax(axis=1)
    ]
    return eigenvalues * scale, eigenvectors * np.sign(dominant_entries)[:, None]


def tridiagonalise(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reduce a symmetric matrix to tridiagonal form. Returns the diagonal, off-diagonal and unit Householder vectors."""
    work, reflectors = matrix.astype(float), []
    for column in range(len(work) - 2):
        subcolumn = work[column + 1 :, column]
        block = work[column + 1 :, column + 1 :]
        if not np.linalg.norm(subcolumn[1:]):
            continue
        # Give alpha the opposite sign to the first entry to avoid cancellation.
        alpha = -np.copysign(np.linalg.norm(subcolumn), subcolumn[0])
        reflector = subcolumn.copy()
        reflector[0] -= alpha
        reflector /= np.abs(reflector).max()
        reflector /= np.linalg.norm(reflector)
        product = block @ reflector
        update = np.outer(reflector, 2 * (product - (reflector @ product) * reflector))
        block -= update + update.T
        subcolumn[0] = alpha
        reflectors.append(reflector)
    return work.diagonal().copy(), work.diagonal(-1).copy(), reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diagonal: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
    min_pivot = np.finfo(float).tiny * max(np.max(off_diagonal**2, initial=0), 1)
    counts = np.zeros(len(shifts), int)
    pivots = np.ones(len(shifts))
    for diag_entry, off_diag_sq in zip(diagonal, [0, *off_diagonal**2]):
        pivots = diag_entry - shifts - off_diag_sq / pivots
        pivots[np.abs(pivots) < min_pivot] = min_pivot
        counts += pivots < 0
    return counts


def bisect_largest(
    diagonal: np.ndarray, off_diagonal: np.ndarray, count: int
) -> np.ndarray:
    """Find the `count` largest eigenvalues of a tridiagonal matrix, in descending order, by vectorised bisection."""
    norm = _tridiagonal_norm(diagonal, off_diagonal)
    target_ranks = len(diagonal) - 1 - np.arange(count)
    low = np.full(count, -2 * norm)
    high = np.full(count, 2 * norm)
    while np.any(
        high - low > _EPSILON * (np.abs(low) + np.abs(high) + _EPSILON * norm)
    ):
        middle = (low + high) / 2
        too_high = sturm_counts(diagonal, off_diagonal, middle) > target_ranks
        low = np.where(too_high, low, middle)
        high = np.where(too_high, middle, high)
    return (low + high) / 2


def inverse_iteration(
    diagonal: np.ndarray, off_diagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Compute a unit eigenvector of a tridiagonal matrix for each eigenvalue, given in descending order.

    Iterations for close eigenvalues would converge to nearly the same vector, so after each solve the vector
    is reorthogonalised against those already found for the cluster. A second pass removes rounding errors.
    """
    norm = _tridiagonal_norm(diagonal, off_diagonal)
    rng = np.random.default_rng(0)
    eigenvectors = np.zeros((len(eigenvalues), len(diagonal)))
    cluster_start = 0
    for i, eigenvalue in enumerate(eigenvalues):
        if i and eigenvalues[i - 1] - eigenvalue > _CLUSTER_GAP * norm:
            cluster_start = i
        cluster_basis = eigenvectors[cluster_start:i]
        vector = rng.uniform(-1, 1, len(diagonal))
        # Perturb the shift slightly so that all eigenvectors of a repeated eigenvalue are amplified equally.
        shifted = diagonal - (eigenvalue + 10 * _EPSILON * norm)
        for _ in range(_INVERSE_ITERATIONS):
            vector = _solve_tridiagonal(shifted, off_diagonal, vector, _EPSILON * norm)
            for _ in range(2):
                vector -= (cluster_basis @ vector) @ cluster_basis
            vector /= np.linalg.norm(vector)
        eigenvectors[i] = vector
    return eigenvectors


def _tridiagonal_norm(diagonal: np.ndarray, off_diagonal: np.ndarray) -> float:
    """Return an upper bound on the magnitude of every eigenvalue."""
    return np.abs(diagonal).max() + 2 * np.abs(off_diagonal).max(initial=0)


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diagonal: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by Gaussian elimination with partial pivoting."""
    size = len(diagonal)
    padded_off_diag = np.append(off_diagonal, 0)
    # Each row stores three entries, starting at the pivot column, followed by its right-hand side.
    upper = []
    pivot_row = np.array([diagonal[0], padded_off_diag[0], 0, rhs[0]])
    for row in range(1, size + 1):
        next_row = (
            np.array(
                [
                    padded_off_diag[row - 1],
                    diagonal[row],
                    padded_off_diag[row],
                    rhs[row],
                ]
            )
            if row < size
            else np.zeros(4)
        )
        if abs(next_row[0]) > abs(pivot_row[0]):
            pivot_row, next_row = next_row, pivot_row
        pivot_row[0] = np.copysign(max(abs(pivot_row[0]), min_pivot), pivot_row[0])
        upper.append(pivot_row)
        _, first, second, row_rhs = next_row - next_row[0] / pivot_row[0] * pivot_row
        pivot_row = np.array([first, second, 0, row_rhs])
    solution = np.zeros(size + 2)
    for row in reversed(range(size)):
        pivot, first, second, row_rhs = upper[row]
        solution[row] = (
            row_rhs - first * solution[row + 1] - second * solution[row + 2]
        ) / pivot
    return solution[:size]
