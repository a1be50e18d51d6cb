"""Compute eigenvectors of a symmetric matrix by spectral divide and conquer (Nakatsukasa and Higham, 2013).

The polar factor of `A - shift * I` has eigenvalue 1 for each eigenvalue of A above the shift, and -1 otherwise.
Averaging it with the identity gives a projector onto an invariant subspace, which splits A into two smaller matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(np.float64).eps
_MAX_SHIFTS = 40


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    The weights raise `lower_bound`, the bound on the smallest singular value, from `EPSILON` to 1 in six iterations.
    """
    size, lower_bound = len(matrix), EPSILON
    iterate = matrix / np.linalg.norm(matrix)
    while 1 - lower_bound > 4 * EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + gamma)
        a = (
            root
            + np.sqrt(
                8 - 4 * gamma + 8 * (2 - lower_bound**2) / (lower_bound**2 * root)
            )
            / 2
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * iterate, np.eye(size)]))
        iterate = b / c * iterate + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        lower_bound = lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return iterate


def _candidate_shifts(matrix: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the median of the diagonal, which tends to bisect the spectrum, then random shifts around its mean."""
    yield np.median(np.diag(matrix))
    mean = np.trace(matrix) / len(matrix)
    std = np.linalg.norm(matrix - mean * np.eye(len(matrix))) / np.sqrt(len(matrix))
    yield from mean + std * rng.uniform(-1, 1, _MAX_SHIFTS)


def _split_spectrum(
    matrix: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces above and below a shift.

    A shift is skipped if it equals an eigenvalue (no valid projector) or lies outside the spectrum (no split).
    """
    size, identity = len(matrix), np.eye(len(matrix))
    for shift in _candidate_shifts(matrix, rng):
        sign = polar_factor(matrix - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size or np.linalg.norm(
            projector @ projector - projector
        ) > np.sqrt(EPSILON):
            continue
        basis = rng.standard_normal((size, rank))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], "complete")
        upper_basis = basis[:, :rank]
        lower_basis = basis[:, rank:]
        if np.linalg.norm(lower_basis.T @ matrix @ upper_basis) <= tolerance:
            return upper_basis, lower_basis
    raise np.linalg.LinAlgError("no shift splits the spectrum")


def eigenvalue_tolerance(matrix: np.ndarray) -> float:
    """Return a bound on the rounding error in the matrix's eigenvalues."""
    return 8 * max(len(matrix), 8) * EPSILON * np.linalg.norm(matrix)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the `count` largest eigenvalues in descending order, and their unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. Upper subspaces are split first, and those
    below the last requested eigenvalue are skipped.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    matrix = matrix / scale
    tolerance = eigenvalue_tolerance(matrix)
    rng = np.random.default_rng(0)
    stack = [(matrix, np.eye(len(matrix)))]
    eigenvalues = []
    eigenvectors = []
    while stack and len(eigenvalues) < count:
        block, basis = stack.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
            eigenvalues.extend(np.diag(block))
            eigenvectors.extend(
                vector * np.sign(vector[np.abs(vector).argmax()]) for vector in basis.T
            )
            continue
        for subspace in reversed(_split_spectrum(block, tolerance, rng)):
            projected = subspace.T @ block @ subspace
            stack.append(((projected + projected.T) / 2, basis @ subspace))
    order = np.argsort(np.negative(eigenvalues), kind="stable")[:count]
    return (
        scale * np.array(eigenvalues)[order],
        np.reshape(eigenvectors, (len(eigenvalues), len(matrix)))[order].T,
    )
