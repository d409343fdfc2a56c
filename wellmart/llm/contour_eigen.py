"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

The spectrum is cut into slices of few eigenvalues. For each slice, solves with
complex shifts on a circle around it, weighted by a quadrature rule, project random
vectors onto the slice's eigenvectors, and a Rayleigh-Ritz step extracts these.
Inertia counts say beforehand how many eigenvalues a slice holds, so that none is missed.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues per slice, quadrature points on the upper half of a circle, and projections until a slice has converged.
PER_SLICE, POINTS, MOST_ROUNDS = 4, 8, 60

# Eigenvalues below this part of the largest row sum, divided by the matrix's size, count as zero.
NEGLIGIBLE = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a, n = matrix.astype(float).copy(), len(matrix)
    beside = np.zeros(max(n - 1, 0))
    for k in range(n - 1):
        column = a[k + 1:, k].copy()
        length = np.linalg.norm(column)
        beside[k] = -np.copysign(length, column[0])
        column[0] -= beside[k]
        norm = np.linalg.norm(column)
        if norm > 0:
            v = column / norm
            rest = a[k + 1:, k + 1:]
            p = rest @ v
            q = p - (v @ p) * v
            rest -= 2 * (np.outer(v, q) + np.outer(q, v))
    return np.diag(a).copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above the shift: the positive pivots of the shifted matrix (its inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for i, entry in enumerate(diagonal):
        pivot = entry - shift - (beside[i - 1] ** 2 / pivot if i else 0.0)
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def slice_edge(diagonal: np.ndarray, beside: np.ndarray, wanted: int, low: float, high: float) -> float:
    """A shift between ``low`` and ``high`` with ``wanted`` eigenvalues above it; more where a tie allows no such shift."""
    start = low
    while True:
        middle = (low + high) / 2
        if middle in (low, high):
            # The edge touches a tie; go on to a shift well below it.
            return slice_edge(diagonal, beside, count_above(diagonal, beside, low), start, low) if low > start else low
        above = count_above(diagonal, beside, middle)
        if above == wanted:
            return middle
        low, high = (middle, high) if above > wanted else (low, middle)


def eigenvectors_between(matrix: np.ndarray, low: float, high: float, count: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues in a slice and their eigenvectors, by repeated projection."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    center, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    width = min(size, 2 * count + 4)
    while True:
        vectors, before = random.standard_normal((size, width)), np.inf
        for _ in range(MOST_ROUNDS):
            projected = np.zeros_like(vectors)
            for turn, weight in zip(turns, weights):
                # The lower half of the circle mirrors the upper one, so real parts are enough.
                solved = np.linalg.solve((center + radius * turn) * np.eye(size) - matrix, vectors)
                projected += weight / 2 * radius * (turn * solved).real
            basis, _ = np.linalg.qr(projected)
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors = basis @ turned
            inside = (values > low) & (values <= high)
            missed = np.linalg.norm(matrix @ vectors[:, inside] - vectors[:, inside] * values[inside], axis=0).max(initial=0)
            # Done when all are there and another projection brings them no closer.
            if inside.sum() == count and missed <= 1e-14 * size * scale and missed >= before / 2:
                return values[inside], vectors[:, inside]
            before = missed
        if width == size:
            raise ArithmeticError(f"{int(inside.sum())} of {count} eigenvalues found between {low} and {high}")
        width = min(size, 2 * width)


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``wanted`` eigenvalues in falling order and their unit eigenvectors as columns.

    The matrix is symmetric with no eigenvalue below zero but for rounding;
    eigenvalues that are zero but for rounding are left out.
    """
    bound = np.abs(matrix).sum(axis=1).max(initial=0)
    if not bound:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside = tridiagonal(matrix / bound)
    # No eigenvalue lies above 1 now.
    floor = NEGLIGIBLE / len(matrix)
    wanted = min(wanted, count_above(diagonal, beside, floor))
    random, found, above, high = np.random.default_rng(0), [], 0, 1.5
    while above < wanted:
        low = slice_edge(diagonal, beside, min(above + PER_SLICE, wanted), floor, high)
        count = count_above(diagonal, beside, low) - above
        found.append(eigenvectors_between(matrix / bound, low, high, count, random)[1])
        above, high = above + count, low
    # One last Rayleigh-Ritz step over all slices makes their vectors orthogonal to one another.
    basis, _ = np.linalg.qr(np.hstack(found)) if found else (np.zeros((len(matrix), 0)), None)
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(values)[::-1][:wanted]
    return values[order], basis @ turned[:, order]
