"""The leading eigenpairs of a symmetric matrix by contour integration (FEAST).

A rational filter, the quadrature of shifted solves along a circle, keeps of any start
vectors only what belongs to the eigenvalues inside the circle. Rayleigh-Ritz then reads the
eigenpairs off the filtered vectors. Inertia counts say beforehand how many eigenvalues lie in
an interval, so a missed one is noticed.
"""

from __future__ import annotations

import numpy as np

#: Shifted solves on a half circle; the other half holds their conjugates.
POINTS = 12
#: Most eigenvalues sought in one interval.
PER_INTERVAL = 8
ROUNDS = 40
#: Eigenvalues below this share of the largest count as zero.
NOTHING = 1e-10
#: Share of the largest eigenvalue that interval ends keep away from any eigenvalue.
MARGIN = 1e-12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        if size := np.linalg.norm(mirror):
            mirror /= size
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    smallest = np.finfo(float).tiny ** 0.5
    pivot, found = 1.0, 0
    for own, square in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        pivot = own - square / pivot
        pivot = pivot if abs(pivot) > smallest else -smallest
        found += pivot > 0
    return found


def _free(diagonal: np.ndarray, beside: np.ndarray, end: float, margin: float) -> float:
    """The next place at or below ``end`` that has no eigenvalue within ``margin``."""
    while count_above(diagonal, beside, end - margin) != count_above(diagonal, beside, end + margin):
        end -= 2 * margin
    return end


def intervals(diagonal: np.ndarray, beside: np.ndarray, top: float, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals ``(low, high]`` that hold the ``wanted`` largest eigenvalues (more, if there are
    ties) with the number in each. None is wide against its place, so that small eigenvalues
    aren't lost beside large ones."""
    low, above = top * NOTHING, top
    for _ in range(100):
        if count_above(diagonal, beside, low) == wanted:
            break
        middle = (low * above) ** 0.5 if above > 4 * low else (low + above) / 2
        low, above = (middle, above) if count_above(diagonal, beside, middle) >= wanted else (low, middle)
    low = _free(diagonal, beside, low, top * MARGIN)
    found, open_ = [], [(low, top * 1.0001)]
    while open_:
        low, high = open_.pop()
        n = count_above(diagonal, beside, low) - count_above(diagonal, beside, high)
        if n and (high > 2 * low or n > PER_INTERVAL) and high - low > 1e-9 * top:
            middle = _free(diagonal, beside, (low * high) ** 0.5, top * MARGIN)
            open_ += [(low, middle), (middle, high)]
        elif n:
            found.append((low, high, n))
    return found


def filtered(matrix: np.ndarray, low: float, high: float, expected: int) -> np.ndarray:
    """Orthonormal vectors that span the eigenspace of the eigenvalues in ``(low, high]``."""
    size, scale = len(matrix), np.linalg.norm(matrix, 2)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (1 + nodes))
    solvers = [np.linalg.inv((centre + radius * turn) * np.eye(size) - matrix) for turn in turns]
    projector = sum(0.5 * weight * radius * (turn * solver).real for weight, turn, solver in zip(weights, turns, solvers))
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * expected + 4)))
    for _ in range(ROUNDS):
        basis = np.linalg.qr(projector @ basis)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ turned
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        slack = 1e-13 * scale * size**0.5
        right = (errors <= slack) & (values > low - slack) & (values <= high + slack)
        if right.sum() == expected:
            return basis[:, right]
    raise ArithmeticError(f"{expected} eigenvalues lie between {low} and {high}, but {right.sum()} were found")


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues, falling, and their unit eigenvectors as columns.
    Eigenvalues that are zero up to rounding are left out."""
    top = float(np.linalg.norm(matrix, 2)) if matrix.size else 0.0
    if not top:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, beside = tridiagonal(matrix)
    wanted = min(most, count_above(diagonal, beside, top * NOTHING))
    parts = [filtered(matrix, *interval) for interval in intervals(diagonal, beside, top, wanted)]
    # One more Rayleigh-Ritz step over all intervals makes their vectors orthogonal to each other.
    basis = np.linalg.qr(np.hstack(parts))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(values)[::-1][:wanted]
    return values[order], (basis @ turned)[:, order]
