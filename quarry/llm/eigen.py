"""Largest eigenpairs of a symmetric matrix by contour integration.

A contour around part of the spectrum turns into a projector on the eigenvectors
of the eigenvalues inside: the integral of the shifted inverse, taken by quadrature,
is a handful of complex linear solves.  Applied to a few random vectors again and
again, with a Rayleigh-Ritz step in between, it gives these eigenpairs to double
precision and leaves all others alone.

What lies inside is known beforehand: by Sylvester's law of inertia, the signs of the
pivots of ``matrix - shift`` count the eigenvalues below the shift.  The counts place
the contours and show afterwards that no eigenpair is missing.
"""

from __future__ import annotations

import numpy as np

#: Points of the quadrature on half the contour; the other half is its mirror image.
POINTS = 8
#: Eigenvalues that one contour holds, unless more of them are equal.
GROUP = 16
#: Vectors of a search beyond two for each eigenvalue inside.
SPARE = 4
#: Distance to the eigenvalues that a search cannot hold, as a share of the contour's width.
CLEAR = 0.05
MAX_ROUNDS = 60


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = np.array(matrix, dtype=float)
    for i in range(len(a) - 2):
        x = a[i + 1:, i].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = x @ x
        if size:
            a[i + 1:, i:] -= np.outer(2 / size * x, x @ a[i + 1:, i:])
            a[i:, i + 1:] -= np.outer(a[i:, i + 1:] @ x, 2 / size * x)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix."""
    smallest = np.finfo(float).tiny**0.5
    pivot, above = np.ones(len(shifts)), np.zeros(len(shifts), dtype=int)
    for value, square in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()]):
        pivot = value - shifts - square / pivot
        pivot[np.abs(pivot) < smallest] = -smallest
        above += pivot > 0
    return above


def _located(diagonal: np.ndarray, beside: np.ndarray) -> np.ndarray:
    """Where the eigenvalues lie, falling, by halving intervals."""
    size = (np.abs(diagonal) + np.abs([0, *beside]) + np.abs([*beside, 0])).max() * 1.01
    low, high, wanted = np.full(len(diagonal), -size), np.full(len(diagonal), size), np.arange(len(diagonal))
    for _ in range(56):
        middle = (low + high) / 2
        above = count_above(diagonal, beside, middle) > wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return low


def _contours(places: np.ndarray, count: int) -> list[tuple[float, float]]:
    """Intervals from the top down that hold the first ``count`` eigenvalues, or a few more.

    A border lies in the middle of a gap.  What lies inside has to be close
    together, compared with the eigenvalues that the search cannot hold along with it.
    """
    end, out = 0, []
    below = np.append(places, places[-1] - max(np.ptp(places), np.abs(places).max()) - 1)
    gaps = below[:-1] - below[1:]
    while end < count:
        sizes = np.arange(1, len(places) - end + 1)
        last = end + sizes - 1
        clear = (places[last] - below[np.minimum(last + sizes + SPARE, len(places))]) / (
            places[end] - places[last] + gaps[last] + np.finfo(float).tiny)
        clear[gaps[last] < 1e-12 * np.abs(places).max()] = 0
        good = np.flatnonzero((clear >= CLEAR) & (sizes <= min(GROUP, count - end)))
        size = int(sizes[good[-1] if len(good) else clear.argmax()])
        top, bottom = places[end], places[end + size - 1]
        half = gaps[end + size - 1] / 2
        out.append((bottom - half, top + max(half, (top - bottom) / 8)))
        end += size
    return out


def _inside(matrix: np.ndarray, low: float, high: float, inside: int,
            known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``inside`` eigenpairs with ``low`` < eigenvalue < ``high`` besides the ``known`` eigenvectors."""
    width = min(len(matrix) - known.shape[1], 2 * inside + SPARE)
    basis = np.random.default_rng(known.shape[1]).standard_normal((len(matrix), width))
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (nodes + 1))
    centre, radius, one = (low + high) / 2, (high - low) / 2, np.eye(len(matrix))
    tolerance = 8 * np.finfo(float).eps * len(matrix) * np.abs(matrix).max()
    last = np.inf
    for _ in range(MAX_ROUNDS):
        total = np.zeros((len(matrix), width))
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * one - matrix, basis)
            total += weight / 2 * (radius * turn * solved).real
        basis, _ = np.linalg.qr(total - known @ (known.T @ total))
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        own = (values > low) & (values < high)
        error = np.abs(matrix @ basis[:, own] - basis[:, own] * values[own]).max(initial=0)
        if own.sum() == inside and (error <= tolerance / 64 or error <= tolerance and error >= last / 2):
            return values[own], basis[:, own]
        last = error
    raise ArithmeticError(f"{inside} eigenvalues lie between {low} and {high}, but {own.sum()} were found")


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    The sign of each vector is such that its entry of largest size is positive.
    """
    count = min(count, len(matrix))
    if not count or not np.abs(matrix).max():
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    scale = np.abs(matrix).max()
    scaled = (matrix + matrix.T) / 2 / scale
    parts = tridiagonal(scaled)
    values, vectors = np.zeros(0), np.zeros((len(matrix), 0))
    for low, high in _contours(_located(*parts), count):
        inside = int(count_above(*parts, np.array([low]))[0]) - len(values)
        more, found = _inside(scaled, low, high, inside, vectors)
        values, vectors = np.append(values, more), np.hstack([vectors, found])
    order = np.argsort(-values, kind="stable")[:count]
    vectors = vectors[:, order]
    return values[order] * scale, vectors * np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(count)])
