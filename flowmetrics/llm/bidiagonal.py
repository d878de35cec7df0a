"""Singular values and right singular vectors of a small square matrix, accurately.

The matrix becomes upper bidiagonal by Householder reflections. Quotient-difference
transforms with shifts (dqds) then find every singular value to high relative
accuracy, and a twisted factorisation gives the vector that belongs to one.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector v and a, so that x - 2 v (v . x) is (a, 0, ..., 0)."""
    size = np.linalg.norm(x)
    if size == 0:
        return np.zeros_like(x), 0.0
    v = x.copy()
    a = -np.copysign(size, x[0])
    v[0] -= a
    return v / np.linalg.norm(v), float(a)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right basis V of U^T ``matrix`` V."""
    a, n = np.array(matrix, float), len(matrix)
    basis, diagonal, above = np.eye(n), np.zeros(n), np.zeros(max(n - 1, 0))
    for k in range(n):
        v, diagonal[k] = _reflector(a[k:, k])
        a[k:, k + 1 :] -= 2 * np.outer(v, v @ a[k:, k + 1 :])
        if k + 1 < n:
            v, above[k] = _reflector(a[k, k + 1 :])
            a[k + 1 :, k + 1 :] -= 2 * np.outer(a[k + 1 :, k + 1 :] @ v, v)
            basis[:, k + 1 :] -= 2 * np.outer(basis[:, k + 1 :] @ v, v)
    return diagonal, above, basis


def _shifted(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds transform: new q and e, and the d values; it failed if the last d is negative.

    A transform that fails ends at the first negative d.
    """
    new_q, new_e, d = [], [], [q[0] - shift]
    for k, own in enumerate(e):
        if d[-1] < 0:
            break
        new_q.append(d[-1] + own)
        ratio = q[k + 1] / new_q[-1]
        new_e.append(own * ratio)
        d.append(d[-1] * ratio - shift)
    return [*new_q, d[-1]], new_e, d


def _least_of_last_two(q: list[float], e: list[float]) -> float:
    """Smaller eigenvalue of the trailing 2 x 2 block, an upper bound of the smallest one of all."""
    a, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
    half = (a + b) / 2
    root = np.hypot((a - b) / 2, np.sqrt(q[-2] * e[-1]))
    return max(0.0, float((a * b - q[-2] * e[-1]) / (half + root)))


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    largest = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if largest == 0:
        return np.zeros(len(diagonal))
    # Entries under the rounding error of the reduction count as that error, which keeps every q positive.
    floor = (_EPS * largest) ** 2
    waiting = [(np.maximum(diagonal**2, floor).tolist(), (above**2).tolist(), 0.0)]
    found = []
    while waiting:
        q, e, moved = waiting.pop()
        while len(q) > 1:
            small = [k for k in range(len(e)) if e[k] <= _EPS**2 * (moved + min(q[k], q[k + 1]))]
            if small:
                cut = small[-1] + 1
                waiting.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]
            shift = _least_of_last_two(q, e)
            new_q, new_e, d = _shifted(q, e, shift)
            if d[-1] < 0 and len(d) == len(q):
                shift = max(0.0, (shift + d[-1]) * (1 - 4 * _EPS))
                new_q, new_e, d = _shifted(q, e, shift)
            if d[-1] < 0:
                # Without a shift it cannot fail, and its d values bound the smallest eigenvalue from below.
                q, e, d = _shifted(q, e, 0.0)
                shift = (1 - 1e-12) / sum(1 / max(x, floor * _EPS) for x in d)
                new_q, new_e, d = _shifted(q, e, shift)
                if d[-1] < 0:
                    continue
            q, e, moved = [max(x, floor * _EPS) for x in new_q], new_e, moved + shift
        found += [moved + x for x in q]
    return np.sort(found)[::-1]


class _Twisted:
    """Factorisation of B^T B - value I that starts at both ends and meets where it is most singular."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float, scale: float):
        n, tiny = len(diagonal), _EPS**2 * scale
        sure = lambda x: x if abs(x) > tiny else np.copysign(tiny, x)
        d = np.maximum(diagonal**2, tiny)
        low = above * diagonal[:-1] / d[:-1]
        self.down, self.up, self.pivots = np.zeros(n), np.zeros(n), np.zeros(n)
        s, from_top = np.empty(n), np.empty(n)
        s[0] = -value
        for k in range(n - 1):
            from_top[k] = sure(s[k] + d[k])
            self.down[k] = d[k] * low[k] / from_top[k]
            s[k + 1] = self.down[k] * low[k] * s[k] - value
        p, from_end = np.empty(n), np.empty(n)
        p[-1] = d[-1] - value
        for k in range(n - 2, -1, -1):
            p[k + 1] = sure(p[k + 1])
            from_end[k + 1] = sure(d[k] * low[k] ** 2 + p[k + 1])
            ratio = d[k] / from_end[k + 1]
            self.up[k] = low[k] * ratio
            p[k] = p[k + 1] * ratio - value
        meets = s + p + value
        self.at = r = int(np.abs(meets).argmin())
        self.pivots[:r], self.pivots[r], self.pivots[r + 1 :] = from_top[:r], sure(meets[r]), from_end[r + 1 :]

    def solve(self, b: np.ndarray) -> np.ndarray:
        y, r, n = b.copy(), self.at, len(b)
        for k in range(r):
            y[k + 1] -= self.down[k] * y[k]
        for k in range(n - 2, r - 1, -1):
            y[k] -= self.up[k] * y[k + 1]
        y /= self.pivots
        for k in range(r - 1, -1, -1):
            y[k] -= self.down[k] * y[k + 1]
        for k in range(r, n - 1):
            y[k + 1] -= self.up[k] * y[k]
        return y / np.linalg.norm(y)


def right_vectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``matrix``, largest first, and the right vectors of the first ``count`` as columns.

    Vectors of values that are equal or nearly so are an orthonormal basis of their common space.
    """
    diagonal, above, basis = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    found = np.eye(len(values), min(count, len(values)))
    if not values.any():
        return values, found
    random = np.random.Generator(np.random.PCG64(1))
    for i in range(found.shape[1]):
        near = found[:, :i][:, np.abs(values[:i] - values[i]) <= 1e-3 * values[0]]
        twisted = _Twisted(diagonal, above, values[i], values[0])
        start = np.zeros(len(values))
        start[twisted.at] = 1
        z = twisted.solve(start)
        if near.size:
            z = random.standard_normal(len(values))
            for _ in range(4):
                z = twisted.solve(z - near @ (near.T @ z))
            for _ in range(2):
                z -= near @ (near.T @ z)
                z /= np.linalg.norm(z)
        found[:, i] = z
    return values, basis @ found
