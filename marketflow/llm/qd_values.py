"""Singular values and right singular vectors of a square matrix by qd algorithms.

Householder reflections make the matrix bidiagonal. The shifted qd algorithm (dqds) finds the
squares of its singular values: all steps are sums and products of positive numbers, so small
values come out as accurately as large ones. A twisted factorisation at each of them then gives
its vector: elimination runs from both ends and meets where the vector is largest.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny
#: Squared values closer than this, relative to their size, have their vectors made orthogonal.
_CLOSE = 1e-3


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, upper diagonal b, and the orthogonal V with matrix = U B V^T for some orthogonal U."""
    m = np.array(matrix, float)
    n = len(m)
    right = np.eye(n)
    for k in range(n):
        _reflect(m[k:, k:])
        if k + 2 < n:
            v = _reflect(m[k:, k + 1 :].T)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ v, 2 * v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), right


def _reflect(m: np.ndarray) -> np.ndarray:
    """Mirror the columns of m so that the first one has only a first entry. Returns the unit normal of the mirror."""
    v = m[:, 0].copy()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    size = np.linalg.norm(v)
    if size > 0:
        v /= size
        m -= np.outer(2 * v, v @ m)
    m[1:, 0] = 0
    return v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int, float]:
    """One qd transform. Also returns the first place where the shift was too large (else -1), and the excess."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(e)):
        if d < 0:
            return q, e, i, d
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    if d < 0:
        return q, e, len(e), d
    return [*new_q, d], new_e, -1, d


def squared_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, in falling order."""
    found: list[float] = []
    blocks = [([float(x) ** 2 for x in a], [float(x) ** 2 for x in b], 0.0)]
    while blocks:
        q, e, total = blocks.pop()  # total: shifts taken off so far
        while q:
            n = len(q)
            cut = next((i for i in range(n - 2, -1, -1) if e[i] <= _EPS**2 * (total + max(q[i], q[i + 1])) or e[i] < _TINY), None)
            if n == 1:
                found.append(total + q.pop())
            elif cut is not None:
                blocks.append((q[: cut + 1], e[:cut], total))
                q, e = q[cut + 1 :], e[cut + 1 :]
            elif n == 2:
                # The two eigenvalues of [[q0 + e0, r], [r, q1]] with r^2 = e0 * q1.
                large = (q[0] + e[0] + q[1] + ((q[0] + e[0] - q[1]) ** 2 + 4 * e[0] * q[1]) ** 0.5) / 2
                found += [total + large, total + (q[0] * (q[1] / large) if large else 0.0)]
                q = []
            else:
                if 1.5 * q[0] < q[-1]:  # begin at the large end
                    q, e = _flip(q, e)
                x, y, r2 = q[-2] + e[-2], q[-1] + e[-1], e[-1] * q[-2]
                half = (x - y) / 2
                far = abs(half) + (half * half + r2) ** 0.5
                shift = max(0.0, y - (r2 / far if half > 0 else far)) if far else 0.0
                for _ in range(4):
                    new_q, new_e, bad, excess = _step(q, e, shift)
                    if bad < 0:
                        break
                    shift = max(0.0, (shift + excess) * (1 - 4 * _EPS)) if bad == n - 1 else shift / 4
                else:
                    shift = 0.0
                    new_q, new_e, _, _ = _step(q, e, shift)
                q, e, total = new_q, new_e, total + shift
    return np.array(sorted(found, reverse=True))


def _flip(q: list[float], e: list[float]) -> tuple[list[float], list[float]]:
    """The same values from a matrix whose entries are in reverse order."""
    # q and e in turn are the pivots of a tridiagonal matrix; reversed, they belong to its mirror image.
    both = [q[0]]
    for x, y in zip(e, q[1:]):
        both += [x, y]
    both.reverse()
    return both[::2], both[1::2]


class _Twisted:
    """Factorisation of B^T B - value from both ends, meeting at the smallest pivot."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        n = len(a)
        d, low = (a * a).tolist(), (b / a[:-1]).tolist()
        self.down, self.up = [0.0] * n, [0.0] * n  # multipliers
        self.top, self.bottom = [0.0] * n, [0.0] * n  # pivots
        s, p = [-value] * n, [0.0] * n
        least = _EPS**2 * value or _TINY
        apart = lambda pivot: pivot if abs(pivot) > least else least
        for i in range(n - 1):
            self.top[i] = apart(s[i] + d[i])
            self.down[i] = d[i] * low[i] / self.top[i]
            s[i + 1] = self.down[i] * low[i] * s[i] - value
        p[-1] = d[-1] - value
        for i in range(n - 2, -1, -1):
            self.bottom[i + 1] = apart(d[i] * low[i] ** 2 + p[i + 1])
            ratio = d[i] / self.bottom[i + 1]
            self.up[i] = low[i] * ratio
            p[i] = p[i + 1] * ratio - value
        pivots = np.abs(np.array(s) + np.array(p) + value)
        self.at = int(np.nanargmin(pivots))
        self.pivot = apart(s[self.at] + p[self.at] + value)

    def vector(self) -> np.ndarray:
        z = np.zeros(len(self.top))
        z[self.at] = 1.0
        self._spread(z)
        return z / np.linalg.norm(z)

    def _spread(self, z: np.ndarray) -> None:
        for i in range(self.at - 1, -1, -1):
            z[i] -= self.down[i] * z[i + 1]
        for i in range(self.at, len(z) - 1):
            z[i + 1] -= self.up[i] * z[i]

    def solve(self, y: np.ndarray) -> np.ndarray:
        """x with (B^T B - value) x = y."""
        x, at = y.copy(), self.at
        for i in range(at):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(len(x) - 2, at - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x[:at] /= self.top[:at]
        x[at + 1 :] /= self.bottom[at + 1 :]
        x[at] /= self.pivot
        self._spread(x)
        return x


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A column for each of the largest squared singular values: its right singular vector."""
    n = len(a)
    scale = max(np.abs(a).max(), np.abs(b).max() if n > 1 else 0.0) or 1.0
    a = np.where(np.abs(a) < _EPS**2 * scale, _EPS**2 * scale, a)
    # Where b vanishes the matrix falls apart, and each part has vectors of its own.
    ends = [0, *(np.flatnonzero(np.abs(b) <= _EPS * np.minimum(np.abs(a[:-1]), np.abs(a[1:]))) + 1).tolist(), n]
    of_parts = [(value, start, end) for start, end in zip(ends, ends[1:]) for value in squared_values(a[start:end], b[start : end - 1])]
    of_parts.sort(key=lambda part: -part[0])
    out = np.zeros((n, len(values)))
    rng = np.random.default_rng(0)
    for k, (value, start, end) in enumerate(of_parts[: len(values)]):
        part = _Twisted(a[start:end], b[start : end - 1], value)
        x = part.vector()
        near = [j for j in range(k) if of_parts[j][1] == start and of_parts[j][0] - value < _CLOSE * of_parts[j][0]]
        others = out[start:end, near]
        x -= others @ (others.T @ x)
        for _ in range(3):
            if np.linalg.norm(x) < 1e-3:  # the same vector as before: begin elsewhere
                x = rng.standard_normal(end - start)
            x = part.solve(x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= others @ (others.T @ x)
        x /= np.linalg.norm(x)
        out[start:end, k] = x
    return out


def principal_axes(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, at most so many, and their right vectors as columns.

    Values that are zero but for rounding are left out.
    """
    a, b, right = bidiagonal(matrix)
    values = squared_values(a, b)
    values = values[: int((values > (len(a) * _EPS) ** 2 * values[0]).sum())][:most] if len(values) and values[0] > 0 else values[:0]
    return values, right @ right_vectors(a, b, values) if len(values) else np.zeros((len(a), 0))
