"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of a shifted matrix has the eigenvalues 1 and -1: it tells the
directions in which the matrix stretches more than the shift from those in which
it stretches less. Projecting on both sides gives two smaller matrices, which are
split in the same way until single directions are left. The polar factor comes
from dynamically weighted Halley steps in their QR form, which need no inverse
and converge within a few steps for any matrix.
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(np.float64).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    least = _EPSILON / size
    for _ in range(12):
        gamma = np.cbrt(4 * (1 - least ** 2) / least ** 4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(8 - 4 * gamma + 8 * (2 - least ** 2) / (least ** 2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))[0]
        step = b / c * factor + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        step = (step + step.T) / 2
        moved = np.abs(step - factor).max()
        factor = step
        least = min(1.0, least * (a + b * least ** 2) / (1 + c * least ** 2))
        if moved < 1e-14 * size or least == 1 and moved < 1e-8:
            break
    return factor


def _split(matrix: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the directions above and below a shift; None if all eigenvalues are equal."""
    size = len(matrix)
    middle = np.trace(matrix) / size
    spread = np.linalg.norm(matrix - middle * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * _EPSILON * max(abs(middle), np.abs(matrix).max()):
        return None
    # The mean lies between the smallest and the largest eigenvalue. It may be one itself: then move a little.
    for move in (0, 0.03, -0.03, 0.11, -0.11, 0.23, -0.23):
        factor = polar_factor(matrix - (middle + move * spread) * np.eye(size))
        above = round((size + np.trace(factor)) / 2)
        if 0 < above < size and np.abs(factor @ factor - np.eye(size)).max() < 1e-10:
            break
    else:
        return None
    up, down = (np.eye(size) + factor) / 2, (np.eye(size) - factor) / 2
    basis = np.hstack([up @ rng.standard_normal((size, above)), down @ rng.standard_normal((size, size - above))])
    for _ in range(2):
        basis = np.linalg.qr(np.hstack([up @ basis[:, :above], down @ basis[:, above:]]))[0]
    return basis[:, :above], basis[:, above:]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues from the largest down and, as columns, their unit eigenvectors."""
    rng = np.random.default_rng(0)
    found = []
    open_parts = [np.eye(len(matrix))]
    while open_parts:
        basis = open_parts.pop()
        part = basis.T @ matrix @ basis
        halves = _split((part + part.T) / 2, rng) if len(part) > 1 else None
        if halves:
            open_parts += [basis @ half for half in halves]
        else:
            found.append(basis)
    vectors = np.hstack(found)
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
