"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def finite_vectors(column: pa.Array, below: float = np.inf) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Vectors without NULL, NaN or infinite entries, by length: their row numbers and a matrix of doubles.

    NULL and empty vectors are left out, and so are those with an entry that isn't smaller than ``below`` in size.
    """
    column = column.cast(pa.large_list(pa.float64()))
    offsets = column.offsets.to_numpy()
    entries = column.values.to_numpy(zero_copy_only=False)
    lengths = np.where(column.is_valid().to_numpy(zero_copy_only=False), np.diff(offsets), 0)
    found = {}
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        matrix = entries[offsets[rows][:, None] + np.arange(length)]
        whole = (np.abs(matrix) < below).all(axis=1)
        if whole.any():
            found[int(length)] = rows[whole], matrix[whole]
    return found
