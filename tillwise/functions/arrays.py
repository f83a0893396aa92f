"""NumPy helpers for processing bounded batches of points inside Spark tasks."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tillwise.functions.geometry import AXES


def column(rows: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return an Arrow column as a NumPy array."""
    return rows.column(name).to_numpy(zero_copy_only=False)


def matrix(rows: pa.Table | pa.RecordBatch, names: Sequence[str] = AXES) -> np.ndarray:
    """Stack Arrow columns into a 2D array, using the coordinate columns by default."""
    return np.column_stack([column(rows, name) for name in names])


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the inverse indices; several times faster than ``np.unique``."""
    order = np.lexsort(rows.T[::-1])
    sorted_rows = rows[order]
    is_new = np.ones(len(rows), dtype=bool)
    inverse = np.empty_like(order)
    is_new[1:] = (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)
    inverse[order] = is_new.cumsum() - 1
    return sorted_rows[is_new], inverse


def squared_norm(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norms of 3D vectors along the last axis."""
    squares = vectors * vectors
    return squares[..., 0] + squares[..., 1] + squares[..., 2]


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between two point sets, exactly symmetric and zero for equal points."""
    total = np.zeros((len(left), len(right)))
    for a, b in zip(left.T, np.ascontiguousarray(right.T)):
        diff = a[:, None] - b
        diff *= diff
        total += diff
    return total


def squared_distance_to_box(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each point's squared distance to an axis-aligned bounding box, or zero if it is inside."""
    return squared_norm(np.maximum(np.maximum(low - points, points - high), 0.0))


def resolve_roots(parent: np.ndarray) -> np.ndarray:
    """Return each node's root in a forest of parent pointers, where roots point to themselves."""
    while not np.array_equal(parent, grandparent := parent[parent]):
        parent = grandparent
    return parent
