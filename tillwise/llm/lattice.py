"""Locality-sensitive hashing of unit vectors onto products of E8 lattices.

E8 is the densest lattice packing in eight dimensions, so its Voronoi cells are nearly spherical and
separate nearby vectors less often than the rectangular cells of standard random projection hashing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from tillwise.llm.batches import pair_hash


def minimal_vectors() -> np.ndarray:
    """Return the 240 minimal vectors of E8: the offsets from a lattice point to its nearest neighbours."""
    integer_vectors = [
        vector for vector in product((-1, 0, 1), repeat=8) if vector.count(0) == 6
    ]
    half_integer_vectors = [
        vector for vector in product((-0.5, 0.5), repeat=8) if sum(vector) % 2 == 0
    ]
    return np.array(integer_vectors + half_integer_vectors)


_NEIGHBOUR_OFFSETS = minimal_vectors()


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to whole numbers and, if their sum is odd, round the least certain one the other way."""
    rounded = np.rint(points)
    error = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(error[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.copysign(1, error[odd_rows, max_error_cols])
    return rounded


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each row of eight coordinates (Conway and Sloane, 1982)."""
    integer_points = _nearest_with_even_sum(points)
    half_integer_points = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer_points) ** 2).sum(axis=1) <= (
        (points - half_integer_points) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer_points, half_integer_points)


def _to_integer_coordinates(points: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64).view(np.uint64)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH parameters. The defaults miss about one in 70,000 pairs exactly at the similarity threshold.

    Attributes:
        tables: Number of hash tables, each with an independent random projection.
        blocks: Number of E8 lattices concatenated per table; each makes random collisions about 200 times rarer.
        probes: Number of nearest neighbouring cells to probe in addition to a vector's own cell.
        blur: Typical projected distance along each lattice axis for a pair at the threshold.
        seed: Random seed for the projections.
    """

    tables: int = 8
    blocks: int = 3
    probes: int = 4
    blur: float = 0.11
    seed: int = 0

    def cells(
        self, unit_vectors: np.ndarray, groups: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return the keys of the cells probed for each unit vector. Vectors in different ``groups`` share no keys."""
        rng = np.random.default_rng(self.seed)
        scale = self.blur / math.sqrt(max(2 - 2 * threshold, 1e-12))
        keys = []
        for _ in range(self.tables):
            projection = rng.normal(0, scale, (unit_vectors.shape[1], 8 * self.blocks))
            projected = (
                unit_vectors @ projection + rng.uniform(0, 2, 8 * self.blocks)
            ).reshape(-1, 8)
            # Keys are linear in the coordinates, so a neighbour's key is the base key plus a known offset.
            coefficients = rng.integers(0, 2**64, (self.blocks, 8), np.uint64)
            lattice_points = nearest_e8(projected)
            base_keys = _to_integer_coordinates(lattice_points).reshape(
                len(unit_vectors), -1
            ) @ coefficients.reshape(-1, 1)
            probe_scores = (
                (projected - lattice_points) @ _NEIGHBOUR_OFFSETS.T
            ).reshape(len(unit_vectors), -1)
            probe_idx = np.argpartition(-probe_scores, self.probes, axis=1)[
                :, : self.probes
            ]
            keys += (
                base_keys,
                base_keys
                + (
                    coefficients @ _to_integer_coordinates(_NEIGHBOUR_OFFSETS).T
                ).ravel()[probe_idx],
            )
        return pair_hash(np.hstack(keys), groups[:, None]).view(np.int64)
