"""Clustering parameters that an analyst tunes based on the diagnostics."""

from __future__ import annotations

from dataclasses import dataclass

KMEANS, WARD, DBSCAN, MIXTURE = ALGORITHMS = (
    "K-Means",
    "Agglomerative",
    "DBSCAN",
    "GMM",
)


@dataclass(frozen=True)
class Settings:
    """Clustering configuration.

    Attributes:
        kmeans_k, ward_k, mixture_k: Number of clusters per algorithm; see the sweeps and the dendrogram.
        eps, min_points: DBSCAN radius and minimum customers within it for a core point; see the k-distance curve.
        min_k, max_k: Inclusive range of cluster counts to sweep.
        algorithm: Algorithm whose clusters become the named segments.
        exact_ward: If False, build an approximate Ward tree that avoids shuffling the customers.
        seed: Random seed for initialization and dendrogram sampling.
        dendrogram_size: Number of customers sampled for the dendrogram.
        top_n: Number of countries in a revenue ranking.
    """

    kmeans_k: int = 3
    ward_k: int = 3
    mixture_k: int = 3
    eps: float = 0.3
    min_points: int = 10
    min_k: int = 2
    max_k: int = 8
    algorithm: str = KMEANS
    exact_ward: bool = True
    seed: int = 42
    dendrogram_size: int = 500
    top_n: int = 10

    def __post_init__(self) -> None:
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"algorithm must be one of {', '.join(ALGORITHMS)}, not {self.algorithm!r}"
            )
        for name in (
            "kmeans_k",
            "ward_k",
            "mixture_k",
            "eps",
            "min_points",
            "dendrogram_size",
            "top_n",
        ):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be positive")
        if not 2 <= self.min_k <= self.max_k:
            raise ValueError("min_k must be at least 2 and at most max_k")

    @property
    def sweep(self) -> range:
        """The range of cluster counts evaluated by the diagnostics."""
        return range(self.min_k, self.max_k + 1)


DEFAULTS = Settings()
