"""Brute-force NumPy reference implementations for validating the distributed algorithms."""

from __future__ import annotations

import numpy as np


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(
        sum(
            (left[:, None, axis] - right[None, :, axis]) ** 2
            for axis in range(left.shape[1])
        )
    )


def scale_rfm(rfm: np.ndarray) -> np.ndarray:
    features = np.column_stack([rfm[:, 0], np.log1p(rfm[:, 1:])])
    q25, q50, q75 = np.percentile(features, [25, 50, 75], axis=0)
    return (features - q50) / np.where(q75 > q25, q75 - q25, 1.0)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def squared_error(points: np.ndarray, labels: np.ndarray) -> float:
    cluster_idx = np.unique(labels, return_inverse=True)[1]
    return float(((points - cluster_means(points, labels)[cluster_idx]) ** 2).sum())


def run_lloyd(
    points: np.ndarray, centers: np.ndarray, tolerance: float = 0.0
) -> tuple[np.ndarray, np.ndarray, int]:
    """Run Lloyd's algorithm and return the final centers, last assigned labels and iteration count."""
    for iteration in range(1, 301):
        labels = distances(points, centers).argmin(axis=1)
        prev_centers = centers
        centers = prev_centers.copy()
        centers[np.unique(labels)] = cluster_means(points, labels)
        if ((centers - prev_centers) ** 2).sum() <= tolerance:
            break
    return centers, labels, iteration


def best_kmeans(points: np.ndarray, k: int, n_starts: int = 10) -> np.ndarray:
    rng, results = np.random.default_rng(0), []
    for _ in range(n_starts):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            sq_distances = distances(points, centers).min(axis=1) ** 2
            centers = np.vstack(
                [centers, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        results.append(run_lloyd(points, centers)[1])
    return min(results, key=lambda labels: squared_error(points, labels))


def mixture_m_step(
    points: np.ndarray, responsibilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    means = [
        np.average(points, axis=0, weights=point_weights)
        for point_weights in responsibilities.T
    ]
    covariances = [
        np.cov(points.T, aweights=point_weights, bias=True) + 1e-6 * np.eye(3)
        for point_weights in responsibilities.T
    ]
    return responsibilities.mean(axis=0), np.array(means), np.array(covariances)


def mixture_e_step(
    points: np.ndarray, weights, means, covariances
) -> tuple[float, np.ndarray]:
    """Return the total log-likelihood and the component responsibilities for each point."""
    log_probs = []
    for weight, mean, covariance in zip(
        weights, means, np.reshape(covariances, (-1, 3, 3))
    ):
        centered = points - mean
        sq_mahalanobis = (centered * np.linalg.solve(covariance, centered.T).T).sum(
            axis=1
        )
        log_probs.append(
            np.log(weight)
            - (sq_mahalanobis + np.linalg.slogdet(2 * np.pi * covariance)[1]) / 2
        )
    log_likelihoods = np.logaddexp.reduce(log_probs, axis=0)
    return float(log_likelihoods.sum()), np.exp(log_probs - log_likelihoods).T


def ward_merges(points: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """Return the greedy Ward merge sequence as (left row, right row, left size, right size, height) tuples."""
    means = points.astype(float)
    sizes = np.ones(len(points))
    merges = []

    def compute_merge_costs(row: int) -> np.ndarray:
        costs = (
            sizes[row]
            * sizes
            / (sizes[row] + sizes)
            * ((means - means[row]) ** 2).sum(axis=1)
        )
        return np.where((sizes > 0) & (np.arange(len(sizes)) != row), costs, np.inf)

    costs = np.array([compute_merge_costs(row) for row in range(len(points))])
    while len(merges) < len(points) - 1:
        left, right = divmod(int(costs.argmin()), len(points))
        merges.append(
            (
                left,
                right,
                int(sizes[left]),
                int(sizes[right]),
                float(np.sqrt(2 * costs[left, right])),
            )
        )
        means[left] += (
            (means[right] - means[left]) * sizes[right] / (sizes[left] + sizes[right])
        )
        sizes[left], sizes[right] = sizes[left] + sizes[right], 0
        costs[right] = costs[:, right] = np.inf
        costs[left] = costs[:, left] = compute_merge_costs(left)
    return merges


def cut_dendrogram(merges: list, k: int) -> np.ndarray:
    labels = np.arange(len(merges) + 1)
    for left, right, *_ in merges[: len(labels) - k]:
        labels[labels == right] = left
    return np.unique(labels, return_inverse=True)[1]


def dbscan(
    points: np.ndarray, eps: float, min_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster label and neighbour count of each point."""
    adjacency = distances(points, points) <= eps
    counts = adjacency.sum(axis=1)
    labels = np.full(len(points), -1)
    for seed in np.flatnonzero(counts >= min_points):
        frontier = [seed] if labels[seed] < 0 else []
        cluster = labels.max() + 1
        while len(frontier):
            reached = adjacency[frontier].any(axis=0) & (labels < 0)
            labels[reached] = cluster
            frontier = np.flatnonzero(reached & (counts >= min_points))
    return labels, counts


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_member = labels[:, None] == np.unique(labels)
    dist_sums = distances(points, points) @ is_member
    sizes = is_member.sum(axis=0)
    cluster_size = is_member @ sizes
    intra_dist = dist_sums[is_member] / np.maximum(cluster_size - 1, 1)
    inter_dist = np.where(is_member, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(
        cluster_size > 1,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0.0,
    )


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    means = cluster_means(points, labels)
    cluster_idx = np.unique(labels, return_inverse=True)[1]
    scatter = np.bincount(
        cluster_idx, np.linalg.norm(points - means[cluster_idx], axis=1)
    ) / np.bincount(cluster_idx)
    separation = distances(means, means)
    return float(
        ((scatter[:, None] + scatter) / np.where(separation > 0, separation, np.inf))
        .max(axis=1)
        .mean()
    )


def calinski_harabasz(points: np.ndarray, labels: np.ndarray) -> float:
    k = len(np.unique(labels))
    within_ss = squared_error(points, labels)
    between_ss = squared_error(points, np.zeros(len(points))) - within_ss
    return between_ss / (k - 1) / (within_ss / (len(points) - k)) if within_ss else 1.0
