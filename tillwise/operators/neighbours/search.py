"""In-memory nearest-neighbour search within a single tile; Spark partitions the points into tiles.

Neighbour lists and Ward's method share this search. Each point has an inverse weight, and the cost
of a pair is its squared distance divided by the sum of the two inverse weights. With an inverse
weight of 1 / cluster size, this is the increase in squared error from merging the two clusters.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tillwise.functions.arrays import squared_distance_to_box, squared_norm

_LEAF_SIZE = 12
# Limits the size of intermediate arrays and keeps query indices within int16, which sorts fastest.
_QUERY_BATCH_SIZE = 2048

# Takes equal-length arrays of row and node indices; returns a mask of the rows that should visit their node.
NodePredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_matching_leaves(
    child: np.ndarray, n_rows: int, predicate: NodePredicate
) -> tuple[np.ndarray, np.ndarray]:
    """Return all ``(rows, leaves)`` for which ``predicate`` holds from the root of a binary tree to the leaf.

    A node's children are ``child[node]`` and ``child[node] + 1``; ``child`` is 0 at a leaf.
    """
    rows = np.arange(n_rows)
    nodes = np.zeros(n_rows, dtype=np.int64)
    matches = [(rows[:0], nodes[:0])]
    while len(rows):
        mask = predicate(rows, nodes)
        left_child = child[nodes]
        leaf_idx = np.flatnonzero(mask & (left_child == 0))
        branch_idx = np.flatnonzero(mask & (left_child > 0))
        matches.append((rows[leaf_idx], nodes[leaf_idx]))
        rows = np.tile(rows[branch_idx], 2)
        nodes = np.append(left_child[branch_idx], left_child[branch_idx] + 1)
    rows, leaves = map(np.concatenate, zip(*matches))
    return rows, leaves


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.arange(sizes.sum()) + (starts + sizes - sizes.cumsum()).repeat(sizes)


class _KDTree:
    """A k-d tree. Each node is the minimum bounding box of a slice of ``order``, split on its longest axis.

    ``ease`` holds the points' inverse weights, and ``most_ease`` their maximum per node.
    """

    def __init__(self, points: np.ndarray, inv_weights: np.ndarray, leaf_points: int):
        self.points = points
        self.ease = inv_weights
        self.order = np.arange(len(points))
        starts = np.array([0])
        sizes = np.array([len(points)])
        n_nodes = 1
        levels = []
        while len(starts):
            positions = _concat_ranges(starts, sizes)
            offsets = sizes.cumsum() - sizes
            node = np.arange(len(sizes)).repeat(sizes)
            rows = self.order[positions]
            node_points = points.take(rows, axis=0)
            low = np.minimum.reduceat(node_points, offsets)
            high = np.maximum.reduceat(node_points, offsets)
            axis = (high - low).argmax(axis=1)
            split = (low + high)[np.arange(len(axis)), axis] / 2
            is_right = points[rows, axis[node]] > split[node]
            self.order[positions] = rows[np.argsort(2 * node + is_right)]

            n_left = np.bincount(node[~is_right], minlength=len(sizes))
            should_split = (sizes > leaf_points) & (n_left < sizes)
            child = np.where(should_split, n_nodes + 2 * should_split.cumsum() - 2, 0)
            levels.append(
                (
                    starts,
                    sizes,
                    low,
                    high,
                    np.maximum.reduceat(inv_weights[rows], offsets),
                    axis,
                    split,
                    child,
                )
            )
            starts = np.column_stack([starts, starts + n_left])[should_split].ravel()
            sizes = np.column_stack([n_left, sizes - n_left])[should_split].ravel()
            n_nodes += len(starts)
        node_arrays = map(np.concatenate, zip(*levels))
        (
            self.starts,
            self.sizes,
            self.low,
            self.high,
            self.most_ease,
            self.axis,
            self.cut,
            self.child,
        ) = node_arrays

    def _costs(
        self, queries: np.ndarray, inv_weights: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return squared_norm(self.points.take(rows, axis=0) - queries) / (
            inv_weights + self.ease[rows]
        )

    def bounds(
        self, queries: np.ndarray, inv_weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Return an upper bound on each query's ``k``-th lowest cost, using points near its leaf in ``order``."""
        nodes = np.zeros(len(queries), dtype=np.int64)
        rows = np.arange(len(queries))
        while len(rows := rows[self.child[nodes[rows]] > 0]):
            parents = nodes[rows]
            nodes[rows] = self.child[parents] + (
                queries[rows, self.axis[parents]] > self.cut[parents]
            )
        n_nearby = min(2 * k + _LEAF_SIZE, len(self.order))
        start = np.clip(
            self.starts[nodes] + (self.sizes[nodes] - n_nearby) // 2,
            0,
            len(self.order) - n_nearby,
        )
        nearby = self.order[start[:, None] + np.arange(n_nearby)]
        return np.sort(
            self._costs(queries[:, None], inv_weights[:, None], nearby), axis=1
        )[:, k - 1]

    def cheapest(
        self, queries: np.ndarray, inv_weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each query's ``k`` lowest-cost points, pruning nodes whose minimum cost exceeds its upper bound."""
        upper_bounds = self.bounds(queries, inv_weights, k)

        def is_within_bound(query_idx: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            box = self.low.take(nodes, axis=0), self.high.take(nodes, axis=0)
            min_costs = squared_distance_to_box(
                queries.take(query_idx, axis=0), *box
            ) / (inv_weights[query_idx] + self.most_ease[nodes])
            return min_costs <= upper_bounds[query_idx]

        query_idx, leaves = find_matching_leaves(
            self.child, len(queries), is_within_bound
        )
        query_idx, rows = (
            query_idx.repeat(self.sizes[leaves]),
            self.order[_concat_ranges(self.starts[leaves], self.sizes[leaves])],
        )
        costs = self._costs(
            queries.take(query_idx, axis=0), inv_weights[query_idx], rows
        )
        candidates = np.flatnonzero(costs <= upper_bounds[query_idx])
        candidates = candidates[
            np.lexsort(
                (
                    rows[candidates],
                    costs[candidates],
                    query_idx[candidates].astype(np.int16),
                )
            )
        ]
        top_k = candidates[
            query_idx[candidates].searchsorted(np.arange(len(queries)))[:, None]
            + np.arange(k)
        ]
        return rows[top_k], costs[top_k]


def find_lowest_cost_points(
    queries: np.ndarray,
    points: np.ndarray,
    k: int,
    query_inv_weights: np.ndarray,
    point_inv_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and costs of up to ``k`` lowest-cost points per query, sorted by cost, then index."""
    k = min(k, len(points))
    rows = np.zeros((len(queries), k), dtype=np.int64)
    costs = np.zeros((len(queries), k))
    if rows.size:
        # Use larger leaves when there are too few queries to amortise building a deep tree.
        tree = _KDTree(
            points,
            point_inv_weights,
            leaf_points=max(_LEAF_SIZE, len(points) // len(queries)),
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            rows[batch], costs[batch] = tree.cheapest(
                queries[batch], query_inv_weights[batch], k
            )
    return rows, costs


def find_nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and squared distances of each query's ``k`` nearest points, nearest first."""
    return find_lowest_cost_points(
        queries, points, k, np.ones(len(queries)), np.zeros(len(points))
    )


def compute_knn_distance_bounds(points: np.ndarray, k: int) -> np.ndarray:
    """Compute a cheap upper bound on each point's squared distance to its ``k``-th nearest point, counting itself."""
    if len(points) < k:
        return np.full(len(points), np.inf)
    tree = _KDTree(points, np.zeros(len(points)), _LEAF_SIZE)
    batches = np.array_split(points, 1 + len(points) // _QUERY_BATCH_SIZE)
    return np.concatenate(
        [tree.bounds(batch, np.ones(len(batch)), k) for batch in batches]
    )
