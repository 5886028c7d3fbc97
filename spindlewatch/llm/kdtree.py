"""A kd-tree for batched, incremental nearest-neighbour search."""

from collections.abc import Iterator

import numpy as np

# Each search round extends the squared radius to this multiple of the squared distance to the nearest unvisited node.
SEARCH_GROWTH_FACTOR = 2.0


class KdTree:
    """A balanced kd-tree over ``points`` that splits each node at the median of its widest dimension.

    Node n has children 2n and 2n + 1. ``order`` holds the point indices sorted by leaf, so each leaf is a slice of it.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaf_count = 1 << max(0, (len(points) // leaf_size).bit_length() - 1)
        self._lower, self._upper = np.zeros((2, 2 * self.leaf_count, points.shape[1]))
        self._axes, self._cuts = np.zeros(self.leaf_count, int), np.zeros(
            self.leaf_count
        )
        self._members = {1: slice(0, len(points))}
        self.order = np.arange(len(points))
        for node in range(1, 2 * self.leaf_count):
            span = self._members[node]
            node_points = points[self.order[span]]
            self._lower[node], self._upper[node] = node_points.min(
                axis=0
            ), node_points.max(axis=0)
            if node < self.leaf_count:
                split_axis = (self._upper[node] - self._lower[node]).argmax()
                mid = span.start + len(node_points) // 2
                self.order[span] = self.order[span][
                    np.argsort(node_points[:, split_axis], kind="stable")
                ]
                self._axes[node], self._cuts[node] = (
                    split_axis,
                    points[self.order[mid], split_axis],
                )
                self._members |= {
                    2 * node: slice(span.start, mid),
                    2 * node + 1: slice(mid, span.stop),
                }

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the leaf each point falls into. The points need not be in the tree."""
        nodes = np.ones(len(points), np.int32)
        rows = np.arange(len(points))
        for _ in range(self.leaf_count.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] >= self._cuts[nodes])
        return nodes - self.leaf_count

    def enclose(self, leaves: np.ndarray, lower: np.ndarray, upper: np.ndarray) -> None:
        """Set the bounding boxes of ``leaves`` and mark the other leaves empty, to refit a tree built on a sample."""
        self._lower[:], self._upper[:] = np.inf, -np.inf
        self._lower[self.leaf_count + leaves], self._upper[self.leaf_count + leaves] = (
            lower,
            upper,
        )
        for node in reversed(range(1, self.leaf_count)):
            children = slice(2 * node, 2 * node + 2)
            self._lower[node], self._upper[node] = self._lower[children].min(
                axis=0
            ), self._upper[children].max(axis=0)

    def leaves_within(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) index pairs, sorted by query, for bounding boxes within each query's squared radius."""
        query_idx = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int32)
        for _ in range(self.leaf_count.bit_length() - 1):
            query_idx = np.repeat(query_idx, 2)
            nodes = (2 * nodes[:, None] + np.int32([0, 1])).ravel()
            in_range = (
                self._squared_gaps(queries[query_idx], nodes) <= sq_radii[query_idx]
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
        return query_idx, nodes - self.leaf_count

    def waves(
        self, queries: np.ndarray, sq_radii: np.ndarray
    ) -> Iterator[list[tuple[slice, np.ndarray]]]:
        """Run a best-first search, yielding the (leaf slice, query indices) pairs to visit in each round.

        A query finishes when no bounding box remains within its squared radius. The caller may reduce ``sq_radii``
        in place between rounds.
        """
        query_idx = np.arange(len(queries))
        nodes = np.ones(len(queries), np.int64)
        sq_dists = np.zeros(len(queries))
        while (in_range := sq_dists <= sq_radii[query_idx]).any():
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
            sq_dists = sq_dists[in_range]
            round_sq_radii = sq_radii.copy()
            np.minimum.at(round_sq_radii, query_idx, SEARCH_GROWTH_FACTOR * sq_dists)
            while (
                expand := (sq_dists <= round_sq_radii[query_idx])
                & (nodes < self.leaf_count)
            ).any():
                child_query_idx = np.repeat(query_idx[expand], 2)
                children = (2 * nodes[expand, None] + [0, 1]).ravel()
                query_idx = np.append(query_idx[~expand], child_query_idx)
                nodes = np.append(nodes[~expand], children)
                sq_dists = np.append(
                    sq_dists[~expand],
                    self._squared_gaps(queries[child_query_idx], children),
                )
            visit = sq_dists <= round_sq_radii[query_idx]
            if visit.any():
                leaves, leaf_query_idx = nodes[visit], query_idx[visit]
                yield [
                    (self._members[leaf], leaf_query_idx[leaves == leaf])
                    for leaf in np.unique(leaves)
                ]
            query_idx = query_idx[~visit]
            nodes = nodes[~visit]
            sq_dists = sq_dists[~visit]

    def _squared_gaps(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        deltas = queries - np.clip(queries, self._lower[nodes], self._upper[nodes])
        return np.einsum("ij,ij->i", deltas, deltas)
