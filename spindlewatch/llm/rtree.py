"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into buckets, and each set is represented by its vector of token counts per bucket. The overlap of
two sets is at most the sum of their element-wise minima, and a node's bounding box bounds that sum for its subtree
(Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

import numpy as np

FANOUT = 8


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return whether this overlap gives a Jaccard similarity of at least ``min_percent``, using integer arithmetic."""
    return 100 * overlap >= min_percent * (size_sum - overlap)


class CountTree:
    """A bulk-loaded R-tree over ``counts``, one point per set, with the set ``sizes`` as an extra dimension.

    Each node stores only the bounding box corner that bounds similarity: the maximum counts and the minimum size.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self._order = _packing_order(
            np.column_stack([counts, sizes]), np.arange(len(counts))
        )
        self._levels = [(counts[self._order], sizes[self._order])]
        while len(self._levels[0][1]) > FANOUT:
            max_counts, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            self._levels.insert(
                0,
                (
                    np.maximum.reduceat(max_counts, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def candidates(self, counts: np.ndarray, size: int, min_percent: int) -> np.ndarray:
        """Return the indices of all sets whose similarity to the query set could reach ``min_percent``."""
        nodes = np.zeros(1, np.int64)
        for max_counts, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(min_sizes)]
            bounds = np.minimum(max_counts[nodes], counts).sum(axis=1, dtype=np.int64)
            nodes = nodes[
                meets_jaccard_threshold(
                    bounds, size + np.maximum(min_sizes[nodes], bounds), min_percent
                )
            ]
        return self._order[nodes]


def _packing_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` so that each subtree is contiguous, splitting recursively along the widest dimension."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    stride = FANOUT
    while stride * FANOUT < len(indices):
        stride *= FANOUT
    return np.concatenate(
        [
            _packing_order(points, indices[i : i + stride])
            for i in range(0, len(indices), stride)
        ]
    )
