"""A balanced, low-dimensional kd-tree with incremental search (Hjaltason and Samet, 1999).

All distances are squared. Node 1 is the root, and node ``n`` has children ``2n`` and ``2n+1``.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np

INITIAL_STEP_SIZE = 16
MAX_STEP_SIZE = 1024


def required_depth(num_rows: int, leaf_size: int) -> int:
    """Return the minimum depth that splits ``num_rows`` into leaves of at most ``leaf_size``."""
    return math.ceil(math.log2(max(num_rows / leaf_size, 1)))


class KdTree:
    """Splits ``points`` to the given ``depth``, at the median of each node's max-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self.leaves = 2**depth
        self._points = points
        self._depth = depth
        self._axis = np.zeros(self.leaves, np.intp)
        self._cut = np.zeros(self.leaves)
        self._low = np.full((2 * self.leaves, points.shape[1]), -np.inf)
        self._high = -self._low
        self._members = {1: np.arange(len(points))}
        for node in range(1, self.leaves):
            self._split(node)

    def leaf_of(self, point: np.ndarray) -> int:
        node = 1
        for _ in range(self._depth):
            node = 2 * node + int(point[self._axis[node]] >= self._cut[node])
        return node

    def leaves_within(self, point: np.ndarray, radius: float) -> list[int]:
        """Return the leaves whose bounding box is within ``radius`` of ``point``."""
        nodes = np.array([1])
        for _ in range(self._depth):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = nodes[self._gaps(point, nodes) <= radius]
        return nodes.tolist()

    def nearest_first(
        self, point: np.ndarray, get_radius: Callable[[], float]
    ) -> Iterator[np.ndarray]:
        """Yield growing batches of point indices in ascending order of distance from ``point``.

        Stops when the next point lies beyond ``get_radius()``, which may shrink between batches.
        """
        leaf_distances = self._gaps(point, np.arange(self.leaves, 2 * self.leaves))
        leaf_order = np.argsort(leaf_distances)
        lower_bounds = np.append(leaf_distances[leaf_order], np.inf)
        candidates = np.empty(0, np.intp)
        distances = np.empty(0)
        num_visited = 0
        batch_size = INITIAL_STEP_SIZE
        while num_visited < self.leaves and lower_bounds[num_visited] <= get_radius():
            leaves = leaf_order[num_visited : 2 * num_visited + 1] + self.leaves
            num_visited += len(leaves)
            new_candidates = np.concatenate([self._members[leaf] for leaf in leaves])
            offsets = self._points.take(new_candidates, axis=0) - point
            candidates = np.append(candidates, new_candidates)
            distances = np.append(distances, np.einsum("ij,ij->i", offsets, offsets))

            ready = np.flatnonzero(
                distances <= min(lower_bounds[num_visited], get_radius())
            )
            ready = ready[np.argsort(distances[ready])]
            while len(
                batch := ready[:batch_size][
                    distances[ready[:batch_size]] <= get_radius()
                ]
            ):
                yield candidates[batch]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, MAX_STEP_SIZE)
            is_pending = (distances > lower_bounds[num_visited]) & (
                distances <= get_radius()
            )
            candidates = candidates[is_pending]
            distances = distances[is_pending]

    def _split(self, node: int) -> None:
        members = self._members.pop(node)
        points = self._points[members]
        left = 2 * node
        right = 2 * node + 1
        if len(members):
            axis = points.var(axis=0).argmax()
            split_value = np.median(points[:, axis])
        else:
            axis = 0
            split_value = np.clip(0, self._low[node, 0], self._high[node, 0])
        self._axis[node], self._cut[node] = axis, split_value
        self._low[[left, right]], self._high[[left, right]] = (
            self._low[node],
            self._high[node],
        )
        self._high[left, axis] = self._low[right, axis] = split_value
        left_mask = points[:, axis] < split_value
        self._members[left], self._members[right] = (
            members[left_mask],
            members[~left_mask],
        )

    def _gaps(self, point: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return ((np.clip(point, self._low[nodes], self._high[nodes]) - point) ** 2).sum(
            axis=1
        )
