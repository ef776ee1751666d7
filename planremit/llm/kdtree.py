"""A kd-tree for incremental nearest-neighbour search, yielding points by increasing distance."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from planremit.llm.arrays import sizes_to_bounds, concat_ranges


class KdTree:
    """Splits at the median of the highest-variance axis into at least `min_leaves` leaves.

    The leaves partition the whole space, so a tree fitted on a sample can assign any other point.
    """

    def __init__(self, points: np.ndarray, min_leaves: float) -> None:
        self._depth = math.ceil(math.log2(max(min_leaves, 1)))
        axes, thresholds = [], []
        nodes = [
            (
                points,
                np.full(points.shape[1], -np.inf),
                np.full(points.shape[1], np.inf),
            )
        ]
        for _ in range(self._depth):
            children = []
            for node_points, low, high in nodes:
                axis = int(node_points.var(axis=0).argmax()) if len(node_points) else 0
                threshold = (
                    np.median(node_points[:, axis])
                    if len(node_points)
                    else np.clip(0, low[0], high[0])
                )
                is_left = node_points[:, axis] <= threshold
                axis_mask = np.arange(len(low)) == axis
                children.append(
                    (node_points[is_left], low, np.where(axis_mask, threshold, high))
                )
                children.append(
                    (node_points[~is_left], np.where(axis_mask, threshold, low), high)
                )
                axes.append(axis)
                thresholds.append(threshold)
            nodes = children
        self._axes = np.array(axes, np.int64)
        self._cuts = np.array(thresholds)
        self._lows, self._highs = (
            np.array([node[side] for node in nodes]) for side in (1, 2)
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self._depth):
            node = 2 * node + 1 + (points[rows, self._axes[node]] > self._cuts[node])
        return node - len(self._axes)

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        return np.square(point.clip(self._lows, self._highs) - point).sum(axis=1)


class PointIndex:
    """A nearest-neighbour index backed by a `KdTree` with about `leaf_size` points per leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int = 128) -> None:
        self._tree = KdTree(points, len(points) / leaf_size)
        self._leaf_size = leaf_size
        leaves = self._tree.leaf_of(points)
        self._rows = np.argsort(leaves, kind="stable")
        self._points = points[self._rows]
        self._sizes = np.bincount(
            leaves, minlength=len(self._tree.leaf_distances(points[0]))
        )
        self._starts = sizes_to_bounds(self._sizes)[:-1]

    def nearest_first(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield batches of row indices, each with a lower bound on later rows' squared distance."""
        leaf_distances = self._tree.leaf_distances(point)
        unvisited = np.argsort(leaf_distances, kind="stable")
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0)
        num_to_visit = 1
        num_yielded = 0
        while len(unvisited):
            leaves = unvisited[:num_to_visit]
            unvisited = unvisited[num_to_visit:]
            num_to_visit = 8 * num_to_visit
            new_candidates = concat_ranges(self._starts[leaves], self._sizes[leaves])
            offsets = self._points.take(new_candidates, axis=0) - point
            candidates = np.concatenate([candidates, new_candidates])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )
            order = np.argsort(distances)
            candidates = candidates[order]
            distances = distances[order]
            next_leaf_distance = (
                leaf_distances[unvisited[0]] if len(unvisited) else np.inf
            )
            while True:
                num_ready = np.searchsorted(distances, next_leaf_distance, "right")
                count = min(num_ready, self._leaf_size + num_yielded // 2)
                batch = candidates[:count]
                candidates = candidates[count:]
                distances = distances[count:]
                num_yielded += count
                yield self._rows[batch], min([next_leaf_distance, *distances[:1]])
                if count == num_ready:
                    break
