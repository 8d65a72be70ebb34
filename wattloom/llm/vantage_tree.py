"""Exact nearest-centroid search in a vantage-point tree (Yianilos, 1993) over integer vectors.

The nearest centroid is determined solely by squared distances, which are exact integers. Square roots are needed only
for the triangle inequality. They are rounded outwards, so a bound may be loose but never prunes a nearest centroid.
"""

from typing import NamedTuple

import numpy as np

_NULL_INDEX = -1
_PRUNED_BOUND = np.iinfo(np.int64).max

# Well above the rounding error of a double-precision square root of a 64-bit integer.
_SQRT_TOLERANCE = 1e-4

# Vectors are searched in batches sized so that the largest intermediate arrays have about this many elements.
_MAX_BATCH_CELLS = 1 << 17


class NearestCentroids(NamedTuple):
    """Per-vector results: the nearest centroid's index, its squared distance and the number of distances computed."""

    number: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _sqrt_bounds(squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive integer lower and upper bounds on the square roots."""
    roots = np.sqrt(squares)
    return (roots - _SQRT_TOLERANCE).astype(np.int64), np.ceil(
        roots + _SQRT_TOLERANCE
    ).astype(np.int64)


class VantageTree:
    """A vantage-point tree over one or more centroids, each identified by its row index.

    An internal node holds one centroid, its vantage point, and splits the rest into a near and a far half. Each half
    stores its shell: its minimum and maximum distance from that point. A leaf holds up to ``leaf_size`` centroids.
    """

    def __init__(self, centroids: np.ndarray, leaf_size: int = 4) -> None:
        self.centroids = centroids.astype(np.int64)
        self._leaf_size = leaf_size
        nodes: list[tuple] = []
        self._grow(nodes, np.arange(len(centroids)), (0, 0))
        self._members, self._children, self._shells = (
            np.array(column, np.int64) for column in zip(*nodes)
        )

    def _grow(
        self, nodes: list[tuple], centroid_ids: np.ndarray, shell: tuple[int, int]
    ) -> int:
        """Append the subtree for ``centroid_ids`` to ``nodes`` and return the index of its root."""
        node_index = len(nodes)
        members = [_NULL_INDEX] * self._leaf_size
        children = [_NULL_INDEX, _NULL_INDEX]
        nodes.append((members, children, shell))
        if len(centroid_ids) <= self._leaf_size:
            members[: len(centroid_ids)] = sorted(centroid_ids)
            return node_index
        # Pick the point farthest from the mean, since its distances to the others vary more than a central point's.
        points = self.centroids[centroid_ids]
        members[0] = vantage_id = centroid_ids[
            _squared_norms(points - points.mean(axis=0)).argmax()
        ]
        other_ids = centroid_ids[centroid_ids != vantage_id]
        sq_distances = _squared_norms(
            self.centroids[other_ids] - self.centroids[vantage_id]
        )
        lower, upper = _sqrt_bounds(sq_distances)
        for side, half in enumerate(
            np.array_split(np.argsort(sq_distances, kind="stable"), 2)
        ):
            if len(half):
                children[side] = self._grow(
                    nodes, other_ids[half], (lower[half].min(), upper[half].max())
                )
        return node_index

    def nearest(self, vectors: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each row, breaking ties by the lowest centroid index."""
        batch_size = max(
            _MAX_BATCH_CELLS
            // max(len(self._members), self._leaf_size * self.centroids.shape[1]),
            1,
        )
        results = [
            self._search(vectors[start : start + batch_size])
            for start in range(0, max(len(vectors), 1), batch_size)
        ]
        return NearestCentroids(*map(np.concatenate, zip(*results)))

    def _search(self, vectors: np.ndarray) -> NearestCentroids:
        """Run best-first branch and bound on all vectors in lockstep, each with its own priority queue.

        A vector's queue is a row holding the lower bound of every open node. Each step visits the node with the
        smallest bound, until that bound exceeds the search radius. A node whose bound equals the radius is still
        visited, since it may contain a tie.
        """
        best = NearestCentroids(
            *(
                np.full(len(vectors), initial, np.int64)
                for initial in (_NULL_INDEX, _PRUNED_BOUND, 0)
            )
        )
        queues = np.full((len(vectors), len(self._members)), _PRUNED_BOUND)
        active_rows, nodes, bounds = np.arange(len(vectors)), *np.zeros(
            (2, len(vectors)), np.int64
        )
        while len(active_rows):
            queues[active_rows, nodes] = _PRUNED_BOUND
            lower, upper = _sqrt_bounds(self._visit(vectors, active_rows, nodes, best))
            for children in self._children[nodes].T:
                inner_radius, outer_radius = self._shells[children].T
                child_bounds = np.maximum(inner_radius - upper, lower - outer_radius)
                has_child = children != _NULL_INDEX
                queues[active_rows[has_child], children[has_child]] = np.maximum(
                    bounds, child_bounds
                )[has_child]
            nodes = queues[active_rows].argmin(axis=1)
            bounds = queues[active_rows, nodes]
            is_active = bounds <= _sqrt_bounds(best.distance[active_rows])[1]
            active_rows = active_rows[is_active]
            nodes = nodes[is_active]
            bounds = bounds[is_active]
        return best

    def _visit(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        best: NearestCentroids,
    ) -> np.ndarray:
        """Return each row's minimum squared distance to its node's centroids, updating ``best`` in place."""
        members = self._members[nodes]
        row_idx, slot_idx = np.nonzero(members != _NULL_INDEX)
        sq_distances = np.full(members.shape, _PRUNED_BOUND)
        sq_distances[row_idx, slot_idx] = _squared_norms(
            vectors[rows[row_idx]] - self.centroids[members[row_idx, slot_idx]]
        )
        min_sq_distances = sq_distances.min(axis=1)
        centroid_ids = members[np.arange(len(rows)), sq_distances.argmin(axis=1)]
        is_better = (min_sq_distances < best.distance[rows]) | (
            (min_sq_distances == best.distance[rows])
            & (centroid_ids < best.number[rows])
        )
        best.number[rows[is_better]], best.distance[rows[is_better]] = (
            centroid_ids[is_better],
            min_sq_distances[is_better],
        )
        best.measured[rows] += np.bincount(row_idx)
        return min_sq_distances
