"""NumPy helpers for nearest-neighbour search: k-d tree partitioning and search within a cell."""

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Serialise this module with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_SIZE = 96
_QUERY_BATCH_SIZE = 2048


class KDPartitioner:
    """A k-d tree that uses median splits to partition space into at most ``count`` roughly balanced cells.

    Every reachable cell contains at least ``least`` input points, unless the input itself has
    fewer than that.
    """

    def __init__(self, points: np.ndarray, count: int, least: int):
        self.depth = max(count, 1).bit_length() - 1
        self.axis = np.zeros(2**self.depth, dtype=np.int64)
        self.cut = np.full(2**self.depth, np.inf)
        stack = [(1, points)] if self.depth else []
        while stack:
            node, node_points = stack.pop()
            left_mask = self._split(node, node_points, least)
            if left_mask is not None and 2 * node < len(self.cut):
                stack += [
                    (2 * node, node_points[left_mask]),
                    (2 * node + 1, node_points[~left_mask]),
                ]

    def _split(
        self, node: int, node_points: np.ndarray, least: int
    ) -> np.ndarray | None:
        if len(node_points) < 2 * least:
            return None
        for axis in np.argsort(-node_points.std(axis=0)):
            values = node_points[:, axis]
            median = np.partition(values, len(values) // 2)[len(values) // 2]
            for threshold in (median, np.nextafter(median, -np.inf)):
                left_mask = values <= threshold
                if least <= left_mask.sum() <= len(values) - least:
                    self.axis[node], self.cut[node] = axis, threshold
                    return left_mask
        return None

    def reach(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and cell ids for all cells within each point's radius."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), dtype=np.int64)
        for _ in range(self.depth):
            signed_distance = points[point_idx, self.axis[nodes]] - self.cut[nodes]
            left_mask = signed_distance <= radii[point_idx]
            right_mask = signed_distance > -radii[point_idx]
            point_idx = np.concatenate([point_idx[left_mask], point_idx[right_mask]])
            nodes = np.concatenate([2 * nodes[left_mask], 2 * nodes[right_mask] + 1])
        return point_idx, nodes

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the cell containing each point."""
        point_idx, nodes = self.reach(points, np.zeros(len(points)))
        return nodes[np.argsort(point_idx)]


def _group_by_cell(indices: np.ndarray, cells: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    cell_ids, starts = np.unique(cells[order], return_index=True)
    return dict(zip(cell_ids.tolist(), np.split(indices[order], starts[1:])))


class CellSearch:
    """Finds the ``k`` nearest neighbours within one cell by partitioning it into small leaves."""

    def __init__(self, points: np.ndarray, k: int):
        self.points, self.k = points, k
        self.leaves = KDPartitioner(points, 2 * len(points) // _LEAF_SIZE, k)
        self.members = _group_by_cell(np.arange(len(points)), self.leaves.home(points))

    def _blocks(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for leaf, leaf_query_idx in _group_by_cell(
            *self.leaves.reach(queries, radii)
        ).items():
            point_idx = self.members[leaf]
            for start in range(0, len(leaf_query_idx), _QUERY_BATCH_SIZE):
                query_idx = leaf_query_idx[start : start + _QUERY_BATCH_SIZE]
                axes = zip(queries[query_idx].T, self.points[point_idx].T)
                yield query_idx, point_idx, np.sqrt(
                    sum((q[:, None] - p) ** 2 for q, p in axes)
                )

    def radii(self, queries: np.ndarray) -> np.ndarray:
        """Return a radius containing at least ``k`` points for each query, or infinity if there are fewer."""
        radii = np.full(len(queries), np.inf)
        for query_idx, point_idx, distances in self._blocks(
            queries, np.zeros(len(queries))
        ):
            if len(point_idx) >= self.k:
                radii[query_idx] = np.partition(distances, self.k - 1, axis=1)[
                    :, self.k - 1
                ]
        return radii

    def nearest(self, queries: np.ndarray, radii: np.ndarray) -> tuple[np.ndarray, ...]:
        """Find each query's ``k`` nearest points within its radius.

        Returns query indices, point indices and distances. Ties go to the lower point index.
        """
        radii = np.minimum(radii, self.radii(queries))
        candidates = []
        for query_idx, point_idx, distances in self._blocks(queries, radii):
            row, col = np.nonzero(distances <= radii[query_idx, None])
            candidates.append((query_idx[row], point_idx[col], distances[row, col]))
        query_idx, point_idx, distances = (
            np.concatenate(arrays) for arrays in zip(*candidates)
        )
        order = np.lexsort((point_idx, distances, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self.k]
        return query_idx[top_k], point_idx[top_k], distances[top_k]
