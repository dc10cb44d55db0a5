"""An array-backed vantage-point tree (Yianilos, 1993) for a single shard.

A node is a range of rows: the vantage point, followed by the nearer half of the remaining rows and then the
farther half. The tree is therefore fully defined by the row order and one radius per vantage point.
"""

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 32

# Prevents rounding errors from pruning a row that ties with the current k-th nearest neighbour.
_EPSILON = 1e-9


def _euclidean_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    difference = points - others
    return np.sqrt(np.square(difference, out=difference).sum(axis=-1))


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


@dataclass(frozen=True)
class VantageTree:
    """Ids and vectors in tree order, with the split radius of each vantage point."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> "VantageTree":
        """Build a tree with outliers as vantage points. Splitting by rank keeps it balanced despite duplicates."""
        order = np.arange(len(ids))
        radii = np.zeros(len(ids))
        stack = [(0, len(ids))]
        while stack:
            start, end = stack.pop()
            if end - start > LEAF_SIZE:
                points = vectors[order[start:end]]
                middle = _split_index(start, end)
                dists = _euclidean_distances(
                    points,
                    points[_euclidean_distances(points, points.mean(axis=0)).argmax()],
                )
                ranking = dists.argsort(kind="stable")
                order[start:end], radii[start] = (
                    order[start:end][ranking],
                    dists[ranking[middle - start]],
                )
                stack += [(start + 1, middle), (middle, end)]
        return cls(ids[order], vectors[order], radii)


class NeighbourSearch:
    """A k-nearest-neighbour search for a batch of queries that traverse the tree together.

    Each query first visits the subtree on its side of the split radius. By the triangle inequality, the query's
    distance to that boundary is a lower bound on its distance to any row in the other subtree. That subtree is
    pruned if the bound, times ``relaxation``, exceeds the distance to the current k-th nearest neighbour.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._relaxation = relaxation
        self.ids = np.zeros((len(queries), k), np.int64)
        # NaN marks an empty slot: it sorts last, and no bound compares greater than it.
        self.distances = np.full((len(queries), k), np.nan)
        self.comparisons = 0
        self._visit(0, len(tree.ids), np.arange(len(queries)))

    def _visit(self, start: int, end: int, active: np.ndarray) -> None:
        if not len(active):
            return
        if end - start <= LEAF_SIZE:
            self._compare(start, end, active)
            return
        radius = self._tree.radii[start]
        middle = _split_index(start, end)
        dists = self._compare(start, start + 1, active)[:, 0]
        inside = dists < radius
        bound = (
            np.abs(dists - radius) - _EPSILON * (dists + radius)
        ) * self._relaxation
        self._visit(start + 1, middle, active[inside])
        self._visit(
            middle, end, active[~(inside & (bound > self.distances[active, -1]))]
        )
        self._visit(
            start + 1, middle, active[~(inside | (bound > self.distances[active, -1]))]
        )

    def _compare(self, start: int, end: int, active: np.ndarray) -> np.ndarray:
        """Return the distances from the active queries to rows ``start:end``, and update each query's top k."""
        ids = self._tree.ids[start:end]
        k = self.ids.shape[1]
        dists = _euclidean_distances(
            self._queries[active, None], self._tree.vectors[start:end]
        )
        self.comparisons += dists.size

        can_improve = ~(dists.min(axis=1) > self.distances[active, -1])
        rows = active[can_improve]
        candidate_dists = np.where(
            ids == self._query_ids[rows, None], np.nan, dists[can_improve]
        )
        all_ids = np.hstack(
            [self.ids[rows], np.broadcast_to(ids, candidate_dists.shape)]
        )
        all_dists = np.hstack([self.distances[rows], candidate_dists])
        top_k = np.lexsort((all_ids, all_dists))[:, :k]
        self.ids[rows] = np.take_along_axis(all_ids, top_k, axis=1)
        self.distances[rows] = np.take_along_axis(all_dists, top_k, axis=1)
        return dists
