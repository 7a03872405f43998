"""A KD-tree for exact maximum inner product search over one shard of integer vectors."""

import heapq
from itertools import count

import numpy as np

LEAF_SIZE = 128
NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max
# Doubles represent every integer below this exactly, and are much faster to multiply than integers.
MAX_EXACT_DOUBLE_INT = 2.0**53


class KDTree:
    """A KD-tree split at the median of the widest dimension. Each node stores the tight bounding box of its vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        low = vectors.min(axis=0)
        high = vectors.max(axis=0)
        self.box = np.concatenate((low, high)).astype(np.float64)
        self.least_id = ids.min()
        self.children = []
        if len(ids) <= leaf_size:
            self.ids, self.vectors = ids, vectors
        else:
            order = np.lexsort((ids, vectors[:, np.argmax(high - low)]))
            self.children = [
                KDTree(ids[half], vectors[half], leaf_size)
                for half in np.array_split(order, 2)
            ]


class Search:
    """Tracks the top-``k`` ``scores`` and ``ids`` for a batch of queries, ignoring scores below each query's minimum."""

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self.query_ids = query_ids
        self.queries = queries
        self.floors = min_scores
        self.signed = np.hstack(
            (np.minimum(queries, 0), np.maximum(queries, 0))
        ).astype(np.float64)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.full((len(queries), k), NO_ID)
        self.scored = 0

    def _hopeful(
        self, node: KDTree, rows: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the queries whose top-k the node could improve, by a higher score or a tie with a lower id."""
        kth_scores = self.scores[rows, -1]
        return (bounds >= self.floors[rows]) & (
            (bounds > kth_scores)
            | (bounds == kth_scores) & (node.least_id < self.ids[rows, -1])
        )

    def _scan(self, leaf: KDTree, rows: np.ndarray, dtype: type) -> None:
        scores = (
            self.queries[rows].astype(dtype) @ leaf.vectors.T.astype(dtype)
        ).astype(np.int64)
        self.scored += scores.size
        scores[
            (self.query_ids[rows, None] == leaf.ids)
            | (scores < self.floors[rows, None])
        ] = NO_SCORE
        can_improve = scores.max(axis=1) >= np.maximum(
            self.scores[rows, -1], NO_SCORE + 1
        )
        rows = rows[can_improve]
        scores = scores[can_improve]
        ids = np.hstack((self.ids[rows], np.broadcast_to(leaf.ids, scores.shape)))
        scores = np.hstack((self.scores[rows], scores))
        top_k = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            scores, top_k, 1
        ), np.take_along_axis(ids, top_k, 1)

    def run(self, tree: KDTree) -> "Search":
        """Run a best-first search, pruning at each node the queries whose upper bound is below their k-th score.

        A query's upper bound is its maximum inner product with any corner of the bounding box. Queries traverse the
        tree as a batch. Greedy descents are prioritized, so every query has a k-th score before it backtracks.
        """
        magnitude = (
            np.abs(self.queries) @ np.abs(tree.box).reshape(2, -1).max(axis=0)
        ).max()
        dtype = np.float64 if magnitude < MAX_EXACT_DOUBLE_INT else np.int64
        rounding_margin = (
            0
            if dtype is np.float64
            else 2 * len(tree.box) * magnitude / MAX_EXACT_DOUBLE_INT
        )
        all_rows = np.arange(len(self.queries))
        tiebreaker = count()
        frontier = [
            (
                False,
                0.0,
                next(tiebreaker),
                tree,
                all_rows,
                self.signed @ tree.box + rounding_margin,
            )
        ]
        while frontier:
            has_backtracked, _, _, node, rows, bounds = heapq.heappop(frontier)
            rows = rows[self._hopeful(node, rows, bounds)]
            if len(rows) and not node.children:
                self._scan(node, rows, dtype)
            elif len(rows):
                bounds = (
                    np.array([child.box for child in node.children])
                    @ self.signed[rows].T
                    + rounding_margin
                )
                for side, child in enumerate(node.children):
                    backtrack_mask = has_backtracked | (bounds.argmax(axis=0) != side)
                    for is_backtrack in np.unique(backtrack_mask):
                        child_bounds = bounds[side, backtrack_mask == is_backtrack]
                        heapq.heappush(
                            frontier,
                            (
                                is_backtrack,
                                -child_bounds.max(),
                                next(tiebreaker),
                                child,
                                rows[backtrack_mask == is_backtrack],
                                child_bounds,
                            ),
                        )
        return self
