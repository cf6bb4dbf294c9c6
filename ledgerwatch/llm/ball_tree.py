"""Exact maximum inner product search within a shard, using branch and bound (Ram and Gray, 2012).

``query @ centre + |query| * radius`` is an upper bound on the score of any point in a node. Each
query visits the child with the higher bound first and prunes nodes whose bound is below its current
k-th best score. Queries traverse the tree as a batch, so a leaf is scored with one matrix product.
"""

from dataclasses import dataclass

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Relative margin added to upper bounds, well above any floating-point rounding error.
_ROUNDING_MARGIN = 1e-9


@dataclass
class _Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["_Ball", ...]


class BallTree:
    """Ball tree over integer vectors. ``scored_pairs`` counts query-point pairs not pruned."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int):
        id_order = np.argsort(ids, kind="stable")
        self._ids = ids[id_order]
        self._points = points[id_order]
        self._root = self._grow(np.arange(len(ids)), leaf_rows)
        self.scored_pairs = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        query_ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and score of each query's top ``k`` points.

        Points that score below the query's minimum or share its id are excluded. Ties are broken
        by the smaller id.
        """
        sentinel_row = len(self._ids)
        top_scores = np.repeat(min_scores[:, None], k, axis=1)
        top_rows = np.full(top_scores.shape, sentinel_row)
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        # float64 matrix products are much faster, and exact as long as no sum can exceed 2**53.
        max_abs_score = norms.max(initial=0) * (
            np.linalg.norm(self._root.centre) + self._root.radius
        )
        query_matrix = float_queries if max_abs_score < 2**52 else queries

        def score_leaf(leaf: _Ball, active: np.ndarray) -> None:
            self.scored_pairs += len(active) * len(leaf.rows)
            points = self._points[leaf.rows].astype(query_matrix.dtype)
            scores = (query_matrix[active] @ points.T).astype(np.int64)
            is_candidate = scores >= top_scores[active, -1:]
            if query_ids is not None:
                is_candidate &= query_ids[active, None] != self._ids[leaf.rows]
            improved = is_candidate.any(axis=1)
            active = active[improved]
            scores = scores[improved]
            is_candidate = is_candidate[improved]
            merged_scores = np.hstack(
                [top_scores[active], np.where(is_candidate, scores, NO_SCORE)]
            )
            merged_rows = np.hstack(
                [top_rows[active], np.where(is_candidate, leaf.rows, sentinel_row)]
            )
            top_indices = np.lexsort((merged_rows, ~merged_scores))[:, :k]
            top_scores[active] = np.take_along_axis(merged_scores, top_indices, axis=1)
            top_rows[active] = np.take_along_axis(merged_rows, top_indices, axis=1)

        def upper_bound(node: _Ball, active: np.ndarray) -> np.ndarray:
            return float_queries[active] @ node.centre + norms[active] * node.radius

        def visit(node: _Ball, active: np.ndarray, bounds: np.ndarray) -> None:
            active = active[bounds >= top_scores[active, -1]]
            if not len(active):
                return
            if not node.children:
                return score_leaf(node, active)
            left, right = node.children
            left_bounds = upper_bound(left, active)
            right_bounds = upper_bound(right, active)
            left_first = left_bounds >= right_bounds
            visit(left, active[left_first], left_bounds[left_first])
            visit(right, active, right_bounds)
            visit(left, active[~left_first], left_bounds[~left_first])

        query_indices = np.arange(len(queries))
        visit(self._root, query_indices, upper_bound(self._root, query_indices))
        is_filled = top_rows != sentinel_row
        return (
            np.nonzero(is_filled)[0],
            self._ids[top_rows[is_filled]],
            top_scores[is_filled],
        )

    def _grow(self, rows: np.ndarray, leaf_rows: int) -> _Ball:
        """Build a subtree by splitting at the median along the axis between two distant points."""
        points = self._points[rows].astype(float)
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        radius = distances.max() + _ROUNDING_MARGIN * (
            distances.max() + np.linalg.norm(centre)
        )
        if len(rows) <= leaf_rows:
            return _Ball(rows, centre, radius, ())
        pivot_a = points[distances.argmax()]
        pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
        halves = np.array_split(
            rows[np.argsort(points @ (pivot_b - pivot_a), kind="stable")], 2
        )
        return _Ball(
            rows, centre, radius, tuple(self._grow(half, leaf_rows) for half in halves)
        )
