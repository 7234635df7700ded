"""Exact maximum inner product search over one shard of integer vectors.

For a query `q`, any point in a ball with centre `c` and radius `r` scores at most
`dot(q, c) + |q| * r` (Ram and Gray, "Maximum Inner-Product Search using Tree Data-structures",
2012). A batch of queries traverses the tree in best-first order, and each query prunes the subtrees
whose upper bound is below its current kth score.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np

from gridsnap.llm.arrays import merge_top_k

# Scores that overflow int64 are clamped to `MAX_SCORE` or `MIN_SCORE`, which preserves their order
# relative to in-range scores.
MAX_SCORE = int(np.iinfo(np.int64).max)
NO_SCORE = -MAX_SCORE
MIN_SCORE = NO_SCORE + 1

# Widens each bound by far more than its rounding error, so that ties are never pruned.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class TopK:
    """The top-k `scores` and `ids` for each query, and the total number of scores computed."""

    scores: np.ndarray
    ids: np.ndarray
    compared: int


@dataclass(frozen=True)
class BallTree:
    """An array-backed complete binary tree. Node `n` has children `2n + 1` and `2n + 2`.

    `ranges[n]` gives the slice of `points` and `ids` contained in the node's ball.
    """

    ids: np.ndarray
    points: np.ndarray
    ranges: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def grow(
        cls, ids: np.ndarray, points: np.ndarray, leaf_size: int = 256
    ) -> BallTree:
        """Build the tree from a non-empty matrix. Median splits keep it balanced for any input."""
        points = points.astype(np.float64)
        order = np.arange(len(ids))
        ranges = [(0, len(ids))]
        n_leaves = 1 << ((len(ids) - 1) // max(leaf_size, 2)).bit_length()
        balls = []
        for node in range(2 * n_leaves - 1):
            start, end = ranges[node]
            node_points = points[order[start:end]]
            centre = node_points.mean(axis=0)
            balls.append((centre, enclosing_radius(node_points, centre)))
            if node < n_leaves - 1:
                pivot_a = node_points[
                    np.linalg.norm(node_points - centre, axis=1).argmax()
                ]
                pivot_b = node_points[
                    np.linalg.norm(node_points - pivot_a, axis=1).argmax()
                ]
                order[start:end] = order[start:end][
                    np.argsort(node_points @ (pivot_b - pivot_a))
                ]
                ranges += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order], points[order], np.array(ranges), *map(np.array, zip(*balls))
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> BallTree:
        """Deserialize a tree written by `to_bytes`."""
        return cls(**np.load(io.BytesIO(content)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def search(
        self,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        excluded_ids: np.ndarray | None = None,
    ) -> TopK:
        """Return each query's top-k points among those scoring at or above its threshold.

        Ties are broken by the smaller id, and unused slots hold `NO_SCORE`. `excluded_ids` gives
        one id per query to omit from its results.
        """
        queries = pad_or_truncate(queries.astype(np.float64), self.points.shape[1])
        norms = np.linalg.norm(queries, axis=1)
        scores = np.full((len(queries), k), NO_SCORE)
        ids = np.zeros_like(scores)
        thresholds = thresholds.copy()
        n_compared = 0
        frontier = []

        def push_node(node: int, active: np.ndarray) -> None:
            bounds = (
                queries[active] @ self.centres[node] + norms[active] * self.radii[node]
            )
            heapq.heappush(frontier, (-bounds.max(), node, active, bounds))

        push_node(0, np.arange(len(queries)))
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[can_reach_threshold(bounds, thresholds[active])]
            if not len(active):
                continue
            if 2 * node + 1 < len(self.ranges):
                push_node(2 * node + 1, active)
                push_node(2 * node + 2, active)
                continue
            leaf = slice(*self.ranges[node])
            leaf_scores = _exact_dot_products(
                queries[active], norms[active], self.points[leaf]
            )
            n_compared += leaf_scores.size
            is_hit = leaf_scores >= thresholds[active, None]
            if excluded_ids is not None:
                is_hit &= excluded_ids[active, None] != self.ids[leaf]
            has_hits = is_hit.any(axis=1)
            active, leaf_scores = active[has_hits], np.where(
                is_hit[has_hits], leaf_scores[has_hits], NO_SCORE
            )
            top_k = merge_top_k(
                scores[active], ids[active], leaf_scores, self.ids[leaf]
            )
            scores[active], ids[active] = top_k
            thresholds[active] = np.maximum(thresholds[active], scores[active, -1])
        return TopK(scores, ids, n_compared)


def enclosing_radius(points: np.ndarray, centre: np.ndarray) -> float:
    """Return the radius around `centre` that encloses all points, padded for rounding error."""
    radius = np.linalg.norm(points - centre, axis=1).max()
    return radius + _TOLERANCE * (radius + np.linalg.norm(centre))


def can_reach_threshold(bounds: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return whether each upper bound allows a score at or above its threshold."""
    return np.maximum(bounds, MIN_SCORE) >= thresholds


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad a matrix to `width` columns."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def _exact_dot_products(
    queries: np.ndarray, norms: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Compute exact dot products, clamped to the score range.

    Doubles are exact while every partial sum stays below 2 ** 53. Queries that could exceed that
    fall back to Python's arbitrary-precision integers.
    """
    fits_double = norms * np.linalg.norm(points, axis=1).max() < 2.0**52
    if fits_double.all():
        return (queries @ points.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    scores = np.empty((len(queries), len(points)), np.int64)
    scores[fits_double] = queries[fits_double] @ points.T
    scores[~fits_double] = np.clip(
        to_int(queries[~fits_double]) @ to_int(points).T, MIN_SCORE, MAX_SCORE
    )
    return scores
