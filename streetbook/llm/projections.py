"""Nearest-neighbour search within one block using 2-stable projections and a chi-square test (Sun et al., 2014).

An extra coordinate maps all vectors onto a sphere, where maximum inner product equals minimum distance. A Gaussian
projection to ``m`` dimensions multiplies any squared distance by a chi-square variable with ``m`` degrees of freedom.
The search verifies projected neighbours, nearest leaves first, and stops when the ratio of the next projected distance
to the ``k``-th best distance exceeds a high quantile of that distribution, as a better vector is then unlikely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from streetbook.llm.kdtree import KdTree, box_distances, required_depth

_LEAF_ROWS = 128
# Floating-point tolerance, relative to the sphere's radius, so that exact ties and duplicates are never pruned.
_SLACK = 1e-9


def chi_square_quantile(degrees: int, probability: float) -> float:
    """Return the chi-square quantile (inverse CDF) at the given probability."""

    def cdf(value: float) -> float:
        powers = (degrees / 2 + n for n in range(int(value) + 50))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def rank_bands(count: int, factor: int) -> Iterator[tuple[int, int]]:
    """Yield geometrically growing ranges covering the ranks below ``count``: ``[0, 1)``, ``[1, factor)``, and so on."""
    start, end = 0, 1
    while start < count:
        yield start, end
        start, end = end, end * factor


class QueryBatch(NamedTuple):
    """A batch of queries. ``bars`` is each query's ``k``-th best score so far, or ``-inf`` if it has fewer results."""

    ids: np.ndarray
    vectors: np.ndarray
    bars: np.ndarray


@dataclass(frozen=True)
class Projection:
    """A random projection ``matrix``, the sphere's ``radius`` (the maximum norm) and the stopping ``quantile``."""

    matrix: np.ndarray
    radius: float
    quantile: float

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        """Project corpus vectors."""
        scaled = vectors / self.radius
        return (
            np.column_stack(
                [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
            )
            @ self.matrix
        )

    def of_queries(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projected queries and the maximum possible score for each."""
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        return vectors / norms[:, None] @ self.matrix[:-1], norms * self.radius

    def reach(self, thresholds: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
        """Return the squared projected distance at which the search stops for the given score thresholds."""
        return self.quantile * np.maximum(2 - 2 * thresholds / max_scores, 0) + _SLACK


class VectorBlock(NamedTuple):
    """Vectors sorted by kd-tree leaf, with ``offsets`` marking the leaf boundaries."""

    ids: np.ndarray
    vectors: np.ndarray
    offsets: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, projection: Projection
    ) -> VectorBlock:
        """Index vectors by their projections."""
        points = projection.of_rows(vectors)
        leaves = KdTree.fit(points, required_depth(len(ids), _LEAF_ROWS)).leaves(points)
        order = np.argsort(leaves, kind="stable")
        return cls(
            ids[order],
            vectors[order],
            np.append(np.unique(leaves[order], return_index=True)[1], len(ids)),
        )

    def search(
        self, queries: QueryBatch, projection: Projection, k: int
    ) -> dict[str, np.ndarray]:
        """Return ``query_id, vec_id, score`` for each query's top ``k`` matches that meet its score threshold.

        Self-matches are excluded by id.
        """
        query_idx, vector_idx = self._contenders(queries, projection, k)
        # Summing in a fixed order gives identical vectors identical scores, which a matrix product doesn't guarantee.
        scores = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(queries.vectors.T, self.vectors.T):
            scores += query_coords[query_idx] * vector_coords[vector_idx]
        order = np.lexsort((self.ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
        ]
        return {
            "query_id": queries.ids[query_idx[top_k]],
            "vec_id": self.ids[vector_idx[top_k]],
            "score": scores[top_k],
        }

    def _contenders(
        self, queries: QueryBatch, projection: Projection, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and vector indices of verified candidates that score in the top ``k``, including ties."""
        points, (query_points, max_scores) = projection.of_rows(
            self.vectors
        ), projection.of_queries(queries.vectors)
        leaf_bounds = (
            ufunc.reduceat(points, self.offsets[:-1])
            for ufunc in (np.minimum, np.maximum)
        )
        leaf_distances = box_distances(query_points, *leaf_bounds)
        ranks = leaf_distances.argsort(axis=1, kind="stable").argsort(axis=1)
        top_scores = np.repeat(queries.bars[:, None], k, axis=1)
        hits = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        for start, end in rank_bands(leaf_distances.shape[1], 2):
            max_distances = projection.reach(top_scores[:, 0], max_scores)
            should_scan = (
                (start <= ranks)
                & (ranks < end)
                & (leaf_distances <= max_distances[:, None])
            )
            for leaf in np.flatnonzero(should_scan.any(axis=0)):
                query_idx = np.flatnonzero(should_scan[:, leaf])
                leaf_slice = slice(*self.offsets[leaf : leaf + 2])
                is_candidate = (
                    _squared_distances(query_points[query_idx], points[leaf_slice])
                    <= max_distances[query_idx, None]
                )
                is_candidate &= queries.ids[query_idx, None] != self.ids[leaf_slice]
                scores = np.where(
                    is_candidate,
                    queries.vectors[query_idx] @ self.vectors[leaf_slice].T,
                    -np.inf,
                )
                top_scores[query_idx] = np.partition(
                    np.hstack([top_scores[query_idx], scores]), -k, axis=1
                )[:, -k:]
                rows, columns = np.nonzero(
                    is_candidate
                    & (
                        scores
                        >= top_scores[query_idx, :1]
                        - _SLACK * max_scores[query_idx, None]
                    )
                )
                hits.append(
                    (query_idx[rows], leaf_slice.start + columns, scores[rows, columns])
                )
        query_idx, vector_idx, scores = map(np.concatenate, zip(*hits))
        in_top_k = scores >= (top_scores[:, 0] - _SLACK * max_scores)[query_idx]
        return query_idx[in_top_k], vector_idx[in_top_k]


def _squared_distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (
        np.square(one).sum(axis=1)[:, None]
        + np.square(other).sum(axis=1)
        - 2 * one @ other.T
    )
