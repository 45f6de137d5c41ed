"""Balanced kd-trees for low-dimensional points."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """Node ``n`` splits on ``axes[n]`` at ``cuts[n]`` and has children ``2n`` and ``2n + 1``. The root is node 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, depth: int) -> KdTree:
        """Build a tree of the given ``depth``, splitting each node at the median of its highest-variance axis."""
        axes = np.zeros(1 << depth, int)
        split_values = np.zeros(1 << depth)
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            if node < len(axes) and len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                split_values[node] = np.median(node_points[:, axes[node]])
                right_mask = node_points[:, axes[node]] > split_values[node]
                stack += [
                    (2 * node, node_points[~right_mask]),
                    (2 * node + 1, node_points[right_mask]),
                ]
        return cls(depth, axes, split_values)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self.axes[nodes]] > self.cuts[nodes]
            )
        return nodes - len(self.axes)

    def boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of each leaf's bounding box."""
        low = np.full((1, dimensions), -np.inf)
        high = np.full((1, dimensions), np.inf)
        for level in range(self.depth):
            nodes = np.arange(1 << level, 2 << level)
            left_children = 2 * np.arange(1 << level)
            low = low.repeat(2, axis=0)
            high = high.repeat(2, axis=0)
            high[left_children, self.axes[nodes]] = low[
                left_children + 1, self.axes[nodes]
            ] = self.cuts[nodes]
        return low, high


def required_depth(num_rows: int, max_leaf_rows: int) -> int:
    """Return the minimum depth that splits ``num_rows`` rows into leaves of at most ``max_leaf_rows``."""
    return (max(num_rows - 1, 0) // max_leaf_rows).bit_length()


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each box, a lower bound for any point inside that box."""
    distances = np.zeros((len(points), len(low)))
    for coords, lower, upper in zip(points.T[:, :, None], low.T, high.T):
        distances += np.square(coords - np.clip(coords, lower, upper))
    return distances
