"""Spatial partitioning of items by similarity. Splits affect how much a search can prune, never its results.

Each split is near the midpoint of the widest axis rather than at the median, which isolates high-valued outliers.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_SPREAD_SAMPLE_SIZE = 1024


@dataclass(frozen=True)
class KDTree:
    """A k-d tree. Node i routes a point to node ``lower[i]``, or to ``lower[i] + 1`` if it exceeds the threshold."""

    axis: np.ndarray
    threshold: np.ndarray
    lower: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, cell_size: int) -> KDTree:
        """Fit a tree to a sample (n, d) with about ``cell_size`` points per cell, or more if they are identical."""
        nodes = [(0, np.inf, 0)]
        stack = [(0, np.arange(len(sample)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) < 1.5 * cell_size:
                continue
            axis, indices, split_idx = _choose_split(sample, indices, cell_size)
            valid_splits = np.flatnonzero(np.diff(sample[indices, axis])) + 1
            if len(valid_splits):
                split_idx = valid_splits[np.abs(valid_splits - split_idx).argmin()]
                left_child = len(nodes)
                nodes[node] = (
                    axis,
                    sample[indices[split_idx - 1 : split_idx + 1], axis].mean(),
                    left_child,
                )
                nodes += [(0, np.inf, left_child), (0, np.inf, left_child + 1)]
                stack += [
                    (left_child, indices[:split_idx]),
                    (left_child + 1, indices[split_idx:]),
                ]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id for each of the points (n, d). Cells with nearby ids are usually spatially close."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), int)
        while True:
            next_nodes = self.lower[nodes] + (
                points[rows, self.axis[nodes]] > self.threshold[nodes]
            )
            if (next_nodes == nodes).all():
                return nodes
            nodes = next_nodes


def spatial_order(points: np.ndarray, group_size: int) -> np.ndarray:
    """Return indices that sort points (n, d) into spatially compact runs of exactly ``group_size``.

    Identical points keep their relative order.
    """
    groups, stack = [], [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        if len(indices) <= group_size:
            groups.append(indices)
        else:
            _, indices, split_idx = _choose_split(points, indices, group_size)
            stack += [indices[split_idx:], indices[:split_idx]]
    return np.concatenate(groups)


def _choose_split(
    points: np.ndarray, indices: np.ndarray, group_size: int
) -> tuple[int, np.ndarray, int]:
    """Return the widest axis, ``indices`` sorted along it, and a split index that is a multiple of ``group_size``."""
    axis = np.ptp(
        points[indices[:: 1 + len(indices) // _SPREAD_SAMPLE_SIZE]], axis=0
    ).argmax()
    indices = indices[points[indices, axis].argsort(kind="stable")]
    values = points[indices, axis]
    midpoint_idx = (
        values.searchsorted(values[0] / 2 + values[-1] / 2) or len(values) / 2
    )
    n_left_groups = min(
        max(round(midpoint_idx / group_size), 1),
        math.ceil(len(values) / group_size) - 1,
    )
    return axis, indices, n_left_groups * group_size
