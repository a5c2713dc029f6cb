"""A k-d tree for low-dimensional points that stores the bounding box of each leaf."""

from __future__ import annotations

import numpy as np


class KdTree:
    """Recursively splits points along the axis of greatest spread into ``n_leaves`` leaves of roughly equal size.

    The leaf bounding boxes, from ``lower`` to ``upper``, partition the whole space. Duplicate points stay in the same
    leaf, so there may be fewer than ``n_leaves`` leaves.
    """

    def __init__(self, points: np.ndarray, n_leaves: int) -> None:
        leaf_boxes: list[np.ndarray] = []
        self._root = _build_subtree(
            points,
            n_leaves,
            np.tile([[-np.inf], [np.inf]], points.shape[1]),
            leaf_boxes,
        )
        self.lower, self.upper = np.stack(leaf_boxes, axis=1)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        leaf_indices = np.zeros(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if isinstance(node, int):
                leaf_indices[rows] = node
            elif len(rows):
                axis, split_value, left, right = node
                left_mask = points[rows, axis] < split_value
                stack += [(left, rows[left_mask]), (right, rows[~left_mask])]
        return leaf_indices

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), len(self.lower)))
        for values, lower, upper in zip(
            points.T[:, :, None], self.lower.T, self.upper.T
        ):
            squared_distances += (values - np.clip(values, lower, upper)) ** 2
        return squared_distances


def _build_subtree(
    points: np.ndarray, n_leaves: int, box: np.ndarray, leaf_boxes: list[np.ndarray]
) -> int | tuple:
    """Return a leaf index, or an internal node as (axis, split value, left subtree, right subtree)."""
    if n_leaves < 2 or len(points) < 2 or not np.ptp(points, axis=0).any():
        leaf_boxes.append(box)
        return len(leaf_boxes) - 1
    axis = int(np.ptp(points, axis=0).argmax())
    n_left = n_leaves // 2
    values = np.sort(points[:, axis])
    split_value = values[
        max(
            len(values) * n_left // n_leaves,
            np.searchsorted(values, values[0], side="right"),
        )
    ]
    left_mask = points[:, axis] < split_value
    left_box = box.copy()
    right_box = box.copy()
    left_box[1, axis] = right_box[0, axis] = split_value
    return (
        axis,
        split_value,
        _build_subtree(points[left_mask], n_left, left_box, leaf_boxes),
        _build_subtree(points[~left_mask], n_leaves - n_left, right_box, leaf_boxes),
    )
