"""A k-d tree that partitions space into cells, used as a shuffle key for vectors."""

from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class Cells:
    """A k-d tree stored as arrays indexed by node id. Node 0 is the root, and the leaves are the cells.

    An internal node routes a vector to ``left`` if its coordinate on ``axis`` is at most ``cut``, otherwise to
    ``left + 1``. Leaves have a ``left`` of 0. ``low`` and ``high`` are the corners of each node's bounding box.
    """

    left: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray | None = None
    high: np.ndarray | None = None

    @classmethod
    def split(cls, points: np.ndarray, leaf_size: int) -> "Cells":
        """Build a tree from distinct ``points``, with at most ``leaf_size`` per cell.

        Each node is split at the median of its highest-variance axis.
        """
        nodes, node_points = [], [points]
        while len(nodes) < len(node_points):
            subset, node_points[len(nodes)] = node_points[len(nodes)], None
            if len(subset) <= leaf_size:
                nodes.append((0, 0, 0.0))
                continue
            axis = (subset - subset[0]).var(axis=0).argmax()
            values = subset[:, axis]
            # Splitting below the maximum leaves at least one point on each side, so no cell is empty.
            threshold = min(np.median(values), values[values < values.max()].max())
            nodes.append((len(node_points), axis, threshold))
            node_points += [subset[values <= threshold], subset[values > threshold]]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def with_boxes(
        self, cells: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> "Cells":
        """Return a copy with the cells' bounding boxes set and propagated up to the internal nodes."""
        low, high = np.empty((2, len(self.left), lows.shape[1]))
        low[cells], high[cells] = lows, highs
        for node in np.flatnonzero(self.left)[::-1]:
            children = slice(self.left[node], self.left[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def containing(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell containing each vector, according to the split thresholds."""
        nodes = np.zeros(len(vectors), int)
        while len(rows := np.flatnonzero(self.left[nodes])):
            current = nodes[rows]
            nodes[rows] = self.left[current] + (
                vectors[rows, self.axis[current]] > self.cut[current]
            )
        return nodes

    def near(self, vectors: np.ndarray) -> np.ndarray:
        """Return a nearby cell for each vector by greedily descending to the closer bounding box."""
        nodes = np.zeros(len(vectors), int)
        while len(rows := np.flatnonzero(self.left[nodes])):
            left = self.left[nodes[rows]]
            nodes[rows] = left + (
                self._gaps(vectors[rows], left + 1) < self._gaps(vectors[rows], left)
            )
        return nodes

    def within(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, cell) pairs where the vector's distance to the bounding box is less than its radius."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), int)
        matches = [(rows[:0], nodes[:0])]
        while len(rows):
            is_near = self._gaps(vectors[rows], nodes) < radii[rows]
            is_leaf = self.left[nodes] == 0
            matches.append((rows[is_near & is_leaf], nodes[is_near & is_leaf]))
            rows = rows[is_near & ~is_leaf]
            left = self.left[nodes[is_near & ~is_leaf]]
            rows = np.tile(rows, 2)
            nodes = np.concatenate([left, left + 1])
        return tuple(map(np.concatenate, zip(*matches, strict=True)))

    def _gaps(self, vectors: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.linalg.norm(
            vectors - vectors.clip(self.low[nodes], self.high[nodes]), axis=1
        )
