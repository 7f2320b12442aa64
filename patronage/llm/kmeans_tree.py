"""A hierarchical k-means tree that assigns vectors to leaves and ranks the leaves for a query."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_ITERATIONS = 15


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes stored in breadth-first order; a leaf is a node without ``children``.

    ``reach`` is the expected maximum offset of a node's members from its centroid along any single direction.
    """

    centres: np.ndarray
    reach: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, *, leaf_size: float, branching: int, seed: int
    ) -> Self:
        """Split a non-empty sample by k-means until leaves have at most ``leaf_size`` vectors or only duplicates."""
        rng, members, children = (
            np.random.default_rng(seed),
            [np.arange(len(sample))],
            [],
        )
        while len(children) < len(members):
            rows = members[len(children)]
            labels = _k_means(
                sample[rows], min(branching, math.ceil(len(rows) / leaf_size)), rng
            )
            clusters = [rows[labels == label] for label in np.unique(labels)]
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(members), len(members) + len(clusters)))
            members += clusters
        radii = [
            math.sqrt(sample[rows].var(axis=0).mean() * 2 * math.log(len(rows)))
            for rows in members
        ]
        return cls(
            np.array([sample[rows].mean(axis=0) for rows in members]),
            np.array(radii),
            children,
        )

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index of each vector, found by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int64)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                leaves[rows] = nearest = children.start + _nearest(
                    vectors[rows], self.centres[children]
                )
                stack += [
                    (child, rows[nearest == child]) for child in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritizing nodes by estimated maximum inner product."""
        queue = [(0.0, 0)]
        query_norm = np.linalg.norm(query)
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                scores = (
                    self.centres[child_slice] @ query
                    + self.reach[child_slice] * query_norm
                )
                for score, child in zip(scores.tolist(), children, strict=True):
                    heapq.heappush(queue, (-score, child))
            else:
                yield node


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Return each point's cluster label from Lloyd's algorithm, initialized with up to ``k`` distinct points."""
    if k < 2:
        return np.zeros(len(points), np.int64)
    labels = _nearest(points, rng.permutation(np.unique(points, axis=0))[:k])
    for _ in range(_ITERATIONS):
        labels = _nearest(
            points,
            np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            ),
        )
    return labels


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
