"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 10
SEED = 7


@dataclass(frozen=True)
class KMeansTree:
    """Stores each node's centroid, child count and first child index (or leaf id, for a leaf).

    Leaf ids are assigned depth first, so leaves with adjacent ids are close in vector space.
    """

    centres: np.ndarray
    counts: list[int]
    firsts: list[int]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching_factor: int, leaf_size: int
    ) -> "KMeansTree":
        """Split nodes up to ``branching_factor`` ways until each has about ``leaf_size`` points."""
        rng = np.random.default_rng(SEED)
        centroids, nodes, leaf_count = [sample[0]], {}, 0
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            clusters = _k_means(
                points, min(branching_factor, round(len(points) / leaf_size)), rng
            )
            if len(clusters) < 2:
                nodes[node], leaf_count = (0, leaf_count), leaf_count + 1
                continue
            nodes[node] = (len(clusters), len(centroids))
            stack += enumerate((members for _, members in clusters), len(centroids))
            centroids += [centroid for centroid, _ in clusters]
        return cls(
            np.array(centroids), *map(list, zip(*map(nodes.get, range(len(centroids)))))
        )

    @classmethod
    def from_bytes(cls, data: bytes, dimension: int) -> "KMeansTree":
        """Deserialize a tree written by ``to_bytes``."""
        nodes = np.frombuffer(data).reshape(-1, dimension + 2)
        return cls(nodes[:, :-2], *nodes[:, -2:].T.astype(int).tolist())

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return np.column_stack([self.centres, self.counts, self.firsts]).tobytes()

    @property
    def leaf_count(self) -> int:
        """The number of leaves."""
        return self.counts.count(0)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by greedy descent to the nearest child."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if not self.counts[node]:
                leaf_ids[rows] = self.firsts[node]
                continue
            nearest = (points[rows] @ self._child_centres(node).T).argmax(axis=1)
            stack += [
                (self.firsts[node] + c, rows[nearest == c]) for c in np.unique(nearest)
            ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue; the
        next descent starts from the nearest branch in the queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while self.counts[node]:
                distances = (self._child_centres(node) @ -query).tolist()
                children = range(
                    self.firsts[node], self.firsts[node] + self.counts[node]
                )
                (_, node), *siblings = sorted(zip(distances, children))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield self.firsts[node]

    def _child_centres(self, node: int) -> np.ndarray:
        return self.centres[self.firsts[node] :][: self.counts[node]]


def _k_means(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run spherical k-means and return up to ``k`` (unit centroid, assigned points) pairs."""
    if k < 2:
        return []
    centroids = rng.choice(points, k, replace=False)
    for _ in range(LLOYD_ITERATIONS):
        sums = np.eye(k)[(points @ centroids.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    labels = (points @ centroids.T).argmax(axis=1)
    return [(centroids[label], points[labels == label]) for label in np.unique(labels)]
