"""Cover trees over unit vectors, with dual-tree traversal for finding nearby pairs.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor" (2006). Uses Euclidean distance, which
obeys the triangle inequality and, for unit vectors, decreases as cosine similarity increases.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from controlscope.llm.batches import concat_ranges, run_bounds

# Precision of distances derived from cosines. Pads the bounds and sets the finest node scale.
RESOLUTION = 1e-6
NET_BATCH_SIZE = 256


def cosine_to_distance(cosines):
    """Convert cosine similarities to Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def build_greedy_net(
    points: np.ndarray, uncovered: np.ndarray, radius: float
) -> np.ndarray:
    """Greedily select indices from ``uncovered`` whose points are more than ``radius`` apart."""
    min_cosine, centres = 1 - radius * radius / 2, []
    while len(uncovered):
        batch = uncovered[:NET_BATCH_SIZE]
        uncovered = uncovered[NET_BATCH_SIZE:]
        is_separated = points[batch] @ points[batch].T < min_cosine
        selected = np.ones(len(batch), bool)
        for i in range(len(batch)):
            if selected[i]:
                selected[i + 1 :] &= is_separated[i, i + 1 :]
        centres.append(batch[selected])
        nearest_cosines = (points[uncovered] @ points[batch[selected]].T).max(axis=1)
        uncovered = uncovered[nearest_cosines < min_cosine]
    return np.concatenate(centres)


class CoverTree:
    """A hierarchy of centres whose radii halve at each level, with single points as leaves.

    A node's children are more than the level's radius apart, and every point in its subtree is
    within that radius of one of them. The first child shares the node's centre. Levels at which a
    node would not split are skipped. If the points represent balls, ``point_radii`` gives their
    radii.
    """

    def __init__(self, points: np.ndarray, point_radii: np.ndarray | None = None):
        self.points = points
        point_radii = np.zeros(len(points)) if point_radii is None else point_radii
        nodes = [(0, np.arange(len(points)))]
        node_metadata = []
        # Build breadth-first, extending the list during iteration, so siblings are contiguous.
        for node_id, (centre, members) in enumerate(nodes):
            if len(members) == 1:
                node_metadata.append((point_radii[centre], node_id, 1))
                continue
            distances = np.linalg.norm(points[members] - points[centre], axis=1)
            children = self._split(centre, members, distances.max())
            node_metadata.append(
                ((distances + point_radii[members]).max(), len(nodes), len(children))
            )
            nodes.extend(children)
        self.centre = np.array([centre for centre, _ in nodes])
        self.radius, self._first_child, self._child_count = map(
            np.array, zip(*node_metadata)
        )
        self.is_leaf = self._child_count == 1

    def children(self, nodes: np.ndarray) -> np.ndarray:
        """Return the children of the given nodes, treating a leaf as its own child."""
        return concat_ranges(self._first_child[nodes], self._child_count[nodes])

    def heads(self, max_radius: float) -> np.ndarray:
        """Return the centre of each point's highest ancestor with radius at most ``max_radius``."""
        nodes = ancestors = np.zeros(1, int)
        while not self.is_leaf[nodes].all():
            nodes, ancestors = self.children(nodes), np.repeat(
                ancestors, self._child_count[nodes]
            )
            ancestors = np.where(self.radius[ancestors] <= max_radius, ancestors, nodes)
        return self.centre[ancestors][np.argsort(self.centre[nodes])]

    def _split(
        self, centre: int, members: np.ndarray, max_distance: float
    ) -> list[tuple]:
        if max_distance <= RESOLUTION:
            return [(member, np.array([member])) for member in members]
        level_radius = 2.0 ** np.floor(np.log2(max_distance - RESOLUTION / 4))
        centres = build_greedy_net(
            self.points, np.append(centre, members[members != centre]), level_radius
        )
        nearest = (self.points[members] @ self.points[centres].T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        runs = pairwise(run_bounds(nearest[order]))
        return [
            (centres[nearest[order[start]]], members[order[start:end]])
            for start, end in runs
        ]


def find_pairs_within_distance(
    left: CoverTree, right: CoverTree, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (left indices, right indices, cosines) for pairs within ``max_distance``.

    Both trees are traversed together. A pair of subtrees is pruned when their centres are further
    apart than ``max_distance`` plus both covering radii.
    """
    stack = [(np.zeros(1, int), np.zeros(1, int))]
    while stack:
        a, b = stack.pop()
        cosines = left.points[left.centre[a]] @ right.points[right.centre[b]].T
        bound = left.radius[a, None] + (right.radius[b] + max_distance + RESOLUTION)
        i, j = np.nonzero(2 - 2 * cosines <= bound * bound)
        a_is_leaf = left.is_leaf[a][i]
        b_is_leaf = right.is_leaf[b][j]
        if (matched := a_is_leaf & b_is_leaf).any():
            yield left.centre[a][i[matched]], right.centre[b][j[matched]], cosines[
                i[matched], j[matched]
            ]
        for node, candidates in _group_by_first(a[i[~a_is_leaf]], b[j[~a_is_leaf]]):
            stack.append((left.children(node), right.children(candidates)))
        for node, candidates in _group_by_first(
            b[j[a_is_leaf & ~b_is_leaf]], a[i[a_is_leaf & ~b_is_leaf]]
        ):
            stack.append((candidates, right.children(node)))


def _group_by_first(
    keys: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    for start, end in pairwise(run_bounds(keys[order])):
        yield keys[order[start : start + 1]], values[order[start:end]]
