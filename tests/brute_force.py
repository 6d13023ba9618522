"""Brute-force reference implementations of the graph algorithms."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    label = {node: node for node in nodes}
    while any(label[a] != label[b] for a, b in edges):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def pairs_sharing_two_groups(memberships):
    members = defaultdict(set)
    for member, group in memberships:
        members[group].add(member)
    counts = Counter(
        pair for group in members.values() for pair in combinations(sorted(group), 2)
    )
    return [pair for pair, count in counts.items() if count >= 2]


def page_rank(weights, damping=0.85):
    """Solve for the stationary distribution, including teleportation and dangling nodes."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    transitions = np.zeros((n, n))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(nodes, scores))
