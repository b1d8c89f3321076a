"""A hierarchical k-means tree with best-bin-first traversal, for maximum inner product search (Muja
and Lowe, "Fast Approximate Nearest Neighbors with Automatic Algorithm Configuration", 2009).
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LLOYD_ITERATIONS = 10
# A bin's priority is its centre's score plus this many standard deviations of its members' scores.
OPTIMISM = 3.0


class Branch(NamedTuple):
    """An internal node. Each child is a branch index, or the bitwise complement `~n` for leaf n."""

    children: list[int]
    centres: np.ndarray
    spreads: np.ndarray


class KMeansTree(NamedTuple):
    """A tree rooted at branch 0. Leaves are numbered depth-first, so nearby ids are neighbours."""

    branches: list[Branch]
    leaf_count: int

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centre at every level."""
        leaves = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, indices = stack.pop()
            if node < 0:
                leaves[indices] = ~node
                continue
            children, centres, _ = self.branches[node]
            labels = _nearest_centre(vectors[indices], centres)
            stack += [
                (children[child], indices[labels == child])
                for child in np.unique(labels)
            ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves, always expanding the highest-priority node in the queue."""
        unit_query = query / np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield ~node
                continue
            children, centres, spreads = self.branches[node]
            priorities = centres @ unit_query + OPTIMISM * spreads
            for entry in zip((-priorities).tolist(), children):
                heapq.heappush(queue, entry)


def fit_kmeans_tree(
    sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
) -> KMeansTree:
    """Split the sample by k-means, again and again, until no bin has over `leaf_size` vectors."""
    rng = np.random.default_rng(seed)
    branches, leaf_count = [], 0
    # Each entry holds a cluster's points, its parent's child list, and the slot for its node id.
    stack = [(np.unique(sample, axis=0), [0], 0)]
    while stack:
        points, siblings, slot = stack.pop()
        centres, clusters = _kmeans_split(
            points, min(branching, -(-len(points) // leaf_size)), rng
        )
        if len(clusters) == 1 and branches:
            siblings[slot] = ~leaf_count
            leaf_count += 1
            continue
        siblings[slot], children = len(branches), [0] * len(clusters)
        spreads = np.sqrt([cluster.var(axis=0).mean() for cluster in clusters])
        branches.append(Branch(children, centres, spreads))
        stack += [(cluster, children, child) for child, cluster in enumerate(clusters)]
    return KMeansTree(branches, leaf_count)


def _kmeans_split(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run Lloyd's algorithm and return the centres and points of up to `k` non-empty clusters."""
    if k < 2:
        return points.mean(axis=0, keepdims=True), [points]
    labels = _nearest_centre(points, rng.choice(points, k, replace=False))
    for _ in range(LLOYD_ITERATIONS):
        membership = np.unique(labels)[:, None] == labels
        centres = membership @ points / membership.sum(axis=1, keepdims=True)
        labels = _nearest_centre(points, centres)
    used_labels = np.unique(labels)
    return centres[used_labels], [points[labels == label] for label in used_labels]


def _nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
