"""A hierarchical k-means tree over unit vectors, with best-bin-first search.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (PAMI 2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_PASSES = 12


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with nodes numbered breadth-first from root 0. Leaves have no ``children``."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int
    ) -> "KMeansTree":
        """Split ``sample`` until each leaf has at most ``leaf_size`` vectors or only identical ones."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        children = []
        members = [np.arange(len(sample))]
        for rows in members:
            splits = []
            if len(rows) > leaf_size:
                n_clusters = min(branching, int(np.ceil(len(rows) / leaf_size)))
                labels = _k_means(sample[rows], n_clusters, rng)
                splits = [rows[labels == label] for label in np.unique(labels)]
            splits = splits if len(splits) > 1 else []
            children.append(range(len(members), len(members) + len(splits)))
            centres += [sample[split].mean(axis=0) for split in splits]
            members += splits
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        queue = [(0, np.arange(len(vectors)))]
        for node, rows in queue:
            if children := self.children[node]:
                leaves[rows] = nodes = children.start + _assign_nearest_centres(
                    vectors[rows], self.centres[children]
                )
                queue += [(child, rows[nodes == child]) for child in np.unique(nodes)]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, expanding the nearest unvisited branch next."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                for branch in zip(distances.tolist(), children):
                    heapq.heappush(queue, branch)
            else:
                yield node


def _assign_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def _k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return each vector's cluster label, using k-means++ seeding and Lloyd's algorithm."""
    seeds = []
    sq_distances = np.full(len(vectors), 4.0)
    while len(seeds) < n_clusters and sq_distances.any():
        seeds.append(
            vectors[rng.choice(len(vectors), p=sq_distances / sq_distances.sum())]
        )
        sq_distances = np.minimum(
            sq_distances, np.square(vectors - seeds[-1]).sum(axis=1)
        )
    labels = _assign_nearest_centres(vectors, np.array(seeds))
    for _ in range(LLOYD_PASSES):
        means = [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        labels = _assign_nearest_centres(vectors, np.array(means))
    return labels
