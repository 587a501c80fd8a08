"""A forest of random-projection trees for maximum inner-product search.

Appending one coordinate maps all vectors onto a sphere, which reduces the problem to nearest-neighbour search
(Neyshabur and Srebro, 2015). Each tree splits at the median along one random direction per level (Hyvönen et al.,
2016), so a node stores a single number and the whole forest is small enough to broadcast.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tariffmatch.llm.arrays import run_boundaries


def _random_directions(
    rng: np.random.Generator, count: int, dimensions: int
) -> np.ndarray:
    """Generate random unit vectors, orthogonal within each block of ``dimensions`` rows."""
    directions = rng.standard_normal((count, dimensions))
    for start in range(0, count, dimensions):
        directions[start : start + dimensions] = np.linalg.qr(
            directions[start : start + dimensions].T
        ).Q.T
    return directions


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


@dataclass(frozen=True)
class Forest:
    """Random-projection trees. Node ``n`` has children ``2n`` and ``2n + 1``; leaf ids are unique across trees."""

    radius: float
    directions: np.ndarray
    medians: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, radius: float, trees: int, depth: int, seed: int
    ) -> Forest:
        """Fit the splits to ``sample``. ``radius`` is the maximum norm of the vectors that will be indexed."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(sample, radius)
        directions = np.array(
            [_random_directions(rng, depth, points.shape[1]) for _ in range(trees)]
        )
        medians = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            node = np.ones(len(points), np.int64)
            for projections in directions[tree] @ points.T:
                order = np.lexsort([projections, node])
                bounds = run_boundaries(node[order])
                endpoint_sums = bounds[:-1] + bounds[1:] - 1
                lower = order[endpoint_sums // 2]
                upper = order[(endpoint_sums + 1) // 2]
                medians[tree, node[lower]] = (
                    projections[lower] + projections[upper]
                ) / 2
                node = 2 * node + (projections > medians[tree, node])
        # Rounding error varies with batch size. Add an epsilon so duplicates of a median vector take the same branch.
        return cls(radius, directions, medians + 1e-12)

    @property
    def leaves_per_tree(self) -> int:
        return self.medians.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each vector in each tree."""
        points = _project_to_sphere(vectors, self.radius)
        tree = np.arange(len(self.medians))
        node = np.ones((len(points), len(tree)), np.int64)
        for level_directions in self.directions.transpose(1, 2, 0):
            node = 2 * node + (points @ level_directions > self.medians[tree, node])
        return (tree - 1) * self.leaves_per_tree + node

    def walk(self, query: np.ndarray) -> Iterator[int]:
        """Yield the leaf ids of all trees in best-first order, using a single priority queue.

        A branch's priority is the sum of the squared margins of the splits crossed to reach it, a lower bound on
        the squared distance from the query to any point in that branch.
        """
        projections = (
            self.directions[..., :-1] @ (query / np.linalg.norm(query))
        ).tolist()
        medians = [memoryview(row) for row in self.medians]
        leaves_per_tree = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(medians))]
        while queue:
            distance, tree, node = heapq.heappop(queue)
            splits = medians[tree]
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - splits[node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield (tree - 1) * leaves_per_tree + node
