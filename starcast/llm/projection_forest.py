"""A forest of random-projection trees with best-first leaf traversal."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _random_split(
    points: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Split the points near the median of their projections onto the line through two random points.

    Return the hyperplane's normal and offset and a mask of the points above it, or None if all points are equal.
    """
    pivot = points[rng.integers(len(points))]
    candidates = np.flatnonzero((points != pivot).any(axis=1))
    if not len(candidates):
        return None
    normal = points[rng.choice(candidates)] - pivot
    normal /= np.linalg.norm(normal)
    projections = points @ normal
    # Split in a gap so that no point lies on the hyperplane and rounding error cannot flip its side later.
    sorted_projections = np.sort(projections)
    gaps = np.flatnonzero(
        np.diff(sorted_projections)
        > 1e-9 * (sorted_projections[-1] - sorted_projections[0])
    )
    if not len(gaps):
        return None
    split_idx = gaps[np.abs(gaps + 1 - len(sorted_projections) / 2).argmin()]
    offset = (sorted_projections[split_idx] + sorted_projections[split_idx + 1]) / 2
    return normal, offset, projections > offset


@dataclass(frozen=True)
class ProjectionForest:
    """Random-projection trees stored as flat arrays.

    Internal node ``n`` has a hyperplane and two ``children``, ordered (below, above). Leaf ``n`` is encoded as ``~n``.
    """

    roots: np.ndarray
    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    leaf_sizes: np.ndarray

    @classmethod
    def fit(
        cls, points: np.ndarray, n_trees: int, leaf_size: int, seed: int
    ) -> "ProjectionForest":
        rng = np.random.default_rng(seed)
        normals = []
        offsets = []
        children = []
        leaf_sizes = []

        def build_tree(node_points: np.ndarray) -> int:
            split = (
                _random_split(node_points, rng)
                if len(node_points) > leaf_size
                else None
            )
            if split is None:
                leaf_sizes.append(len(node_points))
                return ~(len(leaf_sizes) - 1)
            normal, offset, is_above = split
            children.append(
                (build_tree(node_points[~is_above]), build_tree(node_points[is_above]))
            )
            normals.append(normal)
            offsets.append(offset)
            return len(children) - 1

        roots = np.array([build_tree(points) for _ in range(n_trees)])
        hyperplanes = np.reshape(normals, (len(normals), points.shape[1])), np.array(
            offsets
        )
        return cls(
            roots,
            *hyperplanes,
            np.array(children, np.int64).reshape(-1, 2),
            np.array(leaf_sizes),
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf id of each point in each tree."""
        nodes = np.tile(self.roots[:, None], len(points))
        for tree_nodes in nodes:
            while len(active := np.flatnonzero(tree_nodes >= 0)):
                node_ids = tree_nodes[active]
                is_above = (
                    np.einsum("ij,ij->i", points[active], self.normals[node_ids])
                    > self.offsets[node_ids]
                )
                tree_nodes[active] = self.children[node_ids, is_above.astype(np.intp)]
        return ~nodes.T

    def visit(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield every leaf in best-first order, with the number of fitted points in the leaves visited before it.

        All trees share one priority queue. A node's cost is the sum of the squared distances to the hyperplanes
        that the query would have to cross to reach it.
        """
        queue = [(0.0, root) for root in sorted(self.roots.tolist())]
        effort = 0
        while queue:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node] @ query - self.offsets[node])
                far_child, node = self.children[node].tolist()[
                    :: 1 if margin > 0 else -1
                ]
                heapq.heappush(queue, (cost + math.pow(margin, 2), far_child))
            yield ~node, effort
            effort += int(self.leaf_sizes[~node])
