"""Random-projection trees, and a forest of them over the vectors of one index shard.

Each internal node splits its vectors at the median along a random direction (Dasgupta and Freund,
2008). A best-first search keeps the unexplored branches of all trees in one priority queue and
expands the one whose cell is estimated to be nearest to the query, which focuses the work on the
trees that best suit that query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Number of vector elements per batch of distance computations, sized to fit in the CPU cache.
VALUES_PER_BATCH = 16_000


class SplitNode(NamedTuple):
    """A node that splits vectors at ``offset`` along the unit ``normal``; leaves are arrays."""

    normal: np.ndarray
    offset: float
    below: SplitNode | np.ndarray
    above: SplitNode | np.ndarray


def build_tree(
    vectors: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> SplitNode | np.ndarray:
    """Build a tree over distinct ``vectors`` with up to ``leaf_size`` row indices per leaf."""

    def build_subtree(rows: np.ndarray) -> SplitNode | np.ndarray:
        if len(rows) <= leaf_size:
            return rows
        # The direction between two random points tends to follow the spread of the data.
        point_a, point_b = vectors[rng.choice(rows, 2, replace=False)]
        normal = (point_a - point_b) / (np.linalg.norm(point_a - point_b) or 1.0)
        projections = vectors[rows] @ normal
        order = np.argsort(projections)
        mid = len(rows) // 2
        below, above = map(build_subtree, np.split(rows[order], [mid]))
        return SplitNode(
            normal, float(projections[order[mid - 1 : mid + 1]].mean()), below, above
        )

    return build_subtree(np.arange(len(vectors)))


def iter_nearest_leaves(
    roots: Sequence[SplitNode | np.ndarray], query: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the leaves of all trees in best-first order.

    A branch's cost is the sum of the query's squared margins to the hyperplanes crossed to reach it.
    """
    queue = [(0.0, tree_index, root) for tree_index, root in enumerate(roots)]
    n_queued = len(queue)
    while queue:
        cost, _, node = heapq.heappop(queue)
        while isinstance(node, SplitNode):
            margin = float(query.dot(node.normal)) - node.offset
            node, far_child = (
                (node.above, node.below) if margin > 0 else (node.below, node.above)
            )
            heapq.heappush(queue, (cost + margin * margin, n_queued, far_child))
            n_queued += 1
        yield node


class ProjectionForest:
    """An approximate nearest-neighbour index of distinct ``vectors``, identified by row index."""

    def __init__(
        self, vectors: np.ndarray, n_trees: int, leaf_size: int, seed: int
    ) -> None:
        self.vectors = vectors
        self._random = np.random.default_rng(seed)
        self._roots = [
            build_tree(vectors, leaf_size, self._random) for _ in range(n_trees)
        ]

    def distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact Euclidean distances from ``query`` to the vectors at ``rows``."""
        squared_distances = np.empty(len(rows))
        batch_size = max(1, VALUES_PER_BATCH // len(query))
        for start in range(0, len(rows), batch_size):
            differences = self.vectors.take(rows[start : start + batch_size], axis=0)
            differences -= query
            squared_distances[start : start + batch_size] = np.einsum(
                "ij,ij->i", differences, differences
            )
        return np.sqrt(squared_distances)

    def candidates(self, query: np.ndarray, budget: int) -> np.ndarray:
        """Collect candidate rows from leaves in best-first order until ``budget`` is reached."""
        candidate_rows = []
        for rows in self._new_rows(query):
            candidate_rows.append(rows)
            if (budget := budget - len(rows)) <= 0:
                break
        return np.concatenate(candidate_rows)

    def budget_for(self, recall: float, k: int, n_probes: int) -> int:
        """Estimate the candidate budget needed to reach ``recall`` for the ``k`` nearest neighbours.

        Uses a sample of the indexed vectors as queries and brute-force search as the ground truth.
        """
        n, required_budgets = len(self.vectors), []
        for probe in self._random.permutation(n)[:n_probes]:
            query = self.vectors[probe]
            is_true_neighbour = np.zeros(n, bool)
            n_seen = 0
            is_true_neighbour[
                np.argsort(self.distances(query, np.arange(n)))[1 : k + 1]
            ] = True
            target_count = len(required_budgets) + is_true_neighbour.sum()
            for rows in self._new_rows(query):
                required_budgets.extend(
                    n_seen + 1 + np.flatnonzero(is_true_neighbour[rows])
                )
                n_seen += len(rows)
                if len(required_budgets) == target_count:
                    break
        return max(
            k + 1, int(np.quantile(required_budgets or [0], recall, method="higher"))
        )

    def _new_rows(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each leaf's row indices, skipping those already seen in earlier leaves."""
        is_unseen = np.ones(len(self.vectors), bool)
        for leaf in iter_nearest_leaves(self._roots, query):
            rows = leaf[is_unseen[leaf]]
            is_unseen[rows] = False
            yield rows
