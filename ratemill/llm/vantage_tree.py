"""A vantage-point tree (Yianilos, 1993) over one shard, with batched nearest-neighbour search.

The tree is stored implicitly in the order of the vectors. Each node is an index range: the vantage
point comes first, followed by the nearer half of the remaining vectors and then the farther half.
`radii` stores the distance that splits the two halves at the index of each vantage point.
"""

from typing import NamedTuple

import numpy as np

# Relative tolerance for floating-point error, so that pruning never discards a tie.
_PRUNING_TOLERANCE = 1e-9


class NearestNeighbours:
    """Running top `k` neighbours per query, ordered by distance then id, excluding self-matches."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries = query_ids, queries
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distances = np.full((len(queries), k), np.inf)
        self.compared = 0

    def offer(
        self, query_idx: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Update the neighbours of the queries at `query_idx` with the candidate `vectors`.

        A matrix product prefilters the candidates before exact distances are computed.
        """
        self.compared += len(query_idx) * len(ids)
        queries = self.queries[query_idx]
        sq_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
        min_sq_dist = sq_norms * (1 - _PRUNING_TOLERANCE) - 2 * queries @ vectors.T
        is_pruned = (min_sq_dist > self.distances[query_idx, -1:] ** 2) | (
            self.query_ids[query_idx, None] == ids
        )
        (active,) = np.nonzero(~is_pruned.all(axis=1))
        if not len(active):
            return
        query_idx, (row, column) = query_idx[active], np.nonzero(~is_pruned[active])
        exact_dist = np.full((len(query_idx), len(ids)), np.inf)
        exact_dist[row, column] = np.linalg.norm(
            self.queries[query_idx[row]] - vectors[column], axis=1
        )
        distances = np.hstack([self.distances[query_idx], exact_dist])
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, exact_dist.shape)])
        top_k = np.lexsort((ids, distances))[:, : self.ids.shape[1]]
        self.distances[query_idx] = np.take_along_axis(distances, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)


class VantageTree(NamedTuple):
    """Vectors and their ids in tree order. A range of at most `leaf_size` vectors is a leaf."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    leaf_size: int

    def search(self, neighbours: NearestNeighbours, factor: float) -> None:
        """Traverse the tree and update `neighbours` with every vector that is not pruned.

        The triangle inequality gives a lower bound on the distance from a query to any vector in a
        node. The node is pruned if `factor` times that bound exceeds the current k-th distance.
        """
        all_queries = np.arange(len(neighbours.queries))
        # The first pass follows each query's side of every split to get an initial pruning bound.
        for first_pass in (True, False):
            stack = [(0, len(self.ids), all_queries, np.zeros(len(all_queries)))]
            while stack:
                low, high, query_idx, lower_bounds = stack.pop()
                search_radius = 0 if first_pass else neighbours.distances[query_idx, -1]
                (active,) = np.nonzero(lower_bounds * factor <= search_radius)
                query_idx = query_idx[active]
                lower_bounds = lower_bounds[active]
                is_leaf = high - low <= self.leaf_size
                node = slice(low, high if is_leaf else low + 1)
                neighbours.offer(
                    query_idx if first_pass else query_idx[lower_bounds > 0],
                    self.ids[node],
                    self.vectors[node],
                )
                if len(query_idx) and not is_leaf:
                    dist = np.linalg.norm(
                        neighbours.queries[query_idx] - self.vectors[low], axis=1
                    )
                    radius = self.radii[low]
                    middle = _split_index(low, high)
                    inner_bound = dist * (1 - _PRUNING_TOLERANCE) - radius
                    outer_bound = radius * (1 - _PRUNING_TOLERANCE) - dist
                    stack.append(
                        (middle, high, query_idx, np.fmax(lower_bounds, outer_bound))
                    )
                    stack.append(
                        (low + 1, middle, query_idx, np.fmax(lower_bounds, inner_bound))
                    )


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
    """Build a balanced tree from the vectors and their ids, independent of input order."""
    order = np.argsort(ids)
    radii = np.zeros(len(ids))
    stack = [(0, len(ids))]
    while stack:
        low, high = stack.pop()
        if high - low <= leaf_size:
            continue
        # Pick the vector farthest from the parent's vantage point: boundary points split best.
        order[[low, high - 1]] = order[[high - 1, low]]
        remaining = order[low + 1 : high]
        distances = np.linalg.norm(vectors[remaining] - vectors[order[low]], axis=1)
        by_distance = np.argsort(distances, kind="stable")
        order[low + 1 : high] = remaining[by_distance]
        middle = _split_index(low, high)
        radii[low] = distances[by_distance[middle - low - 1]]
        stack += [(low + 1, middle), (middle, high)]
    return VantageTree(ids[order], vectors[order], radii, leaf_size)


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2
