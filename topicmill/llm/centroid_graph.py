"""The in-memory part of the vector index: balanced centroids and a graph for approximate nearest neighbour search."""

import math
from dataclasses import dataclass

import numpy as np

from topicmill.llm.batches import distinct

_N_NEAREST, _N_RANDOM = 14, 3
_SPLIT_ITERATIONS = 6
# Maximum number of cells of a point-by-centroid matrix to hold in memory at once.
MAX_CELLS = 1 << 21


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between two sets of points."""
    products = points @ other_points.T
    return np.maximum(
        np.square(points).sum(axis=1)[:, None]
        - 2 * products
        + np.square(other_points).sum(axis=1),
        0,
    )


def balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Return normalised centroids of ``k`` equal-sized clusters of unit vectors, using fixed-ratio 2-means splits."""
    if k == 1:
        mean = points.mean(axis=0, keepdims=True)
        return mean / max(np.linalg.norm(mean), 1e-9)
    split_index = len(points) * (k // 2) // k
    direction = points[0] - points[-1]
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [balanced_centroids(left, k // 2), balanced_centroids(right, k - k // 2)]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """A graph linking each centroid to its nearest neighbours, a few random centroids and the next one by index.

    The edge to the next centroid keeps the graph connected. All distances are squared.
    """

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidGraph":
        n_nodes = len(centroids)
        node_ids = np.arange(len(centroids))[:, None]
        n_nearest = min(_N_NEAREST + 1, n_nodes)
        chunks = np.array_split(centroids, math.ceil(n_nodes * n_nodes / MAX_CELLS))
        orders = (
            np.argpartition(squared_distances(chunk, centroids), n_nearest - 1)
            for chunk in chunks
        )
        nearest_ids = [order[:, :n_nearest].copy() for order in orders]
        random_ids = np.random.default_rng(0).integers(
            n_nodes, size=(n_nodes, _N_RANDOM)
        )
        neighbours = np.sort(
            np.hstack([np.vstack(nearest_ids), random_ids, (node_ids + 1) % n_nodes])
        )
        # Replace duplicate edges with self-loops, which searches never follow.
        return cls(
            centroids,
            np.where(np.diff(neighbours, prepend=-1) == 0, node_ids, neighbours),
        )

    def _distances(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        distances = np.empty(len(rows), np.float32)
        chunk_size = max(1, MAX_CELLS // 8 // points.shape[1])
        for start in range(0, len(rows), chunk_size):
            deltas = (
                points[rows[start : start + chunk_size]]
                - self.centroids[nodes[start : start + chunk_size]]
            )
            distances[start : start + chunk_size] = np.einsum(
                "ij,ij->i", deltas, deltas
            )
        return distances

    def nearest(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` nearest centroids found by beam search and their distances, in order."""
        n_nodes = len(self.centroids)
        entry_nodes = (
            np.linspace(
                0, n_nodes - 1, min(n_nodes, max(beam_width, math.isqrt(n_nodes)))
            )
            .round()
            .astype(np.intp)
        )
        beam = entry_nodes[
            np.argsort(squared_distances(points, self.centroids[entry_nodes]))[
                :, :beam_width
            ]
        ]
        rows = np.arange(len(points))
        distances = self._distances(
            points, rows.repeat(beam.shape[1]), beam.ravel()
        ).reshape(beam.shape)
        in_frontier = np.ones(beam.shape, bool)
        is_visited = np.zeros((len(points), n_nodes), bool)
        is_visited[rows[:, None], beam] = True
        while len(rows := np.flatnonzero(in_frontier.any(axis=1))):
            best_pos = in_frontier[rows].argmax(axis=1)
            in_frontier[rows, best_pos] = False
            neighbours = self.links[beam[rows, best_pos]]
            is_new = ~is_visited[rows[:, None], neighbours]
            is_visited[rows[:, None], neighbours] = True
            new_distances = np.full(neighbours.shape, np.inf, np.float32)
            new_distances[is_new] = self._distances(
                points, rows[np.nonzero(is_new)[0]], neighbours[is_new]
            )
            top_indices = np.argsort(
                np.hstack([distances[rows], new_distances]), kind="stable"
            )[:, : beam.shape[1]]
            for state, new_values in (
                (beam, neighbours),
                (distances, new_distances),
                (in_frontier, is_new),
            ):
                state[rows] = np.take_along_axis(
                    np.hstack([state[rows], new_values]), top_indices, axis=1
                )
        return beam, distances

    def flood(
        self, points: np.ndarray, seeds: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the centroids reachable from each point's seeds without leaving its radius."""
        is_visited, is_reachable = np.zeros((2, len(points), len(self.centroids)), bool)
        frontier = np.ravel_multi_index(
            (np.arange(len(points))[:, None], seeds), is_visited.shape
        ).ravel()
        while len(frontier := distinct(frontier[~is_visited.flat[frontier]])):
            is_visited.flat[frontier] = True
            rows, nodes = np.unravel_index(frontier, is_visited.shape)
            in_radius = self._distances(points, rows, nodes) <= radii[rows]
            is_reachable.flat[frontier[in_radius]] = True
            frontier = (
                rows[in_radius, None] * len(self.centroids)
                + self.links[nodes[in_radius]]
            ).ravel()
        return is_reachable
