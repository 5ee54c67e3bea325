"""In-memory routing of vectors to posting lists for the nearest-neighbour index.

Distances are squared Euclidean between unit vectors, which ranks the same as cosine distance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from corpuslab.llm.vectors import normalize_rows

_DEGREE = 24
_MIN_BEAM_WIDTH = 16
_ROWS_PER_SEARCH = 256
_TRIAL_QUERIES = 1_000
_SPLIT_STEPS = 6
# Keeps distance ratios finite when a vector coincides with a centroid.
_MIN_DISTANCE = 1e-6


def _distances(dot_products: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * dot_products, _MIN_DISTANCE)


def balanced_centroids(
    points: np.ndarray, n_lists: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute unit-norm centroids of equal-sized clusters using bisecting k-means."""
    if n_lists == 1:
        return normalize_rows(points.sum(axis=0, keepdims=True))
    n_left = n_lists // 2
    split_idx = len(points) * n_left // n_lists
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = (left, n_left), (right, n_lists - n_left)
    return np.concatenate([balanced_centroids(half, n, rng) for half, n in halves])


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph over centroids, with a few long-range edges for connectivity."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        n, edges = len(centroids), []
        strides = 4 ** np.arange((n.bit_length() + 1) // 2)
        for nodes in np.array_split(np.arange(n), -(-n // _ROWS_PER_SEARCH)):
            nearest = np.argsort(-centroids[nodes] @ centroids.T, axis=1)[
                :, : _DEGREE + 1
            ]
            neighbours = np.sort(
                np.hstack([nearest, (nodes[:, None] + strides) % n]), axis=1
            )
            # Replace duplicate edges with self-loops, which the search never follows.
            edges.append(
                np.where(
                    np.diff(neighbours, axis=1, prepend=-1) == 0,
                    nodes[:, None],
                    neighbours,
                )
            )
        return cls(centroids, np.concatenate(edges))

    def nearest(self, points: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of each point's approximate ``n`` nearest centroids."""
        batches = np.array_split(points, max(-(-len(points) // _ROWS_PER_SEARCH), 1))
        results = [
            self._search(batch, min(n, len(self.centroids))) for batch in batches
        ]
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def _search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search from centroid 0, vectorized over the points."""
        beam = np.zeros((len(points), beam_width), np.int64)
        distance = np.full(beam.shape, np.inf, np.float32)
        distance[:, 0] = _distances(np.einsum("pd,d->p", points, self.centroids[0]))
        is_visited, is_expanded = np.zeros((2, len(points), len(self.centroids)), bool)
        is_visited[:, 0] = True
        active = np.arange(len(points))
        while len(active):
            current = beam[
                active, is_expanded[active[:, None], beam[active]].argmin(axis=1)
            ]
            is_expanded[active, current] = True
            candidates = self.edges[current]
            candidate_dist = _distances(
                np.einsum("ped,pd->pe", self.centroids[candidates], points[active])
            )
            candidate_dist[is_visited[active[:, None], candidates]] = np.inf
            is_visited[active[:, None], candidates] = True

            candidates = np.hstack([beam[active], candidates])
            candidate_dist = np.hstack([distance[active], candidate_dist])
            best = np.argsort(candidate_dist, axis=1, kind="stable")[:, :beam_width]
            beam[active] = np.take_along_axis(candidates, best, axis=1)
            distance[active] = np.take_along_axis(candidate_dist, best, axis=1)
            active = active[~is_expanded[active[:, None], beam[active]].all(axis=1)]
        return beam, distance


@dataclass(frozen=True)
class Router:
    """Assigns vectors to posting lists and selects the lists to probe for each query.

    Both results are matrices of list ids with one row per point, where -1 marks an unused slot.
    """

    graph: CentroidGraph
    max_replicas: int
    boundary_ratio: float
    max_probes: int = _MIN_BEAM_WIDTH
    probe_ratio: float = np.inf

    def homes(self, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest list, then others within ``boundary_ratio`` times as far.

        A list is skipped if its centroid is closer to an already selected centroid than to the
        point, since queries that probe one tend to probe the other.
        """
        list_ids, distance = self.graph.nearest(
            points, max(self.max_replicas, _MIN_BEAM_WIDTH)
        )
        list_ids = list_ids[:, : self.max_replicas]
        distance = distance[:, : self.max_replicas]
        is_selected = distance <= self.boundary_ratio * distance[:, :1]
        centroids = self.graph.centroids
        for rank in range(1, list_ids.shape[1]):
            for prev_rank in range(rank):
                pair = centroids[list_ids[:, prev_rank]], centroids[list_ids[:, rank]]
                is_redundant = (
                    _distances(np.einsum("pd,pd->p", *pair)) < distance[:, rank]
                )
                is_selected[:, rank] &= ~(is_selected[:, prev_rank] & is_redundant)
        return np.where(is_selected, list_ids, -1)

    def probes(
        self, points: np.ndarray, primary_counts: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the lists within ``probe_ratio`` times the distance to the nearest centroid.

        More lists are probed until the closer ones are the primary list of more than ``k`` vectors.
        """
        list_ids, distance = self.graph.nearest(points, max(self.max_probes, k + 1))
        n_preceding = (
            np.cumsum(primary_counts[list_ids], axis=1) - primary_counts[list_ids]
        )
        is_near = distance <= self.probe_ratio * distance[:, :1]
        return np.where(is_near | (n_preceding <= k), list_ids, -1)

    def tuned(self, points: np.ndarray, k: int, recall: float) -> Router:
        """Return a router tuned to prune as aggressively as the target ``recall`` allows.

        Uses the first points as trial queries, with brute-force ground truth over all points.
        """
        k = min(k, len(points) - 1)
        if k < 1:
            return self
        assignments = self.homes(points)
        ranks = []
        ratios = []
        query_idx = np.arange(min(len(points), _TRIAL_QUERIES))
        for batch in np.array_split(query_idx, -(-len(query_idx) // 64)):
            similarities = points[batch] @ points.T
            similarities[np.arange(len(batch)), batch] = -np.inf
            list_ids = assignments[np.argpartition(-similarities, k - 1, axis=1)[:, :k]]
            distance = _distances(points[batch] @ self.graph.centroids.T)
            list_distance = distance[np.arange(len(batch))[:, None, None], list_ids]
            required_radius = np.where(list_ids >= 0, list_distance, np.inf).min(axis=2)
            ranks.append(
                (distance[:, None, :] <= required_radius[:, :, None]).sum(axis=2)
            )
            ratios.append(required_radius / distance.min(axis=1, keepdims=True))
        # Allocate three quarters of the allowed misses to the ratio and the rest to the beam width.
        miss_rate = 1 - recall
        return replace(
            self,
            max_probes=max(
                int(np.quantile(np.concatenate(ranks), 1 - miss_rate / 4)) + 1,
                _MIN_BEAM_WIDTH,
            ),
            probe_ratio=float(
                np.quantile(np.concatenate(ratios), 1 - 3 * miss_rate / 4)
            )
            + 1e-3,
        )
