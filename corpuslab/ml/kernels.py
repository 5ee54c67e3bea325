"""NumPy kernels for random forest training and prediction inside Spark tasks.

Node IDs use binary heap numbering: the root is 1, and node k has children 2k and 2k + 1. All
randomness comes from hashing the seed, the tree ID and a row key or node ID, so results are the
same regardless of which task computes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

LEAF = -1
# Bin 0 is reserved for a node's class totals and does not belong to a feature.
TOTALS_BIN = 0

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_ROUTING_CELLS = 2**20
_ROUTING_PATHS = 2**16


class TreeParams(NamedTuple):
    """Tree training parameters. Node sizes are weighted by each row's bootstrap count."""

    seed: int
    n_features: int
    n_classes: int
    max_depth: int
    min_split: int
    max_bins: int


class SparseMatrix(NamedTuple):
    """Non-zero feature values for a batch of rows, in row-major order."""

    lengths: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, indices: pa.ListArray, values: pa.ListArray) -> SparseMatrix:
        lengths = indices.value_lengths().fill_null(0).to_numpy()
        return cls(lengths, indices.flatten().to_numpy(), values.flatten().to_numpy())


class Bins:
    """A global index of the bins of all features, ordered by feature and then by upper edge."""

    def __init__(self, features: np.ndarray, edges: np.ndarray) -> None:
        self.features, self.edges = features, edges
        self.of_zero = np.flatnonzero((edges == 0) & (features != LEAF))

    @cached_property
    def _sorted(self) -> np.ndarray:
        # Complex numbers sort by real, then imaginary part, so one search covers all features.
        return self.features + 1j * self.edges

    def of(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._sorted, features + 1j * values)


class Histogram(NamedTuple):
    """Counts with one row per class and one column per (node position, bin), in ascending order."""

    places: np.ndarray
    bins: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, positions, bins, labels, counts, n_classes: int) -> Histogram:
        keys, inverse = np.unique(
            positions.astype(np.int64) << 32 | bins, return_inverse=True
        )
        sums = np.bincount(labels * len(keys) + inverse, counts, n_classes * len(keys))
        return cls(keys >> 32, keys & 0xFFFFFFFF, sums.reshape(n_classes, -1))


def node_dtype(n_classes: int) -> np.dtype:
    """Return the structured dtype of a node record."""
    fields = [("tree", "i4"), ("node_id", "i8"), ("feature", "i4"), ("threshold", "f8")]
    return np.dtype([*fields, ("class_counts", "i8", (n_classes,))])


def make_leaf_nodes(
    tree_ids, node_ids: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Create a structured array of leaf nodes."""
    nodes = np.zeros(len(node_ids), node_dtype(class_counts.shape[1]))
    nodes["tree"], nodes["node_id"], nodes["feature"] = tree_ids, node_ids, LEAF
    nodes["class_counts"] = class_counts
    return nodes


def can_split(nodes: np.ndarray, params: TreeParams) -> np.ndarray:
    """Return a mask of impure nodes that meet the depth and size requirements for splitting."""
    sizes = nodes["class_counts"].sum(axis=1)
    is_impure = nodes["class_counts"].max(axis=1) < sizes
    return (
        (nodes["node_id"] < 2**params.max_depth)
        & (sizes >= params.min_split)
        & is_impure
    )


def left_children(nodes: np.ndarray) -> np.ndarray:
    """Return each internal node's left child index. Nodes must be sorted by tree and node ID."""
    return (
        2 * np.cumsum(nodes["feature"] != LEAF) + np.cumsum(nodes["node_id"] == 1) - 2
    )


class Router(NamedTuple):
    """Routes rows from root to leaf. Values at or below a threshold go left.

    For an internal node, ``links`` holds the index of its left child.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    links: np.ndarray
    width: int

    @classmethod
    def of(cls, nodes: np.ndarray, n_features: int) -> Router:
        roots = np.flatnonzero(nodes["node_id"] == 1)
        links = left_children(nodes).astype(np.int32)
        features = nodes["feature"].astype(np.min_scalar_type(-n_features))
        return cls(roots, features, nodes["threshold"].copy(), links, n_features)

    def leaves(self, matrix: SparseMatrix, roots: np.ndarray) -> np.ndarray:
        """Return the index of the leaf reached for each root and row."""
        n_rows = len(matrix.lengths)
        chunk_size = max(
            1, min(_ROUTING_CELLS // self.width, _ROUTING_PATHS // len(roots))
        )
        offsets = np.concatenate([[0], np.cumsum(matrix.lengths)])
        flat_indices = (
            np.repeat(np.arange(n_rows) % chunk_size * self.width, matrix.lengths)
            + matrix.features
        )
        dense = np.zeros(chunk_size * self.width)
        leaf_indices = np.empty((len(roots), n_rows), np.int32)
        for start in range(0, n_rows, chunk_size):
            size = min(chunk_size, n_rows - start)
            chunk = slice(offsets[start], offsets[start + size])
            dense[flat_indices[chunk]] = matrix.values[chunk]
            current_nodes = np.repeat(roots, size)
            row_start = np.tile(np.arange(size) * self.width, len(roots))
            active = np.flatnonzero(self.features[current_nodes] != LEAF)
            while len(active):
                node = current_nodes[active]
                value = dense[row_start[active] + self.features[node]]
                current_nodes[active] = node = self.links[node] + (
                    value > self.thresholds[node]
                )
                active = active[self.features[node] != LEAF]
            leaf_indices[:, start : start + size] = current_nodes.reshape(-1, size)
            dense[flat_indices[chunk]] = 0.0
        return leaf_indices


class ForestPredictor(NamedTuple):
    """A compact forest for inference. Each leaf links to its class probabilities in ``shares``.

    Most leaves of a deep tree are pure, so pure leaves of the same class reuse a single row.
    """

    router: Router
    shares: np.ndarray

    @classmethod
    def of(
        cls, trees: Iterable[np.ndarray], n_features: int, n_classes: int
    ) -> ForestPredictor:
        tree_arrays = []
        probs = [np.eye(n_classes)]
        n_nodes = 0
        n_prob_rows = n_classes
        for nodes in trees:
            roots, features, thresholds, links, _ = Router.of(nodes, n_features)
            counts = nodes["class_counts"][features == LEAF]
            is_pure = np.count_nonzero(counts, axis=1) == 1
            prob_indices = n_prob_rows + np.cumsum(~is_pure) - 1
            impure_counts = counts[~is_pure]
            links += n_nodes
            links[features == LEAF] = np.where(
                is_pure, counts.argmax(axis=1), prob_indices
            )
            tree_arrays.append((roots + n_nodes, features, thresholds, links))
            probs.append(
                impure_counts / impure_counts.sum(axis=1, keepdims=True).clip(1)
            )
            n_nodes = n_nodes + len(nodes)
            n_prob_rows = n_prob_rows + len(impure_counts)
        router = Router(
            *map(np.concatenate, zip(*tree_arrays, strict=True)), n_features
        )
        return cls(router, np.concatenate(probs))

    def probabilities(self, matrix: SparseMatrix) -> np.ndarray:
        """Return each row's class probabilities, averaged over all trees."""
        leaf_indices = self.router.leaves(matrix, self.router.roots)
        votes = sum(self.shares[self.router.links[leaves]] for leaves in leaf_indices)
        return votes / votes.sum(axis=1, keepdims=True).clip(1)


def _hash_for_tree(values: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Hash each value with SplitMix64, using a separate stream per tree."""
    stream = ((seed << 20) + tree) * 0x9E3779B97F4A7C15 % 2**64
    hashed = values.astype(np.uint64) + np.uint64(stream)
    hashed = (hashed ^ hashed >> 30) * 0xBF58476D1CE4E5B9
    hashed = (hashed ^ hashed >> 27) * 0x94D049BB133111EB
    return hashed ^ hashed >> 31


def bootstrap_draws(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """Return each row's count in the tree's bootstrap sample, drawn from Poisson(1)."""
    return np.searchsorted(_POISSON_CDF, _hash_for_tree(keys, seed, tree) / 2.0**64)


class Examples(NamedTuple):
    """Training rows, with the bin of each non-zero value."""

    keys: np.ndarray
    labels: np.ndarray
    matrix: SparseMatrix
    bins: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, bins: Bins) -> Examples:
        """Build from the ``key``, ``label`` and ``bins`` columns, using bin edges as values."""
        bin_ids = batch["bins"].flatten().to_numpy()
        lengths = batch["bins"].value_lengths().to_numpy()
        matrix = SparseMatrix(lengths, bins.features[bin_ids], bins.edges[bin_ids])
        return cls(batch["key"].to_numpy(), batch["label"].to_numpy(), matrix, bin_ids)


class Sample:
    """A tree's bootstrap sample. Maps each row to a position among the nodes to split, or -1."""

    def __init__(
        self, examples: Examples, positions: np.ndarray, tree: int, params: TreeParams
    ) -> None:
        self._tree, self._rules = tree, params
        self._draws = bootstrap_draws(examples.keys, params.seed, tree)
        self._places = np.where(self._draws > 0, positions, -1)
        self._labels = examples.labels
        self._lengths = examples.matrix.lengths
        order = np.argsort(
            _hash_for_tree(~np.arange(params.n_features), params.seed, tree)
        )
        self._angles = self._on_circle(order)[examples.matrix.features]
        self._bins = examples.bins
        self._drop_finished_rows()

    def _on_circle(self, ranks: np.ndarray | float) -> np.ndarray:
        """Map shuffled feature ranks onto a uint32 ring, where unsigned differences wrap around."""
        return np.uint32(ranks * (2**32 / self._rules.n_features))

    def _drop_finished_rows(self) -> None:
        is_active = self._places >= 0
        rows = np.flatnonzero(is_active)
        entries = np.flatnonzero(np.repeat(is_active, self._lengths))
        self._places, self._draws = self._places[rows], self._draws[rows]
        self._labels, self._lengths = self._labels[rows], self._lengths[rows]
        self._angles, self._bins = self._angles[entries], self._bins[entries]
        self._rows = np.repeat(np.arange(len(rows)), self._lengths)

    def candidates(self, node_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and bin of each non-zero value in its node's feature subset.

        Each subset is a random contiguous range of sqrt(n_features) features on the ring.
        """
        n_features = self._rules.n_features
        starts = self._on_circle(
            _hash_for_tree(node_ids, self._rules.seed, self._tree) % n_features
        )
        ring_offsets = self._angles - np.repeat(starts[self._places], self._lengths)
        entries = np.flatnonzero(
            ring_offsets < self._on_circle(math.isqrt(n_features) - 0.5)
        )
        entries = entries[self._places[self._rows[entries]] >= 0]
        return self._rows[entries], self._bins[entries]

    def histogram(self, n_nodes: int, rows: np.ndarray, bins: np.ndarray) -> Histogram:
        """Build a histogram of candidate values and node totals; zero counts are derived later."""
        n_classes = self._rules.n_classes
        cells = np.arange(n_nodes * n_classes)
        flat_indices = (self._places + 1) * n_classes + self._labels
        totals = np.bincount(flat_indices, self._draws, len(cells) + n_classes)[
            n_classes:
        ]
        return Histogram.of(
            np.concatenate([cells // n_classes, self._places[rows]]),
            np.concatenate([np.full(len(cells), TOTALS_BIN), bins]),
            np.concatenate([cells % n_classes, self._labels[rows]]),
            np.concatenate([totals, self._draws[rows]]),
            n_classes,
        )

    def branches(self, node_ids: np.ndarray, bins: Bins) -> Iterator[np.ndarray]:
        """Yield the given nodes and their descendants level by level. Requires all their rows."""
        while len(node_ids):
            rows, row_bins = self.candidates(node_ids)
            histogram = self.histogram(len(node_ids), rows, row_bins)
            nodes, children = split_nodes(
                self._tree, node_ids, histogram, bins, self._rules
            )
            is_active = can_split(children, self._rules)
            yield from (nodes, children[~is_active])

            split_entries = np.flatnonzero(
                bins.features[row_bins] == nodes["feature"][self._places[rows]]
            )
            values = np.zeros(len(self._places))
            values[rows[split_entries]] = bins.edges[row_bins[split_entries]]
            goes_right = values > nodes["threshold"][self._places]
            # The trailing sentinel pair keeps inactive rows at -1.
            next_positions = np.full((len(nodes) + 1, 2), -1)
            child_positions = np.where(is_active, np.cumsum(is_active) - 1, -1)
            next_positions[np.flatnonzero(nodes["feature"] != LEAF)] = (
                child_positions.reshape(-1, 2)
            )
            self._places = next_positions.ravel()[2 * self._places + goes_right]
            node_ids = children["node_id"][is_active]
            if 3 * np.count_nonzero(self._places < 0) > len(self._places):
                self._drop_finished_rows()


def _run_starts(keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(keys), bool)
    is_start[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_start)


def split_nodes(
    tree: int,
    node_ids: np.ndarray,
    histogram: Histogram,
    bins: Bins,
    params: TreeParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Split each node where possible, minimizing Gini impurity, and return (nodes, children)."""
    positions, bin_ids, counts = histogram
    totals = counts[:, bin_ids == TOTALS_BIN]
    nodes = make_leaf_nodes(tree, node_ids, totals.T)

    starts = _run_starts((positions << 32) + bins.features[bin_ids])
    zero_counts = totals[:, positions[starts]] - np.add.reduceat(counts, starts, axis=1)
    has_zeros = zero_counts.any(axis=0)
    starts = starts[has_zeros]
    zero_counts = zero_counts[:, has_zeros]
    zero_bins = bins.of_zero[bins.features[bin_ids[starts]]]
    insert_at = np.searchsorted(
        positions << 32 | bin_ids, positions[starts] << 32 | zero_bins
    )
    positions = np.insert(positions, insert_at, positions[starts])
    bin_ids = np.insert(bin_ids, insert_at, zero_bins)
    counts = np.insert(counts, insert_at, zero_counts, axis=1)

    # Each feature's bins now sum to the node totals; subtracting them resets the cumulative sum.
    starts = _run_starts((positions << 32) + bins.features[bin_ids])
    counts[:, starts[1:]] -= totals[:, positions[starts[:-1]]]
    left = np.cumsum(counts, axis=1)
    right = totals.take(positions, axis=1) - left
    n_left = left.sum(axis=0)
    n_right = right.sum(axis=0)
    is_valid = (np.minimum(n_left, n_right) > 0) & can_split(nodes, params)[positions]
    purity = (left**2).sum(axis=0) / n_left.clip(1) + (right**2).sum(
        axis=0
    ) / n_right.clip(1)
    purity *= is_valid
    max_purity = np.maximum.reduceat(purity, np.flatnonzero(bin_ids == TOTALS_BIN))
    tied = np.flatnonzero(is_valid & (purity == max_purity[positions]))
    # Ties are common in small nodes; break them by hash to avoid bias toward the first feature.
    tiebreaker = _hash_for_tree(
        node_ids[positions[tied]] * len(bins.edges) + bin_ids[tied], params.seed, tree
    )
    tied = tied[np.lexsort([tiebreaker, positions[tied]])]
    best = tied[_run_starts(positions[tied])]

    parents = positions[best]
    nodes["feature"][parents] = bins.features[bin_ids[best]]
    nodes["threshold"][parents] = bins.edges[
        (bin_ids[best] + bin_ids[best + 1] - 1) // 2
    ]
    child_ids = (2 * node_ids[parents, None] + [0, 1]).ravel()
    child_counts = np.stack([left[:, best].T, right[:, best].T], axis=1)
    return nodes, make_leaf_nodes(
        tree, child_ids, child_counts.reshape(-1, params.n_classes)
    )
