"""Distributed random forest training on Spark, based on PLANET (Panda et al., VLDB 2009).

All trees are trained together, one level per pass. Each partition counts its rows by node, bin and
class, Spark aggregates the counts, and each node is split in the task that receives its histogram.
Once a node fits in a single task, further passes would be wasteful, so its rows are shuffled to one
task that builds the subtree locally. Both strategies choose the same splits, so the result is
independent of partitioning.

Spark ML's random forest stores every row as a dense array: 40 kB for a 10,000-term vocabulary, even
though an article uses only a few dozen terms. This implementation neither stores nor counts zeros.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, inline, lit, ntile, pmod

from corpuslab.ml import kernels, persistence, trees
from corpuslab.ml.kernels import Bins, Examples, Histogram, Router, TreeParams, Sample
from corpuslab.ml.trees import NODE_SCHEMA, nodes_from_arrow, nodes_to_arrow
from corpuslab.session import VALUES_PER_TASK

# Histograms for one level of a tree are processed in groups of about this many nodes.
_NODES_PER_GROUP = 64
_COUNT_SCHEMA = "tree int, node_id bigint, bin int, label int, n bigint"
_BINNED_SCHEMA = "key bigint, label int, bins array<int>"

Batches = Iterator[pa.RecordBatch]


def tree_sort_indices(nodes: np.ndarray) -> np.ndarray:
    """Return indices that sort and deduplicate nodes by (tree, node_id), keeping the last."""
    order = np.lexsort([nodes["node_id"], nodes["tree"]])
    key_diff = np.diff(nodes["tree"][order], append=-1) | np.diff(
        nodes["node_id"][order], append=0
    )
    return order[key_diff != 0]


def grow_forest(
    train_df: DataFrame,
    counts_by_length: dict[int, int],
    n_trees: int,
    rules: TreeParams,
) -> list[bytes]:
    """Train a forest and return its packed trees.

    ``train_df`` should be cached and have ``key``, ``label``, ``indices`` and ``values`` columns.
    Keys must be uniformly distributed hashes. ``counts_by_length`` maps the number of non-zero
    values in a row to the count of such rows.
    """
    spark = train_df.sparkSession
    n_rows = sum(counts_by_length.values())
    max_values = VALUES_PER_TASK.of(spark)
    n_values = sum((length + 1) * count for length, count in counts_by_length.items())
    capacity = (
        None if n_values <= max_values else _rows_per_task(counts_by_length, max_values)
    )

    bins = spark.sparkContext.broadcast(_bin_edges(train_df, rules))
    binned_df = train_df.mapInArrow(partial(_bin_rows, bins), _BINNED_SCHEMA).persist()
    try:
        return _grow(binned_df, bins, rules, n_trees, n_rows, capacity)
    finally:
        binned_df.unpersist()
        bins.destroy()


def _grow(
    binned_df: DataFrame,
    bins: Broadcast,
    rules: TreeParams,
    n_trees: int,
    root_size: int,
    capacity: int | None,
) -> list[bytes]:
    """Split nodes with over ``capacity`` rows level by level, then build the remaining subtrees."""
    sc = binned_df.sparkSession.sparkContext
    initial_counts = np.zeros((n_trees, rules.n_classes))
    nodes = kernels.make_leaf_nodes(
        np.arange(n_trees), np.ones(n_trees), initial_counts
    )
    sizes = np.full(n_trees, root_size)
    is_active = np.ones(n_trees, bool)

    depth = 0
    while capacity and (is_large := is_active & (sizes > capacity)).any():
        persistence.check_model_size(len(nodes) + 2 * is_large.sum())
        state = sc.broadcast((nodes, np.flatnonzero(is_large)))
        level_df = _split_level(binned_df, state, bins, rules)
        new_nodes = nodes_from_arrow(level_df.toArrow(), rules.n_classes)
        state.destroy()
        depth += 1
        is_active_child = (new_nodes["node_id"] >= 2**depth) & kernels.can_split(
            new_nodes, rules
        )
        nodes = np.append(nodes, new_nodes)
        is_active = np.append(is_active & ~is_large, is_active_child)
        order = tree_sort_indices(nodes)
        nodes, is_active = nodes[order], is_active[order]
        sizes = nodes["class_counts"].sum(axis=1)

    finalized_df = binned_df.sparkSession.createDataFrame(
        nodes_to_arrow(nodes[~is_active]), NODE_SCHEMA
    )
    if not is_active.any():
        return trees.from_table(finalized_df, rules.n_classes)

    task_ids = _assign_nodes_to_tasks(sizes[is_active], capacity, sc.defaultParallelism)
    state = sc.broadcast((nodes, np.flatnonzero(is_active), task_ids))
    subtrees_df = _finish_branches(binned_df, state, bins, rules)
    try:
        # A tree has fewer than two nodes per row, so small forests can skip the count.
        if 2 * root_size * n_trees > persistence.MAX_MODEL_ROWS:
            persistence.check_model_size(
                np.sum(~is_active) + subtrees_df.persist().count()
            )
        return trees.from_table(subtrees_df.unionByName(finalized_df), rules.n_classes)
    finally:
        subtrees_df.unpersist()
        state.destroy()


def _rows_per_task(counts_by_length: dict[int, int], max_values: int) -> int:
    """Return a task's row capacity, assuming the worst case that it gets the longest rows."""
    capacity = 0
    for length, n_rows in sorted(counts_by_length.items(), reverse=True):
        n_added = min(n_rows, max_values // (length + 1))
        capacity = capacity + n_added
        max_values = max_values - n_added * (length + 1)
        if n_added < n_rows:
            break
    return max(capacity, 1)


def _assign_nodes_to_tasks(
    sizes: np.ndarray, capacity: int | None, n_cores: int
) -> np.ndarray:
    """Assign nodes to tasks so that all cores are used and each task stays below 2x capacity."""
    n_tasks = max(n_cores, math.ceil(sizes.sum() / capacity)) if capacity else n_cores
    buckets = (np.cumsum(sizes) - sizes) // math.ceil(sizes.sum() / n_tasks)
    return np.unique(buckets, return_inverse=True)[1]


def _bin_edges(train_df: DataFrame, rules: TreeParams) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and upper edge of each quantile bin, with a dedicated bin for zero."""
    quantile = ntile(rules.max_bins).over(
        Window.partitionBy("indices").orderBy("values")
    )
    quantile_edges = (
        train_df.select(inline(arrays_zip("indices", "values")))
        .withColumn("quantile", quantile)
        .groupBy("indices", "quantile")
        .agg(F.max("values").alias("edge"))
        .toArrow()
    )
    fixed_edges = np.array([np.nextafter(0.0, -1.0), 0.0, np.finfo(float).max])
    edges = np.unique(
        np.concatenate(
            [
                [kernels.LEAF],
                quantile_edges["indices"].to_numpy()
                + 1j * quantile_edges["edge"].to_numpy(),
                (np.arange(rules.n_features)[:, None] + 1j * fixed_edges).ravel(),
            ]
        )
    )
    return edges.real.astype(np.int32), edges.imag.copy()


def _bin_rows(shared_bins: Broadcast, batches: Batches) -> Batches:
    """Encode indices and values as bin IDs, which suffice for training at a third of the size."""
    bins = Bins(*shared_bins.value)
    for batch in batches:
        matrix = kernels.SparseMatrix.of(batch["indices"], batch["values"])
        offsets = np.append(0, np.cumsum(matrix.lengths)).astype(np.int32)
        bin_ids = bins.of(matrix.features, matrix.values).astype(np.int32)
        binned = pa.ListArray.from_arrays(offsets, bin_ids)
        yield batch.select(["key", "label"]).append_column("bins", binned)


def _route_rows_to_nodes(
    rows: Examples, router: Router, nodes: np.ndarray, node_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Route rows to the nodes selected by ``node_indices``.

    For each tree with selected nodes, yield the tree ID, the indices of those nodes, and the
    position of each row's node among them (-1 if the row reaches none).
    """
    if len(node_indices) == 0:
        return
    tree_ids, starts = np.unique(nodes["tree"][node_indices], return_index=True)
    leaf_indices = router.leaves(rows.matrix, router.roots[tree_ids])
    for tree, selected, leaves in zip(
        tree_ids, np.split(node_indices, starts[1:]), leaf_indices, strict=True
    ):
        positions = np.searchsorted(selected, leaves).clip(max=len(selected) - 1)
        yield int(tree), selected, np.where(
            selected[positions] == leaves, positions, -1
        )


def _split_level(
    binned_df: DataFrame, state: Broadcast, bins: Broadcast, rules: TreeParams
) -> DataFrame:
    """Split each selected node once, in a single pass over the data. Only counts are shuffled."""
    nodes, node_indices = state.value
    n_groups = (
        int(np.bincount(nodes["tree"][node_indices]).max()) // _NODES_PER_GROUP + 1
    )

    def split_node_group(counts: pa.Table) -> pa.Table:
        node_ids, positions = np.unique(
            counts["node_id"].to_numpy(), return_inverse=True
        )
        columns = (counts[name].to_numpy() for name in ("bin", "label", "n"))
        histogram = Histogram.of(positions, *columns, rules.n_classes)
        tree = counts["tree"][0].as_py()
        new_nodes = kernels.split_nodes(
            tree, node_ids, histogram, Bins(*bins.value), rules
        )
        return nodes_to_arrow(np.concatenate(new_nodes))

    return (
        binned_df.mapInArrow(partial(_count_rows, state, bins, rules), _COUNT_SCHEMA)
        .groupBy("tree", "node_id", "bin", "label")
        .agg(F.sum("n").alias("n"))
        .withColumn("group", pmod(F.hash("node_id"), lit(n_groups)))
        .groupBy("tree", "group")
        .applyInArrow(split_node_group, NODE_SCHEMA)
    )


def _count_rows(
    state: Broadcast, shared_bins: Broadcast, rules: TreeParams, batches: Batches
) -> Batches:
    nodes, node_indices = state.value
    bins = Bins(*shared_bins.value)
    router = Router.of(nodes, rules.n_features)
    if input_batches := list(batches):
        rows = Examples.of(pa.concat_batches(input_batches), bins)
        for tree, selected, positions in _route_rows_to_nodes(
            rows, router, nodes, node_indices
        ):
            sample = Sample(rows, positions, tree, rules)
            node_ids = nodes["node_id"][selected]
            histogram = sample.histogram(len(selected), *sample.candidates(node_ids))
            labels, cells = np.nonzero(histogram.counts)
            yield pa.record_batch(
                {
                    "tree": np.full(len(cells), tree, np.int32),
                    "node_id": node_ids[histogram.places[cells]],
                    "bin": histogram.bins[cells].astype(np.int32),
                    "label": labels.astype(np.int32),
                    "n": histogram.counts[labels, cells].astype(np.int64),
                }
            )


def _finish_branches(
    binned_df: DataFrame, state: Broadcast, bins: Broadcast, rules: TreeParams
) -> DataFrame:
    """Shuffle each selected node's rows to its assigned task and build the full subtree there."""
    *_, task_ids = state.value
    return (
        binned_df.mapInArrow(
            partial(_replicate_rows_to_tasks, state, bins, rules),
            f"{_BINNED_SCHEMA}, task int",
        )
        .repartitionById(int(task_ids.max()) + 1, "task")
        .mapInArrow(partial(_grow_branches, state, bins, rules), NODE_SCHEMA)
    )


def _replicate_rows_to_tasks(
    state: Broadcast, shared_bins: Broadcast, rules: TreeParams, batches: Batches
) -> Batches:
    """Emit each row once per task that has a node whose bootstrap sample contains it."""
    nodes, node_indices, task_ids = state.value
    bins = Bins(*shared_bins.value)
    router = Router.of(nodes, rules.n_features)
    for batch in batches:
        rows = Examples.of(batch, bins)
        task_row_keys = [np.empty(0, np.int64)]
        for tree, selected, positions in _route_rows_to_nodes(
            rows, router, nodes, node_indices
        ):
            is_sampled = kernels.bootstrap_draws(rows.keys, rules.seed, tree) > 0
            row_indices = np.flatnonzero(is_sampled & (positions >= 0))
            task_row_keys.append(
                task_ids[np.searchsorted(node_indices, selected)][
                    positions[row_indices]
                ]
                << 32
                | row_indices
            )
        unique_keys = np.unique(np.concatenate(task_row_keys))
        for chunk in np.array_split(unique_keys, len(unique_keys) // len(batch) + 1):
            task_col = pa.array(chunk >> 32, pa.int32())
            yield batch.take(chunk & 0xFFFFFFFF).append_column("task", task_col)


def _grow_branches(
    state: Broadcast, shared_bins: Broadcast, rules: TreeParams, batches: Batches
) -> Batches:
    if not (input_batches := list(batches)):
        return
    nodes, node_indices, task_ids = state.value
    bins = Bins(*shared_bins.value)
    router = Router.of(nodes, rules.n_features)
    rows = Examples.of(pa.concat_batches(input_batches), bins)
    task_id = input_batches[0]["task"][0].as_py()
    for tree, selected, positions in _route_rows_to_nodes(
        rows, router, nodes, node_indices[task_ids == task_id]
    ):
        levels = Sample(rows, positions, tree, rules).branches(
            nodes["node_id"][selected], bins
        )
        yield from nodes_to_arrow(np.concatenate(list(levels))).to_batches()
