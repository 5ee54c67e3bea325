"""Convert a forest between a node DataFrame and compressed serialized trees.

A forest may have millions of nodes, which take hundreds of megabytes as rows. Trees are therefore
serialized and deserialized on the executors, and model consumers decompress one tree at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from corpuslab.ml import kernels

NODE_SCHEMA = "tree int, node_id bigint, feature int, threshold double, class_counts array<bigint>"

_PACKED_BYTES_PER_TASK = 2**20


def nodes_to_arrow(nodes: np.ndarray) -> pa.Table:
    """Convert nodes to an Arrow table with ``NODE_SCHEMA``; leaves have null feature and threshold."""
    is_leaf = nodes["feature"] == kernels.LEAF
    counts = nodes["class_counts"]
    offsets = np.arange(len(nodes) + 1, dtype=np.int32) * counts.shape[1]
    return pa.table(
        {
            "tree": nodes["tree"].copy(),
            "node_id": nodes["node_id"].copy(),
            "feature": pa.array(nodes["feature"].copy(), mask=is_leaf),
            "threshold": pa.array(nodes["threshold"].copy(), mask=is_leaf),
            "class_counts": pa.ListArray.from_arrays(offsets, counts.flatten()),
        }
    )


def nodes_from_arrow(table: pa.Table, n_classes: int) -> np.ndarray:
    """Convert an Arrow table to a structured node array. Inverse of ``nodes_to_arrow``."""
    counts = (
        table["class_counts"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_classes)
    )
    nodes = kernels.make_leaf_nodes(
        table["tree"].to_numpy(), table["node_id"].to_numpy(), counts
    )
    nodes["feature"] = table["feature"].fill_null(kernels.LEAF).to_numpy()
    nodes["threshold"] = table["threshold"].fill_null(0.0).to_numpy()
    return nodes


def pack(nodes: np.ndarray) -> bytes:
    """Serialize and compress one tree, byte-shuffling first because most node bytes are zero."""
    return zlib.compress(
        nodes.view(np.uint8).reshape(len(nodes), -1).T.tobytes(), level=1
    )


def unpack_tree(packed: bytes, n_classes: int) -> np.ndarray:
    """Decompress and deserialize one tree. Inverse of ``pack``."""
    dtype = kernels.node_dtype(n_classes)
    byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return byte_planes.T.flatten().view(dtype)


def from_table(nodes: DataFrame, n_classes: int) -> list[bytes]:
    """Collect a node DataFrame as packed trees, ordered by tree with nodes sorted by ``node_id``."""

    def pack_tree(tree_nodes: pa.Table) -> pa.Table:
        packed = pack(nodes_from_arrow(tree_nodes.sort_by("node_id"), n_classes))
        return pa.table({"tree": tree_nodes["tree"][:1], "packed": [packed]})

    rows = (
        nodes.groupBy("tree")
        .applyInArrow(pack_tree, "tree int, packed binary")
        .collect()
    )
    return [bytes(row.packed) for row in sorted(rows)]


def to_table(spark: SparkSession, packed: Sequence[bytes], n_classes: int) -> DataFrame:
    """Unpack trees into a node DataFrame. Inverse of ``from_table``."""
    trees_bc = spark.sparkContext.broadcast(packed)

    def unpack_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in batch["id"].to_pylist():
                yield from nodes_to_arrow(
                    unpack_tree(trees_bc.value[tree], n_classes)
                ).to_batches()

    n_tasks = min(len(packed), sum(map(len, packed)) // _PACKED_BYTES_PER_TASK + 1)
    return spark.range(len(packed), numPartitions=n_tasks).mapInArrow(
        unpack_trees, NODE_SCHEMA
    )
