"""Connected components over edges found tile by tile, without materializing the full edge list."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnull,
    least,
    struct,
    when,
    zeroifnull,
)

from corpuslab.llm.scratch import ScratchSpace
from corpuslab.operators.skew import salted_join

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, n_links bigint"


class TileNodes(NamedTuple):
    """The nodes along one axis of a tile, and the number of rows each represents."""

    nodes: np.ndarray
    copies: np.ndarray


def summarize_links(
    left: TileNodes, right: TileNodes, adjacency: np.ndarray
) -> pa.RecordBatch:
    """Return each linked node's smallest reachable node and linked row count within a tile.

    Each edge must appear once in ``adjacency``. The summary preserves everything needed to compute
    components and degrees, regardless of how many edges the tile has.
    """
    rows, columns = np.nonzero(adjacency)
    nodes, node_indices = np.unique(
        np.concatenate([left.nodes, right.nodes]), return_inverse=True
    )
    src = node_indices[rows]
    dst = node_indices[len(left.nodes) + columns]
    degrees = np.bincount(src, right.copies[columns], len(nodes))
    degrees += np.bincount(dst, left.copies[rows], len(nodes))
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        needs_merge = root[src] != root[dst]
        src = root[src[needs_merge]]
        dst = root[dst[needs_merge]]
    linked = np.flatnonzero(degrees)
    arrays = [nodes[linked], nodes[root[linked]], degrees[linked].astype(np.int64)]
    return pa.record_batch(arrays, ["node", "root", "n_links"])


def assign_components(
    nodes_df: DataFrame, summaries_df: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``is_first`` using materialized link summaries.

    ``nodes_df`` has ``node``, ``digest``, ``copies`` and ``first_id``; a node's duplicates count as
    linked to each other. A component's ID is its smallest non-null ``first_id``. ``is_first`` marks
    exactly one node per component: the one with that ID, with ties broken by smallest digest.
    """
    roots_df = component_roots(summaries_df.select("node", "root"), scratch)
    degrees_df = summaries_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    sort_key = struct(isnull("first_id").alias("is_nameless"), "first_id", "digest")
    labeled_df = scratch.table(
        nodes_df.join(roots_df, "node", "left")
        .join(degrees_df, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .withColumn("n_links", zeroifnull("n_links") + col("copies") - 1)
    )
    canonical_df = scratch.table(
        labeled_df.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return salted_join(labeled_df, canonical_df, ["root"], ["node"], "inner").select(
        *nodes_df.columns,
        "n_links",
        col("first.first_id").alias("component_id"),
        (col("first.digest") == col("digest")).alias("is_first"),
    )


def component_roots(edges_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with ``root <= node``.

    The roots themselves are omitted. Each iteration makes a node's smallest neighbor its parent,
    shortcuts that edge to the grandparent, and rewires all other edges to their endpoints' parents
    (Liu and Tarjan, 2019). The edge count never grows and paths halve, so this converges quickly.
    """
    edges_df = edges_df.filter(col("node") != col("root"))
    while True:
        parents_df = scratch.table(
            edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_parents_df = parents_df.toDF("root", "above_root")
        joined_df = salted_join(
            edges_df, root_parents_df, ["root"], ["node"], "left"
        ).join(parents_df, "node")
        is_parent_edge = col("root") == col("parent")
        endpoints = (
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above_root", "root"),
        )
        rewired_df = scratch.table(
            joined_df.groupBy(
                greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
            ).agg(
                bool_or(~is_parent_edge | col("above_root").isNotNull()).alias(
                    "has_moved"
                )
            )
        ).filter(col("node") != col("root"))
        edges_df = rewired_df.drop("has_moved")
        if rewired_df.filter("has_moved").isEmpty():
            return edges_df
