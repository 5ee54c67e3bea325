"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree splits the vectors along random directions until its leaves are small. Vectors close to a
split go to both children, and a pair separated in one tree is likely to share a leaf in another.
Vectors within a leaf are compared exactly, and the links are merged into connected components.

Spark builds the trees several levels per pass. One task fits the splits below a tree node on a
bounded sample of its vectors, and then all its vectors are routed through those splits in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslab.llm.columns import (
    shuffle_partitions,
    deterministic_uniform,
    unwrap_row,
    row_struct,
)
from corpuslab.llm.components import (
    LINK_SUMMARY_SCHEMA,
    TileNodes,
    assign_components,
    summarize_links,
)
from corpuslab.llm.scratch import ScratchSpace, materialize
from corpuslab.llm.vectors import (
    as_matrix,
    cosine_similarities,
    is_valid_embedding,
    normalize_rows,
)
from corpuslab.operators.skew import salted_join

_N_CANDIDATE_DIRECTIONS = 4
_CANDIDATE_QUANTILES = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8)
# A split must leave at most this fraction of a node's pairwise comparisons. A tight cluster has no
# such split, so it stays in one leaf and keeps all its links.
_MAX_REMAINING_WORK_RATIO = 0.75
# Defer a branch to the next pass once it holds less than this fraction of the sample.
_MIN_SAMPLE_FRACTION = 1 / 128
# Each wave of comparisons shuffles about this many copies of the vectors, with a minimum row count
# to amortize the job overhead.
_COPIES_PER_WAVE, _LEAST_WAVE_ROWS = 2, 2**16

# A branch with a null direction is either a leaf or deferred to the next pass (``is_open``).
_BRANCH_SCHEMA = pa.schema(
    {
        "cell": pa.int64(),
        "n_shares": pa.int64(),
        "branch": pa.int64(),
        "direction": pa.int64(),
        "cut": pa.float64(),
        "is_open": pa.bool_(),
    }
)
_ASSIGNMENT_SCHEMA = pa.schema(
    {"node": pa.int64(), "cell": pa.int64(), "is_open": pa.bool_()}
)


@dataclass(frozen=True)
class SpillForestSettings:
    """Configuration for the spill tree forest.

    ``spill`` is the overlap margin on each side of a split, in standard deviations of the projected
    distance between two vectors at the similarity threshold. More trees or spill improve recall but
    cost more. A task holds about ``task_rows`` vectors when splitting, and twice ``tile_rows`` when
    comparing.
    """

    n_trees: int = 8
    leaf_rows: int = 512
    spill: float = 0.35
    task_rows: int = 16_384
    tile_rows: int = 1_024
    seed: int = 42


def cluster_by_embedding(
    vectors: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = None,
    forest: SpillForestSettings = SpillForestSettings(),
) -> DataFrame:
    """Cluster near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if they share a leaf and the cosine similarity of their ``embedding``, in
    double precision, is at least ``threshold``. There are no false positives, and identical vectors
    are always linked. ``within`` names an optional blocking column: only rows with the same
    non-null value are compared. ``component_id`` is the smallest ``vec_id`` in the connected
    component, and ``kept`` is true for rows with that id.

    Vectors that are null, zero or contain a null or non-finite element are never linked. Shorter
    vectors are zero-padded. Each row counts as a separate vector: duplicate rows are linked, but
    sharing an id does not create a link. Null ids are ignored when choosing ``component_id``, which
    is null if all ids in the component are null. All rows and columns are preserved, except that
    the three output columns replace any of the same name. Empty input gives empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine")
    blocking_key = col(within) if within else lit(0)
    embedding = col("embedding")
    digest = concat_ws(
        "-", *(F.hex(xxhash64(lit(n), blocking_key, embedding)) for n in (1, 2))
    )
    keyed = vectors.select(
        row_struct(),
        col("vec_id").cast("bigint"),
        embedding,
        xxhash64(lit(forest.seed), blocking_key).alias("cell"),
        when(blocking_key.isNotNull() & is_valid_embedding(embedding), digest).alias(
            "digest"
        ),
    )
    with ScratchSpace(vectors.sparkSession) as scratch:
        distinct_vectors = scratch.table(
            keyed.where(col("digest").isNotNull())
            .groupBy("digest", "cell", "embedding")
            .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
            .withColumn("node", monotonically_increasing_id())
        )
        n_dims = distinct_vectors.agg(F.max(size("embedding"))).first()[0] or 1
        margin = forest.spill * math.sqrt((2 - 2 * threshold) / n_dims) + 1e-6
        leaves = _assign_leaves(
            distinct_vectors, _Splitter(forest, n_dims, margin), scratch
        )
        summaries = _find_links(
            distinct_vectors, leaves, threshold, n_dims, forest, scratch
        )
        components = assign_components(
            distinct_vectors.drop("cell", "embedding"), summaries, scratch
        )
        components = materialize(components.select("digest", "n_links", "component_id"))

    component_id = coalesce("component_id", "vec_id")
    return unwrap_row(
        salted_join(
            keyed.drop("embedding"), components, ["digest"], ["vec_id"], "left"
        ),
        n_links=zeroifnull("n_links"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("vec_id")),
    )


def _child_id(branch: int, number: int) -> int:
    return xxhash.xxh64_intdigest(f"{branch}/{number}".encode()) >> 1


@dataclass(frozen=True)
class _Splitter:
    """Fits and applies the splits below a *cell*, the tree node that a pass starts from."""

    forest: SpillForestSettings
    width: int
    margin: float

    def _direction(self, seed: int) -> np.ndarray:
        return normalize_rows(
            np.random.default_rng(seed).standard_normal((1, self.width))
        )[0]

    def _sides(
        self, projections: np.ndarray, cut: float
    ) -> tuple[np.ndarray, np.ndarray]:
        return projections <= cut + self.margin, projections >= cut - self.margin

    def _split(
        self, branch: int, points: np.ndarray
    ) -> tuple[int, float, tuple] | None:
        """Find the first random direction with a split that eliminates enough comparisons.

        Return its seed, best cut point and child masks, or ``None`` if no candidate qualifies.
        """
        for attempt in range(_N_CANDIDATE_DIRECTIONS):
            direction_seed = _child_id(branch, -1 - attempt)
            projections = points @ self._direction(direction_seed)
            cuts = np.quantile(projections, _CANDIDATE_QUANTILES)
            work_ratios = sum(
                mask.mean(axis=0) ** 2
                for mask in self._sides(projections[:, None], cuts)
            )
            if work_ratios.min() <= _MAX_REMAINING_WORK_RATIO:
                cut = float(cuts[work_ratios.argmin()])
                return direction_seed, cut, self._sides(projections, cut)
        return None

    def grow(self, sample: pa.Table, n_roots: int) -> pa.Table:
        """Fit ``n_roots`` trees on a sample of a cell and return them as ``_BRANCH_SCHEMA`` rows."""
        cell, cell_size, n_buckets = (
            sample[name][0].as_py() for name in ("cell", "size", "n_shares")
        )
        points = normalize_rows(as_matrix(sample["embedding"], self.width))
        min_samples = max(_MIN_SAMPLE_FRACTION * len(points), min(16, len(points)))
        stack = [(_child_id(cell, root), points) for root in range(n_roots)]
        branches = []
        while stack:
            branch, branch_points = stack.pop()
            is_large = len(branch_points) * cell_size > self.forest.leaf_rows * len(
                points
            )
            is_open = (
                is_large
                and len(points) < cell_size
                and len(branch_points) < min_samples
            )
            branches.append(
                {
                    "cell": cell,
                    "n_shares": n_buckets,
                    "branch": branch,
                    "is_open": is_open,
                }
            )
            if (
                is_large
                and not is_open
                and (split := self._split(branch, branch_points))
            ):
                direction_seed, cut, masks = split
                branches[-1] |= {"direction": direction_seed, "cut": cut}
                stack += [
                    (_child_id(branch, n), branch_points[mask])
                    for n, mask in enumerate(masks)
                ]
        return pa.Table.from_pylist(branches, _BRANCH_SCHEMA)

    def route(
        self, rows: pa.Table, branches: pa.Table, n_roots: int
    ) -> Iterator[pa.RecordBatch]:
        """Route one bucket of a cell's vectors to terminal branches and yield the assignments."""
        branches_by_id = {branch["branch"]: branch for branch in branches.to_pylist()}
        points = normalize_rows(as_matrix(rows["embedding"], self.width))
        nodes = rows["node"].to_numpy()
        cell = rows["cell"][0].as_py()
        stack = [
            (_child_id(cell, root), np.arange(len(points))) for root in range(n_roots)
        ]
        while stack:
            branch_id, indices = stack.pop()
            # A cell with an empty sample has no branches, so treat it as a leaf.
            branch = branches_by_id.get(
                branch_id, {"direction": None, "is_open": False}
            )
            if branch["direction"] is None:
                columns = [
                    nodes[indices],
                    np.full(len(indices), branch_id),
                    np.full(len(indices), branch["is_open"]),
                ]
                yield pa.record_batch(columns, _ASSIGNMENT_SCHEMA)
            else:
                projections = points[indices] @ self._direction(branch["direction"])
                masks = self._sides(projections, branch["cut"])
                stack += [
                    (_child_id(branch_id, n), indices[mask])
                    for n, mask in enumerate(masks)
                ]


def _assign_leaves(
    distinct_vectors: DataFrame, splitter: _Splitter, scratch: ScratchSpace
) -> DataFrame:
    """Return a (``node``, ``leaf``) row for each leaf that a vector reaches, across all trees."""
    forest = splitter.forest
    rows = distinct_vectors.select(
        "node",
        "cell",
        "embedding",
        deterministic_uniform(forest.seed, "digest").alias("draw"),
    )
    pending_rows = rows
    n_roots = forest.n_trees
    leaves = []
    while True:
        assignments = scratch.table(
            _run_split_pass(pending_rows, splitter, n_roots, scratch)
        )
        leaves.append(
            assignments.where(~col("is_open")).select("node", col("cell").alias("leaf"))
        )
        if assignments.where("is_open").isEmpty():
            return reduce(DataFrame.union, leaves)
        pending_rows = scratch.table(
            assignments.where("is_open").join(rows.drop("cell"), "node")
        )
        n_roots = 1


def _run_split_pass(
    rows: DataFrame, splitter: _Splitter, n_roots: int, scratch: ScratchSpace
) -> DataFrame:
    """Fit splits below each cell, route its vectors, and return ``_ASSIGNMENT_SCHEMA`` rows."""
    task_rows = splitter.forest.task_rows
    n_partitions = shuffle_partitions(rows.sparkSession)
    cell_sizes = scratch.table(rows.groupBy("cell").agg(count("*").alias("size")))
    with_cell_size = salted_join(
        rows, cell_sizes, ["cell"], ["node"], "inner"
    ).withColumn("n_shares", ceil(col("size") / task_rows))

    def fit_splits(sample: pa.Table) -> pa.Table:
        return splitter.grow(sample.sort_by("draw"), n_roots)

    def route_bucket(bucket: pa.Table, branches: pa.Table) -> pa.Table:
        assignments = (
            splitter.route(bucket, branches, n_roots) if bucket.num_rows else []
        )
        return pa.Table.from_batches(assignments, _ASSIGNMENT_SCHEMA).combine_chunks()

    branches = (
        with_cell_size.where(col("draw") * col("size") <= task_rows)
        .repartition(n_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(fit_splits, from_arrow_schema(_BRANCH_SCHEMA))
        .withColumn("share", explode(sequence(lit(0), col("n_shares") - 1)))
    )
    bucket_id = pmod(xxhash64("node"), col("n_shares")).alias("share")
    buckets = with_cell_size.select("cell", bucket_id, "node", "embedding").groupBy(
        "cell", "share"
    )
    return buckets.cogroup(branches.groupBy("cell", "share")).applyInArrow(
        route_bucket, from_arrow_schema(_ASSIGNMENT_SCHEMA)
    )


def _find_links(
    distinct_vectors: DataFrame,
    leaves: DataFrame,
    threshold: float,
    n_dims: int,
    forest: SpillForestSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compare the vectors within each leaf and return link summaries.

    Large leaves are split into blocks, and each pair of blocks forms a tile. A pair of vectors is
    counted only in the first leaf they share, which deduplicates links without materializing the
    pairs. Vectors are replicated to tiles in every tree, so the tiles are processed in waves, each
    of which frees its shuffle files before the next begins.
    """
    n_blocks = ceil(count("*") / forest.tile_rows).alias("n_blocks")
    leaf_sizes = scratch.table(
        leaves.groupBy("leaf").agg(n_blocks, count("*").alias("size"))
    )
    vectors_with_leaves = scratch.table(
        salted_join(leaves, leaf_sizes, ["leaf"], ["node"], "inner")
        .groupBy("node")
        .agg(sort_array(collect_list(struct("leaf", "n_blocks"))).alias("leaves"))
        .join(distinct_vectors.select("node", "copies", "embedding"), "node")
    )
    n_shuffle_rows = (
        leaf_sizes.agg(F.sum(col("size") * col("n_blocks"))).first()[0] or 1
    )
    n_waves = math.ceil(
        n_shuffle_rows
        / max(_COPIES_PER_WAVE * vectors_with_leaves.count(), _LEAST_WAVE_ROWS)
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        blocks = tile["block"].to_numpy()
        left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        matrix = as_matrix(tile["embedding"], n_dims)
        is_linked = cosine_similarities(matrix[left], matrix[right]) >= threshold
        is_linked = np.triu(is_linked, 1) if low == high else is_linked
        row_mask = is_linked.any(axis=1)
        col_mask = is_linked.any(axis=0)
        left, right, is_linked = (
            left[row_mask],
            right[col_mask],
            is_linked[row_mask][:, col_mask],
        )
        is_linked &= ~_overlap_matrix(
            tile["earlier"].take(left), tile["earlier"].take(right)
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        sides = [TileNodes(nodes[side], copies[side]) for side in (left, right)]
        return pa.Table.from_batches([summarize_links(*sides, is_linked)])

    tile_key = ["leaf", "low", "high"]
    n_partitions = shuffle_partitions(distinct_vectors.sparkSession)
    summaries = []
    for wave in range(n_waves):
        tiles = (
            _tile_rows(vectors_with_leaves, wave, n_waves)
            .repartition(n_partitions, *tile_key)
            .groupBy(*tile_key)
        )
        summaries.append(
            scratch.table(tiles.applyInArrow(compare_tile, LINK_SUMMARY_SCHEMA))
        )
    return reduce(DataFrame.union, summaries)


def _tile_rows(placed: DataFrame, wave: int, n_waves: int) -> DataFrame:
    """Replicate each vector to its tiles in the given wave.

    A tile's wave is the sum of its leaf id and two block indices, modulo ``n_waves``.
    """
    block = col("block")
    other_block = col("other")
    n_blocks = col("own.n_blocks")
    first_other_block = pmod(wave - col("own.leaf") % n_waves - block, lit(n_waves))
    return (
        placed.select("*", posexplode("leaves").alias("place", "own"))
        .withColumn("block", pmod(xxhash64("node"), n_blocks))
        .where(first_other_block < n_blocks)
        .withColumn(
            "other", explode(sequence(first_other_block, n_blocks - 1, lit(n_waves)))
        )
        .select(
            "own.leaf",
            least(block, other_block).alias("low"),
            greatest(block, other_block).alias("high"),
            "block",
            "node",
            "copies",
            "embedding",
            F.slice("leaves.leaf", 1, col("place")).alias("earlier"),
        )
    )


def _overlap_matrix(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return a boolean matrix of which ``left`` (row) and ``right`` (column) lists intersect."""
    common = np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))

    def encode_multi_hot(lists: pa.ChunkedArray) -> np.ndarray:
        values = pc.list_flatten(lists).to_numpy()
        rows = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
        is_common = np.isin(values, common)
        matrix = np.zeros((len(lists), len(common)), np.float32)
        matrix[rows[is_common], np.searchsorted(common, values[is_common])] = 1
        return matrix

    return encode_multi_hot(left) @ encode_multi_hot(right).T > 0
