"""Approximate nearest-neighbour search by cosine similarity over balanced posting lists.

Based on SPANN (Chen et al., 2021). Only the centroids and their graph are held in memory. Posting
lists are materialized as a table, with boundary vectors replicated across lists. Each query probes
the lists whose centroids are almost as close as its nearest centroid.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from corpuslab.llm.batches import lengths_to_offsets, is_run_start
from corpuslab.llm.columns import shuffle_partitions, deterministic_uniform
from corpuslab.llm.posting_lists import CentroidGraph, Router, balanced_centroids
from corpuslab.llm.scratch import materialize
from corpuslab.llm.vectors import (
    as_matrix,
    cosine_similarities,
    is_valid_embedding,
    norms,
    normalize_rows,
)
from corpuslab.ml.shipping import broadcast_model
from corpuslab.operators.ordered import top_per_group
from corpuslab.sources.tables import create_local_dataframe, ensure_min_partitions

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_MIN_SAMPLES_PER_LIST = 16
_ROWS_PER_STEP = 4_096
# Upper bound on the rounding differences between equal cosines computed by matrix multiplication.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class VectorIndex:
    """Valid vectors with their posting list ids (``lists``), and the router that assigned them."""

    postings: DataFrame
    router: Router | None
    width: int

    def search(
        self, queries: DataFrame, k: int, *, tile_rows: int = 2_048
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        Output columns are ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the
        double-precision cosine similarity of the original vectors. Ties go to the smaller id. Rows
        with the query's own ``vec_id`` are excluded. Queries are filtered and zero-padded as in
        ``build_index``. Results are deduplicated by id, keeping the best score. ``tile_rows`` limits
        how many queries and vectors are compared at once and does not affect the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        if self.router is None:
            return create_local_dataframe(queries.sparkSession, [], _NEIGHBOUR_SCHEMA)
        router = self.router
        primary_counts = np.zeros(len(router.graph.centroids), np.int64)
        counts_df = self.postings.groupBy(col("lists")[0]).agg(count_distinct("vec_id"))
        for list_id, count in counts_df.collect():
            primary_counts[list_id] = count
        probes = _route_vectors(
            _filter_valid_vectors(queries),
            self.width,
            lambda points: router.probes(points, primary_counts, k),
        )
        return _nearest_in_lists(probes, self.postings, k, tile_rows)

    def recall(self, queries: DataFrame, k: int) -> float:
        """Compute recall@k for the queries, or return 1 if they have no true neighbours.

        Ground truth comes from a tiled brute-force search.
        """
        single_list = array(lit(0))
        brute_force_inputs = [
            df.withColumn("lists", single_list)
            for df in (_filter_valid_vectors(queries), self.postings)
        ]
        ground_truth = _nearest_in_lists(*brute_force_inputs, k, tile_rows=2_048)
        retrieved = self.search(queries, k).select(
            "query_id", "vec_id", lit(1).alias("is_found")
        )
        joined = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
        return joined.agg(coalesce(avg(zeroifnull("is_found")), lit(1.0))).first()[0]


def build_index(
    vectors: DataFrame,
    *,
    max_sample_rows: int = 32_768,
    max_replicas: int = 4,
    boundary_ratio: float = 1.25,
    recall: float = 0.97,
    k: int = 10,
    seed: int = 42,
) -> VectorIndex:
    """Build an index over ``embedding``, keyed by ``vec_id``.

    Centroids are fitted on a seeded sample of at most ``max_sample_rows`` rows. The number of lists
    is the square root of the row count, capped at one per 16 sampled rows. Pruning is tuned on the
    same sample to reach the target ``recall`` at ``k``. Each row is then assigned to its nearest
    list and to others within ``boundary_ratio``, up to ``max_replicas`` lists in total.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite
    component. Shorter vectors are zero-padded. Other columns are ignored. Empty input produces an
    index whose searches return no rows.
    """
    if min(max_sample_rows, max_replicas, boundary_ratio) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "The sample, replicas and ratio must be at least 1, and recall in (0, 1]"
        )
    valid_df = _filter_valid_vectors(vectors)
    n_rows, dim = valid_df.agg(F.count("*"), F.max(size("embedding"))).first()
    if not n_rows:
        return VectorIndex(valid_df, None, 0)

    points = normalize_rows(
        as_matrix(_sample_embeddings(valid_df, n_rows, max_sample_rows, seed), dim)
    )
    n_lists = max(min(math.isqrt(n_rows), len(points) // _MIN_SAMPLES_PER_LIST), 1)
    graph = CentroidGraph.over(
        balanced_centroids(points, n_lists, np.random.default_rng(seed))
    )
    router = Router(graph, max_replicas, boundary_ratio).tuned(points, k, recall)
    return VectorIndex(
        _route_vectors(ensure_min_partitions(valid_df), dim, router.homes), router, dim
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("bigint"), "embedding")
    return df.filter(col("vec_id").isNotNull() & is_valid_embedding(col("embedding")))


def _sample_embeddings(
    vectors: DataFrame, n_rows: int, max_rows: int, seed: int
) -> pa.ChunkedArray:
    """Sample between one and ``max_rows`` embeddings, in an order determined by ``seed``."""
    sample_key = deterministic_uniform(seed, "vec_id", "embedding")
    candidates = vectors.filter(sample_key < (2 * max_rows + 100) / n_rows)
    # Duplicates share a sample key, so with few distinct rows the filter may drop everything.
    candidates = vectors.distinct() if candidates.isEmpty() else candidates
    return candidates.orderBy(sample_key).limit(max_rows).toArrow()["embedding"]


def _route_vectors(
    vectors: DataFrame, dim: int, route_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Add the ``lists`` assigned by a router method and materialize the result."""
    broadcast_route = broadcast_model(vectors.sparkSession, route_fn)

    @arrow_udf("array<int>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        matrix = as_matrix(embeddings, max(dim, _max_dimension(embeddings)))
        list_ids = broadcast_route.value(normalize_rows(matrix[:, :dim]))
        offsets = lengths_to_offsets((list_ids >= 0).sum(axis=1))
        return pa.ListArray.from_arrays(
            offsets, list_ids[list_ids >= 0].astype(np.int32)
        )

    return materialize(vectors.withColumn("lists", assign_lists("embedding")))


def _max_dimension(embeddings: pa.Array | pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(embeddings)).as_py() or 0


def _nearest_in_lists(
    probes: DataFrame, postings: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Find each query's top ``k`` in its probed lists, splitting large or hot lists into tiles."""
    spark = probes.sparkSession
    is_query = col("is_query")
    entries = (
        probes.withColumn("is_query", lit(True))
        .unionByName(postings.withColumn("is_query", lit(False)))
        .select("vec_id", "embedding", "is_query", explode("lists").alias("list"))
    )
    # One row per list, so the size is bounded by the number of centroids.
    grid = entries.groupBy("list").agg(
        ceil(count_if(is_query) / tile_rows).alias("n_down"),
        ceil(count_if(~is_query) / tile_rows).alias("n_across"),
    )
    n_down = col("n_down")
    n_across = col("n_across")
    other_salt = col("other")
    salt = pmod(
        xxhash64("vec_id", "embedding"), when(is_query, n_down).otherwise(n_across)
    )
    other_salts = sequence(lit(0), when(is_query, n_across).otherwise(n_down) - 1)
    tile = when(is_query, salt * n_across + other_salt).otherwise(
        other_salt * n_across + salt
    )

    def search_tile(table: pa.Table) -> pa.Table:
        return _tile_top_k(table, k)

    hits = (
        entries.join(broadcast(grid.filter((n_down > 0) & (n_across > 0))), "list")
        .withColumn("other", explode(other_salts))
        .select("list", tile.alias("tile"), "is_query", "vec_id", "embedding")
        .repartition(shuffle_partitions(spark), "list", "tile")
        .groupBy("list", "tile")
        .applyInArrow(search_tile, _HIT_SCHEMA)
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    top_k = top_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _tile_top_k(table: pa.Table, k: int) -> pa.Table:
    """Return hits covering the top ``k`` vector ids for each query in a tile."""
    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    is_query = table["is_query"].to_numpy()
    matrix = as_matrix(table["embedding"], _max_dimension(table["embedding"]))
    queries = np.flatnonzero(is_query)
    vectors = np.flatnonzero(~is_query)

    approx_scores = cosine_similarities(matrix[queries], matrix[vectors])
    is_candidate = ids[queries, None] != ids[vectors]
    # Keep extra candidates so duplicate ids cannot displace distinct ids from the top k.
    n_best = k + np.count_nonzero(~is_run_start(ids[vectors]))
    if len(vectors) > n_best:
        approx_scores[~is_candidate] = -np.inf
        is_candidate &= (
            approx_scores
            >= np.partition(approx_scores, -n_best, axis=1)[:, [-n_best]]
            - _ROUNDING_TOLERANCE
        )
    query_idx, vector_idx = np.nonzero(is_candidate)
    query_idx = queries[query_idx]
    vector_idx = vectors[vector_idx]

    # Rescore with row-wise sums so scores match across tiles and identical vectors tie exactly.
    row_norms = norms(matrix)
    scores = np.empty(len(query_idx))
    for start in range(0, len(scores), _ROWS_PER_STEP):
        batch = slice(start, start + _ROWS_PER_STEP)
        a, b = query_idx[batch], vector_idx[batch]
        scores[batch] = (matrix[a] * matrix[b]).sum(axis=1) / (
            row_norms[a] * row_norms[b]
        )
    order = np.lexsort((-scores, query_idx))
    best = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < n_best]
    return pa.table(
        {
            "query_id": ids[query_idx[best]],
            "vec_id": ids[vector_idx[best]],
            "score": scores[best],
        }
    )
