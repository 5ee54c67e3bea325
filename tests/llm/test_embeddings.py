from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from corpuslab.llm import embedding_dedup, jobs
from corpuslab.llm.embedding_dedup import SpillForestSettings, cluster_by_embedding
from corpuslab.llm.neighbours import build_index
from corpuslab.llm.posting_lists import CentroidGraph
from corpuslab.sources.tables import create_local_dataframe
from tests.llm.samples import embeddings_table, brute_force_components
from tests.support import collect_rows, read_table_rows

_SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, node string"
_INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, [(*row, "clash", "clash") for row in rows], _SCHEMA
    )


def cosine_similarity_matrix(vectors) -> np.ndarray:
    matrix = np.array(vectors, np.float32).astype(float)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def recall_at_k(
    results: list[dict], similarities: np.ndarray, query_ids: range, k: int
) -> float:
    assert Counter(row["query_id"] for row in results) == dict.fromkeys(query_ids, k)
    assert all(
        abs(row["score"] - similarities[row["query_id"], row["vec_id"]]) < 1e-12
        for row in results
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[1 : k + 1]
    }
    return len(
        ground_truth & {(row["query_id"], row["vec_id"]) for row in results}
    ) / len(ground_truth)


def test_centroid_graph_finds_nearest_centroids():
    points = np.random.default_rng(1).standard_normal((1200, 16), np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    nearest_ids, _ = CentroidGraph.over(points[:1000]).nearest(points[1000:], 16)
    assert (
        np.mean(nearest_ids[:, 0] == (points[1000:] @ points[:1000].T).argmax(axis=1))
        > 0.97
    )
    assert all(len(set(row)) == 16 for row in nearest_ids)


def test_search_on_clustered_vectors_probes_few_balanced_posting_lists(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 24))[rng.integers(60, size=5000)]
    vectors += 0.3 * rng.normal(size=vectors.shape)
    df = spark.createDataFrame(embeddings_table(vectors))
    index = build_index(df, max_sample_rows=2000, k=5)
    queries = df.filter("vec_id % 20 = 0")

    results = collect_rows(index.search(queries, 5, tile_rows=30))
    recall = recall_at_k(
        results, cosine_similarity_matrix(vectors), range(0, 5000, 20), 5
    )
    assert recall >= 0.9 and index.recall(queries, 5) == pytest.approx(recall)
    assignments = [row["lists"] for row in collect_rows(index.postings)]
    list_sizes = np.bincount([list_ids[0] for list_ids in assignments])
    assert (
        len(assignments) == 5000
        and max(map(len, assignments)) > 1
        and list_sizes.max() < 4 * list_sizes.mean()
    )
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    assert (index.router.probes(unit_vectors, list_sizes, 5) >= 0).sum(
        axis=1
    ).mean() < len(list_sizes) / 5


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    rows = [
        (0, [1.0, 0.0], 0),
        (0, [1.0, 0.0], 0),
        (7, [2.0, 2.0], 0),
        (7, [2.0, 2.0], None),
    ]
    rows += [
        (3, [1e300, 1e300], 0),
        (4, [-1.0], 0),
        (None, [1.0, 0.0], 0),
        (2, [2.0, 2.0], 0),
    ]
    df = make_embeddings_df(
        spark, rows + [(10 + i, vector, 0) for i, vector in enumerate(_INVALID_VECTORS)]
    )
    results = (
        build_index(df).search(df.filter("vec_id = 0 OR vec_id >= 10"), 5).collect()
    )
    assert [(row.query_id, row.rank) for row in sorted(results)] == [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
    ]
    assert [row.vec_id for row in sorted(results) if row.vec_id != 3] == [2, 7, 4]
    assert [row.score for row in sorted(results)] == pytest.approx(
        [0.5**0.5] * 3 + [-1]
    )


def test_search_breaks_ties_by_id(spark):
    df = make_embeddings_df(spark, [(i, [0.1, 0.7, 0.3], 0) for i in range(300)])
    results = build_index(df).search(df.filter("vec_id = 2"), 3, tile_rows=50)
    assert [row.vec_id for row in sorted(results.collect())] == [0, 1, 3]


def test_search_job_meets_recall_target(spark, data_dir):
    similarities = cosine_similarity_matrix(
        [row["embedding"] for row in read_table_rows(data_dir, "embeddings")]
    )
    results = collect_rows(jobs.find_nearest_neighbours(spark, data_dir))
    assert recall_at_k(results, similarities, range(0, len(similarities), 50), 5) >= 0.9


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 0)]])
def test_empty_or_single_row_input(spark, rows):
    df = make_embeddings_df(spark, rows)
    assert build_index(df).search(df, 5).count() == 0
    assert cluster_by_embedding(df).filter("kept").count() == len(rows)


def test_multi_pass_spill_forest_matches_brute_force(spark, tiny_slices):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(900, 32))
    near_duplicates = base[:200] + 0.12 * rng.normal(size=(200, 32))
    dense_cluster = base[0] + 0.02 * rng.normal(size=(400, 32))
    chain = base[1] + np.cumsum(0.1 * rng.normal(size=(40, 32)), axis=0)
    vectors = np.concatenate([base, near_duplicates, dense_cluster, chain, base[:50]])
    ids = np.arange(len(vectors))
    adjacency = (cosine_similarity_matrix(vectors) >= 0.98) & (
        ids[:, None] % 2 == ids % 2
    )

    forest = SpillForestSettings(leaf_rows=40, task_rows=100, tile_rows=64)
    df = spark.createDataFrame(embeddings_table(vectors))
    clustered_df = cluster_by_embedding(df, within="label", forest=forest)
    expected = brute_force_components(ids.tolist(), adjacency)
    assert (
        sorted(clustered_df.select("vec_id", "n_links", "component_id").collect())
        == expected
    )


def test_clustering_handles_nulls_duplicates_and_invalid_vectors(spark, tiny_slices):
    rows = [
        (5, [1.0, 0.0], 0),
        (5, [1.0, 0.0], 0),
        (3, [9.0], 0),
        (None, [1e-300, 1e-301], 0),
    ]
    rows += [
        (1, [1.0, 0.0], 1),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0], None),
        (8, [1.0, -0.21], 0),
    ]
    rows += [(10 + i, vector, 0) for i, vector in enumerate(_INVALID_VECTORS * 2)]
    clustered_df = cluster_by_embedding(make_embeddings_df(spark, rows), within="label")
    expected = [
        (5, 3, 3, False),
        (5, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
    ]
    expected += [(row[0], 0, row[0], True) for row in rows[4:]]
    result = clustered_df.select("vec_id", "n_links", "component_id", "kept")
    assert clustered_df.columns[3:5] == ["score", "node"]
    assert Counter(result.collect()) == Counter(expected)


def test_dedup_job_does_not_link_unrelated_vectors(spark, small_dir):
    rows = collect_rows(jobs.link_similar_embeddings(spark, small_dir))
    assert len(rows) == len(read_table_rows(small_dir, "embeddings"))
    assert all(row["kept"] and not row["n_links"] for row in rows)


def test_dense_cluster_pairs_are_compared_once_across_waves(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(200, 16))
    vectors[:90] = vectors[0] + 0.002 * rng.normal(size=(90, 16))
    monkeypatch.setattr(embedding_dedup, "_LEAST_WAVE_ROWS", 1)
    monkeypatch.setattr(
        embedding_dedup, "_tile_rows", Mock(wraps=embedding_dedup._tile_rows)
    )
    forest = SpillForestSettings(n_trees=2, leaf_rows=32, tile_rows=12)
    clustered_df = cluster_by_embedding(
        spark.createDataFrame(embeddings_table(vectors)), forest=forest
    )
    n_links = (cosine_similarity_matrix(vectors) >= 0.98).sum(axis=1) - 1
    assert dict(clustered_df.select("vec_id", "n_links").collect()) == dict(
        enumerate(n_links)
    )
    assert embedding_dedup._tile_rows.call_count > 2
