from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpuslab.llm import jobs
from corpuslab.llm.components import component_roots
from corpuslab.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from corpuslab.llm.scratch import ScratchSpace
from corpuslab.llm.shingles import shingle_sets
from corpuslab.sources.tables import create_local_dataframe
from tests.llm.samples import (
    edge_case_documents,
    documents,
    replace_random_words,
    brute_force_components,
    make_document_rows,
    random_text,
)
from tests.support import assert_same_rows, collect_rows, run_equivalent_sql


def word_shingles(text: str | None, n_words: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n_words])
        for i in range(max(len(words) - n_words + 1, bool(words)))
    }


def assert_matches_brute_force(spark, rows, n_words, threshold_percent, **options):
    shingles = [word_shingles(row[1], n_words) for row in rows]
    sizes = np.array(list(map(len, shingles)))
    overlap = np.array([[len(a & b) for b in shingles] for a in shingles])
    adjacency = (overlap > 0) & (
        100 * overlap >= threshold_percent * (sizes[:, None] + sizes - overlap)
    )
    df = documents(spark, rows, "size", "n_links", "row")
    clustered_df = cluster_by_jaccard(
        df, n_words=n_words, threshold=threshold_percent / 100, **options
    )
    assert clustered_df.columns[4:] == [
        "size",
        "row",
        "n_shingles",
        "n_links",
        "component_id",
    ]
    expected_components = brute_force_components([row[0] for row in rows], adjacency)
    result = clustered_df.select(
        "doc_id", "n_links", "component_id", "n_shingles"
    ).collect()
    assert Counter(result) == Counter(
        (*row, size) for row, size in zip(expected_components, sizes, strict=True)
    )


_TEXT_FRAGMENTS = [" ", "\n", "\x0b", "\x1c", "\0", "a", "A", "É", "é", "abcdefgh", " "]


@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    ),
    n_words=st.integers(1, 4),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, n_words):
    hashed = [set(tokens) for tokens in shingle_sets(pa.array(texts), n_words)]
    unhashed = [word_shingles(text, n_words) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_clustering_handles_threshold_boundary_chains_short_texts_and_edge_cases(spark):
    words = random_text(1, 103).split()
    chain = random_text(2, 400).split()
    # A text with 100 shingles, then subsets at the threshold (85) and just below it (84).
    texts = [" ".join(part) for part in (words, words[:88], words[-87:])]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        "Two words",
        "two\tWORDS\n",
        "two words more",
        "É",
        "é",
        replace_random_words(random_text(9010, 60_000), 1, 99),
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts) + edge_case_documents(), 4, 85
    )


@pytest.mark.parametrize(("n_words", "percent"), [(5, 80), (1, 30)])
def test_clustering_handles_large_clusters_and_boilerplate(
    spark, tiny_slices, n_words, percent
):
    rng = random.Random(1)
    boilerplate = random_text(2, 40)
    texts = [
        replace_random_words(random_text(3, 90), seed, rng.randrange(4))
        for seed in range(120)
    ]
    texts += [
        f"{random_text(100 + seed // 2, rng.randrange(30))} {boilerplate}"
        for seed in range(80)
    ]
    assert_matches_brute_force(
        spark, make_document_rows(texts), n_words, percent, group_size=11
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    base = random_text(1, 200)
    near_duplicates = [
        (5, base, "en", "a"),
        (3, replace_random_words(base, 1, 2), "en", "b"),
        (None, base.upper(), "en", "c"),
    ]
    df = documents(spark, near_duplicates + edge_case_documents(), "digest", "place")
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.schema.simpleString() == df.schema.simpleString()
    assert Counter(
        tuple(row.values())[:4] for row in collect_rows(deduplicated_df)
    ) == Counter({near_duplicates[1], *edge_case_documents()})


def test_empty_input(spark):
    assert cluster_by_jaccard(documents(spark, [])).count() == 0


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(200, leaf) for leaf in range(100, 130)] + [(300, 300)]
    with ScratchSpace(spark) as scratch:
        roots = component_roots(
            create_local_dataframe(spark, edges, "node bigint, root bigint"), scratch
        )
        actual = sorted(roots.collect())
    assert actual == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 130), 200]
    ]


def test_job_matches_equivalent_sql(spark, data_dir):
    expected = run_equivalent_sql(data_dir, "link_similar_documents")
    assert_same_rows(jobs.link_similar_documents(spark, data_dir), expected)
