"""Corpus reports are built from metrics collected while the corpus is written."""

from collections import Counter

import pytest

from corpuslab.operators import corpus
from corpuslab.plans.corpus import prepare_corpus
from tests.support import add_table_files, read_json_rows, collect_rows, work_of

# Synthetic articles: duplicate and null ids, null text, an empty class, and null or invalid labels.
UNLABELLED_ARTICLES = [
    (0, None, None, None, "No", "class"),
    (1, None, None, 7, "Odd", "class"),
]
EDGE_CASE_ARTICLES = [
    (5, None, None, 0, "Sent", "twice"),
    (5, None, None, 0, "Sent", "twice"),
    (5, None, None, 1, "Same id", "other class"),
    (2, None, None, 1, None, None),
    (None, None, None, 1, "", ""),
    (None, None, None, 3, "No", "id"),
    *UNLABELLED_ARTICLES,
]


def to_multiset(rows):
    return Counter(map(repr, rows))


@pytest.mark.parametrize(
    "articles",
    [EDGE_CASE_ARTICLES, UNLABELLED_ARTICLES, []],
    ids=["odd", "unlabelled", "empty"],
)
def test_reports_match_recomputation_from_stored_corpus(spark, tmp_path, articles):
    corpus_df = prepare_corpus(
        spark, add_table_files(tmp_path, articles=articles), str(tmp_path / "out")
    )
    expected_reports = {
        "shape": corpus.describe_shape(corpus_df.drop("article_id")),
        "class_counts": corpus.class_counts(corpus_df),
        "class_examples": corpus.first_article_per_class(corpus_df),
    }
    for name, expected_df in expected_reports.items():
        written_rows = read_json_rows(tmp_path / "out" / "reports" / name)
        assert to_multiset(written_rows) == to_multiset(collect_rows(expected_df))


def test_shape_and_class_counts_need_no_extra_scans(spark, tmp_path):
    # Synthetic articles.
    articles = [
        (i, None, None, i % 4, "Late news", f"Item {i}") for i in range(2, 1000)
    ]
    articles += UNLABELLED_ARTICLES
    with work_of(spark) as job_metrics:
        prepare_corpus(
            spark, add_table_files(tmp_path, articles=articles), str(tmp_path / "out")
        )
    # One scan each for the table, the quarantine, two CSV outputs, the profile and the examples.
    assert 5 * len(articles) <= job_metrics["rows_read"] <= 6 * len(articles)
