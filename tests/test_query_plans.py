"""Tests for the physical plan properties that determine how jobs scale."""

import pytest

from corpuslab.jobs import discover_jobs
from corpuslab.sources.tables import read_table
from tests.support import get_executed_plan

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def many_files(spark, small_dir, tmp_path_factory):
    """Write tables with one file per core to mimic the layout of large tables."""
    tables_dir = tmp_path_factory.mktemp("many_files")
    n_cores = spark.sparkContext.defaultParallelism
    for name in ("articles", "stop_words", "feature_rows", "log_lines", "documents"):
        df = read_table(spark, small_dir, name).repartition(n_cores)
        df.write.parquet(str(tables_dir / f"{name}.parquet"))
    return str(tables_dir)


@pytest.mark.parametrize(
    "name",
    [
        "clean_text",
        "feature_table",
        "assemble_feature_vectors",
        "fold_accents",
        "tokenize_articles",
        "term_frequencies",
        "tfidf_weights",
        "tfidf_unseen",
    ],
)
def test_row_level_jobs_do_not_shuffle(spark, many_files, name):
    assert " Exchange " not in get_executed_plan(JOBS[name](spark, many_files))


def test_category_filter_is_pushed_down_to_scan(spark, many_files):
    assert "EqualTo(category,1)" in get_executed_plan(
        JOBS["category_extract"](spark, many_files)
    )


def test_class_distribution_prunes_unused_columns(spark, many_files):
    plan = get_executed_plan(JOBS["class_distribution"](spark, many_files))
    assert "ReadSchema: struct<category:int>" in plan


def test_term_statistics_tokenize_once_and_shuffle_once(spark, many_files):
    plan = get_executed_plan(JOBS["document_frequencies"](spark, many_files))
    assert (plan.count("regexp_replace"), plan.count(" Exchange ")) == (1, 1)


def test_top_errors_parses_json_once_and_uses_partial_window_limit(spark, many_files):
    plan = get_executed_plan(JOBS["top_errors"](spark, many_files))
    assert plan.count("parseJson") == 1
    assert "row_number(), 10, Partial" in plan
