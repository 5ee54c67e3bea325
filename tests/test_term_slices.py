"""Tests that sliced term counting bounds task size without changing the results."""

from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    octet_length,
    spark_partition_id,
)

from corpuslab.jobs import discover_jobs
from corpuslab.operators import terms
from corpuslab.session import ROWS_PER_SLICE, TEXT_BYTES_PER_TASK
from corpuslab.sources.tables import create_local_dataframe
from tests.support import (
    add_table_files,
    assert_same_rows,
    get_executed_plan,
    run_equivalent_sql,
    work_of,
)

JOBS = discover_jobs()
SLICE_BYTES = 1000


@pytest.fixture(scope="module")
def articles_dir(tmp_path_factory):
    # Synthetic articles, half of which share the same text.
    def make_content(i):
        return (
            f"aa{i % 7} the bb{i % 31} cc{i % 5} aa{i % 7} dd{i}"
            if i % 2
            else "one more copy"
        )

    articles = [
        (i, f"feed-{i % 3}", None, i % 5, "late news", make_content(i))
        for i in range(1000)
    ]
    articles.append((1000, None, None, 0, None, None))
    return add_table_files(
        tmp_path_factory.mktemp("slices"), articles=articles, stop_words=[("the",)]
    )


@pytest.fixture
def counted(configure, monkeypatch):
    """Record the text bytes per input partition for each call to `term_statistics`."""
    configure(TEXT_BYTES_PER_TASK, SLICE_BYTES)
    partition_sizes = []
    original_term_statistics = terms.term_statistics

    def record_partition_sizes(tokenized_df, *group_cols):
        sizes_df = tokenized_df.groupBy(spark_partition_id()).agg(
            F.sum(octet_length("text"))
        )
        partition_sizes.append([n_bytes for _, n_bytes in sizes_df.collect()])
        return original_term_statistics(tokenized_df, *group_cols)

    monkeypatch.setattr(terms, "term_statistics", record_partition_sizes)
    return partition_sizes


@pytest.mark.parametrize(
    "name",
    [
        "document_frequencies",
        "vocabulary_coverage",
        "tfidf_unseen",
        "tfidf_weights",
    ],
)
def test_text_bytes_per_task_are_bounded(spark, articles_dir, counted, name):
    assert_same_rows(
        JOBS[name](spark, articles_dir), run_equivalent_sql(articles_dir, name)
    )
    assert max(map(max, counted)) < 2 * SLICE_BYTES


@pytest.mark.parametrize(("slice_bytes", "n_adding_tasks"), [(500, 40), (4000, 8)])
def test_aggregation_uses_enough_shuffle_partitions(
    spark, configure, slice_bytes, n_adding_tasks
):
    configure(TEXT_BYTES_PER_TASK, slice_bytes)
    duplicates_df = spark.range(2500, numPartitions=1).withColumn(
        "text", lit("go go on")
    )
    stats_df = terms.corpus_statistics(duplicates_df, ["on"])
    term_exchange, _ = [
        line
        for line in get_executed_plan(stats_df).splitlines()
        if " Exchange " in line
    ]
    assert f", {n_adding_tasks})" in term_exchange
    assert sorted(stats_df.collect()) == [("go", 2500, 5000), ("go go", 2500, 2500)]


@pytest.mark.parametrize("rows_per_slice", [1, 5, 10**9], ids=["all", "some", "none"])
def test_sliced_counts_match_unsliced_counts_for_any_frequent_bigram_threshold(
    spark, configure, rows_per_slice
):
    # Synthetic texts: no tokens, too short for a trigram, and repeated or overlapping bigrams.
    texts = [
        None,
        "",
        " . ",
        "the",
        "aa",
        "aa bb",
        "aa the bb.",
        "aa bb aa bb",
        "cc cc cc cc",
    ]
    texts += [
        "aa bb cc aa bb dd aa bb cc",
        "dd ee ff dd ee",
        "ee ff",
        "gg hh ii gg hh ii jj",
    ]
    rows = [*enumerate(texts), *enumerate(texts[:10]), (None, "ff dd ee")]
    documents_df = create_local_dataframe(spark, rows, "id bigint, text string")
    expected = terms.term_statistics(terms.with_tokens(documents_df, ["the"])).toArrow()

    configure(TEXT_BYTES_PER_TASK, 10)
    configure(ROWS_PER_SLICE, rows_per_slice)
    assert_same_rows(terms.corpus_statistics(documents_df, ["the"]), expected)
    assert terms.corpus_statistics(documents_df.limit(0), ["the"]).count() == 0


def test_bigrams_derivable_from_trigrams_are_not_shuffled(spark, configure):
    configure(TEXT_BYTES_PER_TASK, 2000)
    text = concat_ws(" ", *(concat(lit(letter), "id") for letter in "abcdefghij"))
    documents_df = spark.range(500).withColumn("text", text)
    with work_of(spark) as metrics:
        n_terms = terms.corpus_statistics(documents_df, []).toArrow().num_rows
    assert n_terms == 500 * (10 + 9 + 8)
    assert metrics["rows_shuffled"] < 0.8 * n_terms


def test_frequent_bigram_does_not_skew_trigram_aggregation(spark, configure):
    configure(TEXT_BYTES_PER_TASK, 2000)
    configure(ROWS_PER_SLICE, 100)
    documents_df = spark.range(2000).withColumn(
        "text", concat(lit("story number n"), "id")
    )
    stats_df = terms.corpus_statistics(documents_df, []).withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = Counter(stats_df.toArrow()["task"].to_pylist())
    assert rows_per_task.total() == 3 * 2000 + 3 and max(rows_per_task.values()) < 1000


@pytest.mark.parametrize(
    ("size", "n_full_counts"), [(4, 0), (10, 0), (3, 1), (5000, 1)]
)
def test_vocabulary_falls_back_to_full_shuffle_only_if_candidates_are_insufficient(
    spark, configure, monkeypatch, size, n_full_counts
):
    # Synthetic texts: a word in every text, rare words, a word repeated heavily in a single text,
    # and ten tied terms. For a vocabulary of size 3, the candidate cutoff falls within that tie.
    n_texts = 200 * spark.sparkContext.defaultParallelism
    texts = [f"every aa{i % 5} zz{i} zz{i} bb{i % 50}" for i in range(n_texts)]
    documents_df = create_local_dataframe(
        spark, enumerate([*texts, "ff " * n_texts]), "id bigint, text string"
    )
    expected = terms.build_vocabulary(documents_df, ["the"], size).collect()

    configure(TEXT_BYTES_PER_TASK, 2500)
    monkeypatch.setattr(terms, "corpus_statistics", Mock(wraps=terms.corpus_statistics))
    assert terms.build_vocabulary(documents_df, ["the"], size).collect() == expected
    assert terms.corpus_statistics.call_count == n_full_counts


def test_training_on_published_datasets_counts_terms_in_slices(
    spark, articles_dir, counted
):
    runs = JOBS["train_on_published_datasets"](spark, articles_dir).collect()
    assert [(run.training_samples, run.test_samples) for run in runs] == [
        (640, 160)
    ] * 2
    assert max(map(max, counted)) < 2 * SLICE_BYTES
