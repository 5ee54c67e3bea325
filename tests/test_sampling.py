from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from corpuslab.operators import sampling
from corpuslab.plans import sampling as jobs
from corpuslab.sources.tables import read_table, create_local_dataframe
from tests.support import collect_rows, run_equivalent_sql, read_table_rows


def make_labelled_df(spark, *class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return create_local_dataframe(
        spark, enumerate([*labels, None, 9]), "id bigint, label int"
    )


def test_split_has_exact_class_counts_and_ignores_id_order(spark, data_dir, tmp_path):
    rows = jobs.stratified_split(spark, data_dir, str(tmp_path)).collect()
    sizes = Counter((row.category, row.split) for row in rows)
    for expected in run_equivalent_sql(data_dir, "split_counts").to_pylist():
        assert sizes.pop((expected["category"], "train")) == expected["n_train"]
        assert sizes.pop((expected["category"], "test")) == expected["n_test"]
    assert not sizes

    test_ids = sorted(row.article_id for row in rows if row.split == "test")
    assert 0.35 < np.mean(test_ids < np.median([row.article_id for row in rows])) < 0.65
    stored = pq.read_table(tmp_path / "articles" / "split=test")
    assert sorted(stored["article_id"].to_pylist()) == test_ids
    assert "content" in stored.column_names


def test_split_matches_full_sort_with_large_buckets(spark):
    df = spark.range(400_000).selectExpr("id", "if(id < 390000, 0, 1) AS label")
    split_df = sampling.with_split(df, "id", "label").withColumn(
        "lot", sampling.lot("id", 42)
    )
    actual = split_df.toArrow().sort_by([("label", "ascending"), ("lot", "ascending")])
    assert actual["split"].to_pylist() == (
        ["train"] * 312_000 + ["test"] * 78_000 + ["train"] * 8_000 + ["test"] * 2_000
    )


def test_split_depends_on_seed_but_not_partitioning(spark):
    def collect_split(df, seed):
        return set(sampling.with_split(df, "id", "label", seed).collect())

    df = make_labelled_df(spark, 30, 30, 7, 2)
    assert (
        collect_split(df, 42)
        == collect_split(df.repartition(5), 42)
        != collect_split(df, 43)
    )


@pytest.mark.parametrize(
    ("sizes", "problem"),
    [((), "no_rows"), ((50, 1), "class_too_small"), ((3, 3, 3), "side_too_small")],
)
def test_infeasible_split_raises_with_reason(spark, sizes, problem):
    with pytest.raises(sampling.CannotSplit, match=problem):
        sampling.with_split(make_labelled_df(spark, *sizes), "id", "label")


def test_folds_are_balanced_within_each_class(spark):
    folds_df = sampling.with_fold(
        make_labelled_df(spark, 100, 11, 2, 1), "id", "label", 3
    )
    sizes = Counter((row.label, row.fold) for row in folds_df.collect())
    assert sizes.total() == 114
    sizes_per_class = [
        sorted(sizes[label, fold] for fold in (1, 2, 3)) for label in range(4)
    ]
    assert sizes_per_class == [[33, 33, 34], [3, 4, 4], [0, 1, 1], [0, 0, 1]]


def test_balanced_sample_allocates_equal_share_to_each_class(spark, data_dir):
    articles = {row["article_id"]: row for row in read_table_rows(data_dir, "articles")}
    sample = collect_rows(jobs.balanced_sample(spark, data_dir))
    assert len({row["article_id"] for row in sample}) == len(sample)
    for category in range(4):
        ids = [i for i, article in articles.items() if article["category"] == category]
        class_rows = [row for row in sample if row["category"] == category]
        assert sorted(row.pop("draw_no") for row in class_rows) == list(
            range(1, min(250, len(ids)) + 1)
        )
        assert all(
            row.items() <= articles[row["article_id"]].items() for row in class_rows
        )
        assert (
            0.35
            < np.mean([row["article_id"] for row in class_rows] < np.median(ids))
            < 0.65
        )


def test_balanced_sample_handles_remainders_and_small_classes(spark):
    def count_sampled_labels(df, sample_size):
        sample_df = sampling.sample_balanced(df, "id", "label", sample_size)
        return Counter(row.label for row in sample_df.collect())

    assert count_sampled_labels(make_labelled_df(spark, 50, 50, 3), 40) == {
        0: 10,
        1: 10,
        2: 3,
    }
    assert count_sampled_labels(make_labelled_df(spark, 9, 9, 9, 9), 3).total() == 3


def test_seeded_shuffle_is_a_permutation_written_in_order(spark, data_dir, tmp_path):
    rows = jobs.seeded_shuffle(spark, data_dir, str(tmp_path)).collect()
    files = sorted((tmp_path / "shuffled").glob("part-*"))
    stored = [
        p for file in files for p in pq.read_table(file)["shuffle_position"].to_pylist()
    ]
    assert stored == list(range(1, len(read_table_rows(data_dir, "articles")) + 1))
    positions = {row.article_id: row.shuffle_position for row in rows}
    assert abs(np.corrcoef(list(positions), list(positions.values()))[0, 1]) < 0.15

    ids_df = read_table(spark, data_dir, "articles").select("article_id").repartition(3)
    assert dict(sampling.shuffled(ids_df, "article_id").collect()) == positions
    assert dict(sampling.shuffled(ids_df, "article_id", seed=1).collect()) != positions
