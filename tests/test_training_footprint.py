"""Tests that training on CSV datasets shuffles and materializes only the data its models need."""

from unittest.mock import Mock

import pyarrow.parquet as pq
from pyspark.sql.functions import monotonically_increasing_id

from corpuslab.plans import corpus, training
from corpuslab.session import IntSetting
from corpuslab.sources import storage
from corpuslab.sources.tables import pin_scan_partitions, read_table
from tests.support import add_table_files, read_csv_rows

# Synthetic articles. Half share the same text, and many others differ but have identical features.
ARTICLES = [
    (
        i,
        "feed",
        None,
        i % 3,
        "Late news",
        f'aa{i % 7} "bb{i}",\ncc' if i % 2 else "one more copy",
    )
    for i in range(120)
]


def test_only_keys_labels_and_inputs_are_shuffled_and_materialized(
    spark, tmp_path, monkeypatch, tiny_slices
):
    materialized_dfs = []
    original_materialized = storage.materialized

    def record_materialized(df):
        materialized_dfs.append(original_materialized(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(storage, "materialized", record_materialized)
    monkeypatch.setattr(training, "scan_groups", Mock(wraps=training.scan_groups))
    data_dir = add_table_files(
        tmp_path / "in", articles=ARTICLES, stop_words=[("the",)]
    )
    training.train_on_published_datasets(spark, data_dir, str(tmp_path))

    shuffled_cols = [
        call.args[0].columns for call in training.scan_groups.call_args_list
    ]
    public_cols = [
        [name for name in names if not name.startswith("_")] for names in shuffled_cols
    ]
    assert public_cols == [["label", "text"], ["label", "features"]]
    assert [df.columns for df in materialized_dfs] == [
        ["row_key", *names] for names in public_cols
    ]
    text_labels, feature_labels = (
        dict(df.select("row_key", "label").collect()) for df in materialized_dfs
    )
    assert text_labels == feature_labels and len(text_labels) == len(ARTICLES)

    def read_sorted_records(csv_dir):
        return sorted(tuple(row.items()) for row in read_csv_rows(csv_dir))

    published = [
        read_sorted_records(tmp_path / "datasets" / name)
        for name in ("corpus", "numeric")
    ]
    assert (
        sorted(map(read_sorted_records, tmp_path.glob("runs/*/full_dataset")))
        == published
    )


def test_full_corpus_is_staged_with_zstd_compression(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "new_folder", lambda _: str(tmp_path / "staging"))
    data_dir = add_table_files(tmp_path / "in", articles=ARTICLES)
    corpus.publish_datasets(spark, data_dir, str(tmp_path / "out"))
    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("staging/corpus/part-*")
    ]
    assert sum(footer.num_rows for footer in footers) == len(ARTICLES)
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_pinned_scan_preserves_row_ids_when_partition_config_changes(
    spark, tmp_path, configure
):
    for offset in range(4):
        data_dir = add_table_files(tmp_path, articles=ARTICLES[offset::4])
    min_partitions = IntSetting("spark.sql.files.minPartitionNum", 1)
    configure(min_partitions, 4)
    articles_df = read_table(spark, data_dir, "articles")
    pinned_df = pin_scan_partitions(
        articles_df.select("article_id", monotonically_increasing_id().alias("place"))
    )
    expected = pinned_df.collect()
    configure(min_partitions, 1)
    assert pinned_df.select("article_id", "place").collect() == expected
