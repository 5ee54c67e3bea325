"""Jobs that prepare, profile and publish the article corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from corpuslab.functions.text import cleaned, remove_digits
from corpuslab.operators import corpus, profiles
from corpuslab.operators.log_reports import UPLOAD
from corpuslab.operators.ordered import top_k
from corpuslab.session import run_concurrently
from corpuslab.sources import storage
from corpuslab.sources.csv_files import read_csv
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_table, ensure_min_partitions
from corpuslab.tracking.job_log import JobLog


def prepare_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the labelled corpus with its nine text features.

    Writes ``corpus`` and ``numeric`` as CSV, unlabelled articles to ``quarantine``, and reports on
    shape, classes, examples and features.
    """
    outputs = Outputs(spark, output)
    articles = read_table(spark, data_dir, "articles")
    corpus_df = corpus.build_feature_corpus(ensure_min_partitions(articles))
    # Observe class metrics during the write so that the reports do not need an extra scan.
    class_metrics = Observation()
    features_df = outputs.table(
        "featured", corpus_df.observe(class_metrics, *corpus.class_aggregates())
    )
    class_sizes = class_metrics.get["sizes"]
    first_ids = class_metrics.get["first_ids"]
    dataset = features_df.drop("article_id")
    values = profiles.feature_values(features_df, [], corpus.TEXT_FEATURES)
    run_concurrently(
        spark,
        lambda: outputs.report(
            "feature_profile", profiles.exact_profile(values, ["feature"])
        ),
        lambda: outputs.table("quarantine", corpus.unlabelled(articles)),
        lambda: outputs.csv("corpus", dataset),
        lambda: outputs.csv(
            "numeric", corpus.to_numeric_dataset(features_df).drop("article_id")
        ),
        lambda: outputs.report(
            "shape", corpus.describe_shape(dataset, sum(class_sizes))
        ),
        lambda: outputs.report(
            "class_counts", corpus.class_counts(features_df, class_sizes)
        ),
        lambda: outputs.report(
            "class_examples", corpus.first_article_per_class(features_df, first_ids)
        ),
    )
    return features_df


def publish_datasets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the corpus and then the numeric dataset as CSV, and summarize the published data.

    Both are staged and validated in the shared directory first, so a staging failure publishes
    nothing. Each upload is logged and counted at the destination, for ``storage_transfers`` and
    ``export_metric_families`` to report on.
    """
    destination = Outputs(spark, output)
    staging = Outputs(spark)
    articles = ensure_min_partitions(read_table(spark, data_dir, "articles"))
    # The corpus stores each text twice, in full and as its two parts, so use stronger compression.
    features_df = staging.table(
        "corpus", corpus.build_feature_corpus(articles), compression="zstd"
    )
    numeric_df = staging.table("numeric", corpus.to_numeric_dataset(features_df))
    if storage.finished_folders(spark, staging.location) != ["corpus", "numeric"]:
        raise FileNotFoundError(
            f"A prepared dataset is missing from {staging.location}"
        )

    def publish(name: str, dataset: DataFrame, text_length_column: str) -> DataFrame:
        location = destination.path(name)
        with JobLog(destination) as log, log.transfer(UPLOAD, location):
            published_df = destination.csv(name, dataset.drop("article_id"))
        return published_df.agg(
            lit(name).alias("dataset"),
            count("*").alias("n_rows"),
            lit(read_csv(spark, location).columns).alias("column_names"),
            zeroifnull(F.sum(text_length_column)).alias("total_text_length"),
            lit(storage.size_in_bytes(spark, location))
            .cast("bigint")
            .alias("size_bytes"),
        )

    return publish("corpus", features_df, "text_length").unionByName(
        publish("numeric", numeric_df, "feature_2")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned text of every article, both with and without digits."""
    articles = ensure_min_partitions(read_table(spark, data_dir, "articles"))
    cleaned_df = articles.select(
        "article_id", cleaned(corpus.article_text()).alias("clean_text")
    )
    return cleaned_df.withColumn("clean_no_digits", remove_digits(col("clean_text")))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the labelled articles to a target and nine numbered features."""
    articles = ensure_min_partitions(read_table(spark, data_dir, "articles"))
    return corpus.to_numeric_dataset(corpus.build_feature_corpus(articles))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles in each category to show class imbalance."""
    return corpus.class_counts(read_table(spark, data_dir, "articles"))


def class_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first article of each class."""
    return corpus.first_article_per_class(read_table(spark, data_dir, "articles"))


def category_extract(
    spark: SparkSession, data_dir: str, name: str = "Sports"
) -> DataFrame:
    """Extract the articles of the class with the given name."""
    return corpus.filter_by_class(read_table(spark, data_dir, "articles"), name)


def corpus_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine text features within each class, with exact quartiles."""
    features_df = corpus.build_feature_corpus(
        ensure_min_partitions(read_table(spark, data_dir, "articles"))
    )
    values = profiles.feature_values(features_df, ["category"], corpus.TEXT_FEATURES)
    return profiles.exact_profile(values, ["category", "feature"])


def _read_articles_for_export(spark: SparkSession, data_dir: str) -> DataFrame:
    articles = read_table(spark, data_dir, "articles")
    return articles.select("article_id", "category", "headline", "content")


def dataset_preview(
    spark: SparkSession, data_dir: str, output: str | None = None, n_rows: int = 100
) -> DataFrame:
    """Write the first ``n_rows`` articles by id to the ``sample`` CSV as a preview."""
    preview_df = top_k(
        _read_articles_for_export(spark, data_dir), ["article_id"], n_rows
    ).select(
        "article_id", col("place").alias("row_no"), "category", "headline", "content"
    )
    sample = storage.materialized(preview_df)
    Outputs(spark, output).csv("sample", sample.sortWithinPartitions("row_no"))
    return sample


def csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the articles to the ``articles`` CSV and return them as read back from it."""
    return Outputs(spark, output).csv(
        "articles", ensure_min_partitions(_read_articles_for_export(spark, data_dir))
    )
