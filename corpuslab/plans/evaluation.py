"""Jobs for post-training evaluation of each run's model against labelled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide, zeroifnull

from corpuslab.operators import evaluation, registry, runs
from corpuslab.operators.skew import salted_join
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_table


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.filter_complete_pairs(
        read_table(spark, data_dir, "label_pairs")
    ).distinct()


def _load_confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.confusion_counts(_pairs(spark, data_dir))


def prediction_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each evaluated prediction, with class names and correctness, to the ``results`` CSV."""
    label_pairs = read_table(spark, data_dir, "label_pairs").distinct()
    return Outputs(spark, output).csv(
        "results", evaluation.with_result_columns(label_pairs)
    )


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of every run."""
    return evaluation.accuracy(_load_confusion_cells(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every run's precision, recall, F1 and support per class and on average."""
    return evaluation.classification_report(_load_confusion_cells(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every run's confusion matrix, one row per cell, including zero counts."""
    return evaluation.dense_confusion_matrix(_load_confusion_cells(spark, data_dir))


def accuracy_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by feed and class across all runs to find where models underperform."""
    articles = read_table(spark, data_dir, "articles")
    return evaluation.accuracy_per_feed(_pairs(spark, data_dir), articles)


def most_missed_articles(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """List the articles misclassified by the most runs, as candidates for label review."""
    articles = read_table(spark, data_dir, "articles")
    return evaluation.get_most_misclassified(_pairs(spark, data_dir), articles, k)


def compare_staging_to_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's latest Staging version with its latest Production version."""
    version_pairs = (
        read_table(spark, data_dir, "model_versions")
        .groupBy("model_name")
        .agg(
            registry.latest_version_in_stage(registry.STAGING).alias("staging"),
            registry.latest_version_in_stage(registry.PRODUCTION).alias("production"),
        )
        .dropna()
        .withColumns(
            {"challenger": col("staging.run_id"), "holder": col("production.run_id")}
        )
    )
    results = evaluation.compare_run_pairs(_pairs(spark, data_dir), version_pairs)
    comparison_df = salted_join(
        version_pairs, results, ["challenger", "holder"], ["model_name"], "left"
    )
    return comparison_df.select(
        "model_name",
        col("staging.version").alias("staging_version"),
        col("production.version").alias("production_version"),
        zeroifnull("n_shared").alias("n_shared"),
        zeroifnull("only_challenger_right").alias("only_staging_right"),
        zeroifnull("only_holder_right").alias("only_production_right"),
        col("challenger_accuracy").alias("staging_accuracy"),
        col("holder_accuracy").alias("production_accuracy"),
    )


def logged_vs_checked_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's post-training evaluation accuracy with the accuracy logged at training."""
    evaluated_df = evaluation.accuracy(_load_confusion_cells(spark, data_dir)).select(
        "run_id", "n_pairs", col("accuracy").alias("checked_accuracy")
    )
    logged_df = runs.logged_accuracies(
        read_table(spark, data_dir, "run_entries")
    ).select("run_id", col("accuracy").alias("logged_accuracy"))
    return evaluated_df.join(logged_df, "run_id", "left").withColumn(
        "accuracy_ratio", try_divide("checked_accuracy", "logged_accuracy")
    )
