"""Jobs for training datasets: uploaded CSV files and the numeric feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from corpuslab.functions.text import cleaned
from corpuslab.operators import datasets, profiles
from corpuslab.operators.datasets import FEATURE_MODE, MALFORMED, TEXT_MODE
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_table, ensure_min_partitions


def _read_parsed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.parse_files(
        ensure_min_partitions(read_table(spark, data_dir, "dataset_files"))
    )


def store_records(records: DataFrame, outputs: Outputs) -> DataFrame:
    """Write valid and invalid records separately, report malformed files, and return valid rows."""
    valid_df, invalid_df = outputs.sorted_out(
        "records", records, col("reason").isNull()
    )
    outputs.report(
        "malformed_files",
        invalid_df.filter(col("reason") == MALFORMED).select("file_id"),
    )
    return valid_df


def load_text_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded text-mode files as labelled, cleaned training rows."""
    records = datasets.file_records(
        _read_parsed_files(spark, data_dir), [TEXT_MODE, MALFORMED]
    )
    cleaned_df = records.drop("features").withColumn(
        "clean_text", cleaned(col("raw_text"))
    )
    valid_df = store_records(cleaned_df, Outputs(spark, output))
    return valid_df.select("file_id", "label", "raw_text", "clean_text")


def load_feature_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the uploaded feature-mode files (those without text) as labelled feature vectors."""
    records = datasets.file_records(
        _read_parsed_files(spark, data_dir), [FEATURE_MODE, MALFORMED]
    )
    valid_df = store_records(records.drop("raw_text"), Outputs(spark, output))
    return valid_df.select("file_id", "label", "features")


def dataset_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, columns and training mode of each uploaded file."""
    return datasets.file_shapes(_read_parsed_files(spark, data_dir))


def split_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each uploaded file has enough rows for a stratified split."""
    return datasets.file_split_checks(_read_parsed_files(spark, data_dir))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's feature columns into a vector and flag the rows usable for training."""
    vectors_df = datasets.with_feature_vector(
        read_table(spark, data_dir, "feature_rows")
    )
    return vectors_df.select("row_id", "target", "features", "usable")


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric feature, with exact quartiles."""
    features_df = read_table(spark, data_dir, "feature_rows")
    # An all-null row adds no values but ensures every feature is listed even if the table is empty.
    padded_df = features_df.unionByName(
        spark.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
    values = profiles.feature_values(
        padded_df, [], datasets.feature_columns(features_df)
    )
    return profiles.exact_profile(values, ["feature"])


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric feature per target in a single pass, with approximate quartiles."""
    features_df = read_table(spark, data_dir, "feature_rows")
    values = profiles.feature_values(
        features_df, ["target"], datasets.feature_columns(features_df)
    )
    return profiles.approximate_profile(values, ["target", "feature"])
